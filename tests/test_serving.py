"""Tests for forecast serving, using a dataset and model small enough to verify by hand."""

import json
from math import nan

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from shelfcast.cli import build_parser, discover_jobs, main
from shelfcast.plans.serving import daily_forecast, forecast_responses, request_status
from shelfcast.schema import SALES
from tests.building import (
    day,
    dictionary,
    table_locations,
    make_requests,
    series,
    make_stump,
    write_tables,
)
from tests.comparing import assert_same_rows

MODELS = [
    tree
    for name in ("daily", "weekly")
    for tree in (
        make_stump(name, 1.0, "sales", 1, 10.25, 10.5, 3.5),
        make_stump(name, 0.5, "is_promotion", 0, 0.5, 0.0, 8.0),
        make_stump(name, 0.5, "base_price", 1, 950.0, 0.0, -24.0),
    )
]
STATUSES = {
    ("A", "D", "s1"): "ok",
    ("C", "D", "s1"): "ok",
    ("A", "W", "s1"): "ok",
    ("B", "D", "s1"): "no_series",
    ("A", "D", ""): "no_series",
    ("Z", "D", "s1"): "unknown_sku",
    ("Z", "d", "s1"): "bad_frequency",
    ("Z", "d", None): "missing_field",
    ("A", "D", "s2"): "irregular_series",
    ("B", "D", "s2"): "short_history",
    ("C", "D", "s2"): "missing_covariates",
    ("A", "D", "s3"): "non_finite",
}


def write_serving_inputs(input_dir, holdout_sales=4.0):
    valid_series = series("s1", 0, 300)
    valid_series[272].update(is_promotion=1, base_price=960.0)
    for row in valid_series[270:]:
        row[SALES] = holdout_sales
    series_with_gap = series("s2", 0, 301)
    del series_with_gap[5]
    daily_rows = [
        *valid_series,
        *(row | {SALES: -2.5} for row in series("s1", 2, 300)),
        *series_with_gap,
        *series("s2", 1, 9),
        *series("s2", 2, 299),
        *(row | {SALES: nan} for row in series("s3", 0, 300)),
    ]
    return write_tables(
        input_dir,
        daily_features=daily_rows,
        weekly_features=series("s1", 0, 70, step=7),
        sku_codes=dictionary("A", "B", "C"),
        forecast_requests=make_requests(*STATUSES),
        model_trees=MODELS,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_serving_inputs(tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="module")
def answers(spark, shop):
    return daily_forecast(spark, shop).sort("request_id", "date").toArrow()


def test_each_request_gets_first_matching_status(spark, shop):
    rows = request_status(spark, shop).sort("request_id").collect()
    assert [row.status for row in rows] == list(STATUSES.values())


def test_forecast_starts_after_training_and_feeds_back_unrounded_predictions(answers):
    first_response = answers.slice(0, 60).to_pydict()
    assert first_response["date"] == [str(day(offset)) for offset in range(-59, 1)]
    assert first_response["flag"] == [1] * 30 + [0] * 30
    # Raw predictions are 10.5, 3.5, 14.5 and -8.5. Feeding back a rounded 10 would repeat the first.
    assert first_response[SALES][29:34] == [4.0, 10.0, 4.0, 14.0, 0.0]


def test_series_is_looked_up_by_code_and_history_is_unchanged(answers):
    second_response = answers.slice(60).to_pydict()
    assert second_response["sku_id_str"] == ["C"] * 60
    assert second_response[SALES][:30] == [-2.5] * 30


def test_holdout_sales_do_not_leak_into_forecast(spark, answers, tmp_path):
    assert_same_rows(
        daily_forecast(spark, write_serving_inputs(tmp_path, holdout_sales=1e6)),
        answers,
    )


def test_reads_collection_from_json_lines_export(spark, shop, answers, tmp_path):
    export_path = tmp_path / "daily.jsonl"
    spark.read.parquet(f"{shop}/daily_features.parquet").write.json(str(export_path))
    assert_same_rows(
        daily_forecast(spark, table_locations(shop, daily_features=export_path)),
        answers,
    )


def test_rerun_writes_one_document_per_request(spark, shop, tmp_path):
    forecast_responses(spark, shop, tmp_path)
    assert forecast_responses(spark, shop, tmp_path).count() == len(STATUSES)

    def read_documents(partition):
        files = max((tmp_path / "responses").iterdir()).glob(
            f"shelf={partition}/*.json"
        )
        documents = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        return sorted(documents, key=lambda document: document["request_id"])

    assert [len(document["data"]) for document in read_documents("answered")] == [
        60,
        60,
        37,
    ]
    assert read_documents("answered")[0]["data"][30] == {
        "date": str(day(-29)),
        "sales": 10,
        "flag": 0,
    }
    assert [document["status"] for document in read_documents("rejected")] == [
        *STATUSES.values()
    ][3:]


def test_read_errors_fail_the_job(spark, shop, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily_forecast(spark, table_locations(shop, daily_features=tmp_path / "absent"))
    with pytest.raises(ValueError, match="lacks _id, site_id, creation_date"):
        daily_forecast(
            spark, table_locations(shop, daily_features=f"{shop}/sku_codes.parquet")
        )
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("not parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        daily_forecast(
            spark, table_locations(shop, daily_features=tmp_path / "broken.parquet")
        )


def test_cli_accepts_per_table_input_paths(spark, shop, answers, tmp_path):
    table_names = ["forecast_requests", "sku_codes", "daily_features", "model_trees"]
    flags = [
        f"--{name.replace('_', '-')}={shop}/{name}.parquet" for name in table_names
    ]
    main(["daily_forecast", *flags, "--output", str(tmp_path)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/daily_forecast/*"), answers)


def test_cli_exposes_all_jobs_and_their_options():
    parser = build_parser()
    for name in discover_jobs():
        assert parser.parse_args([name, "--output", "out"]).job == name
    assert (
        parser.parse_args(["promote_model", "--output=o", "--n-trees=3"]).n_trees == 3
    )
    assert parser.parse_args(
        ["price_scenarios", "--output=o", "--percents", "95"]
    ).percents == [95]
