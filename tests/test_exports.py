"""Test reading document store exports, writing CSV files and validating required columns."""

import json
from datetime import date
from math import inf

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfcast.cli import discover_jobs
from shelfcast.plans.serving import presplit_forecast, weekly_forecast
from shelfcast.plans.storage import export_presplit_files, import_collections
from shelfcast.schema import CODE, DATE, LOAD_ID, SALES, SITE
from shelfcast.sources.csv_exports import NAMED_EXPORTS
from shelfcast.sources.tables import read_table
from tests.building import (
    make_constant_tree,
    day,
    dictionary,
    feature_row,
    table_locations,
    make_requests,
    series,
    write_tables,
)


def write_json_lines(path, documents):
    path.write_text(
        "".join(json.dumps(document, default=str) + "\n" for document in documents)
    )
    return str(path)


def make_document(**overrides):
    return feature_row("s1", 0, day(0)) | overrides


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "shop",
        weekly_features=series("s1", 0, 70, step=7) + series("s2", 0, 70, step=7),
        forecast_requests=make_requests(("A", "W", "s1")),
        sku_codes=dictionary("A"),
        model_trees=[
            make_constant_tree(n, 6.0)
            for n in ("weekly", "presplit_daily", "presplit_weekly")
        ],
    )


def test_parses_mixed_plain_and_extended_json_values(spark, tmp_path):
    cases = [
        (
            {"$oid": "a"},
            {"$numberLong": str(2**53 + 1)},
            {"$date": "2023-12-31T23:30:00Z"},
            2.5,
        ),
        ("b", 7.0, {"$date": {"$numberLong": "-1"}}, {"$numberDouble": "-Infinity"}),
        ("c", {"$numberInt": "-7"}, {"$date": "2024-01-01T01:00:00.250+02:00"}, None),
        ("d", None, "2024-02-29", {"$numberDecimal": "1E+2"}),
    ]
    columns = [LOAD_ID, CODE, DATE, SALES]
    documents = [
        make_document(site_id='{"$oid": "x"}', **dict(zip(columns, values)))
        for values in cases
    ]
    del documents[2][SALES]
    non_utc_spark = spark.newSession()
    non_utc_spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    features_df = read_table(
        non_utc_spark,
        "daily_features",
        write_json_lines(tmp_path / "export.json", documents),
    )
    assert features_df.select(columns).sort(LOAD_ID).collect() == [
        ("a", 2**53 + 1, date(2023, 12, 31), 2.5),
        ("b", 7, date(1969, 12, 31), -inf),
        ("c", -7, date(2023, 12, 31), None),
        ("d", None, date(2024, 2, 29), 100.0),
    ]
    assert features_df.first()[SITE] == '{"$oid": "x"}'


@pytest.mark.parametrize(
    "members", [{CODE: 7.5}, {DATE: {"$when": "2024-01-01"}}, {SALES: "many"}]
)
def test_read_fails_on_type_mismatch(spark, tmp_path, members):
    export_path = write_json_lines(tmp_path / "export.json", [make_document(**members)])
    with pytest.raises(PySparkException, match=f"{next(iter(members))} is no"):
        read_table(spark, "daily_features", export_path).collect()


def test_imports_and_forecasts_document_store_export(spark, shop, tmp_path):
    extended_json_rows = [
        row
        | {
            LOAD_ID: {"$oid": row[LOAD_ID]},
            DATE: {"$date": f"{row[DATE]}T00:00:00Z"},
            SALES: 9,
        }
        for row in series("s1", 0, 70, step=7)
    ]
    export_paths = {
        "daily_export": write_json_lines(tmp_path / "daily.dump", []),
        "weekly_export": write_json_lines(tmp_path / "weekly.dump", extended_json_rows),
    }
    import_collections(spark, export_paths, tmp_path)
    forecast_df = weekly_forecast(
        spark, table_locations(shop, weekly_features=tmp_path / "weekly_features")
    )
    assert [row[SALES] for row in forecast_df.sort("date").collect()] == [9] * 30 + [
        6
    ] * 7


def test_json_lines_require_each_column_in_at_least_one_record(spark, tmp_path):
    renamed_document = make_document()
    renamed_document["shop_id"] = renamed_document.pop(SITE)
    with pytest.raises(ValueError, match="lacks site_id"):
        read_table(
            spark,
            "daily_features",
            write_json_lines(tmp_path / "a.json", [renamed_document]),
        )
    late_column_path = write_json_lines(
        tmp_path / "b.json", [renamed_document] * 3000 + [make_document(site_id=None)]
    )
    assert read_table(spark, "daily_features", late_column_path).count() == 3001


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("stream_daily_rollup", "order_lines", "price"),
        ("stream_forecast_responses", "request_log", "body"),
        ("stream_feature_upserts", "document_feed", "collection_name"),
    ],
)
def test_stream_fails_on_missing_column(
    spark, awkward_tables, tmp_path, job, table, column
):
    source_table = pq.read_table(f"{awkward_tables}/{table}.parquet")
    pq.write_table(
        source_table.rename_columns({column: "renamed"}), tmp_path / "arrived.parquet"
    )
    with pytest.raises(ValueError, match=f"lacks {column}"):
        discover_jobs()[job](
            spark, table_locations(awkward_tables, **{table: tmp_path})
        )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    assert (
        discover_jobs()["stream_daily_rollup"](
            spark, {"order_lines": tmp_path}
        ).collect()
        == []
    )


def test_presplit_export_overwrites_files_and_produces_valid_forecast_input(
    spark, shop, tmp_path
):
    export_paths = {name: tmp_path / f"file{n}" for n, name in enumerate(NAMED_EXPORTS)}
    inputs = table_locations(shop, **export_paths)
    export_presplit_files(spark, inputs)
    assert export_presplit_files(spark, inputs).count() == 70 + 63
    (response,) = presplit_forecast(spark, inputs).collect()
    assert response.last_30_data[-1] == (str(day(-49)), 8.0)
    assert response.pred_data == [
        (str(day(offset)), 6.0) for offset in (-42, -35, -28, -21)
    ]
