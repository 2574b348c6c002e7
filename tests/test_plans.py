"""Tests for physical plan structure and row distribution across tasks under key skew."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.cli import discover_jobs
from shelfcast.frequency import DAILY, FREQUENCIES
from shelfcast.operators import distribution, selection
from shelfcast.operators.collection import current_rows
from shelfcast.operators.lines import daily_totals
from shelfcast.operators.selection import Selection
from shelfcast.operators.windows import get_training_ends_for_series
from shelfcast.runtime import create_small_df
from shelfcast.schema import CODE, DATE, SALES, SERIES_KEY, SITE
from shelfcast.workspace import Workspace
from tests.building import to_arrow_table, table_locations, make_requests
from tests.comparing import assert_same_rows, to_records, run_reference_query
from tests.metrics import count_scanned_rows, count_shuffled_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, hot_fraction: float):
    """Build 60,000 rows usable as order lines or loads, with `hot_fraction` on one series and date."""
    is_hot = f"id < {int(60_000 * hot_fraction)}"
    return spark.range(60_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS line_id",
        "lpad(string(id), 24, '0') AS _id",
        f"'s1' AS {SITE}",
        f"if({is_hot}, -1L, id div 100) AS {CODE}",
        f"date_from_unix_date(if({is_hot}, 0, int(id % 100))) AS {DATE}",
        f"double(id) AS {SALES}",
        "1D AS quantity",
        "2D AS price",
    )


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("rolling_price", 1),
        ("rollup_weekly", 1),
        ("demand_classes", 1),
        ("lag_features", 2),
        ("rolling_origin_backtest", 2),
        ("sales_autocorrelation", 2),
    ],
)
def test_series_jobs_shuffle_once_per_table(spark, small_tables, name, n_shuffles):
    plan_text = plan(discover_jobs()[name](spark, small_tables))
    assert plan_text.count("Exchange ") == n_shuffles
    assert "REPARTITION_BY_NUM" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["daily_forecast", "forecast_totals", "price_scenarios", "optimize_price_path"],
)
def test_inference_uses_one_arrow_udf_and_no_unscalable_operators(
    spark, small_tables, name
):
    plan_text = plan(discover_jobs()[name](spark, small_tables))
    assert plan_text.count("ArrowEvalPython") == 1
    for operator in (
        "BatchEvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert operator not in plan_text


def test_frequency_check_reads_only_key_columns(spark, small_tables):
    plan_text = plan(discover_jobs()["check_frequency"](spark, small_tables))
    assert (
        plan_text.count(f"ReadSchema: struct<{SITE}:string,{CODE}:bigint,{DATE}:date>")
        == 2
    )
    assert f"PushedFilters: [IsNotNull({SITE})" in plan_text


def test_small_selection_is_semi_joined_before_aggregation(spark, small_tables):
    features_df = spark.read.parquet(f"{small_tables}/daily_features.parquet")
    keys_df = create_small_df(spark, [("s1", 0)], f"{SITE} string, {CODE} bigint")
    operators = plan(
        get_training_ends_for_series(features_df, DAILY, Selection.of(keys_df))
    ).splitlines()
    agg_inputs = [
        operators[i + 2] for i, line in enumerate(operators) if "partial_bit_or" in line
    ]
    assert agg_inputs and all("LeftSemi, BuildRight" in line for line in agg_inputs)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS question"
    )
    lookup_df = spark.range(-1, 400).selectExpr("id AS question", "id + 7 AS answer")
    joined_df = distribution.salted_join(
        skewed_df, lookup_df, ["question"], "id", "left"
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "question", "left"))
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "question = -1"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        < 10_000
    )


def test_detects_hot_key_with_one_third_of_rows(spark):
    assert distribution.has_hot_key(make_skewed_df(spark, 1 / 3), SERIES_KEY)
    assert not distribution.has_hot_key(make_skewed_df(spark, 0), SERIES_KEY)


def test_skewed_reloads_are_partially_deduplicated_before_first_shuffle(spark):
    latest_df = current_rows(make_skewed_df(spark, 1 / 3), [SALES])
    assert "WindowGroupLimit" in plan(latest_df).rpartition("Exchange ")[2]
    assert latest_df.filter(col(CODE) == -1).select(SALES, "is_repeated").collect() == [
        (19_999, True)
    ]


def test_skewed_lines_are_partitioned_by_id_before_aggregation(spark):
    totals_df = daily_totals(make_skewed_df(spark, 1 / 3), SERIES_KEY)
    first_shuffle = plan(totals_df).rpartition("Exchange ")[2].partition("\n")[0]
    assert "line_id" in first_shuffle
    assert totals_df.filter(col(CODE) == -1).select(SALES, "n_lines").collect() == [
        (20_000, 20_000)
    ]


def test_broadcast_join_is_used_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", 10)
    for n_rows, join_strategy in [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]:
        hinted_df = distribution.with_join_hint(spark.range(n_rows))
        assert join_strategy in plan(spark.range(100).join(hinted_df, "id"))


@pytest.mark.parametrize("filter_keys", [selection.MAX_FILTER_KEYS, 20])
@pytest.mark.parametrize("name", ["forecast_series", "future_forecast"])
def test_forecasts_without_broadcast_shuffle_small_fraction_of_rows(
    spark, medium_tables, monkeypatch, name, filter_keys
):
    monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(selection, "MAX_FILTER_KEYS", filter_keys)
    monkeypatch.setattr(Workspace, "publish", lambda _workspace, _name, df: df)
    forecast_df = discover_jobs()[name](spark, medium_tables)
    paths = (f"{medium_tables}/{frequency.table}.parquet" for frequency in FREQUENCIES)
    n_stored = sum(pq.read_metadata(path).num_rows for path in paths)
    assert count_shuffled_rows(forecast_df) < n_stored / 3
    assert "SortMergeJoin" in plan(forecast_df)
    assert_same_rows(forecast_df, run_reference_query(name, medium_tables))


def test_single_request_scans_small_fraction_of_published_collection(
    spark, medium_tables, tmp_path
):
    all_forecasts = run_reference_query("daily_forecast", medium_tables).to_pylist()
    request = all_forecasts[0]["sku_id_str"], "D", all_forecasts[0][SITE]
    pq.write_table(
        to_arrow_table("forecast_requests", make_requests(request)),
        tmp_path / "one.parquet",
    )
    n_stored = discover_jobs()["import_collections"](
        spark, medium_tables, tmp_path
    ).count()
    inputs = table_locations(
        medium_tables,
        daily_features=tmp_path / "daily_features",
        forecast_requests=tmp_path / "one.parquet",
    )
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    forecast_df = discover_jobs()["daily_forecast"](verbose_session, inputs)
    assert f"EqualTo({SITE},{request[2]})" in plan(forecast_df)
    assert count_scanned_rows(forecast_df) < n_stored / 5
    request_id = all_forecasts[0]["request_id"]
    expected = [
        row | {"request_id": 0}
        for row in all_forecasts
        if row["request_id"] == request_id
    ]
    assert to_records(forecast_df.sort("date")) == sorted(
        expected, key=lambda row: row["date"]
    )


def test_large_site_list_is_pushed_down_as_range_filter(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_LISTED_SITES", 2)
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    keys_df = create_small_df(
        verbose_session, [("c", 4), ("b", 2), ("d", 3)], f"{SITE} string, {CODE} bigint"
    )
    selected_df = Selection.of(keys_df).pick(
        verbose_session.read.parquet(f"{small_tables}/daily_features.parquet")
    )
    assert f"GreaterThanOrEqual({SITE},b), LessThanOrEqual({SITE},d)" in plan(
        selected_df
    )
    assert f"GreaterThanOrEqual({CODE},2), LessThanOrEqual({CODE},4)" in plan(
        selected_df
    )


def test_site_range_filter_does_not_change_responses(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_LISTED_SITES", 2)
    name = "forecast_responses"
    assert_same_rows(
        discover_jobs()[name](spark, awkward_tables),
        run_reference_query(name, awkward_tables),
    )
