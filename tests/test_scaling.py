"""Check that per-task work stays bounded as tables grow."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from shelfcast.cli import discover_jobs
from shelfcast.frequency import WEEKLY
from shelfcast.models import boosting
from shelfcast.models.training import BoostingSettings, fit_model, from_mllib
from shelfcast.operators import distribution
from shelfcast.operators.lags import INPUT_COLUMNS, feature_vector
from shelfcast.operators.presplit import pooled_periods
from shelfcast.runtime import ARROW_BATCH_BYTES
from shelfcast.schema import SALES
from shelfcast.sources.versioned import VersionedTable
from tests.building import day, dictionary, feature_row, line, write_tables
from tests.comparing import assert_same_rows, run_reference_query
from tests.test_plans import plan

FAST_BOOSTING = BoostingSettings(n_trees=2, tree_depth=3)


@pytest.fixture
def cached_schemas(spark, monkeypatch) -> set[str]:
    schemas = set()
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist

    def spy_persist(df, *args):
        schemas.add(df.schema.simpleString())
        return original_persist(df, *args)

    monkeypatch.setattr(dataframe_cls, "persist", spy_persist)
    return schemas


def test_block_based_training_matches_mllib(spark, monkeypatch, cached_schemas):
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 9, (3000, 34)).astype(float)
    labels = vectors[:, 0] * vectors[:, 33] + rng.normal(size=len(vectors))
    inputs = dict(zip(INPUT_COLUMNS, map(list, np.hsplit(vectors, [4, 19]))))
    train_df = spark.createDataFrame(pa.table({SALES: labels, **inputs}))
    model = fit_model(train_df, WEEKLY, FAST_BOOSTING)
    assert cached_schemas == {"struct<bins:binary,sales:binary>"}

    assembled_df = train_df.withColumn("features", array_to_vector(feature_vector()))
    mllib_model = from_mllib(spark, FAST_BOOSTING.regressor().fit(assembled_df), WEEKLY)
    features = dict(zip(model.inputs, vectors.T))
    assert model.predict(features) == pytest.approx(
        mllib_model.predict(features), abs=1e-9
    )

    monkeypatch.setattr(boosting, "MAX_COLLECTED_TASKS", 1)
    monkeypatch.setattr(boosting, "BLOCK_EXAMPLES", 100)
    assert fit_model(train_df, WEEKLY, FAST_BOOSTING) == model


@pytest.mark.parametrize("bulk_order", [0.0, 1e9])
def test_histogram_subtraction_produces_identical_trees(spark, monkeypatch, bulk_order):
    rng = np.random.default_rng(4)
    vectors = rng.integers(0, 12, (3000, 34)).astype(float)
    # Coarsened and negated copies of a feature create tied splits, so rounding error breaks the tie.
    vectors[:, 1], vectors[:, 2] = vectors[:, 0] // 2, -vectors[:, 0]
    labels = vectors[:, 1] ** 2 * vectors[:, 33] + rng.normal(size=len(vectors))
    labels[0] += bulk_order
    inputs = dict(zip(INPUT_COLUMNS, map(list, np.hsplit(vectors, [4, 19]))))
    train_df = spark.createDataFrame(pa.table({SALES: labels, **inputs}))
    aggregated_counts = []
    original_histograms = boosting.BinnedExamples.histograms

    def spy_histograms(binned, model, nodes):
        histograms = original_histograms(binned, model, nodes)
        aggregated_counts[-1] += sum(
            histogram[..., 0].sum() for histogram in histograms.values()
        )
        return histograms

    def fit(min_derived):
        aggregated_counts.append(0)
        monkeypatch.setattr(boosting, "MIN_DERIVED_EXAMPLES", min_derived)
        return fit_model(train_df, WEEKLY, BoostingSettings(n_trees=3, tree_depth=4))

    monkeypatch.setattr(boosting.BinnedExamples, "histograms", spy_histograms)
    assert fit(min_derived=1) == fit(min_derived=len(vectors))
    if not bulk_order:
        assert aggregated_counts[0] < 0.9 * aggregated_counts[1]


def test_lag_selection_does_not_materialize_per_example_rows(
    spark, small_tables, monkeypatch
):
    written_counts = []
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    discover_jobs()["choose_lags_and_forecast"](
        spark, small_tables, settings=BoostingSettings(1, 1)
    )
    n_daily_rows = spark.read.parquet(f"{small_tables}/daily_features.parquet").count()
    assert 0 < sum(written_counts) < n_daily_rows / 5


def test_training_passes_limit_arrow_batch_size_and_restore_config(
    spark, small_tables, monkeypatch
):
    session = spark.newSession()
    batch_limits = set()
    original_histograms = boosting.BinnedExamples.histograms

    def spy_histograms(*args):
        batch_limits.add(session.conf.get(ARROW_BATCH_BYTES))
        return original_histograms(*args)

    monkeypatch.setattr(boosting.BinnedExamples, "histograms", spy_histograms)
    discover_jobs()["train_presplit_models"](
        session, small_tables, settings=BoostingSettings(1, 2)
    )
    assert batch_limits == {str(boosting.PASS_BATCH_BYTES)}
    assert session.conf.get(ARROW_BATCH_BYTES, None) is None


TRAINING_JOBS = [
    ("train_daily_model", {"settings": BoostingSettings(1, 1)}),
    ("train_weekly_model", {"settings": BoostingSettings(1, 1)}),
    ("tune_weekly_model", {"depths": (1, 2), "tree_counts": (1,)}),
    ("choose_lags_and_forecast", {"settings": BoostingSettings(1, 1)}),
    ("train_presplit_models", {"settings": BoostingSettings(1, 1)}),
]


@pytest.mark.parametrize("name, options", TRAINING_JOBS)
def test_only_binned_blocks_are_cached(
    spark, small_tables, cached_schemas, name, options
):
    discover_jobs()[name](spark, small_tables, **options)
    assert cached_schemas == {"struct<bins:binary,sales:binary>"}


def parse_repartition_counts(plan_text: str) -> list[int]:
    return [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_text)
    ]


SERIES_JOBS = [
    "rolling_price",
    "densify_dates",
    "rollup_daily",
    "rollup_weekly",
    "tail_history",
    "explain_forecasts",
]


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_series_partition_count_scales_with_row_count(
    spark, small_tables, monkeypatch, name
):
    partition_counts = []
    for rows_per_task in (10, 100):
        monkeypatch.setattr(distribution, "TASK_ROWS", rows_per_task)
        result_df = discover_jobs()[name](spark, small_tables)
        partition_counts.append(
            max(parse_repartition_counts(plan(result_df)), default=8)
        )
    assert partition_counts[0] > 4 * partition_counts[1]
    monkeypatch.undo()
    assert_same_rows(result_df, discover_jobs()[name](spark, small_tables))


def test_non_broadcast_join_of_recent_rows_uses_explicit_partition_counts(
    spark, small_tables, monkeypatch
):
    expected_df = discover_jobs()["explain_forecasts"](spark, small_tables)
    monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(distribution, "TASK_ROWS", 20)
    result_df = discover_jobs()["explain_forecasts"](spark, small_tables)
    shuffle_origins = re.findall(
        r"Exchange hashpartitioning\(.*block#\d+L?, \d+\), (\w+)", plan(result_df)
    )
    assert shuffle_origins == ["REPARTITION_BY_NUM"] * 4
    assert_same_rows(result_df, expected_df)


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write, with a low rows-per-task target."""
    plans, original_write = {}, VersionedTable._write

    def spy_write(table, df, label):
        plans[table.path.rpartition("/")[2]] = plan(df)
        return original_write(table, df, label)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    monkeypatch.setattr(distribution, "TASK_ROWS", 200)
    return plans


def test_streamed_features_are_repartitioned_and_not_cached(
    spark, small_tables, written_plans
):
    name = "stream_daily_features"
    assert_same_rows(
        discover_jobs()[name](spark, small_tables),
        run_reference_query(name, small_tables),
    )
    assert parse_repartition_counts(written_plans["daily_features"])
    assert "InMemoryTableScan" not in written_plans["daily_features"]


def test_feature_build_preserves_order_line_partitioning(
    spark, small_tables, written_plans
):
    name = "build_daily_features"
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        discover_jobs()[name](session, small_tables),
        run_reference_query(name, small_tables),
    )
    n_line_partitions, n_promotion_partitions = parse_repartition_counts(
        written_plans["daily_features"]
    )
    assert n_line_partitions == n_promotion_partitions
    assert "Exchange " not in written_plans["daily_features"].partition("Union")[0]
    assert "SortMergeJoin" not in written_plans["rejected_lines"]


def test_exports_shuffle_once(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features_df = session.read.parquet(f"{small_tables}/{WEEKLY.table}.parquet")
    assert plan(pooled_periods(features_df, WEEKLY)).count("Exchange ") == 1
    assert "SortMergeJoin" not in plan(
        discover_jobs()["export_presplit_files"](session, small_tables)
    )


def test_refresh_sizes_partitions_for_both_writes(spark, tmp_path, written_plans):
    name = "refresh_daily_features"
    sites = [f"s{n}" for n in range(100)]
    tables = write_tables(
        tmp_path,
        daily_features=[feature_row(site, 0, day(0)) for site in sites],
        order_lines=[line(day(n), site=site) for site in sites for n in range(-30, 3)],
        sku_codes=dictionary("A"),
    )
    assert_same_rows(
        discover_jobs()[name](spark, tables), run_reference_query(name, tables)
    )
    assert parse_repartition_counts(written_plans["rejected_lines"])
    assert "Exchange " not in written_plans["daily_features"].partition("Union")[0]
