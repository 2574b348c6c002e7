"""Tests for idempotency and interrupted writes in versioned tables and collection-writing jobs."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from shelfcast.plans.features import (
    build_daily_features,
    extend_sku_codes,
    refresh_daily_features,
    repair_series,
    upsert_feature_documents,
)
from shelfcast.plans.inspection import check_frequency
from shelfcast.plans.serving import refresh_forecasts
from shelfcast.runtime import new_scratch_path, create_small_df
from shelfcast.schema import CODE, DATE, FREQUENCY, LOAD_ID, PERIOD_KEY, PRICE, SALES
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import VersionedTable
from tests.building import (
    make_constant_tree,
    day,
    dictionary,
    feature_row,
    make_feed,
    to_dataframe,
    line,
    table_locations,
    series,
    make_stump,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    group_records,
    to_records,
    run_reference_query,
)

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, key=["k"], fold_size=3
    )


def make_key_value_df(spark, **key_by_value):
    return create_small_df(
        spark, [(k, v) for v, k in key_by_value.items()], KEY_VALUE_SCHEMA
    )


def inject_failure(df):
    return df.repartition(2).withColumn(
        "v", raise_error("stopped midway").cast("string")
    )


def concat_sorted_values(df):
    return "".join(row.v for row in df.sort("k", "v").collect())


def test_upserts_keep_latest_value_and_are_eventually_compacted(spark, table):
    assert concat_sorted_values(table.read()) == ""
    first_version = table.replace(make_key_value_df(spark, a=1, b=2))
    table.upsert(make_key_value_df(spark, c=2, d=3))
    table.upsert(make_key_value_df(spark, e=3))
    assert table.upsert(make_key_value_df(spark)) == []
    assert (concat_sorted_values(table.read()), len(table.live_versions())) == (
        "ace",
        3,
    )
    table.upsert(make_key_value_df(spark, f=4))
    assert (concat_sorted_values(table.read()), table.live_versions()[:-1]) == (
        "acef",
        [first_version],
    )
    for letter in "ghijklm":
        table.upsert(make_key_value_df(spark, **{letter: 4}))
    reopened = VersionedTable(spark, table.path, KEY_VALUE_SCHEMA, key=["k"])
    assert reopened.live_versions() == table.live_versions()
    assert [name.split("-")[1] for name in table.live_versions()] == [
        "full",
        "refold",
        "upsert",
    ]
    reopened.compact()
    assert (concat_sorted_values(reopened.read()), len(reopened.live_versions())) == (
        "acem",
        1,
    )
    assert concat_sorted_values(reopened.read(as_of=first_version)) == "ab"


def test_interrupted_write_preserves_previous_version(spark, table):
    table.replace(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(inject_failure(make_key_value_df(spark, b=1)))
    assert concat_sorted_values(table.read()) == "a"
    table.replace(make_key_value_df(spark, c=2))
    assert concat_sorted_values(table.read()) == "c"


def test_reading_table_without_committed_version_raises(spark, table):
    with pytest.raises(PySparkException):
        table.replace(inject_failure(make_key_value_df(spark, a=1)))
    with pytest.raises(FileNotFoundError):
        read_table(spark, "sku_codes", table.path)


def test_append_batch_is_idempotent(spark, tmp_path):
    log_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (1, 1, 11):
        log_table.append_batch(make_key_value_df(spark, a=batch_id), batch_id)
    assert concat_sorted_values(log_table.read()) == "aa"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_rebuild_overwrites_collection_and_records_rejection_reasons(spark, tmp_path):
    invalid_lines = [
        line(day(1), site=None),
        line(day(1), quantity=None),
        line(day(1), sku="?"),
    ]
    lines = [line(day(1)), line(day(3)), *invalid_lines, *invalid_lines]
    inputs = write_tables(tmp_path / "in", order_lines=lines, sku_codes=dictionary("A"))
    for _ in range(2):
        build_daily_features(spark, inputs, tmp_path)
    stored_rows = (
        read_table(spark, "daily_features", f"{tmp_path}/daily_features")
        .sort(DATE)
        .collect()
    )
    assert [row[SALES] for row in stored_rows] == [1, 0, 1]
    assert len({row[LOAD_ID] for row in stored_rows if len(row[LOAD_ID]) == 24}) == 3
    rejected_df = spark.read.parquet(str(max((tmp_path / "rejected_lines").iterdir())))
    reasons = sorted(row.reason for row in rejected_df.collect())
    assert reasons == ["bad_quantity", "missing_site", "unknown_sku"]


def test_refresh_appends_once_and_preserves_existing_rows(spark, tmp_path):
    existing_rows = series("s1", 0, 5) + series("s1", 0, 1) + series(None, 0, 1)
    lines = [line(day(0)), line(day(2), quantity=3.0, price=600.0)]
    inputs = write_tables(
        tmp_path / "in",
        daily_features=existing_rows,
        order_lines=lines,
        sku_codes=dictionary("A"),
    )
    appended_df = refresh_daily_features(spark, inputs, tmp_path).sort(DATE)
    assert appended_df.select(SALES, PRICE, f"{PRICE}_rolling_3").collect() == [
        (0.0, 900.0, 900.0),
        (3.0, 600.0, 800.0),
    ]
    (rejected_row,) = spark.read.parquet(f"{tmp_path}/rejected_lines/*").collect()
    assert (rejected_row.line_id, rejected_row.reason) == (
        lines[0]["line_id"],
        "already_stored",
    )

    assert refresh_daily_features(spark, inputs, tmp_path).count() == 0
    refreshed_df = read_table(spark, "daily_features", f"{tmp_path}/daily_features")
    assert refreshed_df.count() == len(existing_rows) + 2
    assert_same_rows(
        refreshed_df.filter(col(DATE) <= day(0)),
        to_dataframe(spark, "daily_features", existing_rows),
    )


def test_repaired_collection_passes_frequency_check(spark, awkward_tables, tmp_path):
    repair_series(spark, awkward_tables, tmp_path)
    inputs = table_locations(
        awkward_tables, daily_features=tmp_path / "repaired_daily_features"
    )
    daily_df = check_frequency(spark, inputs).filter("prediction_frequency = 'D'")
    assert {row.is_regular for row in daily_df.collect()} == {True}


def test_upsert_feature_documents_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = upsert_feature_documents(spark, awkward_tables, tmp_path)
    merged_paths = {
        name: tmp_path / name for name in ("daily_features", "weekly_features")
    }
    second_run_df = upsert_feature_documents(
        spark, table_locations(awkward_tables, **merged_paths), tmp_path
    )
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))


def test_extend_sku_codes_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = extend_sku_codes(spark, awkward_tables, tmp_path)
    second_run_df = extend_sku_codes(
        spark, table_locations(awkward_tables, sku_codes=tmp_path / "sku_codes")
    )
    assert_same_rows(second_run_df, first_run_df.withColumn("is_new", lit(False)))


def test_feed_updates_add_withdraw_change_and_shift_forecasts(spark, tmp_path):
    weekly_rows = [row for code in range(5) for row in series("s1", code, 70, step=7)]
    missing_row = weekly_rows.pop(3)
    weekly_rows.append(feature_row("s1", 4, day(-49), 50.0))
    documents = [
        missing_row,
        feature_row("s1", 1, day(-49), None),
        feature_row("s1", 2, day(-49), 50.0),
        feature_row("s1", 3, day(7)),
    ]
    trees = [
        make_constant_tree("daily", 0.0),
        make_stump("weekly", 1.0, SALES, 1, 20.0, 5.0, 9.0),
    ]
    duplicated_feed = make_feed("weekly", documents) * 2
    inputs = write_tables(
        tmp_path / "in",
        weekly_features=weekly_rows,
        document_feed=duplicated_feed,
        model_trees=trees,
    )
    dates = [day(offset) for offset in range(-42, 1, 7)]
    expected = [
        *((0, date, None, 5, "added") for date in dates),
        *((1, date, 5, None, "withdrawn") for date in dates),
        (2, dates[0], 5, 9, "changed"),
        *((2, date, 5, 5, "kept") for date in dates[1:]),
        (3, dates[0], 5, None, "withdrawn"),
        *((3, date, 5, 5, "kept") for date in dates[1:]),
        (3, day(7), None, 5, "added"),
        (4, dates[0], 9, 9, "kept"),
        *((4, date, 5, 5, "kept") for date in dates[1:]),
    ]
    for _ in range(2):
        changes = refresh_forecasts(spark, inputs, tmp_path).sort(CODE, DATE).collect()
        assert [row[2:] for row in changes] == expected
    recomputed_df = spark.read.parquet(
        str(max((tmp_path / "series_forecasts").glob("v*")))
    )
    assert {row[CODE] for row in recomputed_df.collect()} == {0, 1, 2, 3}


def test_incremental_forecast_refresh_matches_full_recompute(
    spark, medium_tables, tmp_path
):
    def compute_reference_forecasts(query_name, collection_column):
        groups = group_records(
            run_reference_query(query_name, medium_tables), collection_column
        )
        tables = {
            f"{collection}_features": rows for (collection,), rows in groups.items()
        }
        trees = to_records(spark.read.parquet(f"{medium_tables}/model_trees.parquet"))
        input_dir = write_tables(tmp_path / query_name, model_trees=trees, **tables)
        rows = group_records(
            run_reference_query("forecast_series", input_dir), FREQUENCY, *PERIOD_KEY
        )
        return {key: row[SALES] for key, (row,) in rows.items()}

    old_sales = compute_reference_forecasts("current_rows", "model_name")
    new_sales = compute_reference_forecasts(
        "upsert_feature_documents", "collection_name"
    )
    actual = group_records(
        refresh_forecasts(spark, medium_tables), FREQUENCY, *PERIOD_KEY
    )
    assert {
        key: (row["old_sales"], row["new_sales"]) for key, (row,) in actual.items()
    } == {
        key: (old_sales.get(key), new_sales.get(key)) for key in old_sales | new_sales
    }
