"""Jobs that write and maintain the feature collections and the SKU dictionary."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.frequency import DAILY, FREQUENCIES, WEEKLY, Frequency
from shelfcast.operators import features
from shelfcast.operators.collection import with_load_id
from shelfcast.operators.covariates import RetailCalendar
from shelfcast.operators.distribution import (
    repartition_unless_skewed,
    with_join_hint,
    deduplicate_by_id,
)
from shelfcast.operators.future import get_series_ends_with_price
from shelfcast.operators.lines import (
    aggregate_daily_totals_by_code,
    rejected_lines,
    filter_valid_lines,
)
from shelfcast.operators.sku_codes import assign_codes, extend_codes, get_distinct_skus
from shelfcast.runtime import map_concurrently, run_concurrently
from shelfcast.schema import DATE, LOAD_ID, SERIES_KEY, SKU, SKU_SERIES_KEY
from shelfcast.sources.json_bodies import parse_changes
from shelfcast.workspace import Inputs, Workspace


def encode_sku(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build a new SKU dictionary with zero-based codes in alphabetical order.

    Reads order_lines. Writes `sku_codes`.
    """
    workspace = Workspace(spark, inputs, output)
    return workspace.publish(
        "sku_codes", assign_codes(get_distinct_skus(workspace.read("order_lines")))
    )


def extend_sku_codes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Assign codes to new SKUs without changing the codes that stored data already uses.

    Reads sku_codes and order_lines. Writes `sku_codes`.
    """
    workspace = Workspace(spark, inputs, output)
    extended = extend_codes(
        workspace.read("sku_codes"), get_distinct_skus(workspace.read("order_lines"))
    )
    return workspace.publish("sku_codes", extended)


def _build_collection(
    workspace: Workspace,
    frequency: Frequency,
    derive_features: Callable[[DataFrame, RetailCalendar, int], DataFrame],
) -> DataFrame:
    lines, sku_codes = workspace.read_all("order_lines", "sku_codes")

    def build_and_publish() -> DataFrame:
        totals, n_lines = aggregate_daily_totals_by_code(lines, sku_codes)
        return workspace.publish_collection(
            frequency.table, derive_features(totals, workspace.calendar(), n_lines)
        )

    collection, _ = run_concurrently(
        workspace.spark,
        build_and_publish,
        lambda: workspace.publish("rejected_lines", rejected_lines(lines, sku_codes)),
    )
    return collection


def build_daily_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the daily feature collection from raw order lines, for training and forecasting.

    Reads order_lines, sku_codes, holiday_dates and promotions. Writes `daily_features`, and
    `rejected_lines` with each line's rejection reason.
    """
    return _build_collection(
        Workspace(spark, inputs, output), DAILY, features.daily_features
    )


def build_weekly_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the weekly feature collection from raw order lines.

    Reads order_lines, sku_codes, holiday_dates and promotions. Writes `weekly_features`, and
    `rejected_lines` with each line's rejection reason.
    """
    return _build_collection(
        Workspace(spark, inputs, output), WEEKLY, features.weekly_features
    )


def refresh_daily_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally load new order lines into the daily collection and return the appended rows.

    Reads daily_features, order_lines, sku_codes, holiday_dates and promotions. Appends to the
    output's copy of `daily_features`. Each series' last date is read from that copy, so the append
    is idempotent. Late lines, on or before that date, go to `rejected_lines` as already_stored.
    """
    workspace = Workspace(spark, inputs, output)
    lines, sku_codes = workspace.read_all("order_lines", "sku_codes")
    collection, (totals, n_lines) = run_concurrently(
        spark,
        lambda: workspace.collection_copy(DAILY),
        lambda: aggregate_daily_totals_by_code(lines, sku_codes),
    )
    series_ends = get_series_ends_with_price(collection.read())

    def publish_rejected_lines() -> None:
        last_dates = with_join_hint(series_ends.select(*SERIES_KEY, "last_date"))
        encoded_lines = filter_valid_lines(lines).join(with_join_hint(sku_codes), SKU)
        late_lines = encoded_lines.join(last_dates, SERIES_KEY).filter(
            f"{DATE} <= last_date"
        )
        late_lines = late_lines.selectExpr(*lines.columns, "'already_stored' AS reason")
        late_lines = deduplicate_by_id(
            repartition_unless_skewed(late_lines, SKU_SERIES_KEY), "line_id"
        )
        workspace.publish(
            "rejected_lines", rejected_lines(lines, sku_codes).unionByName(late_lines)
        )

    new_rows = with_load_id(
        features.build_incremental_features(
            series_ends, totals, workspace.calendar(), n_lines
        )
    )
    versions, _ = run_concurrently(
        spark, lambda: collection.upsert(new_rows), publish_rejected_lines
    )
    return collection.read_versions(*versions).drop(LOAD_ID)


def repair_series(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Repair daily series: deduplicate, fill gaps and missing values, and recompute covariates.

    Reads daily_features, holiday_dates and promotions. Writes `repaired_daily_features`, which
    the forecast jobs can read in place of the stored collection.
    """
    workspace = Workspace(spark, inputs, output)
    repaired = features.repair_collection(
        workspace.read(DAILY.table), workspace.calendar()
    )
    return workspace.publish_collection(f"repaired_{DAILY.table}", repaired)


def validate_feed_changes(workspace: Workspace) -> dict[Frequency, DataFrame]:
    """Return the feed's valid documents for each collection, and quarantine the invalid ones."""
    parsed = parse_changes(workspace.messages("document_feed", "feed_id"))
    stored = workspace.publish_parsed(
        "documents", parsed, col("status") == "ok", raw="body"
    )
    accepted = stored.filter("shelf = 'accepted'")
    return {
        f: accepted.filter(col("collection_name") == f.collection) for f in FREQUENCIES
    }


def upsert_feature_documents(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected feature documents into the daily and weekly collections.

    Reads document_feed and both collections. Rewrites `daily_features` and `weekly_features`,
    and writes `documents` with the invalid ones quarantined.
    """
    workspace = Workspace(spark, inputs, output)
    changes = validate_feed_changes(workspace)

    def merge_collection(frequency: Frequency) -> DataFrame:
        collection_name = lit(frequency.collection)
        merged = features.merge_feature_changes(
            workspace.read(frequency.table), changes[frequency]
        )
        published = workspace.publish_collection(frequency.table, merged)
        return published.select(collection_name.alias("collection_name"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, merge_collection, FREQUENCIES)
    )
