"""Streaming jobs over order lines, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff

from shelfcast.analysis.errors import compute_tracking_signals
from shelfcast.frequency import DAILY
from shelfcast.operators.collection import with_load_id
from shelfcast.operators.distribution import with_join_hint
from shelfcast.operators.features import recompute_changed_features
from shelfcast.operators.lines import daily_totals, rejected_lines, filter_valid_lines
from shelfcast.operators.selection import Selection
from shelfcast.plans.planning import future_steps
from shelfcast.schema import (
    DATE,
    LOAD_ID,
    PERIOD_KEY,
    SALES,
    SERIES_KEY,
    SKU,
    SKU_DAY_KEY,
    SKU_SERIES_KEY,
)
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.runner import (
    build_append_writer,
    run_queries,
    build_upsert_writer,
)
from shelfcast.workspace import Inputs, Workspace

TRACKING_SCHEMA = (
    "site_id string, product_item_sku_id_encoded bigint, step int, creation_date date, "
    "forecast bigint, actual double, cumulative_error double, is_alert boolean"
)


def stream_daily_rollup(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    every: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain daily totals per site and SKU, and count lines received after their sale date.

    Streams order_lines. Upserts `daily_totals` and appends to `unusable_lines`.
    """
    workspace = Workspace(spark, inputs, output)
    lines = workspace.stream("order_lines")
    is_late = col("received_at").cast("date") > col(DATE)
    totals = daily_totals(filter_valid_lines(lines), SKU_SERIES_KEY, n_late=is_late)
    totals_table = workspace.keyed_table("daily_totals", totals.schema)
    run_queries(
        workspace,
        every,
        state_partitions,
        daily_totals=build_upsert_writer(totals, totals_table),
        unusable_lines=build_append_writer(
            workspace, "unusable_lines", rejected_lines(lines)
        ),
    )
    return totals_table.read()


def _read_changed_series(
    table: VersionedTable, changes: DataFrame, keys: list[str]
) -> DataFrame:
    selection = Selection.of(changes, keys)
    return selection.pick(table.read(where=selection.condition))


def stream_daily_features(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    every: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally update the daily features, recomputing later days when a late line arrives.

    Streams order_lines, and reads sku_codes, holiday_dates and promotions. Upserts
    `feature_totals` and, for the series and days that a batch affects, `daily_features`.
    """
    workspace = Workspace(spark, inputs, output)
    sku_codes = with_join_hint(workspace.read("sku_codes"))
    calendar = workspace.calendar()
    totals = daily_totals(
        filter_valid_lines(workspace.stream("order_lines")), SKU_SERIES_KEY
    )
    totals_table = workspace.keyed_table("feature_totals", totals.schema)
    collection = workspace.written(DAILY.table)

    def update_features(changes: DataFrame) -> None:
        series = _read_changed_series(totals_table, changes, SKU_SERIES_KEY).join(
            sku_codes, SKU
        )
        spans = series.groupBy(*SERIES_KEY).agg(
            datediff(F.max(DATE), F.min(DATE)).alias("span")
        )
        if n_days := spans.agg(F.sum(col("span") + 1)).first()[0]:
            features = recompute_changed_features(
                series, changes.join(sku_codes, SKU), calendar, n_days
            )
            collection.add_change(with_load_id(features))

    writer = build_upsert_writer(totals, totals_table, then=update_features)
    run_queries(workspace, every, state_partitions, feature_totals=writer)
    return collection.read().drop(LOAD_ID)


def stream_forecast_tracking(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    every: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Track future forecasts against incoming sales, and flag over- or under-forecasting.

    Streams order_lines, and reads sku_codes and the inputs of `future_forecast`. The forecast is
    computed once, on the first run. Upserts `tracked_sales` and the affected series in `tracking`.
    """
    workspace = Workspace(spark, inputs, output)
    tracking_table = workspace.keyed_table("tracking", TRACKING_SCHEMA)
    if not tracking_table.live_versions():
        initial_steps = future_steps(workspace, DAILY).selectExpr(
            "*", f"{SALES} AS forecast", "0D AS actual"
        )
        tracking_table.replace(compute_tracking_signals(initial_steps))

    # Aggregate only lines within the forecast horizon, so state stops growing once it ends.
    start_date, end_date = tracking_table.read().agg(F.min(DATE), F.max(DATE)).first()
    if start_date is None:
        return tracking_table.read()
    lines = filter_valid_lines(workspace.stream("order_lines")).filter(
        col(DATE).between(start_date, end_date)
    )
    sales = daily_totals(lines, SKU_SERIES_KEY).select(*SKU_DAY_KEY, SALES)
    sku_codes = workspace.read("sku_codes")

    def update_tracking(changes: DataFrame) -> None:
        actuals = changes.join(sku_codes, SKU)
        steps = _read_changed_series(tracking_table, actuals, SERIES_KEY).join(
            actuals, PERIOD_KEY, "left"
        )
        tracking_table.upsert(
            compute_tracking_signals(
                steps.withColumn("actual", coalesce(SALES, "actual"))
            )
        )

    sales_table = workspace.keyed_table("tracked_sales", sales.schema)
    writer = build_upsert_writer(sales, sales_table, then=update_tracking)
    run_queries(workspace, every, state_partitions, tracked_sales=writer)
    return tracking_table.read()
