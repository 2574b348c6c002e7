"""Reorder planning based on forecast demand, stock on hand and supplier lead times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, date_sub, expr, struct

from shelfcast.functions.numbers import is_finite, round_clamp
from shelfcast.operators.collection import collect_sorted_by_date
from shelfcast.operators.distribution import top_n_per_key
from shelfcast.operators.grid import cumulative_window
from shelfcast.schema import DATE, SALES, SERIES_KEY

MAX_LEAD_DAYS = 365


def _cumulative_demand(steps: DataFrame, bands: DataFrame) -> DataFrame:
    """Collect cumulative `expected` and `high` units by date into a `demand` array per series."""
    high_demand = round_clamp(expr("prediction + greatest(high_offset, 0)"))
    totals = {"expected": F.sum(SALES), "high": F.sum(high_demand)}
    return (
        steps.join(bands, SERIES_KEY, "left")
        .withColumns(
            {
                name: total.over(cumulative_window(SERIES_KEY))
                for name, total in totals.items()
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(DATE).alias("first_date"),
            collect_sorted_by_date(*totals).alias("demand"),
        )
    )


def _latest_daily_stock_reports(stock: DataFrame) -> DataFrame:
    """Collect each series' latest valid report per day, deduplicating before the shuffle."""
    valid_reports = stock.filter(
        is_finite("on_hand") & col("lead_time_days").between(0, MAX_LEAD_DAYS)
    )
    latest_reports = top_n_per_key(
        valid_reports.dropna(), [*SERIES_KEY, "stock_date"], "stock_id"
    )
    report = struct("stock_date", "on_hand", "lead_time_days")
    return latest_reports.groupBy(*SERIES_KEY).agg(
        collect_list(report).alias("reports")
    )


def build_reorder_plan(
    steps: DataFrame, bands: DataFrame, stock: DataFrame
) -> DataFrame:
    """Compute each forecast series' stockout date and the reorder date needed to avoid it.

    Stock on hand comes from the latest report before the forecast starts. High demand is the
    forecast plus the upper bound of the series' residual band.
    """

    def stockout_date_expr(demand_field: str) -> str:
        return f"get(filter(demand, day -> day.{demand_field} > on_hand), 0).{DATE}"

    lead_time_demand = "IF(lead_time_days = 0, 0, get(demand, lead_time_days - 1).high)"
    status = """CASE WHEN on_hand IS NULL THEN 'no_report'
        WHEN risk_date IS NULL THEN 'beyond_horizon'
        WHEN reorder_date < first_date THEN 'overdue' ELSE 'planned' END"""
    return (
        _cumulative_demand(steps, bands)
        .join(_latest_daily_stock_reports(stock), SERIES_KEY, "left")
        .withColumn(
            "report", expr("array_max(filter(reports, r -> r.stock_date < first_date))")
        )
        .select(
            *SERIES_KEY,
            "report.on_hand",
            "report.lead_time_days",
            "first_date",
            "demand",
        )
        .selectExpr(
            "*",
            f"{lead_time_demand} AS reorder_point",
            f"{stockout_date_expr('expected')} AS stockout_date",
            f"{stockout_date_expr('high')} AS risk_date",
        )
        .withColumn("reorder_date", date_sub("risk_date", "lead_time_days"))
        .withColumn("status", expr(status))
        .drop("first_date", "demand")
    )
