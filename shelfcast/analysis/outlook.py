"""Aggregation, reconciliation and comparison of forecasts for future periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, row_number

from shelfcast.frequency import WEEKLY
from shelfcast.functions.dates import week_end
from shelfcast.schema import (
    CODE,
    DATE,
    FREQUENCY,
    PERIOD_KEY,
    PRICE,
    SALES,
    SERIES_KEY,
    SITE,
)

# Revenues within this tolerance of the maximum are treated as ties.
REVENUE_TOLERANCE = 1e-4


def totals_by_grain(steps: DataFrame) -> DataFrame:
    """Sum daily units and revenue by site, by SKU and overall in a single aggregation."""
    grain = f"CASE WHEN {SITE} IS NOT NULL THEN 'site' WHEN {CODE} IS NOT NULL THEN 'sku' END"
    return (
        steps.select(*PERIOD_KEY, SALES, PRICE)
        .groupingSets([[SITE, DATE], [CODE, DATE], [DATE]], *PERIOD_KEY)
        .agg(
            count("*").alias("n_series"),
            F.sum(SALES).alias("units"),
            F.sum(col(SALES) * col(PRICE)).alias("revenue"),
        )
        .selectExpr(f"coalesce({grain}, 'total') AS grain", "*")
    )


def disaggregate_weekly_forecasts(
    daily_steps: DataFrame, weekly_steps: DataFrame
) -> DataFrame:
    """Allocate each weekly forecast across its seven days in proportion to the daily forecasts.

    Uses the largest remainder method with integer arithmetic, so the days sum exactly to the weekly
    total. If all daily forecasts are 0, the week is split evenly. Ties go to the earlier day.
    """
    week_key = [*SERIES_KEY, "week_end"]
    week_window = Window.partitionBy(*week_key)
    daily = daily_steps.select(
        *PERIOD_KEY, week_end(DATE).alias("week_end"), col(SALES).alias("daily_sales")
    )
    weekly = weekly_steps.selectExpr(
        *SERIES_KEY, f"{DATE} AS week_end", f"{SALES} AS weekly_sales"
    )
    numerator = "weekly_sales * if(day_total = 0, 1, daily_sales)"
    denominator = f"if(day_total = 0, {WEEKLY.days}, day_total)"
    n_unallocated = col("weekly_sales") - F.sum("quota").over(week_window)
    gets_extra_unit = (
        row_number().over(week_window.orderBy(desc("remainder"), DATE)) <= n_unallocated
    )
    return (
        daily.join(weekly, week_key)
        .withColumn("n_days", count("*").over(week_window))
        .withColumn("day_total", F.sum("daily_sales").over(week_window))
        .filter(col("n_days") == WEEKLY.days)
        .selectExpr(
            "*",
            f"({numerator}) div {denominator} AS quota",
            f"({numerator}) % {denominator} AS remainder",
        )
        .withColumn(SALES, col("quota") + gets_extra_unit.cast("bigint"))
        .select(*PERIOD_KEY, "week_end", "daily_sales", "weekly_sales", SALES)
    )


def with_best_price(scenarios: DataFrame) -> DataFrame:
    """Flag the revenue-maximizing price per series, breaking ties by the smallest price change."""
    series_window = Window.partitionBy(*SERIES_KEY)
    is_max_revenue = (
        F.max("revenue").over(series_window) - col("revenue") <= REVENUE_TOLERANCE
    )
    sort_order = [desc("is_top"), F.abs(col("price_percent") - 100), "price_percent"]
    return (
        scenarios.withColumn("is_top", is_max_revenue)
        .withColumn(
            "is_best", row_number().over(series_window.orderBy(*sort_order)) == 1
        )
        .drop("is_top")
    )


def compare_forecasts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the `forecast` arrays of two DataFrames by series and date.

    `outcome` is one of `added`, `withdrawn`, `changed` or `kept`.
    """
    key_cols = [FREQUENCY, *SERIES_KEY]
    before, after = (
        df.select(*key_cols, inline("forecast")).withColumnRenamed(SALES, name)
        for df, name in ((old, "old_sales"), (new, "new_sales"))
    )
    outcome = """CASE WHEN old_sales <=> new_sales THEN 'kept' WHEN old_sales IS NULL THEN 'added'
        WHEN new_sales IS NULL THEN 'withdrawn' ELSE 'changed' END"""
    return before.join(after, [*key_cols, DATE], "full").withColumn(
        "outcome", expr(outcome)
    )
