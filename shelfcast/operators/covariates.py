"""Derive covariates from a row's date, series and price."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)

from shelfcast.frequency import DAILY, Frequency
from shelfcast.functions.dates import calendar_columns, countdown_columns, period_end
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.distribution import repartition_by_keys
from shelfcast.operators.grid import date_ordered_window
from shelfcast.schema import DATE, PRICE, ROLLING_PRICE_WINDOWS, SERIES_KEY


class RetailCalendar(NamedTuple):
    """Holiday and promotion tables, both known in advance."""

    holidays: DataFrame
    promotions: DataFrame


def _aggregate_promotions_by_start(
    promotions: DataFrame, keys: list[str], n_rows: int = 0
) -> DataFrame:
    """Aggregate valid promotions by series and start date, limiting a series to one row per day."""
    promotion_starts = (
        promotions.dropna(subset=keys)
        .filter("start_date <= end_date")
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"), count("*").alias("n_promotions"))
    )
    return repartition_by_keys(promotion_starts, keys, n_rows)


def merge_promotion_intervals(promotions: DataFrame) -> DataFrame:
    """Merge each series' overlapping or adjacent promotions into contiguous date intervals."""
    start_date_window = Window.partitionBy(*SERIES_KEY).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        start_date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _aggregate_promotions_by_start(promotions, SERIES_KEY)
        .withColumn("follows_a_break", datediff("start_date", previous_max_end) > 1)
        .withColumn("spell", count_if("follows_a_break").over(start_date_window))
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_promotions").alias("n_promotions"),
        )
        .drop("spell")
    )


def with_promotion_flag(
    df: DataFrame,
    promotions: DataFrame,
    frequency: Frequency = DAILY,
    keys: list[str] = SERIES_KEY,
    n_rows: int = 0,
) -> DataFrame:
    """Set `is_promotion` where a promotion of the series covers any day of the row's period.

    Promotion starts are unioned with the series' rows to compute a running maximum end date.
    Overlaps therefore cannot duplicate rows, and open-ended promotions add no extra cost.
    If given, `n_rows` sizes the partitioning of both inputs, with no extra shuffle for data
    that is already partitioned that way.
    """
    if n_rows:
        df = repartition_by_keys(df, keys, n_rows)
    promotion_starts = _aggregate_promotions_by_start(
        promotions, keys, n_rows
    ).selectExpr(*keys, f"start_date AS {DATE}", "end_date AS promoted_until")
    days_since_end = datediff(
        DATE, F.max("promoted_until").over(date_ordered_window(keys))
    )
    return (
        df.unionByName(promotion_starts, allowMissingColumns=True)
        .withColumn(
            "is_promotion", when(days_since_end < frequency.days, 1).otherwise(0)
        )
        .filter(isnull("promoted_until"))
        .drop("promoted_until")
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, frequency: Frequency = DAILY
) -> DataFrame:
    """Set `is_holiday` where any day of the row's period is a holiday."""
    holiday_periods = holidays.select(
        period_end("holiday_date", frequency).alias("holiday")
    ).distinct()
    # Safe to broadcast: there are at most 366 distinct dates per year, whatever the table size.
    joined_df = df.join(broadcast(holiday_periods), col(DATE) == col("holiday"), "left")
    return joined_df.withColumn("is_holiday", isnotnull("holiday").cast("int")).drop(
        "holiday"
    )


def with_flags(
    df: DataFrame,
    calendar: RetailCalendar,
    frequency: Frequency = DAILY,
    n_rows: int = 0,
) -> DataFrame:
    """Set both the holiday and the promotion flag."""
    df = with_promotion_flag(df, calendar.promotions, frequency, n_rows=n_rows)
    return with_holiday_flag(df, calendar.holidays, frequency)


def date_covariate_columns() -> dict[str, Column]:
    """Return the nine covariates derived from the date alone."""
    return calendar_columns(DATE) | countdown_columns(DATE)


def rolling_price_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return rolling means of finite prices over 3, 7 and 30 rows, including the current row."""
    price = finite_or_null(PRICE)
    return {
        name: avg(price).over(
            date_ordered_window(keys).rowsBetween(1 - window_size, Window.currentRow)
        )
        for name, window_size in ROLLING_PRICE_WINDOWS.items()
    }
