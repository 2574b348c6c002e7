"""Resample series to a regular daily or weekly grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    last,
    lead,
    lit,
    when,
)

from shelfcast.functions.dates import week_end
from shelfcast.schema import DATE, PRICE, SALES


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by date. Windows derived from it share a single sort."""
    return Window.partitionBy(*keys).orderBy(DATE)


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all rows of a series, sharing the sort of `date_ordered_window`."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the start of a series through the current row."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def fill_gaps(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing days within each series with zero-sales rows flagged `is_added`.

    Prices are forward-filled for all rows, and added rows copy other columns from the previous
    day. Each row is exploded across the gap that follows it, which avoids a calendar join.
    """
    days_covered = coalesce(
        datediff(lead(DATE).over(date_ordered_window(keys)), DATE), lit(1)
    )
    last_known_price = last(PRICE, ignorenulls=True).over(cumulative_window(keys))
    is_added = col("days_after") > 0
    return (
        daily_df.withColumns({PRICE: last_known_price, "days_covered": days_covered})
        .withColumn("days_after", expr("explode(sequence(0, days_covered - 1))"))
        .withColumns(
            {
                DATE: date_add(DATE, "days_after"),
                SALES: when(is_added, 0.0).otherwise(col(SALES)),
                "is_added": is_added,
            }
        )
        .drop("days_covered", "days_after")
    )


def aggregate_weekly_totals(
    daily_df: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales, mean price and day count per week ending Sunday, including partial weeks.

    A column in `flags` is set for a week if it is set for any of its days.
    """
    return daily_df.groupBy(*keys, week_end(DATE).alias(DATE)).agg(
        F.sum(SALES).alias(SALES),
        avg(PRICE).alias(PRICE),
        count("*").cast("int").alias("n_days"),
        *(F.max(flag).alias(flag) for flag in flags),
    )
