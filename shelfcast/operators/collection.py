"""Extract series from a stored collection, which may contain multiple loads of the same date."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfcast.frequency import HOLDOUT_DIVISOR, Frequency
from shelfcast.functions.dates import count_grid_dates, date_block, is_on_grid
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.distribution import (
    HOT_MIN_ROWS,
    top_n_per_key,
    measure_key_skew,
    repartition_by_keys,
)
from shelfcast.operators.grid import date_ordered_window, full_series_window
from shelfcast.operators.selection import select_rows_in_blocks
from shelfcast.runtime import materialize
from shelfcast.schema import DATE, LOAD_ID, MEASURES, PERIOD_KEY, SALES, SERIES_KEY

# Days per block, sized so that a bitmap with one bit per day fits in a long.
BLOCK_DAYS = 64


def drop_null_keys(collection: DataFrame) -> DataFrame:
    """Drop rows with a null site, code or date."""
    return collection.filter(" AND ".join(f"{name} IS NOT NULL" for name in PERIOD_KEY))


def _deduplicate_loads(df: DataFrame, n_rows: int, is_hot: bool) -> DataFrame:
    if is_hot:
        df = top_n_per_key(df, PERIOD_KEY, LOAD_ID, count=2)
    load_window = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY {DATE}, {LOAD_ID})"
    )
    flagged_df = repartition_by_keys(df, SERIES_KEY, n_rows).selectExpr(
        "*",
        f"lag({DATE}) {load_window} <=> {DATE} AS is_repeated",
        f"lead({DATE}) {load_window} <=> {DATE} AS is_replaced",
    )
    return flagged_df.filter("NOT is_replaced").drop(LOAD_ID, "is_replaced")


def current_rows(collection: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return the latest load per site, code and date; `is_repeated` flags reloaded dates.

    The result is partitioned by series and sorted by date, which downstream steps reuse. If reloads
    skew a series, duplicates are pruned map-side before that shuffle.
    """
    df = drop_null_keys(collection).selectExpr(*PERIOD_KEY, LOAD_ID, *columns)
    return _deduplicate_loads(df, *measure_key_skew(df, SERIES_KEY))


def current_sales(collection: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the current rows with finite sales, including any additional `columns`."""
    return (
        current_rows(collection, [SALES, *columns])
        .filter(is_finite(SALES))
        .drop("is_repeated")
    )


def with_load_id(features: DataFrame) -> DataFrame:
    """Add a load ID of 24 hex digits, starting with the load timestamp, to each feature row."""
    row_id = "lpad(string(monotonically_increasing_id()), 16, '0')"
    return features.selectExpr(
        f"'{int(time.time()):08x}' || {row_id} AS {LOAD_ID}", "*"
    )


def is_in_tail_fraction(keys: Sequence[str], divisor: int = HOLDOUT_DIVISOR) -> Column:
    """Flag the last 1 / `divisor` of each series' rows by date, rounded down."""
    n_rows = count("*").over(full_series_window(keys))
    return row_number().over(date_ordered_window(keys)) > n_rows - floor(
        n_rows / divisor
    )


def get_training_sales(collection: DataFrame) -> DataFrame:
    """Return sales by series and date, excluding the holdout (the last tenth of each series)."""
    df = current_rows(collection, [SALES]).withColumn(
        "is_holdout", is_in_tail_fraction(SERIES_KEY)
    )
    return df.filter("NOT is_holdout").select(*PERIOD_KEY, SALES)


def collect_sorted_by_date(*values: Column | str) -> Column:
    """Aggregate a deduplicated series into an array of structs sorted by date."""
    return sort_array(collect_list(struct(DATE, *values)))


def split_train_holdout(df: DataFrame) -> DataFrame:
    """Return one row per series, with (date, sales) entries split into `train` and `holdout`."""
    return (
        df.groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_rows"), collect_sorted_by_date(SALES).alias("entries"))
        .withColumn("n_train", expr(f"int(n_rows - n_rows div {HOLDOUT_DIVISOR})"))
        .selectExpr(
            *SERIES_KEY,
            "n_rows",
            f"element_at(entries, n_train).{DATE} AS train_end",
            "slice(entries, 1, n_train) AS train",
            "slice(entries, n_train + 1, size(entries) - n_train) AS holdout",
        )
    )


def _count_by_date_block(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Count rows and distinct dates per series and date block.

    Date bitmaps give exact distinct counts while letting partial aggregation reduce any
    number of rows to a few integers before the shuffle.
    """
    day_bit = expr(f"shiftleft(1L, pmod(unix_date({DATE}), {BLOCK_DAYS}))")
    grid_bit = when(is_on_grid(DATE, frequency), day_bit).otherwise(0)
    return (
        drop_null_keys(collection)
        .groupBy(*SERIES_KEY, date_block(DATE, BLOCK_DAYS).alias("block"))
        .agg(
            count("*").alias("n_rows"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            bit_count(bit_or(day_bit)).alias("n_dates"),
            bit_count(bit_or(grid_bit)).alias("n_on_grid"),
        )
    )


def grid_profile(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Count duplicate, off-grid and missing dates per series, reading only the key columns."""
    return (
        _count_by_date_block(collection, frequency)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(F.sum(name).alias(name) for name in ("n_rows", "n_dates", "n_on_grid")),
        )
        .withColumn("n_due", count_grid_dates("first_date", "last_date", frequency))
        .selectExpr(
            *SERIES_KEY,
            "n_rows",
            "first_date",
            "last_date",
            "n_rows - n_dates AS n_repeated",
            "n_dates - n_on_grid AS n_off_grid",
            "n_due - n_on_grid AS n_missing",
            "n_rows = n_on_grid AND n_on_grid = n_due AS is_regular",
        )
    )


def get_recent_rows(
    collection: DataFrame,
    frequency: Frequency,
    n_dates: int,
    plus_holdout: bool = False,
) -> DataFrame:
    """Return current rows for at least the last `n_dates` dates of each series, with `is_holdout`.

    With `plus_holdout`, holdout dates do not count towards `n_dates`. A scan of the key columns
    finds the required date blocks first, so older rows are never sorted.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    n_later = F.sum("n_dates").over(series_window.orderBy(desc("block"))) - col(
        "n_dates"
    )
    block_stats = _count_by_date_block(collection, frequency).select(
        *SERIES_KEY,
        "block",
        "first_date",
        "last_date",
        "n_rows",
        n_later.alias("n_later"),
        floor(F.sum("n_dates").over(series_window) / HOLDOUT_DIVISOR).alias(
            "n_holdout"
        ),
    )
    n_required = col("n_holdout") + n_dates if plus_holdout else n_dates
    is_required = col("n_later") < n_required
    is_hot = col("n_rows") > HOT_MIN_ROWS
    # Rows from a hot block can reach the join even if the block is not required.
    required_or_hot_blocks = materialize(block_stats.filter(is_required | is_hot))
    n_blocks, n_rows, n_hot_required, n_hot_total = required_or_hot_blocks.agg(
        count_if(is_required),
        coalesce(F.sum(when(is_required, col("n_rows"))), lit(0)),
        count_if(is_required & is_hot),
        count_if(is_hot),
    ).first()

    required_blocks = required_or_hot_blocks.filter(is_required).drop(
        "n_rows", "n_later"
    )
    n_repartition_rows = None if n_hot_total else n_rows
    recent_df = select_rows_in_blocks(
        collection, required_blocks, BLOCK_DAYS, n_blocks, n_repartition_rows
    )
    n_after = count("*").over(full_series_window(SERIES_KEY)) - row_number().over(
        date_ordered_window(SERIES_KEY)
    )
    return (
        _deduplicate_loads(recent_df, n_rows, is_hot=n_hot_required > 0)
        .withColumn("is_holdout", n_after < col("n_holdout"))
        .drop("n_holdout")
    )
