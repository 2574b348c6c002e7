"""Extend series past their last stored date using covariates known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    datediff,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.frequency import DAILY, Frequency
from shelfcast.functions.dates import add_periods, is_on_grid
from shelfcast.functions.numbers import (
    covariate_values,
    covariate_vector,
    finite_or_null,
    is_finite,
)
from shelfcast.operators.collection import (
    current_rows,
    collect_sorted_by_date,
    get_recent_rows,
)
from shelfcast.operators.covariates import (
    RetailCalendar,
    date_covariate_columns,
    with_flags,
)
from shelfcast.operators.grid import date_ordered_window, full_series_window
from shelfcast.operators.selection import Selection
from shelfcast.runtime import materialize
from shelfcast.schema import (
    DATE,
    LOAD_ID,
    PERIOD_KEY,
    PRICE,
    ROLLING_PRICE_WINDOWS,
    SALES,
    SERIES_KEY,
)

# Number of stored rows needed for the longest rolling mean in the first new period.
PRICE_LOOKBACK_ROWS = max(ROLLING_PRICE_WINDOWS.values()) - 1


def summarize_series_ends(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Summarize the state needed to extend each series, plus any additional `aggregates`.

    Returns `last_date`, `last_price` (the latest finite price) and `recent_prices` (the dates and
    prices in the rolling mean lookback, with non-finite prices set to null).
    """
    is_recent = isnull(
        lead(DATE, PRICE_LOOKBACK_ROWS).over(date_ordered_window(SERIES_KEY))
    )
    recent_price = when(
        col("is_recent"), struct(DATE, finite_or_null(PRICE).alias(PRICE))
    )
    return (
        df.withColumn("is_recent", is_recent)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(DATE).alias("last_date"),
            max_by(PRICE, when(is_finite(PRICE), col(DATE))).alias("last_price"),
            sort_array(collect_list(recent_price)).alias("recent_prices"),
            *aggregates,
        )
    )


def get_series_ends_with_price(collection: DataFrame) -> DataFrame:
    """Summarize the end of each daily series, reading older rows only if no recent price is finite."""
    prices = collection.select(*PERIOD_KEY, LOAD_ID, PRICE)
    series_ends = materialize(
        summarize_series_ends(get_recent_rows(prices, DAILY, PRICE_LOOKBACK_ROWS))
    )
    series_without_price = Selection.of(series_ends.filter("last_price IS NULL"))
    if not series_without_price.count:
        return series_ends
    fallback_ends = materialize(
        summarize_series_ends(current_rows(series_without_price.pick(prices), [PRICE]))
    )
    return series_ends.filter("last_price IS NOT NULL").unionByName(fallback_ends)


def forecastable_ends(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Summarize the end of each forecastable series, adding `history` and `last_covariates`.

    A series is forecastable if its last row is on the grid with finite covariates and it has finite
    sales in every period back to the longest lag. Earlier gaps are ignored.
    """
    lookback_days = frequency.longest_lag * frequency.days
    recent_df = get_recent_rows(
        collection, frequency, max(PRICE_LOOKBACK_ROWS, lookback_days)
    )
    is_in_lookback = (
        datediff(F.max(DATE).over(full_series_window(SERIES_KEY)), DATE) < lookback_days
    )
    is_history = is_in_lookback & is_on_grid(DATE, frequency) & is_finite(SALES)
    history = sort_array(collect_list(when(col("is_history"), struct(DATE, SALES))))
    series_ends = summarize_series_ends(
        recent_df.withColumns(
            {"is_history": is_history, "covariates": covariate_vector()}
        ),
        history[SALES].alias("history"),
        max_by("covariates", DATE).alias("last_covariates"),
    )
    return series_ends.filter(
        is_on_grid("last_date", frequency)
        & isnotnull("last_covariates")
        & (size("history") == frequency.longest_lag)
    )


def with_future_price(periods: DataFrame, price: Column) -> DataFrame:
    """Set `price` for every future period and compute the resulting rolling means."""
    rolling_means = {}
    for name, window_size in ROLLING_PRICE_WINDOWS.items():
        n_future = f"least(step, {window_size})"
        total = f"stored_totals[{window_size} - {n_future}] + {n_future} * {PRICE}"
        rolling_means[name] = expr(
            f"({total}) / (stored_counts[{window_size} - {n_future}] + {n_future})"
        )
    return periods.withColumn(PRICE, price).withColumns(rolling_means)


def _trailing_sums(price_expr: str) -> Column:
    """Build an array whose element k sums `price_expr` (SQL on `price`) over the last k stored rows."""
    newest_first = f"reverse(recent_prices.{PRICE}) || array_repeat(double(NULL), {PRICE_LOOKBACK_ROWS})"
    return expr(
        f"aggregate(slice({newest_first}, 1, {PRICE_LOOKBACK_ROWS}), array(0D), "
        f"(sums, price) -> array_append(sums, element_at(sums, -1) + {price_expr}))"
    )


def build_future_periods(
    series_ends: DataFrame, calendar: RetailCalendar, frequency: Frequency
) -> DataFrame:
    """Build one row per series and horizon `step` with all covariates, using the last price."""
    trailing_columns = {
        "stored_totals": _trailing_sums("coalesce(price, 0)"),
        "stored_counts": _trailing_sums("int(price IS NOT NULL)"),
    }
    periods = (
        series_ends.withColumns(trailing_columns)
        .selectExpr("*", f"explode(sequence(1, {frequency.horizon})) AS step")
        .withColumn(DATE, add_periods("last_date", col("step"), frequency))
    )
    flagged_df = with_flags(periods, calendar, frequency).withColumns(
        date_covariate_columns()
    )
    return with_future_price(flagged_df, col("last_price"))


def build_future_windows(
    periods: DataFrame,
    scenario_keys: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate future periods into one forecast window per forecastable series and scenario."""
    future_covariates = collect_sorted_by_date(covariate_values().alias("covariates"))[
        "covariates"
    ]
    return periods.groupBy(*SERIES_KEY, *scenario_keys).agg(
        first("last_date").alias("origin_date"),
        first(PRICE).alias(PRICE),
        first("history").alias("history"),
        array_prepend(future_covariates, first("last_covariates")).alias("covariates"),
        *aggregates,
    )


def padded_recent_prices() -> Column:
    """Aggregate recent prices for `build_future_windows`, left-padded with nulls to a fixed length."""
    padded = f"concat(array_repeat(double(NULL), {PRICE_LOOKBACK_ROWS}), first(recent_prices.{PRICE}))"
    return expr(
        f"slice({padded}, -{PRICE_LOOKBACK_ROWS}, {PRICE_LOOKBACK_ROWS}) AS recent_prices"
    )
