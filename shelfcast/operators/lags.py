"""Build supervised examples that pair each period's sales with its lag and covariate features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, min_by, struct, weekday

from shelfcast.frequency import Frequency
from shelfcast.functions.numbers import covariate_vector, finite_or_null
from shelfcast.operators.collection import (
    current_rows,
    is_in_tail_fraction,
    get_recent_rows,
)
from shelfcast.schema import DATE, PERIOD_KEY, SALES, SERIES_KEY

INPUT_COLUMNS = ["sales_lags", "future_covariates", "past_covariates"]


def feature_vector() -> Column:
    """Concatenate the input columns into a single array, in feature order."""
    return concat(*INPUT_COLUMNS)


def _lag_sql(
    column: str, periods: int, keys: Sequence[str], frequency: Frequency
) -> str:
    """Return SQL for the column's value exactly `periods` periods earlier, or null if missing."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {DATE}"
    days = periods * frequency.days
    if frequency.days == 1 and set(range(1, periods)) <= set(frequency.sales_lags):
        # An example also requires every intermediate day, so the cheaper row-based lag is enough.
        is_contiguous = f"lag({DATE}, {days}) OVER ({window_spec}) = {DATE} - {days}"
        return f"CASE WHEN {is_contiguous} THEN lag({column}, {days}) OVER ({window_spec}) END"
    return f"first({column}) OVER ({window_spec} RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING)"


def build_lag_examples(
    periods: DataFrame, keys: Sequence[str], frequency: Frequency
) -> DataFrame:
    """Add the model inputs to each period, and drop periods with a null label or input.

    `periods` has one row per series and date, with `sales` and a `covariates` vector that are
    null when invalid. Lags are date-based, so a gap in the dates produces a missing value.
    """
    base_columns = [name for name in periods.columns if name != "covariates"]
    lag_exprs = {
        f"sales_{lag}": _lag_sql(SALES, lag, keys, frequency)
        for lag in frequency.sales_lags
    }
    required_columns = [SALES, "future_covariates", "past_covariates", *lag_exprs]
    return (
        periods.selectExpr(
            *base_columns,
            "covariates AS future_covariates",
            f"{_lag_sql('covariates', 1, keys, frequency)} AS past_covariates",
            *(f"{expr} AS {name}" for name, expr in lag_exprs.items()),
        )
        .dropna(subset=required_columns)
        .selectExpr(
            *base_columns,
            f"array({', '.join(lag_exprs)}) AS sales_lags",
            *INPUT_COLUMNS[1:],
        )
    )


def _build_examples_from_stored_rows(
    rows: DataFrame, frequency: Frequency
) -> DataFrame:
    periods = rows.select(
        *PERIOD_KEY,
        finite_or_null(SALES).alias(SALES),
        covariate_vector().alias("covariates"),
        "is_holdout",
    )
    examples = build_lag_examples(periods, SERIES_KEY, frequency)
    return examples.select(*PERIOD_KEY, SALES, *INPUT_COLUMNS, "is_holdout")


def collection_examples(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Build examples from a collection, flagging the last 10% of each series as `is_holdout`."""
    rows = current_rows(collection).withColumn(
        "is_holdout", is_in_tail_fraction(SERIES_KEY)
    )
    return _build_examples_from_stored_rows(rows, frequency)


def _build_recent_examples(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Build the holdout examples and at least the preceding one, without sorting older rows."""
    lookback_days = (frequency.longest_lag + 1) * frequency.days
    return _build_examples_from_stored_rows(
        get_recent_rows(collection, frequency, lookback_days, plus_holdout=True),
        frequency,
    )


def holdout_examples(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Return the examples in the last 10% of each series."""
    return _build_recent_examples(collection, frequency).filter("is_holdout")


def holdout_crossings(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Return each series' first holdout example that is one period after a training example.

    The result has the feature vectors of both, as `previous` and `current`.
    """
    # Sorting weekly data by weekday first keeps consecutive periods adjacent despite off-grid dates.
    sort_columns = [DATE] if frequency.days == 1 else [weekday(DATE), DATE]
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(*sort_columns)
    is_holdout_boundary = (
        col("is_holdout")
        & ~F.lag("is_holdout").over(series_window)
        & (datediff(DATE, F.lag(DATE).over(series_window)) == frequency.days)
    )
    return (
        _build_recent_examples(collection, frequency)
        .select(*PERIOD_KEY, "is_holdout", feature_vector().alias("current"))
        .withColumns(
            {
                "previous": F.lag("current").over(series_window),
                "crosses": is_holdout_boundary,
            }
        )
        .filter("crosses")
        .groupBy(*SERIES_KEY)
        .agg(min_by(struct(DATE, "previous", "current"), DATE).alias("earliest"))
        .select(*SERIES_KEY, "earliest.*")
    )
