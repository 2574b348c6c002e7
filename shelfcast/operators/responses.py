"""Format forecast windows and their `predictions` as dated rows or response arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
)

from shelfcast.frequency import HISTORY_PERIODS, Frequency
from shelfcast.functions.dates import add_periods, format_date
from shelfcast.functions.numbers import round_clamp
from shelfcast.schema import DATE, SALES

HISTORY_FLAG = 1
FORECAST_FLAG = 0


def explode_forecasts(forecasts: DataFrame, frequency: Frequency) -> DataFrame:
    """Return one row per window and `step`, with its date, raw `prediction` and rounded `sales`."""
    step = col("position") + 1
    return (
        # posexplode_outer stops Spark from inferring a filter that would evaluate the model twice.
        forecasts.select(
            "*", posexplode_outer("predictions").alias("position", "prediction")
        )
        .withColumns(
            {
                "step": step,
                DATE: add_periods("origin_date", step, frequency),
                SALES: round_clamp("prediction"),
            }
        )
        .drop("position", "predictions")
    )


def _build_entries(
    sales: Column, first_step: Column, frequency: Frequency, flag: int | None
) -> Column:
    flag_fields = [] if flag is None else [lit(flag).alias("flag")]

    def build_entry(value: Column, position: Column) -> Column:
        date = format_date(add_periods("origin_date", first_step + position, frequency))
        return struct(
            date.alias("date"), value.cast("double").alias(SALES), *flag_fields
        )

    return transform(sales, build_entry)


def history_entries(frequency: Frequency, flag: int | None = None) -> Column:
    """Return up to `HISTORY_PERIODS` of the latest history as an array of date and stored sales."""
    n_periods = least(size("history"), lit(HISTORY_PERIODS))
    recent_history = F.slice("history", size("history") - n_periods + 1, n_periods)
    return _build_entries(recent_history, 1 - n_periods, frequency, flag)


def forecast_entries(frequency: Frequency, flag: int | None = None) -> Column:
    """Return a window's forecast as an array of date and sales, rounded to whole units."""
    return _build_entries(
        transform("predictions", round_clamp), lit(1), frequency, flag
    )


def flagged_timeline(frequency: Frequency) -> Column:
    """Concatenate history and forecast entries into one array, distinguished by `flag`."""
    return concat(
        history_entries(frequency, HISTORY_FLAG),
        forecast_entries(frequency, FORECAST_FLAG),
    )


def with_outcome_partition(responses: DataFrame) -> DataFrame:
    """Add the `shelf` partition column, which is either answered or rejected."""
    return responses.withColumn(
        "shelf", expr("if(status = 'ok', 'answered', 'rejected')")
    )
