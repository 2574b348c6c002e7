"""Validation and rounding helpers for observed and predicted values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, greatest, lit, rint, transform, when

from shelfcast.schema import COVARIATES

ZERO_TOLERANCE = 1e-9


def _finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({name})) < double('inf')"


def is_finite(name: str) -> Column:
    """Check that the column is not null, NaN or infinite. The result is never null."""
    return expr(f"({_finite_sql(name)}) IS TRUE")


def finite_or_null(name: str) -> Column:
    """Replace non-finite values in the column with null."""
    return expr(f"CASE WHEN {_finite_sql(name)} THEN {name} END")


def covariate_values() -> Column:
    """Return the covariate columns as an array of doubles."""
    return expr(f"array({', '.join(f'double({name})' for name in COVARIATES)})")


def covariate_vector() -> Column:
    """Return the covariate array if all values are finite, otherwise null."""
    all_finite = expr(" AND ".join(_finite_sql(name) for name in COVARIATES))
    return when(all_finite, covariate_values())


def has_no_nulls(name: str) -> Column:
    """Check that an array column contains no null elements."""
    return expr(f"forall({name}, element -> element IS NOT NULL)")


def round_clamp(prediction: Column | str) -> Column:
    """Round a prediction to whole units (half to even) and clamp it to a minimum of 0.

    Returns null rather than 0 if the prediction is null, NaN, infinite or overflows a bigint.
    """
    rounded = rint(prediction)
    return when(F.abs(rounded) < 2.0**63, greatest(rounded, lit(0.0)).cast("bigint"))


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def total_units(predictions: Column | str) -> Column:
    """Sum an array of predictions after rounding and clamping each element."""
    return array_sum(transform(predictions, round_clamp)).cast("bigint")


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
