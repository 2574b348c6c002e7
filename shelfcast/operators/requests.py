"""Validate forecast requests and join them to per-series results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from shelfcast.frequency import FREQUENCIES, Frequency
from shelfcast.operators.distribution import salted_join
from shelfcast.schema import CODE, FREQUENCY, REQUEST_FIELDS, SERIES_KEY, SKU


def field_validation_error(fields: Sequence[str] = REQUEST_FIELDS) -> Column:
    """Return missing_field or bad_frequency, or null if the request's `fields` are valid."""
    is_missing = expr(" OR ".join(f"{name} IS NULL" for name in fields))
    is_supported_frequency = col(FREQUENCY).isin(
        [frequency.code for frequency in FREQUENCIES]
    )
    return when(is_missing, "missing_field").when(
        ~is_supported_frequency, "bad_frequency"
    )


def with_sku_codes(
    requests: DataFrame, sku_codes: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Add each request's SKU code, and its first validation error, if any, as `problem`."""
    validation_error = field_validation_error(fields).when(isnull(CODE), "unknown_sku")
    return requests.join(sku_codes, SKU, "left").withColumn("problem", validation_error)


def filter_valid_requests(
    encoded_requests: DataFrame, frequency: Frequency
) -> DataFrame:
    """Return the valid requests for the given frequency."""
    return encoded_requests.filter(
        isnull("problem") & (col(FREQUENCY) == frequency.code)
    )


def with_answers(encoded_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Add a `status` to every request, along with the other `results` columns for its series.

    `results` has one row per frequency and series, so each result is computed once however
    often it is requested, and requests are independent of each other.
    """
    valid_requests = encoded_requests.filter(isnull("problem")).drop("problem")
    joined = salted_join(
        valid_requests, results, [FREQUENCY, *SERIES_KEY], "request_id", "left"
    )
    rejected = encoded_requests.filter(isnotnull("problem")).withColumnRenamed(
        "problem", "status"
    )
    return joined.fillna({"status": "no_series"}).unionByName(
        rejected, allowMissingColumns=True
    )
