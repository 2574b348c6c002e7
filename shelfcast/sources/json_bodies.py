"""Parse raw JSON bodies of forecast requests and feature documents into strictly typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    when,
)

from shelfcast.frequency import FREQUENCIES
from shelfcast.functions.dates import parse_date
from shelfcast.operators.requests import field_validation_error
from shelfcast.schema import FEATURE_TYPES, PERIOD_KEY, REQUEST_FIELDS

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "_end_of_body_mark"


def _typed_field_sql(field: str, dtype: str) -> str:
    """Return SQL that extracts a variant as `dtype`. Mismatched JSON types are null, not coerced."""
    variant_type = f"schema_of_variant({field})"
    if dtype == "date":
        return f"CASE WHEN {variant_type} = 'STRING' THEN {parse_date(f'string({field})')} END"
    type_checks = {
        "string": f"{variant_type} = 'STRING'",
        "int": f"{variant_type} = 'BIGINT'",
        "bigint": f"{variant_type} = 'BIGINT'",
        "double": f"substring_index({variant_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
    }
    return f"CASE WHEN {type_checks[dtype]} THEN try_cast({field} AS {dtype}) END"


def _is_single_json_object() -> Column:
    """Check whether `body` is exactly one standard JSON object.

    from_json ignores content after the first value and recovers from errors inside requested
    fields. To avoid both, the body is wrapped as the first element of an array and its fields are
    skipped. It is valid only if the parser then reaches the sentinel appended after it.
    """
    wrapped_body = expr(
        f"""concat('[', body, ',{{"{END_SENTINEL}":"', xxhash64(body), '"}}]')"""
    )
    sentinels = from_json(
        wrapped_body, f"array<struct<{END_SENTINEL}: string>>", STRICT_JSON_OPTIONS
    )
    expected = expr(
        f"array(struct(string(NULL) AS {END_SENTINEL}), struct(string(xxhash64(body)) AS {END_SENTINEL}))"
    )
    return sentinels == expected


def with_json_fields(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add a column for each requested top-level field of `body`, plus `is_malformed`.

    A missing or wrongly typed field is null and does not affect the others. A body that is not
    exactly one standard JSON object is malformed, and all its fields are null.
    """
    variant_schema = ", ".join(f"{name} variant" for name in field_types)
    parsed_body = when(
        _is_single_json_object(), from_json("body", variant_schema, STRICT_JSON_OPTIONS)
    )
    field_exprs = (
        f"{_typed_field_sql(f'members.{name}', dtype)} AS {name}"
        for name, dtype in field_types.items()
    )
    # The generators block predicate pushdown, so later filters don't repeat the parsing.
    return (
        df.withColumn("members", explode(array(parsed_body)))
        .selectExpr("*", f"inline(array(struct({', '.join(field_exprs)})))")
        .selectExpr(*df.columns, *field_types, "members IS NULL AS is_malformed")
    )


def parse_requests(request_log: DataFrame) -> DataFrame:
    """Add the three request fields and a status: malformed, missing_field, bad_frequency, valid."""
    parsed = with_json_fields(request_log, dict.fromkeys(REQUEST_FIELDS, "string"))
    status = coalesce(
        when(col("is_malformed"), "malformed"), field_validation_error(), lit("valid")
    )
    return parsed.withColumn("status", status).drop("is_malformed")


def parse_documents(feed: DataFrame) -> DataFrame:
    """Add the feature columns and a status: malformed, missing_key or ok."""
    is_missing_key = expr(" OR ".join(f"{name} IS NULL" for name in PERIOD_KEY))
    status = when(col("is_malformed"), "malformed").when(is_missing_key, "missing_key")
    parsed = with_json_fields(feed, FEATURE_TYPES)
    return parsed.withColumn("status", status.otherwise("ok")).drop("is_malformed")


def parse_changes(feed: DataFrame) -> DataFrame:
    """Parse documents for storage, flagging unrecognized collection names as unknown_collection."""
    is_known_collection = col("collection_name").isin(
        [frequency.collection for frequency in FREQUENCIES]
    )
    status = when((col("status") != "ok") | is_known_collection, col("status"))
    return parse_documents(feed).withColumn(
        "status", status.otherwise("unknown_collection")
    )
