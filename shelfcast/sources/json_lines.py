"""Read JSON Lines tables in plain JSON or MongoDB Extended JSON.

Extended JSON wraps types that JSON cannot express, as in `{"$oid": "..."}`, `{"$numberLong": "7"}`,
`{"$date": "2023-12-31T00:00:00Z"}` or `{"$date": {"$numberLong": "1703980800000"}}`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    isnotnull,
    json_object_keys,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.schema import LOAD_ID

EXTENDED_JSON_TYPES = "oid|date|numberInt|numberLong|numberDouble|numberDecimal"
EXTENDED_JSON_PATTERN = (
    rf'\A(?:\{{\s*"\$(?:{EXTENDED_JSON_TYPES})"\s*:\s*)+"?([^"{{}}\s]+)"?[\s}}]+\z'
)
MILLISECONDS_PER_DAY = 86_400_000
STRIP_POINT_ZERO_SQL = "IF(endswith({0}, '.0'), left({0}, length({0}) - 2), {0})"

# SQL templates that cast a string to each type, or null if invalid. Timestamps default to UTC.
CAST_TEMPLATES = {
    "double": "try_cast({0} AS double)",
    "int": f"try_cast({STRIP_POINT_ZERO_SQL} AS int)",
    "bigint": f"try_cast({STRIP_POINT_ZERO_SQL} AS long)",
    "date": f"""CASE WHEN contains({{0}}, 'T') OR try_cast({{0}} AS long) IS NOT NULL
        THEN date_from_unix_date(try_cast(floor(IF(
            contains({{0}}, 'T'),
            unix_millis(try_cast({{0}} || IF({{0}} RLIKE 'T.*[Z+-]', '', 'Z') AS timestamp)),
            try_cast({{0}} AS long)
        ) / {MILLISECONDS_PER_DAY}) AS int))
        ELSE try_cast({{0}} AS date) END""",
}

# In nearly every export, all fields appear within this many lines.
SAMPLE_LINES = 1000


def _may_be_wrapped(field: StructField) -> bool:
    return field.name == LOAD_ID or field.dataType.simpleString() in CAST_TEMPLATES


def to_raw_schema(schema: StructType) -> StructType:
    """Return the read schema, with fields that may be Extended JSON typed as strings."""
    fields = (
        StructField(f.name, StringType()) if _may_be_wrapped(f) else f for f in schema
    )
    return StructType(list(fields))


def unwrap_extended_json(df: DataFrame, schema: StructType) -> DataFrame:
    """Unwrap and cast rows read with `to_raw_schema` to `schema`. Invalid values raise an error."""
    columns = {}
    for field in filter(_may_be_wrapped, schema):
        name = field.name
        dtype = field.dataType.simpleString()
        unwrapped = f"regexp_extract({name}, r'{EXTENDED_JSON_PATTERN}', 1)"
        if dtype not in CAST_TEMPLATES:
            unwrapped = f"nullif({unwrapped}, '')"
        text = f"IF(startswith({name}, '{{'), {unwrapped}, {name})"
        # Without the lambda, codegen puts all fields in one method too large for the JVM to compile.
        cast_lambda = f"text -> {CAST_TEMPLATES.get(dtype, '{0}').format('text')}"
        value = expr(f"transform(array({text}), {cast_lambda})[0]")
        cast_error = raise_error(concat(lit(f"{name} is no {dtype}: "), col(name)))
        columns[name] = when(isnotnull(name), coalesce(value, cast_error))
    return df.withColumns(columns).select(*schema.names)


def find_missing_fields(
    spark: SparkSession, location: str, field_names: Sequence[str]
) -> list[str]:
    """Return the fields absent from every document, or [] for empty input. Nulls count as present."""
    lines = spark.read.text(location).filter("trim(value) != ''")
    matched_keys = array_intersect(json_object_keys("value"), lit(list(field_names)))
    for df in (lines.coalesce(1).limit(SAMPLE_LINES), lines):
        found_fields = {
            row[0]
            for row in df.select(explode_outer(matched_keys)).distinct().collect()
        }
        if not found_fields or found_fields.issuperset(field_names):
            return []
    return [name for name in field_names if name not in found_fields]
