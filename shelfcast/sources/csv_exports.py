"""Parse CSV exports, which have no site column and a per-file column order, into typed rows.

Spark's CSV reader applies one schema to all files by position. These files must be mapped by
their own headers, so they are split into lines and fields with string functions instead.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfcast.frequency import FREQUENCIES
from shelfcast.functions.dates import parse_date
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.distribution import (
    count_input_files,
    with_join_hint,
    repartition_if_few_files,
)
from shelfcast.schema import CODE, DATE, FEATURE_TYPES, FREQUENCY, SITE
from shelfcast.sources.versioned import VersionedTable

EXPORT_TYPES = {name: dtype for name, dtype in FEATURE_TYPES.items() if name != SITE}
FILE_COLUMNS = ["file_id", FREQUENCY, "file_role"]

# Input names for individually supplied exports, mapped to their frequency code and file role.
NAMED_EXPORTS = {
    f"{frequency.collection}_{role}_csv": (frequency.code, role)
    for frequency in FREQUENCIES
    for role in ("full", "train")
}

# Matches a field and its leading comma. Quoted fields may contain commas and doubled quotes.
FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+)'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"([^"]*)\z'
WHITESPACE_CHARS = " \t\r"
DECIMAL_CHARS_PATTERN = r"\A[\d.eE+\s-]++\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN))
    unquoted = transform(
        fields, lambda field: regexp_replace(field, QUOTED_FIELD_PATTERN, "$1$2")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _with_header_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add the zero-based header index of each declared column, or -1 if it is missing."""
    names = split_fields(btrim(header, lit("\N{BYTE ORDER MARK}\r")))
    position_exprs = (
        f"int(array_position(names, '{name}') - 1) AS {name}" for name in EXPORT_TYPES
    )
    return files.withColumn("names", names).withColumn(
        "positions", struct(*map(expr, position_exprs))
    )


def _cast_field_sql(field: str, dtype: str) -> str:
    """Return SQL that casts a field to `dtype`, or null if invalid. Ignores surrounding whitespace."""
    if dtype == "date":
        return parse_date(f"btrim({field}, '{WHITESPACE_CHARS}')")
    if dtype == "double":
        # A plain cast would also accept "nan", "1f" and hexadecimal notation.
        return f"CASE WHEN {field} RLIKE r'{DECIMAL_CHARS_PATTERN}' THEN try_cast({field} AS double) END"
    return f"try_cast({field} AS {dtype})"


def explode_csv_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text`, which holds one whole file per row, into lines, skipping the header."""
    header = substring_index("csv_text", "\n", 1)
    return (
        _with_header_positions(repartition_if_few_files(files, "file_id"), header)
        .select(
            *FILE_COLUMNS,
            "positions",
            posexplode(split("csv_text", "\n")).alias("line_no", "line"),
        )
        .filter("line_no > 0")
        .drop("line_no")
    )


def _read_file_lines(
    spark: SparkSession, location: str, frequency_code: Column, role: Column
) -> DataFrame:
    """Read lines in file splits, so files can be any size. `file_id` is a hash of the path."""
    return spark.read.text(location, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        frequency_code.alias(FREQUENCY),
        role.alias("file_role"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    headers = (
        lines.filter("split_start = 0")
        .withColumn("read_order", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(min_by("line", "read_order").alias("header"))
    )
    positions = _with_header_positions(headers, col("header"))
    joined_df = lines.join(
        with_join_hint(positions, count_input_files(lines)), "file_id"
    )
    return joined_df.filter("line != header").select(*FILE_COLUMNS, "positions", "line")


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of `<folder>/<D or W>/<train or full>/*.csv`, skipping headers."""
    frequency_code, role = (
        expr(f"split_part(_metadata.file_path, '/', {level})") for level in (-3, -2)
    )
    return _drop_header_lines(
        _read_file_lines(spark, f"{folder}/*/*/*.csv", frequency_code, role)
    )


def read_named_export_lines(
    spark: SparkSession, locations: Mapping[str, str]
) -> DataFrame:
    """Read the non-header lines of `NAMED_EXPORTS`, each from a file, directory or job output."""

    def read_lines(name: str, location: str) -> DataFrame:
        versions = VersionedTable(spark, location, None).live_versions()
        return _read_file_lines(
            spark, "/".join([location, *versions]), *map(lit, NAMED_EXPORTS[name])
        )

    return _drop_header_lines(
        reduce(DataFrame.union, map(read_lines, locations, locations.values()))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into the declared columns, setting only the invalid fields to null.

    `is_usable` is true if the line has an integer SKU code and a valid date.
    """
    field_exprs = (f"get(fields, positions.{name}) AS {name}" for name in EXPORT_TYPES)
    cast_exprs = (
        f"{_cast_field_sql(name, dtype)} AS {name}"
        for name, dtype in EXPORT_TYPES.items()
    )
    double_columns = [name for name, dtype in EXPORT_TYPES.items() if dtype == "double"]
    return (
        lines.filter(btrim("line", lit(WHITESPACE_CHARS)) != "")
        # The generator blocks predicate pushdown, so later filters don't split the line again.
        .withColumn("fields", explode(array(split_fields(col("line")))))
        .selectExpr(*FILE_COLUMNS, "line", *field_exprs)
        .selectExpr(*FILE_COLUMNS, "line", *cast_exprs)
        .withColumns({name: finite_or_null(name) for name in double_columns})
        .withColumn("is_usable", expr(f"{CODE} IS NOT NULL AND {DATE} IS NOT NULL"))
    )
