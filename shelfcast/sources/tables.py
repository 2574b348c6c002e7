"""Read input tables and enforce their declared schemas. A failed read fails the job."""

from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.schema import (
    COLLECTION_ORDER,
    COLLECTION_SCHEMA,
    TABLE_SCHEMAS,
    UPSERT_KEYS,
)
from shelfcast.sources.files import HadoopFiles
from shelfcast.sources.json_lines import (
    find_missing_fields,
    to_raw_schema,
    unwrap_extended_json,
)
from shelfcast.sources.versioned import VersionedTable

FORMAT_BY_SUFFIX = {".json": "json", ".jsonl": "json", ".orc": "orc"}
MONGO_SCHEMES = ("mongodb://", "mongodb+srv://")
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Limit each micro-batch to about one full scan task per core.
BATCH_BYTES_PER_CORE = 128 * 2**20


def _file_format(location: str) -> str:
    return FORMAT_BY_SUFFIX.get(PurePosixPath(location).suffix, "parquet")


def read_files(
    spark: SparkSession, name: str, location: str, file_format: str
) -> DataFrame:
    """Read files with a table's declared schema, raising ValueError if any column is missing.

    Applying the schema alone would fill missing columns with nulls and silently lose results.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if file_format == "json":
        missing_columns = find_missing_fields(spark, location, schema.names)
        raw_df = spark.read.load(
            location, file_format, to_raw_schema(schema), **STRICT_READ_OPTIONS
        )
        df = unwrap_extended_json(raw_df, schema)
    else:
        df = spark.read.load(location, file_format, **STRICT_READ_OPTIONS)
        missing_columns = [
            column for column in schema.names if column not in df.columns
        ]
    if missing_columns:
        raise ValueError(
            f"{location} cannot be read as {name}: it lacks {', '.join(missing_columns)}"
        )
    return df.to(schema)


def open_versioned_table(
    spark: SparkSession, name: str, location: str
) -> VersionedTable:
    """Open a declared table as a VersionedTable, the format jobs write for downstream jobs."""
    schema = TABLE_SCHEMAS[name]
    sort_order = COLLECTION_ORDER if schema == COLLECTION_SCHEMA else ()
    return VersionedTable(
        spark, location, schema, UPSERT_KEYS.get(name, ()), sort_by=sort_order
    )


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a declared table from another job's output, or from Parquet, ORC or JSON Lines.

    A `mongodb://host/database.collection` location requires the MongoDB Spark connector.
    """
    if location.startswith(MONGO_SCHEMES):
        reader = spark.read.format("mongodb").option("connection.uri", location)
        return reader.schema(TABLE_SCHEMAS[name]).load()
    table = open_versioned_table(spark, name, location)
    if not table.started_versions():
        return read_files(spark, name, location, _file_format(location))
    if not table.live_versions():
        raise FileNotFoundError(f"No write of {name} to {location} has finished")
    return table.read()


def _validate_existing_files(spark: SparkSession, name: str, location: str) -> None:
    """Fail if the existing files at `location` are missing a declared column."""
    try:
        read_files(spark, name, location, _file_format(location))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def stream_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a declared table as a stream from a landing directory or a single file."""
    _validate_existing_files(spark, name, location)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    file_format = _file_format(location)
    if HadoopFiles(spark).is_file(location):
        # The file source only accepts directories and globs, so express the path as a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, **STRICT_READ_OPTIONS
    )
    if file_format == "json":
        return unwrap_extended_json(
            reader.load(location, file_format, to_raw_schema(schema)), schema
        )
    return reader.load(location, file_format, schema)
