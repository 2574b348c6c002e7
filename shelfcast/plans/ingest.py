"""Jobs that parse raw text into typed rows and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.schema import FEATURE_COLUMNS, REQUEST_FIELDS
from shelfcast.sources.csv_exports import EXPORT_TYPES, FILE_COLUMNS
from shelfcast.sources.json_bodies import parse_documents, parse_requests
from shelfcast.workspace import Inputs, Workspace


def validate_requests(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse each logged request body once and validate its three required string fields.

    Reads request_log. Writes `requests`, quarantining rejected ones with their raw bodies.
    """
    workspace = Workspace(spark, inputs, output)
    parsed = parse_requests(workspace.messages("request_log", "request_id"))
    stored = workspace.publish_parsed(
        "requests", parsed, col("status") == "valid", raw="body"
    )
    return stored.select("request_id", *REQUEST_FIELDS, "status")


def scan_documents(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse JSON feature documents into typed columns and flag the invalid ones.

    Reads document_feed. Writes `documents`, quarantining invalid ones with their raw bodies.
    """
    workspace = Workspace(spark, inputs, output)
    parsed = parse_documents(workspace.messages("document_feed", "feed_id"))
    stored = workspace.publish_parsed(
        "documents", parsed, col("status") == "ok", raw="body"
    )
    return stored.select("feed_id", "collection_name", "status", *FEATURE_COLUMNS)


def scan_csv(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse the full and training CSV exports into typed rows, matching columns by header name.

    Reads csv_files, or the files under csv_folder if that location is given. Writes
    `export_rows`, quarantining lines without a valid code or date.
    """
    workspace = Workspace(spark, inputs, output)
    stored = workspace.publish_parsed(
        "export_rows", workspace.export_rows(), col("is_usable"), raw="line"
    )
    return stored.filter("shelf = 'accepted'").select(*FILE_COLUMNS, *EXPORT_TYPES)
