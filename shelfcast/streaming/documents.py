"""Streaming job that upserts feature documents into the collections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, struct

from shelfcast.frequency import FREQUENCIES, Frequency
from shelfcast.operators.collection import with_load_id
from shelfcast.operators.distribution import with_join_hint, deduplicate_by_id
from shelfcast.runtime import map_concurrently
from shelfcast.schema import FEATURE_COLUMNS, MEASURES, PERIOD_KEY, UPSERT_KEYS
from shelfcast.sources.json_bodies import parse_changes
from shelfcast.streaming.runner import (
    build_append_writer,
    run_queries,
    build_upsert_writer,
)
from shelfcast.workspace import Inputs, Workspace

DOCUMENT_KEY = UPSERT_KEYS["newest_documents"]
QUARANTINE_COLUMNS = ["feed_id", "collection_name", "body", "status"]
STREAM_START = "stream_start"


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the document with the highest feed ID per key, regardless of arrival order."""
    payload = struct("feed_id", *MEASURES)
    return (
        documents.groupBy(*DOCUMENT_KEY)
        .agg(max_by(payload, "feed_id").alias("newest"), count("*").alias("n_versions"))
        .select(*DOCUMENT_KEY, "n_versions", "newest.*")
    )


def _filter_by_collection(documents: DataFrame, frequency: Frequency) -> DataFrame:
    return documents.filter(col("collection_name") == frequency.collection)


def _with_was_stored(documents: DataFrame, snapshot: DataFrame) -> DataFrame:
    keys = with_join_hint(documents.select(*PERIOD_KEY))
    existing_keys = (
        snapshot.select(*PERIOD_KEY).join(keys, PERIOD_KEY, "left_semi").distinct()
    )
    joined = documents.join(
        existing_keys.withColumn("found", lit(True)), PERIOD_KEY, "left"
    )
    return joined.withColumn("was_stored", isnotnull("found"))


def stream_feature_upserts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    every: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Upsert feature documents as they arrive; an older version never overwrites a newer one.

    Streams document_feed. Upserts `newest_documents` and the output copies of both collections,
    and appends to `unusable_documents`. Returns the latest documents, each flagged with whether it
    replaced a row that existed before the stream started.
    """
    workspace = Workspace(spark, inputs, output)
    collections = dict(
        zip(
            FREQUENCIES, map_concurrently(spark, workspace.collection_copy, FREQUENCIES)
        )
    )
    for collection in collections.values():
        if collection.bookmarked(STREAM_START) is None:
            collection.bookmark(STREAM_START, collection.live_versions()[-1])

    feed = workspace.stream("document_feed").drop("sent_at")
    latest = _get_latest_documents(
        parse_changes(deduplicate_by_id(feed, "feed_id")).filter("status = 'ok'")
    )
    rejected = parse_changes(feed).filter("status != 'ok'")
    quarantined = deduplicate_by_id(rejected.select(QUARANTINE_COLUMNS), "feed_id")
    table = workspace.keyed_table("newest_documents", latest.schema)

    def apply_changes(changes: DataFrame) -> None:
        def upsert_collection(frequency: Frequency) -> None:
            features = _filter_by_collection(changes, frequency).selectExpr(
                *FEATURE_COLUMNS
            )
            collections[frequency].upsert(with_load_id(features))

        map_concurrently(spark, upsert_collection, FREQUENCIES)

    run_queries(
        workspace,
        every,
        state_partitions,
        newest_documents=build_upsert_writer(latest, table, then=apply_changes),
        unusable_documents=build_append_writer(
            workspace, "unusable_documents", quarantined
        ),
    )

    def build_report(frequency: Frequency) -> DataFrame:
        snapshot = collections[frequency].read(
            as_of=collections[frequency].bookmarked(STREAM_START)
        )
        return _with_was_stored(
            _filter_by_collection(table.read(), frequency), snapshot
        )

    reports = reduce(
        DataFrame.unionByName, map_concurrently(spark, build_report, FREQUENCIES)
    )
    return reports.select(
        *DOCUMENT_KEY, "feed_id", "n_versions", "was_stored", *MEASURES
    )
