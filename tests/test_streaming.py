"""Check that streaming matches batch results regardless of arrival order, batching or failures."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.cli import discover_jobs
from shelfcast.operators.collection import current_rows
from shelfcast.operators.lines import rejected_lines
from shelfcast.schema import DATE, FEATURE_COLUMNS, PRICE, SALES
from shelfcast.sources import tables
from shelfcast.sources.files import HadoopFiles
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.orders import stream_daily_features
from tests.building import (
    to_arrow_table,
    day,
    dictionary,
    feature_row,
    make_feed,
    line,
    table_locations,
    series,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query


class StreamingJobHarness:
    """Feeds a table to a streaming job in random order across three files, injecting one failure."""

    def __init__(self, spark, input_dir, scratch_dir, monkeypatch):
        self.spark = spark
        self.folder = input_dir
        self.monkeypatch = monkeypatch
        self.inbox = scratch_dir / "inbox"
        self.output = scratch_dir / "output"
        self.inbox.mkdir()
        monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)

    def replay(self, job, source_name, fail_after_writing):
        source_table = pq.read_table(f"{self.folder}/{source_name}.parquet")
        row_order = Random(5).sample(range(len(source_table)), len(source_table))
        inputs = table_locations(self.folder, **{source_name: self.inbox})
        original_write = VersionedTable._write

        def write_file_and_run(file_index):
            pq.write_table(
                source_table.take(row_order[file_index::3]),
                self.inbox / f"{file_index}.parquet",
            )
            return discover_jobs()[job](self.spark, inputs, self.output)

        def write_then_fail(table, *args):
            version = original_write(table, *args)
            if table.path.endswith(fail_after_writing):
                raise RuntimeError("stopped before the batch was committed")
            return version

        write_file_and_run(0)
        with self.monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped before"):
                write_file_and_run(1)
        assert_same_rows(write_file_and_run(2), run_reference_query(job, self.folder))
        assert self.spark.streams.active == []


@pytest.fixture
def arrivals(spark, awkward_tables, tmp_path, monkeypatch):
    return StreamingJobHarness(spark, awkward_tables, tmp_path, monkeypatch)


def test_daily_totals(spark, arrivals):
    arrivals.replay(
        "stream_daily_rollup", "order_lines", fail_after_writing="daily_totals"
    )
    lines_df = spark.read.parquet(f"{arrivals.folder}/order_lines.parquet")
    assert_same_rows(
        spark.read.parquet(f"{arrivals.output}/unusable_lines"),
        rejected_lines(lines_df),
    )


def test_daily_features(arrivals):
    arrivals.replay(
        "stream_daily_features", "order_lines", fail_after_writing="feature_totals"
    )


def test_forecast_tracking(arrivals):
    arrivals.replay(
        "stream_forecast_tracking", "order_lines", fail_after_writing="tracking"
    )


def test_feature_upserts(spark, arrivals):
    arrivals.replay(
        "stream_feature_upserts", "document_feed", fail_after_writing="daily_features"
    )
    stored_df = tables.read_table(
        spark, "daily_features", f"{arrivals.output}/daily_features"
    )
    merged_df = spark.createDataFrame(
        run_reference_query("upsert_feature_documents", arrivals.folder)
    )
    expected_df = merged_df.filter("collection_name = 'daily'").select(FEATURE_COLUMNS)
    assert_same_rows(current_rows(stored_df).select(FEATURE_COLUMNS), expected_df)

    quarantine_df = spark.read.parquet(f"{arrivals.output}/unusable_documents")
    scanned_df = spark.createDataFrame(
        run_reference_query("scan_documents", arrivals.folder)
    )
    invalid_df = scanned_df.filter(
        "status != 'ok' OR collection_name NOT IN ('daily', 'weekly')"
    )
    assert_same_rows(quarantine_df.select("feed_id"), invalid_df.select("feed_id"))


def test_late_arriving_line_rewrites_only_affected_dates(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    inputs = table_locations(
        write_tables(tmp_path / "in", sku_codes=dictionary("A")), order_lines=source_dir
    )
    initial_lines = [
        line(day(1)),
        line(day(3)),
        line(day(7), price=None),
        line(day(1), site="other"),
    ]
    source_dir.mkdir()
    for file_index, lines in enumerate(
        [initial_lines, [line(day(5), price=20.0, days_late=9)]]
    ):
        pq.write_table(
            to_arrow_table("order_lines", lines), source_dir / f"{file_index}.parquet"
        )
        stream_daily_features(spark, inputs, output_dir)
    rewritten_df = spark.read.parquet(
        str(max((output_dir / "daily_features").iterdir()))
    )
    assert dict(rewritten_df.select(DATE, PRICE).collect()) == {
        day(4): 10.0,
        day(5): 20.0,
        day(6): 20.0,
        day(7): 20.0,
    }


def test_many_micro_batches_write_incrementally_with_bounded_overhead(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir = write_tables(tmp_path / "in", daily_features=series("s1", 0, 5))
    inputs = table_locations(input_dir, document_feed=source_dir)
    source_dir.mkdir()
    for file_index in range(40):
        documents = make_feed(
            "daily", [feature_row("s1", 0, day(file_index % 3), float(file_index)), {}]
        )
        pq.write_table(
            to_arrow_table("document_feed", documents),
            source_dir / f"{file_index}.parquet",
        )
    listing_calls = []
    original_matching = HadoopFiles.matching
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        HadoopFiles,
        "matching",
        lambda *args: listing_calls.append(args) or original_matching(*args),
    )

    discover_jobs()["stream_feature_upserts"](
        spark, inputs, output_dir, state_partitions=1
    )
    checkpoint_dir = output_dir / "checkpoints"
    assert len(list(checkpoint_dir.glob("newest_documents/commits/[0-9]*"))) == 40
    assert len(listing_calls) < 40

    def count_versions_by_type(table_name):
        return Counter(
            path.name.split("-")[1] for path in (output_dir / table_name).glob("v*")
        )

    assert count_versions_by_type("daily_features") == {
        "full": 1,
        "upsert": 40,
        "fold": 2,
    }
    assert count_versions_by_type("weekly_features") == {"full": 1}
    state_schemas = [
        path.read_bytes()
        for path in checkpoint_dir.glob("*/state/*/0/_metadata/schema")
    ]
    assert len(state_schemas) == 3 and not any(
        b"body" in schema for schema in state_schemas
    )
    assert not list(checkpoint_dir.glob("*/state/*/1"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

    row_counts = discover_jobs()["compact_tables"](spark, inputs, output_dir).collect()
    assert sorted(row_counts) == [
        ("daily_features", "s1", 7),
        ("newest_documents", "s1", 3),
    ]
    compacted_df = spark.read.parquet(
        str(max((output_dir / "daily_features").glob("v*-full")))
    )
    assert [row[SALES] for row in compacted_df.sort(DATE).collect()] == [
        4,
        4,
        4,
        4,
        39,
        37,
        38,
    ]
