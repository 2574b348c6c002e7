"""Helpers to start, await and stop a job's streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.session import is_local
from shelfcast.sources.versioned import VersionedTable
from shelfcast.workspace import Workspace

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
POLL_SECONDS = 1

_settings_lock = Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession, state_partitions: int) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; queries copy them at startup."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the core count is fixed in local mode.
        defaults[STATE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    with _settings_lock, ExitStack() as stack:
        settings = {
            name: v
            for name, v in defaults.items()
            if spark.conf.get(name, None) is None
        }
        if state_partitions:
            settings[STATE_PARTITIONS] = str(state_partitions)
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def build_upsert_writer(
    aggregates: DataFrame,
    table: VersionedTable,
    then: Callable[[DataFrame], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregates into `table`.

    The optional `then` callback receives the written rows, read back from the table. Each row holds
    the full aggregate rather than an increment, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        versions = table.upsert(batch_df)
        if versions and then is not None:
            then(table.read_versions(*versions))

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def build_append_writer(
    workspace: Workspace, name: str, df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends rows exactly once to a plain Parquet output directory."""
    return df.writeStream.format("parquet").option("path", f"{workspace.output}/{name}")


def run_queries(
    workspace: Workspace,
    trigger_interval: str | None,
    state_partitions: int,
    **writers: DataStreamWriter,
) -> None:
    """Run the named queries concurrently until all terminate. If one fails, all are stopped.

    `state_partitions` is fixed on a query's first run; 0 uses the session default.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        running = []
        with _apply_state_settings(workspace.spark, state_partitions):
            for name, writer in writers.items():
                checkpoint = f"{workspace.output}/checkpoints/{name}"
                running.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                stack.callback(running[-1].stop)
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
