"""Helpers for scratch storage that survives executor loss and for concurrent Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import is_local

Item = TypeVar("Item")
Result = TypeVar("Result")

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-session stack of limits to restore, one per active `arrow_batches_of` block, oldest first.
_saved_limits: dict[SparkSession, list[str | None]] = {}
_limits_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfcast-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back to truncate the lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def arrow_batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Cap the size of Arrow batches sent to Python until the last such block on any thread exits."""
    with _limits_lock:
        _saved_limits.setdefault(spark, []).append(
            spark.conf.get(ARROW_BATCH_BYTES, None)
        )
        spark.conf.set(ARROW_BATCH_BYTES, max_bytes)
    try:
        yield
    finally:
        with _limits_lock:
            previous_limit = _saved_limits[spark].pop()
            if not _saved_limits[spark]:
                del _saved_limits[spark]
            if previous_limit is None:
                spark.conf.unset(ARROW_BATCH_BYTES)
            else:
                spark.conf.set(ARROW_BATCH_BYTES, previous_limit)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that their jobs share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` concurrently to a small number of items, using one thread per item."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
