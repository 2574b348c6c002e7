"""Partition documents into blocks of bounded size and exchange arrays between blocks.

Byte- and word-level operators produce far more records than there are documents, so each task
batches all records for a destination address into a single row of arrays, called a message.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import to_list_array, sizes_to_bounds, is_new, find_runs
from shelfcast.llm.text import release_memory
from shelfcast.operators.distribution import with_join_hint
from shelfcast.runtime import materialize

BLOCK_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 32
SPANS_TYPE = "array<struct<start: long, end: long>>"


def pack_messages(addresses: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Group records into one row per `address`, collecting each column as a list in input order."""
    order = np.argsort(addresses, kind="stable")
    starts, sizes = find_runs(is_new(addresses[order]))
    bounds = sizes_to_bounds(sizes)
    lists = {
        name: to_list_array(values.take(order), bounds)
        for name, values in columns.items()
    }
    return pa.table(
        {"address": pa.array(addresses[order[starts]], pa.int32()), **lists}
    )


def with_sender(outgoing: pa.Table, sender: int) -> pa.Table:
    """Add a `sender` column to the messages so that replies can be routed back."""
    return outgoing.append_column(
        "sender", pa.array(np.full(len(outgoing), sender, np.int32))
    )


def unpack_records(received: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column of the received messages into a single array of records."""
    return pc.list_flatten(received[column]).to_numpy()


def record_senders(received: pa.Table, column: str) -> np.ndarray:
    """Return the sender address of each record in a list column."""
    sizes = pc.list_value_length(received[column]).to_numpy()
    return np.repeat(received["sender"].to_numpy(), sizes)


def split_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Split a block's sorted, disjoint spans at text boundaries, returning one list per text."""
    in_span = np.searchsorted(starts, bounds) > np.searchsorted(
        ends, bounds, side="right"
    )
    split_points = np.unique(bounds[in_span])
    starts = np.sort(np.append(starts, split_points))
    ends = np.sort(np.append(ends, split_points))
    span_bounds = np.searchsorted(starts, bounds)
    offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return to_list_array(spans, span_bounds)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that positions are deterministic across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _range_partition_blocks(
    df: DataFrame, first_address: int, n_blocks: int
) -> DataFrame:
    """Range-partition rows by ID and text into `n_blocks` blocks; duplicates may span blocks.

    Row IDs and block assignments are materialized so that task retries cannot change them.
    """
    numbered = materialize(df.withColumn("number", monotonically_increasing_id()))
    partitioned = numbered.repartitionByRange(n_blocks, "doc_id", "text", "number")
    address = (spark_partition_id() + first_address).alias("address")
    return materialize(partitioned.select(address, *df.columns))


@dataclass(frozen=True)
class Blocks:
    """Document rows (`address`, `doc_id`, `text`, `carried`) partitioned into `count` blocks.

    Rows are hash-partitioned by ID to distribute duplicates and hot sources evenly. Skewed IDs
    (possibly including null) whose rows would overflow a block are range-partitioned into extra
    blocks, preserving their order. Within a query, all passes over the blocks reuse one shuffle.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, documents: DataFrame, passthrough: Sequence[str], block_bytes: int
    ) -> "Blocks":
        """Partition `documents` into blocks of about `block_bytes`, with `passthrough` columns."""
        df = documents.select(
            col("doc_id").cast("long"),
            coalesce(col("text").cast("string"), lit("")).alias("text"),
            struct("doc_id", *passthrough).alias("carried"),
        )
        size = octet_length("text") + ROW_OVERHEAD_BYTES
        id_sizes = df.groupBy(col("doc_id").alias("id")).agg(
            F.sum(size).alias("size"),
            (F.sum(size) - F.max(size) > block_bytes).alias("is_crowded"),
        )
        totals = dict(id_sizes.groupBy("is_crowded").sum("size").collect())
        n_hash_blocks, n_range_blocks = (
            -(-totals.get(is_skewed, 0) // block_bytes) for is_skewed in (False, True)
        )
        n_hash_blocks = max(
            n_hash_blocks, 2 * documents.sparkSession.sparkContext.defaultParallelism
        )
        address = pmod(xxhash64("doc_id"), lit(n_hash_blocks)).cast("int")
        assigned = df.select(address.alias("address"), "*")
        if n_range_blocks:
            skewed_ids = with_join_hint(
                materialize(id_sizes.filter("is_crowded").select("id"))
            )
            join_cond = expr("doc_id <=> id")
            skewed_rows = _range_partition_blocks(
                df.join(skewed_ids, join_cond, "left_semi"),
                n_hash_blocks,
                n_range_blocks,
            )
            assigned = assigned.join(skewed_ids, join_cond, "left_anti").union(
                skewed_rows
            )
        return cls(assigned, n_hash_blocks + n_range_blocks)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block, with its rows sorted by document ID."""
        by_block = self.rows.groupBy("address")
        return by_block.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def receive(
        self,
        incoming: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply `func`."""
        cogrouped = self.rows.groupBy("address").cogroup(incoming.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda block, received: func(_sort_block(block), received), schema
        )

    def finish(
        self,
        incoming: DataFrame,
        func: Callable[[pa.Array, pa.Table], Mapping[str, np.ndarray | pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Return each document's passthrough columns plus those from `func(texts, messages)`."""

        def finalize_block(block: pa.Table, received: pa.Table) -> pa.Table:
            columns = func(block["text"].combine_chunks(), received)
            release_memory()
            return pa.table({"carried": block["carried"], **columns})

        carried_field = self.rows.schema["carried"]
        result_schema = StructType.fromDDL(schema)
        passthrough = [
            name
            for name in carried_field.dataType.names
            if name.lower() not in result_schema.names
        ]
        df = self.receive(
            incoming, finalize_block, StructType([carried_field, *result_schema])
        )
        return df.select(
            *(col("carried")[name].alias(name) for name in passthrough),
            *result_schema.names
        )
