"""Helpers for skew handling, deduplication, size-checked broadcasts and range partitioning."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)

from shelfcast.runtime import materialize
from shelfcast.session import get_configured_partitions

# A hash bucket is hot when it exceeds both HOT_FACTOR times the mean bucket size and HOT_MIN_ROWS.
HOT_FACTOR = 4
HOT_MIN_ROWS = 5_000
MIN_BUCKETS = 64

# Approximate maximum number of rows for one task to sort or aggregate.
TASK_ROWS = 500_000

# A hot key gets one extra salt value per ROWS_PER_SALT rows, capped at SALTS_PER_TASK per task.
ROWS_PER_SALT = 2_000
SALTS_PER_TASK = 4

# Maximum row count for broadcasting a narrow table (keys and a few numeric columns).
BROADCAST_MAX_ROWS = 500_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the shuffle partition count if set, otherwise one per core."""
    return get_configured_partitions(spark) or spark.sparkContext.defaultParallelism


def measure_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and whether shuffling by `keys` would produce a skewed partition.

    Reads only the key columns and shuffles one count per hash bucket.
    """
    n_buckets = max(MIN_BUCKETS, get_parallelism(df.sparkSession))
    bucket_counts = df.groupBy(pmod(F.hash(*keys), lit(n_buckets))).count()
    sizes = [bucket["count"] for bucket in bucket_counts.collect()]
    return sum(sizes), max(sizes, default=0) > max(
        HOT_MIN_ROWS, HOT_FACTOR * sum(sizes) / n_buckets
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by `keys` would produce a skewed partition."""
    return measure_key_skew(df, keys)[1]


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys`, splitting `n_rows` into at most `TASK_ROWS` per task on average.

    Spark coalesces small partitions but never splits large ones, so it only chooses the count when
    one task per core is enough. Tables repartitioned for the same `n_rows` are co-partitioned.
    """
    spark = df.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, get_parallelism(spark))
    n_waves = ceil(n_rows / (TASK_ROWS * parallelism))
    return (
        df.repartition(n_waves * parallelism, *keys)
        if n_waves > 1
        else df.repartition(*keys)
    )


def cluster_for_write(df: DataFrame, sort_exprs: Sequence[str]) -> DataFrame:
    """Cluster rows for writing, sorting each partition by the SQL expressions in `sort_exprs`.

    Rebalancing on the first expression co-locates equal values but lets Spark split skewed ones.
    """
    return df.hint("rebalance", sort_exprs[0]).sortWithinPartitions(
        *map(expr, sort_exprs)
    )


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` up front so that downstream per-key steps share one shuffle.

    Skewed input is returned unchanged. Downstream steps then partially aggregate before shuffling
    on their own finer-grained keys, which takes more shuffles but avoids overloading a task.
    """
    n_rows, is_skewed = measure_key_skew(df, keys)
    return df if is_skewed else repartition_by_keys(df, keys, n_rows)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int = 1
) -> DataFrame:
    """Return the top `count` rows per key. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy(*keys).orderBy(desc(order_by))
    ranked_df = df.withColumn("rank_in_key", row_number().over(rank_window))
    return ranked_df.filter(col("rank_in_key") <= count).drop("rank_in_key")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per ID, assuming rows with the same ID are identical.

    Streaming keeps every ID in state because duplicates can arrive arbitrarily late. Unlike
    `distinct`, it has no partial aggregation, so each Arrow batch is deduplicated before the shuffle.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with `n_rows` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_MAX_ROWS


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow table if it is small enough, otherwise a sort-merge join.

    Runs a count unless `n_rows` is given, so `df` should be cheap to compute twice.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.hint("broadcast" if fits_broadcast(n_rows) else "merge")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], id_column: str, how: str
) -> DataFrame:
    """Join narrow `left_df` rows many-to-one to wide `right_df` rows, salting hot keys.

    Spark detects skew from a join's input size, but here the cost is in the output. The most
    frequent keys, at most one per task, are therefore salted in proportion to their counts.
    """
    n_tasks = get_parallelism(left_df.sparkSession)
    top_keys = (
        left_df.groupBy(*keys).count().orderBy(desc("count"), *keys).limit(n_tasks)
    )
    n_salts = (
        f"least(count div {ROWS_PER_SALT} + 1, {SALTS_PER_TASK * n_tasks}) AS n_salts"
    )
    hot_keys = broadcast(top_keys.selectExpr(*keys, n_salts))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys, keys, "left").fillna({"n_salts": 1})
        return joined_df.withColumn("salt", expr(salt_expr)).drop("n_salts")

    # An explicit partition count stops Spark from coalescing small partitions.
    salted_left = with_salt(
        left_df, f"pmod(xxhash64({id_column}), n_salts)"
    ).repartition(n_tasks, *keys, "salt")
    salted_right = with_salt(right_df, "explode(sequence(0L, n_salts - 1))")
    return salted_left.join(salted_right.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files for `df`."""
    # Count in the JVM, because fetching the names costs one Py4J call per file.
    return len(df._jdf.inputFiles())


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition if there are fewer input files than cores, to parallelize expensive processing."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if count_input_files(df) < n_cores else df


def with_range_slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add each row's partition ID as `slice`.

    A running total over a group of any size can then be computed per partition and offset by the
    preceding partitions' totals. Range bounds are sampled, so the result is materialized to keep
    them stable.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn("slice", spark_partition_id()))
