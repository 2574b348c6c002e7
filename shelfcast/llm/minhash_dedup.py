"""Near-duplicate document clustering using DartMinHash LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    group_sums,
    is_new,
    mix64,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
    rolling_hash,
    find_runs,
)
from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.llm.darts import WeightedSets, dart_minhash_signatures
from shelfcast.llm.text import (
    TEXT_BATCH_BYTES,
    hash_strings,
    sanitize_text,
    split_words,
    with_text_measures,
)
from shelfcast.operators.distribution import with_join_hint, repartition_if_few_files
from shelfcast.runtime import materialize

# Each document counts as at least this many bytes, which caps the number of documents per block.
MIN_DOCUMENT_BYTES = 2048
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate at similarity 0.8 is 1 in 17,000. `block_bytes`
    limits how much text a task compares at a time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 32
    band_size: int = 6
    block_bytes: int = 2 * 2**20


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Return each text's shingles of `width` lowercased words, weighted by frequency.

    A text with fewer than `width` words produces a single shingle.
    """
    words = split_words(texts)
    n_padding = np.maximum(0, width - words.sizes)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], n_padding), 0)
    sizes = words.sizes + n_padding
    shingles = rolling_hash(padded, width)[
        concat_ranges(sizes_to_bounds(sizes)[:-1], sizes - width + 1)
    ]
    bounds = sizes_to_bounds(sizes - width + 1)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = is_new(shingles)
    is_first[bounds[:-1]] = True
    starts, counts = find_runs(is_first)
    return WeightedSets(shingles[starts], counts, np.searchsorted(starts, bounds))


def _find_similar_pairs(
    sets: WeightedSets, probes: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, set) index pairs with weighted Jaccard similarity >= `min_similarity`.

    An element of weight w is expanded into w unweighted elements, so intersection sizes can be
    computed as a product of binary matrices.
    """
    totals = sets.totals()
    expanded = np.repeat(sets.elements, sets.weights) + concat_ranges(
        0, sets.weights
    ).view(np.uint64)
    order = np.argsort(expanded)
    is_first = is_new(expanded[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sizes_to_group_ids(totals)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(probes), len(totals)))
    for start, size in zip(
        *find_runs(is_new(columns // (MATRIX_CELLS // len(totals)))), strict=True
    ):
        chunk_columns = columns[start : start + size] - columns[start]
        incidence = np.zeros((len(totals), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start : start + size], chunk_columns] = 1
        intersections += incidence[probes] @ incidence.T
    unions = totals[probes, None] + totals - intersections
    left, right = np.nonzero(intersections / unions >= min_similarity)
    return probes[left], right


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _verify_candidates(
    candidates: DataFrame,
    tiles: Column,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Compare each tile's probes with all of its members, emitting at most one edge per member.

    A member's `tiles` array can be large, so it is only computed after the join with `texts`.
    """

    def build_edges(members: pa.RecordBatch) -> pa.RecordBatch:
        sets = weighted_shingles(members["text"], settings.shingle_words)
        is_probe = members["is_probe"].to_numpy(zero_copy_only=False)
        roots = np.arange(len(members))
        for start, size in zip(
            *find_runs(is_new(members["tile"].to_numpy())), strict=True
        ):
            tile_rows = np.arange(start, start + size)
            probes = np.flatnonzero(is_probe[tile_rows])
            pairs = _find_similar_pairs(
                sets.take(tile_rows), probes, settings.min_similarity
            )
            roots[tile_rows] = start + local_connected_components(size, *pairs)
        ids = members["doc_id"].to_numpy()
        return pa.record_batch({"node": ids, "root": ids[roots]}).filter(
            ids != ids[roots]
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            bounds = sizes_to_bounds(find_runs(is_new(batch["tile"].to_numpy()))[1])
            tile_bytes = group_sums(pc.binary_length(batch["text"]).to_numpy(), bounds)
            for chunk in batch_slices(tile_bytes, TEXT_BATCH_BYTES):
                yield build_edges(batch[bounds[chunk.start] : bounds[chunk.stop]])

    return (
        texts.join(with_join_hint(candidates), ["doc_id", "digest"])
        .select(explode(tiles).alias("tile"), "doc_id", "is_probe", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(verify_partition, "node long, root long")
    )


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return one row per id with its text `digest`, size in a block (`room`) and LSH `buckets`."""

    def compute_buckets(text_batch: pa.Array) -> tuple[pa.Array]:
        sets = weighted_shingles(text_batch, settings.shingle_words)
        n_hashes = settings.n_bands * settings.band_size
        hashes = mix64(
            dart_minhash_signatures(sets, n_hashes) ^ mix64(np.arange(n_hashes))
        )
        bucket_keys = hashes.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
        return (
            to_list_array(
                bucket_keys, settings.n_bands * np.arange(len(text_batch) + 1)
            ),
        )

    signatures = with_text_measures(
        repartition_if_few_files(texts, "doc_id"),
        compute_buckets,
        "buckets array<long>",
    )
    first = F.min(struct("digest", "room", "buckets")).alias("first")
    return signatures.groupBy("doc_id").agg(first).select("doc_id", "first.*")


def _group_by_bucket_leader(unique_docs: DataFrame) -> DataFrame:
    """Group the members of shared buckets by `leader`, the smallest id in the bucket.

    Similar documents share many buckets but few leaders, so each text is shuffled only a few times.
    """
    doc_buckets = unique_docs.select("doc_id", explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    leaders = with_join_hint(materialize(buckets.filter("n > 1").drop("n")))
    members = doc_buckets.join(leaders, "bucket").select("leader", "doc_id").distinct()
    return members.join(unique_docs.drop("buckets"), "doc_id")


def _n_blocks(size_bytes: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(size_bytes / settings.block_bytes)


def _assign_initial_tiles(
    members: DataFrame, large_groups: DataFrame
) -> tuple[DataFrame, Column]:
    """Assign each small group to one tile, and each member of a large group to two random tiles.

    The random tiles overlap enough to connect a large group of near duplicates at linear cost.
    """
    n_tiles = coalesce(2 * col("n_blocks"), lit(1))
    salts = [
        pmod(xxhash64("doc_id", "leader", lit(seed)), n_tiles) for seed in range(2)
    ]
    tiles = array_distinct(array(*(xxhash64("leader", salt) for salt in salts)))
    return (
        members.join(large_groups, "leader", "left").withColumn("is_probe", lit(True)),
        tiles,
    )


def _assign_remaining_tiles(
    large_group_members: DataFrame, clusters: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, Column]:
    """Assign tiles that pair each member outside its group's largest cluster with all others."""
    clustered = materialize(_with_cluster_id(large_group_members, "doc_id", clusters))
    cluster_sizes = clustered.groupBy("leader", "class_id").agg(
        F.sum("room").alias("room")
    )
    group_stats = cluster_sizes.groupBy("leader").agg(
        F.max(struct("room", "class_id"))["class_id"].alias("main_class"),
        _n_blocks(F.max("room"), settings).alias("n_main"),
        _n_blocks(F.sum("room") - F.max("room"), settings).alias("n_others"),
    )
    block_expr = "IF(is_probe, 0, n_others) + pmod(xxhash64(doc_id), IF(is_probe, n_others, n_main))"
    tiles_expr = """transform(sequence(0L, IF(is_probe, n_others + n_main, n_others) - 1),
        other -> xxhash64(leader, least(block, other), greatest(block, other)))"""
    candidates = (
        clustered.join(
            with_join_hint(materialize(group_stats.filter("n_others > 0"))), "leader"
        )
        .withColumn("is_probe", expr("class_id != main_class"))
        .withColumn("block", expr(block_expr))
    )
    return candidates, expr(tiles_expr)


def _with_cluster_id(df: DataFrame, node_col: str, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("class_id", coalesce("root", node_col)).drop("root")


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster documents by the weighted Jaccard similarity of their word shingle counts.

    Exact duplicates are first reduced to one representative each. Representatives that share a
    signature band (see `darts`) are compared exactly, in tiles of bounded size, and the connected
    components of the matches form the clusters. Bucket size is not capped: any two members are
    either compared or already known to be in the same cluster. Tasks emit a spanning forest
    rather than all pairs.

    Returns one row per `doc_id` with `class_id` (the smallest id in its cluster) and `kept` (true
    for the document with that id). Null and blank texts form one cluster, and a text shorter than
    a shingle only matches texts with the same words. Rows that share an id are deduplicated,
    keeping the text with the smallest hash. Rows with a null id and all other columns are ignored.
    """
    text = sanitize_text("text")
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        text.alias("text"),
        xxhash64("text").alias("digest"),
        greatest(octet_length("text"), lit(MIN_DOCUMENT_BYTES)).alias("room"),
    )
    signatures = materialize(_compute_signatures(texts, settings))
    # Add a bucket to the key so that digest collisions are not mistaken for exact duplicates.
    keyed_docs = signatures.withColumn("first_bucket", col("buckets")[0])
    dedup_keys = ["digest", "first_bucket"]
    unique_docs = materialize(
        keyed_docs.groupBy(*dedup_keys, "room", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    members = materialize(_group_by_bucket_leader(unique_docs.drop("first_bucket")))
    group_sizes = members.groupBy("leader").agg(
        _n_blocks(F.sum("room"), settings).alias("n_blocks")
    )
    large_groups = materialize(group_sizes.filter("n_blocks > 1"))
    n_large_groups = large_groups.count()
    large_groups = with_join_hint(large_groups, n_large_groups)

    clusters = connected_components(
        _verify_candidates(
            *_assign_initial_tiles(members, large_groups), texts, settings
        )
    )
    if n_large_groups:
        remaining = _assign_remaining_tiles(
            members.join(large_groups, "leader", "left_semi"), clusters, settings
        )
        clusters = connected_components(
            clusters.union(_verify_candidates(*remaining, texts, settings))
        )

    # Join exact duplicates back last, so a skewed key affects only one join, which Spark splits.
    clustered = _with_cluster_id(
        unique_docs.select(*dedup_keys, "doc_id"), "doc_id", clusters
    ).drop("doc_id")
    return keyed_docs.join(clustered, dedup_keys).selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept"
    )
