"""Find near-duplicate embeddings with an exact similarity join using pivot-based partitioning.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the
*radius*. Each vector's home cell is the Voronoi cell of its nearest pivot. By the triangle
inequality, it can only have a neighbour in another cell if it lies within the radius of their
boundary, so it is replicated only to those cells.

Vectors within half the threshold angle of their pivot form a separate *core* cell. The triangle
inequality guarantees that they all match each other, so their links are counted without pairwise
comparison and a dense cluster of near duplicates takes linear time.

The join is exact for any choice of pivots, but pruning depends on the data: uniformly distributed
high-dimensional vectors lie near every boundary, which makes the cost quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, xxhash64

from shelfcast.llm.arrays import (
    sizes_to_bounds,
    mix64,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
)
from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.llm.learning import sample_by_lowest_hash
from shelfcast.runtime import materialize

# Bounds are widened by this tolerance so rounding errors cannot drop a matching pair.
FLOAT_TOLERANCE = 1e-7
MATRIX_CELLS = 2**20
MEMBER_COLUMNS = ["vec_id", "n_copies", "embedding"]
LINKED_MEMBERS_SCHEMA = "node long, root long, n_links long"
# A block's vectors are HOME in its first tile (compared with each other and with VISITOR rows)
# and HOST in its other tiles (compared with VISITOR rows only). Core blocks are always HOST.
HOME, HOST, VISITOR = range(3)
VALID_EMBEDDING_SQL = """forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
    AND exists(embedding, x -> x != 0)"""


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by exact powers of 2 to avoid overflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    dimensions = pc.list_value_length(batch["embedding"])
    for dimension in pc.unique(dimensions).to_pylist():
        yield dimension, batch.filter(pc.equal(dimensions, dimension))


def _is_core(cell_ids: np.ndarray) -> np.ndarray:
    return cell_ids % 2 == 1


class CellStats(NamedTuple):
    """Per-cell counts of home vectors, visitors and home vectors with duplicates, plus min id."""

    n_home: np.ndarray
    n_near: np.ndarray
    n_copies: np.ndarray
    first_id: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The pivots and first cell id for each embedding dimension.

    Each pivot has two consecutive cell ids: an even one for its outer cell, then its core.
    """

    pivots: dict[int, np.ndarray]
    first_cell: dict[int, int]
    count: int
    min_cosine: float

    @classmethod
    def around_sample(
        cls, vectors: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
    ):
        """Sample about one pivot per `cell_rows` vectors, with no two pivots within the radius."""
        counts_by_dim = dict(vectors.groupBy(size("embedding")).count().collect())
        n_vectors = sum(counts_by_dim.values())
        n_pivots = min(max_pivots, n_vectors // cell_rows + 1)
        sample = sample_by_lowest_hash(
            vectors.withColumn("lot", xxhash64("vec_id")), n_pivots, n_vectors
        )
        pivots = {
            dimension: np.eye(1, dimension) for dimension in sorted(counts_by_dim)
        }
        for dimension, rows in _split_by_dimension(sample.toArrow()):
            candidates = _l2_normalize(_to_scaled_matrix(rows["embedding"]))
            is_close = np.tril(
                candidates @ candidates.T >= min_cosine - FLOAT_TOLERANCE, k=-1
            )
            pivots[dimension] = candidates[~is_close.any(axis=1)]
        *cell_offsets, n_cells = sizes_to_bounds(
            [2 * len(matrix) for matrix in pivots.values()]
        ).tolist()
        return cls(
            pivots, dict(zip(pivots, cell_offsets, strict=True)), n_cells, min_cosine
        )

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield rows, their home cells, and parallel arrays of row indices and cells to probe.

        Core vectors only probe other cores. Pairs of a core vector and an outer-cell vector are
        found when the latter probes the core.
        """
        radius = np.sqrt(2 - 2 * self.min_cosine)
        angle = np.arccos(self.min_cosine)
        core_cosine = np.cos(angle / 2) + FLOAT_TOLERANCE
        near_core_cosine = np.cos(min(1.5 * angle, np.pi)) - FLOAT_TOLERANCE
        pivot_distances = {
            n: np.sqrt(np.maximum(0, 2 - 2 * p @ p.T)) for n, p in self.pivots.items()
        }
        for dimension, rows in (
            group for batch in batches for group in _split_by_dimension(batch)
        ):
            pivots = self.pivots[dimension]
            cell_offset = self.first_cell[dimension]
            for chunk in batch_slices(np.full(len(rows), len(pivots)), MATRIX_CELLS):
                cosines = (
                    _l2_normalize(_to_scaled_matrix(rows["embedding"][chunk]))
                    @ pivots.T
                )
                nearest = cosines.argmax(axis=1)
                max_cosine = cosines.max(axis=1, keepdims=True)
                # Distance to a cell boundary = cosine difference / distance between the pivots.
                is_near = (
                    max_cosine - cosines
                    <= radius * pivot_distances[dimension][nearest] + FLOAT_TOLERANCE
                )
                in_core = max_cosine >= core_cosine
                is_own_core = in_core & (nearest[:, None] == np.arange(len(pivots)))
                probe_masks = (
                    is_near & ~in_core,
                    is_near & (cosines >= near_core_cosine) & ~is_own_core,
                )
                probe_rows, probe_cells = np.nonzero(
                    np.dstack(probe_masks).reshape(len(cosines), -1)
                )
                yield rows[chunk], cell_offset + 2 * nearest + in_core[
                    :, 0
                ], probe_rows, cell_offset + probe_cells

    def loads(self, vectors: DataFrame) -> CellStats:
        """Compute per-cell statistics. Collects one row per cell to the driver."""

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_home, n_near, n_copies = np.zeros((3, self.count), np.int64)
            min_id = np.full(self.count, np.iinfo(np.int64).max)
            for rows, home_cells, _, probe_cells in self.locate(batches):
                n_home += np.bincount(home_cells, minlength=self.count)
                n_near += np.bincount(probe_cells, minlength=self.count)
                np.add.at(n_copies, home_cells, rows["n_copies"].to_numpy())
                np.minimum.at(min_id, home_cells, rows["vec_id"].to_numpy())
            partial_stats = CellStats(n_home, n_near, n_copies, min_id)
            yield pa.record_batch(
                {"cell": np.arange(self.count), **partial_stats._asdict()}
            )

        schema = "cell long, n_home long, n_near long, n_copies long, first_id long"
        agg_exprs = (
            F.sum("n_home"),
            F.sum("n_near"),
            F.sum("n_copies"),
            F.min("first_id"),
        )
        stats_df = (
            vectors.mapInArrow(compute_partial_stats, schema)
            .groupBy("cell")
            .agg(*agg_exprs)
        )
        stats = np.zeros((len(agg_exprs), self.count), np.int64)
        for cell, *values in stats_df.collect():
            stats[:, cell] = values
        return CellStats(*stats)


def _core_links(vectors: DataFrame, index: PivotIndex, stats: CellStats) -> DataFrame:
    """Return each core vector's in-core link count and its core's min id, skipping singletons."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, home_cells, _, _ in index.locate(batches):
            n_links = stats.n_copies[home_cells] - rows["n_copies"].to_numpy()
            members = {
                "node": rows["vec_id"],
                "root": stats.first_id[home_cells],
                "n_links": n_links,
            }
            yield pa.record_batch(members).filter(_is_core(home_cells) & (n_links > 0))

    return vectors.mapInArrow(count_links, LINKED_MEMBERS_SCHEMA)


def assign_tiles(
    vectors: DataFrame, index: PivotIndex, stats: CellStats, cell_rows: int
) -> DataFrame:
    """Replicate vectors to tiles so each pair within the radius is compared in exactly one tile.

    Pairs within the same core are excluded. Large cells are split into blocks, and a block's
    visitors are distributed across tiles that each contain the whole block. For any two blocks,
    only one sends visitors to the other.
    """
    n_blocks = -(-stats.n_home // (2 * cell_rows))
    block_offsets = sizes_to_bounds(n_blocks)
    n_tiles = np.repeat(-(-stats.n_near // (8 * cell_rows)), n_blocks)
    tile_offsets = sizes_to_bounds(n_tiles)

    def replicate_rows(
        rows: pa.RecordBatch, indices: np.ndarray, tiles: np.ndarray, roles: np.ndarray
    ):
        for chunk in batch_slices(
            np.full(len(indices), len(rows["embedding"][0])), MATRIX_CELLS
        ):
            replicas = rows.take(indices[chunk]).append_column(
                "tile", pa.array(tiles[chunk])
            )
            yield replicas.append_column("role", pa.array(roles[chunk], pa.int8()))

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, home_cells, probe_rows, probe_cells in index.locate(batches):
            hashes = (mix64(rows["vec_id"].to_numpy()) >> 1).view(np.int64)
            home_blocks = block_offsets[home_cells] + hashes % n_blocks[home_cells]
            home_rows = sizes_to_group_ids(n_tiles[home_blocks])
            home_tiles = concat_ranges(tile_offsets[home_blocks], n_tiles[home_blocks])
            is_host = (concat_ranges(0, n_tiles[home_blocks]) > 0) | _is_core(
                home_cells[home_rows]
            )
            yield from replicate_rows(
                rows, home_rows, home_tiles, np.where(is_host, HOST, HOME)
            )
            is_outer_to_core = _is_core(probe_cells) & ~_is_core(home_cells[probe_rows])
            for chunk in batch_slices(n_blocks[probe_cells], MATRIX_CELLS):
                visitor_rows = np.repeat(
                    probe_rows[chunk], n_blocks[probe_cells[chunk]]
                )
                target_blocks = concat_ranges(
                    block_offsets[probe_cells[chunk]], n_blocks[probe_cells[chunk]]
                )
                block_delta = target_blocks - home_blocks[visitor_rows]
                should_send = np.where(
                    block_delta % 2, block_delta > 0, block_delta < 0
                )
                should_send |= np.repeat(
                    is_outer_to_core[chunk], n_blocks[probe_cells[chunk]]
                )
                visitor_rows = visitor_rows[should_send]
                target_blocks = target_blocks[should_send]
                tiles = (
                    tile_offsets[target_blocks]
                    + (hashes[visitor_rows] >> 31) % n_tiles[target_blocks]
                )
                yield from replicate_rows(
                    rows, visitor_rows, tiles, np.full(len(tiles), VISITOR)
                )

    return vectors.mapInArrow(
        route_to_tiles, f"{vectors.schema.toDDL()}, tile long, role byte"
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and local connected component root of each linked vector in a tile."""
    tile = tile.sort_by([("role", "ascending"), ("vec_id", "ascending")])
    roles = tile["role"].to_numpy()
    n_home = np.count_nonzero(roles != VISITOR)
    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"])
    unit_vectors = _l2_normalize(vectors)
    squared_norms = (vectors * vectors).sum(axis=1)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for chunk in batch_slices(np.full(len(tile), n_home), MATRIX_CELLS):
        cosines = unit_vectors[chunk] @ unit_vectors[: min(n_home, chunk.stop)].T
        candidates = np.flatnonzero(cosines >= min_cosine - FLOAT_TOLERANCE)
        left, right = np.divmod(candidates, max(1, cosines.shape[1]))
        left += chunk.start
        is_link = (right < left) & (roles[left] != HOST)
        # Recompute borderline pairs individually, since matrix product rounding varies with shape.
        borderline = np.flatnonzero(
            is_link & (cosines.flat[candidates] < min_cosine + FLOAT_TOLERANCE)
        )
        dots = (vectors[left[borderline]] * vectors[right[borderline]]).sum(axis=1)
        is_link[borderline] = (
            dots
            / np.sqrt(
                squared_norms[left[borderline]] * squared_norms[right[borderline]]
            )
            >= min_cosine
        )
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = local_connected_components(len(tile), roots[left], roots[right])[roots]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    members = pa.table({"node": ids, "root": min_ids[roots], "n_links": n_links})
    return members.filter(n_links > 0)


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int = 4096,
    max_pivots: int = 2048,
) -> DataFrame:
    """Find connected components of rows linked by `embedding` cosine similarity >= `min_cosine`.

    Identical vectors are deduplicated before the join and weighted by their count. Each task holds
    a small multiple of `cell_rows` vectors and emits link counts and a spanning forest rather than
    pairs. Neither `cell_rows` nor `max_pivots` affects the result.

    Returns one row per `vec_id` with `n_links` (number of direct neighbours), `component_id` (the
    minimum id in the component) and `kept` (true for that id). Vectors that are null, empty or
    zero, or contain null or non-finite values, have no links. Vectors of different dimensions are
    never linked. Rows with the same id are deduplicated, keeping the lexicographically smallest
    valid vector. Rows with a null id and all other columns are ignored.
    """
    rows = materialize(
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr(f"min(IF({VALID_EMBEDDING_SQL}, embedding, NULL)) AS embedding"))
    )
    valid_df = rows.filter("embedding IS NOT NULL")
    vector_counts = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
    )
    distinct_vectors = materialize(vector_counts.select(*MEMBER_COLUMNS))
    index = PivotIndex.around_sample(
        distinct_vectors, min_cosine, cell_rows, max_pivots
    )
    stats = index.loads(distinct_vectors)
    local_components = materialize(
        assign_tiles(distinct_vectors, index, stats, cell_rows)
        .groupBy("tile")
        .applyInArrow(lambda tile: _join_tile(tile, min_cosine), LINKED_MEMBERS_SCHEMA)
        .union(_core_links(distinct_vectors, index, stats))
    )
    degrees = local_components.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = degrees.join(
        connected_components(local_components.select("node", "root")), "node", "left"
    )
    components = distinct_vectors.join(
        materialize(nodes), expr("vec_id = node"), "left"
    ).selectExpr(
        *MEMBER_COLUMNS,
        "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )
    output_cols = ["vec_id", "n_links", "component_id"]
    unique_df = components.filter("n_copies = 1").select(*output_cols)
    duplicates_df = valid_df.join(
        components.filter("n_copies > 1").drop("vec_id"), "embedding"
    ).select(*output_cols)
    invalid_df = rows.filter("embedding IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        unique_df.union(duplicates_df)
        .union(invalid_df)
        .withColumn("kept", expr("vec_id = component_id"))
    )
