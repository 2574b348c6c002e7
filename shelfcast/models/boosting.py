"""Level-wise training of regression trees on binned examples, using histograms built in Spark.

Between passes, examples are stored in blocks with one byte per input. MLlib grows the same trees,
but keeps several objects per example on the heap and slows down sharply once they no longer fit.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfcast.models.ensemble import Node, Tree, TreeEnsemble
from shelfcast.schema import SALES

# Every pass copies the blocks several times while transferring them to Python. Blocks and Arrow
# batches this small stay in the CPU cache; with large ones, copying takes longer than aggregating.
BLOCK_EXAMPLES = 2_000
PASS_BATCH_BYTES = 2_000_000

# Above this many tasks, partial sums are merged in a shuffle before the driver collects them.
MAX_COLLECTED_TASKS = 16

# For smaller leaves, computing the histogram directly is faster than deriving it by subtraction
# and verifying it in an extra pass.
MIN_DERIVED_EXAMPLES = 200_000

# Rounding changes a split's squared error by far less than this fraction of the sum of squared
# targets.
ROUNDING_MARGIN = 1e-8

# Filtering down to the examples a pass needs is only worthwhile up to this fraction of a block.
MAX_SELECTED_FRACTION = 0.75

SUMS_SCHEMA = "leaf bigint, task bigint, sums binary"

# The splits from the root to a node, each as (input index, last left bin, whether to go left).
Path = tuple[tuple[int, int, bool], ...]
ROOT: Path = ()


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    """Merge partial sums into one row per leaf, in task order so rounding is deterministic."""
    totals = {}
    for part in parts.sort_by("task").to_pylist():
        totals[part["leaf"]] = totals.get(part["leaf"], 0.0) + np.frombuffer(
            part["sums"]
        )
    rows = [
        {"leaf": leaf, "task": 0, "sums": totals[leaf].tobytes()}
        for leaf in sorted(totals)
    ]
    return pa.Table.from_pylist(rows, parts.schema)


def _assign_leaves(bins: np.ndarray, paths: Sequence[Path]) -> np.ndarray:
    """Return the 1-based index of each example's path among one level's `paths`, or 0 if none."""
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(paths)))
    for leaf_id, path in enumerate(paths, 1):
        matched_ids = np.full_like(leaf_ids, leaf_id)
        for input_idx, last_bin, goes_left in path:
            matched_ids *= (
                bins[input_idx] <= last_bin if goes_left else bins[input_idx] > last_bin
            )
        leaf_ids += matched_ids
    return leaf_ids


@dataclass(frozen=True)
class BinnedExamples:
    """Examples packed many per row of `blocks`, as `bins` (in input-major order) and `sales`."""

    blocks: DataFrame
    n_tasks: int
    n_bins: int

    @classmethod
    def of(cls, examples: DataFrame, n_tasks: int, n_bins: int) -> "BinnedExamples":
        """Pack rows of `bins` and `sales` into blocks, partitioned and sorted by `lot`."""
        block_size = BLOCK_EXAMPLES

        def encode_block(rows: pa.RecordBatch) -> dict[str, bytes]:
            buffer = b"".join(rows["bins"].to_numpy(zero_copy_only=False))
            bins = np.frombuffer(buffer, bin_dtype(n_bins)).reshape(len(rows), -1)
            return {"bins": bins.T.tobytes(), SALES: rows[SALES].to_numpy().tobytes()}

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = range(0, len(batch), block_size)
                blocks = [
                    encode_block(batch.slice(start, block_size)) for start in starts
                ]
                yield pa.RecordBatch.from_pylist(blocks)

        partitioned = (
            examples.repartition(n_tasks, "lot").sortWithinPartitions("lot").drop("lot")
        )
        return cls(
            partitioned.mapInArrow(pack_blocks, f"bins binary, {SALES} binary"),
            n_tasks,
            n_bins,
        )

    def histograms(
        self, model: TreeEnsemble, wanted: Mapping[Path, Sequence[int]]
    ) -> dict[Path, np.ndarray]:
        """Compute each node's target count, sum and sum of squares, by input and bin.

        `wanted` lists the inputs each node needs; other inputs may be left at 0. The target is the
        sales if the model has no trees, and otherwise the negative gradient of its squared loss.
        """
        n_inputs, n_bins = len(model.inputs), self.n_bins
        paths = sorted(wanted, key=len)
        levels = [list(level) for _, level in groupby(paths, len)]
        inputs_by_level = [
            sorted({n for path in level for n in wanted[path]}) for level in levels
        ]
        # Slot 0 collects the examples outside a level's requested nodes and is discarded.
        n_slots = max(map(len, levels)) + 1

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(levels), n_inputs, n_slots * n_bins))
            # Pack each target and its square into a complex number to accumulate both in one step.
            moments = np.zeros(counts.shape, complex)
            for batch in batches:
                flat_blocks = (
                    np.frombuffer(row.as_buffer(), bin_dtype(n_bins))
                    for row in batch["bins"]
                )
                bins = np.hstack([block.reshape(n_inputs, -1) for block in flat_blocks])
                targets = np.hstack(
                    [np.frombuffer(row.as_buffer()) for row in batch[SALES]]
                )
                leaf_ids = np.stack([_assign_leaves(bins, level) for level in levels])
                selected = np.flatnonzero(leaf_ids.any(axis=0))
                if len(selected) <= MAX_SELECTED_FRACTION * len(targets):
                    bins, targets, leaf_ids = (
                        x.take(selected, -1) for x in (bins, targets, leaf_ids)
                    )
                if model.trees:
                    values = dict(zip(model.inputs, bins, strict=True))
                    targets = 2 * (targets - model.predict(values))
                terms = (
                    np.column_stack([targets, targets * targets]).view(complex).ravel()
                )
                for level, offsets in enumerate(leaf_ids.astype(np.intp) * n_bins):
                    for n in inputs_by_level[level]:
                        cells = offsets + bins[n]
                        counts[level, n] += np.bincount(
                            cells, minlength=counts.shape[-1]
                        )
                        np.add.at(moments[level, n], cells, terms)
            sums = np.stack([counts, moments.real, moments.imag], axis=-1)
            sums_by_leaf = [
                leaf_sums.tobytes()
                for level, level_sums in zip(levels, sums, strict=True)
                for leaf_sums in np.hsplit(level_sums, n_slots)[1 : len(level) + 1]
            ]
            task_ids = [TaskContext.get().partitionId()] * len(paths)
            yield pa.record_batch(
                {"leaf": range(len(paths)), "task": task_ids, "sums": sums_by_leaf}
            )

        parts = self.blocks.mapInArrow(aggregate_partition, SUMS_SCHEMA)
        if self.n_tasks > MAX_COLLECTED_TASKS:
            parts = parts.groupBy("leaf").applyInArrow(_merge_partial_sums, SUMS_SCHEMA)
        totals = np.frombuffer(
            bytearray().join(_merge_partial_sums(parts.toArrow())["sums"].to_pylist())
        )
        return dict(zip(paths, totals.reshape(-1, n_inputs, n_bins, 3), strict=True))


def bin_dtype(n_bins: int) -> np.dtype:
    """Return the smallest dtype that can index `n_bins` bins."""
    return np.min_scalar_type(n_bins - 1)


def _variance(sums: np.ndarray) -> np.ndarray:
    count, total, sum_squares = np.moveaxis(sums, -1, 0)
    return (sum_squares - total * total / count) / count


def _make_leaf(sums: np.ndarray) -> Node:
    return Node(leaf_value=float(sums[1] / sums[0]))


def _evaluate_splits(
    histogram: np.ndarray, variance: float, min_leaf_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's variance reduction and child sums, by input and last left bin.

    A split that leaves too few examples in either child has a gain of `-inf`.
    """
    left_sums = histogram.cumsum(axis=1)
    split_sums = np.stack([left_sums, left_sums[:, -1:] - left_sums])
    counts = split_sums[..., 0]
    with np.errstate(all="ignore"):
        weighted_variances = counts / counts.sum(axis=0) * _variance(split_sums)
        gains = variance - weighted_variances[0] - weighted_variances[1]
    return (
        np.where((counts >= max(1, min_leaf_examples)).all(axis=0), gains, -np.inf),
        split_sums,
    )


def _find_best_split(
    histogram: np.ndarray, variance: float, min_leaf_examples: int
) -> tuple[int, int, np.ndarray] | None:
    """Return the best split's input, last left bin and child sums, or None if there is no gain."""
    gains, split_sums = _evaluate_splits(histogram, variance, min_leaf_examples)
    has_gain = gains > 0
    if not has_gain.any():
        return None
    input_idx, last_bin = np.unravel_index(
        np.where(has_gain, gains, 0).argmax(), gains.shape
    )
    return int(input_idx), int(last_bin), split_sums[:, input_idx, last_bin]


def _sibling(path: Path) -> Path:
    input_idx, last_bin, goes_left = path[-1]
    return (*path[:-1], (input_idx, last_bin, not goes_left))


class _NodeHistograms:
    """Cache of the node histograms of one tree, stored in `known`.

    The larger child of a split is `derived` by histogram subtraction (parent minus sibling), so a
    pass can skip most examples. Rounding differs from direct aggregation until `confirm` is called.
    """

    def __init__(self, examples: BinnedExamples, model: TreeEnsemble) -> None:
        self.examples, self.model = examples, model
        self.known: dict[Path, np.ndarray] = {}
        self.derived: list[Path] = []
        self._count({ROOT})

    def _count(self, paths: set[Path]) -> None:
        if missing := sorted(paths - self.known.keys()):
            inputs_by_path = dict.fromkeys(missing, range(len(self.model.inputs)))
            self.known |= self.examples.histograms(self.model, inputs_by_path)

    def totals(self, path: Path) -> np.ndarray:
        """Return the count, sum and sum of squares of a cached node's targets."""
        return self.known[path][0].sum(axis=0)

    def gather(self, leaves: Mapping[Path, np.ndarray]) -> None:
        """Cache the histograms of one level's leaves, given their totals, in at most one pass."""
        sizes = {
            path: sums[0] for path, sums in leaves.items() if path not in self.known
        }
        to_derive = [
            path
            for path, size in sizes.items()
            if size >= MIN_DERIVED_EXAMPLES and 2 * size > self.totals(path[:-1])[0]
        ]
        self._count({_sibling(path) if path in to_derive else path for path in sizes})
        for path in to_derive:
            self.known[path] = self.known[path[:-1]] - self.known[_sibling(path)]
        self.derived += to_derive

    def confirm(self, min_leaf_examples: int) -> None:
        """Recompute derived histograms in one pass, for inputs that could give the best split."""

        def find_candidate_inputs(path: Path) -> list[int]:
            gains = _evaluate_splits(self.known[path], 0.0, min_leaf_examples)[0].max(
                axis=1
            )
            tolerance = ROUNDING_MARGIN * self.totals(ROOT)[2] / self.totals(path)[0]
            is_suboptimal = gains < gains.max() - tolerance
            return np.flatnonzero(~is_suboptimal).tolist()

        inputs_by_path = {path: find_candidate_inputs(path) for path in self.derived}
        for path, recomputed in self.examples.histograms(
            self.model, inputs_by_path
        ).items():
            self.known[path][inputs_by_path[path]] = recomputed[inputs_by_path[path]]
        self.derived = []


def _grow_tree(
    histograms: _NodeHistograms, depth: int, min_leaf_examples: int
) -> tuple[Node, ...]:
    inputs = histograms.model.inputs
    nonempty_bins = [
        np.flatnonzero(counts) for counts in histograms.known[ROOT][:, :, 0]
    ]
    frontier = {ROOT: histograms.totals(ROOT)}
    positions = {ROOT: 0}
    nodes = [_make_leaf(frontier[ROOT])]
    for _ in range(depth):
        histograms.gather(frontier)
        leaves, frontier = frontier, {}
        for path, sums in leaves.items():
            split = _find_best_split(
                histograms.known[path], _variance(sums), min_leaf_examples
            )
            if not split:
                continue
            input_idx, last_bin, split_sums = split
            next_bin = nonempty_bins[input_idx][nonempty_bins[input_idx] > last_bin][0]
            midpoint = int(last_bin + next_bin) // 2
            nodes[positions[path]] = Node(
                *inputs[input_idx], midpoint, len(nodes), len(nodes) + 1
            )
            for goes_left, child_sums in zip((True, False), split_sums, strict=True):
                if abs(_variance(child_sums)) >= np.finfo(float).eps:
                    child = (*path, (input_idx, last_bin, goes_left))
                    frontier[child], positions[child] = child_sums, len(nodes)
                nodes.append(_make_leaf(child_sums))
    return tuple(nodes)


def fit_next_tree(
    examples: BinnedExamples, model: TreeEnsemble, depth: int, min_leaf_examples: int
) -> tuple[Node, ...]:
    """Fit a tree to the pseudo-residuals of `model`, with bin indices as thresholds.

    The tree is regrown until it depends only on directly aggregated sums, so histogram subtraction
    never changes the result.
    """
    histograms = _NodeHistograms(examples, model)
    nodes = _grow_tree(histograms, depth, min_leaf_examples)
    while histograms.derived:
        histograms.confirm(min_leaf_examples)
        nodes = _grow_tree(histograms, depth, min_leaf_examples)
    return nodes
