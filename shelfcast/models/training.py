"""Train gradient-boosted trees and convert MLlib models to the stored model format."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, xxhash64

from shelfcast.frequency import Frequency
from shelfcast.models.arrays import lists_to_numpy
from shelfcast.models.boosting import (
    PASS_BATCH_BYTES,
    BinnedExamples,
    bin_dtype,
    fit_next_tree,
)
from shelfcast.models.ensemble import ModelInput, Node, Tree, TreeEnsemble, model_inputs
from shelfcast.models.scoring import one_step_prediction
from shelfcast.operators.lags import feature_vector
from shelfcast.runtime import (
    arrow_batches_of,
    cached,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from shelfcast.schema import SALES

# The training task count depends on the number of examples, never on the cluster size.
MIN_TASKS = 8
MAX_TASK_EXAMPLES = 1_000_000

# MLlib samples maxBins squared examples to find split candidates. This limit is high enough
# for it to see every precomputed bin without merging any.
MLLIB_BIN_LIMIT = 2**15

PACKED_SCHEMA = (
    f"n_examples bigint, n_bytes bigint, inputs binary, {SALES} binary, lots binary"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for boosting with squared loss, independent of the dataset size.

    Each feature is discretized into at most `max_bins` quantile bins, using a hash-based sample of
    about `bin_sample` examples. `min_leaf_examples` prevents overfitting to a few bulk orders.
    """

    n_trees: int = 10
    tree_depth: int = 5
    step_size: float = 0.25
    max_bins: int = 64
    bin_sample: int = 20_000
    min_leaf_examples: int = 25

    def regressor(self) -> GBTRegressor:
        """Return an MLlib estimator that trains the same trees when features are bin indices."""
        return GBTRegressor(
            labelCol=SALES,
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.tree_depth,
            stepSize=self.step_size,
            maxBins=MLLIB_BIN_LIMIT,
            minInstancesPerNode=self.min_leaf_examples,
        )


def rmse(prediction: Column) -> Column:
    """Return an aggregate for the root mean squared error of `prediction` against `sales`."""
    return sqrt(avg(F.pow(col(SALES) - prediction, 2)))


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.arange(1, max_bins) * len(values) / max_bins
        lower_idx = np.unique(
            np.searchsorted(np.cumsum(counts), quantiles).clip(max=lower_idx[-1])
        )
    return distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2


def _pack_examples(examples: DataFrame) -> DataFrame:
    """Materialize the examples and their row hashes, packed as one row per Arrow batch.

    Compressing a batch's features as a single buffer is much faster than encoding each value.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = lists_to_numpy(batch["inputs"])
            packed_row = {
                "n_examples": len(batch),
                "n_bytes": inputs.nbytes,
                "inputs": pa.compress(inputs, "zstd", asbytes=True),
                SALES: batch[SALES].to_numpy(zero_copy_only=False).tobytes(),
                "lots": batch["lot"].to_numpy().tobytes(),
            }
            yield pa.RecordBatch.from_pylist([packed_row])

    hashed_df = examples.select(
        feature_vector().alias("inputs"), SALES, xxhash64("*").alias("lot")
    )
    return materialize(hashed_df.mapInArrow(pack_batches, PACKED_SCHEMA), "zstd")


def _unpack_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the features, sales and hashes of each packed row, with examples on the last axis."""
    for batch in batches:
        for n_examples, n_bytes, inputs, sales, hashes in zip(*batch.columns):
            values = np.frombuffer(
                pa.decompress(inputs.as_buffer(), n_bytes.as_py(), "zstd")
            )
            yield (
                values.reshape(-1, n_examples.as_py()),
                np.frombuffer(sales.as_py()),
                np.frombuffer(hashes.as_py(), np.int64),
            )


def _sample_inputs(packed_df: DataFrame, fraction: float) -> np.ndarray:
    """Return the features of approximately `fraction` of the examples, sampled by hash."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for inputs, _, hashes in _unpack_examples(batches):
            sampled_inputs = inputs[:, hashes.view(np.uint64) >> 11 < fraction * 2**53]
            if sampled_inputs.size:
                yield pa.record_batch({"inputs": sampled_inputs.T.tolist()})

    sample = packed_df.mapInArrow(sample_batches, "inputs array<double>").toArrow()
    return lists_to_numpy(sample["inputs"].combine_chunks())


def _bin_examples(
    packed_df: DataFrame, n_examples: int, settings: BoostingSettings
) -> tuple[BinnedExamples, list[np.ndarray]]:
    """Discretize the features and return the binned examples with each feature's bin edges.

    Binning, partitioning and row order depend only on the data, so training is reproducible.
    """
    sample = _sample_inputs(packed_df, settings.bin_sample / n_examples)
    edges = [_bin_edges(values, settings.max_bins) for values in sample]

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for inputs, sales, hashes in _unpack_examples(batches):
            bins_by_feature = list(map(np.searchsorted, edges, inputs))
            bin_indices = np.array(bins_by_feature, bin_dtype(settings.max_bins)).T
            buffers = [None, pa.py_buffer(bin_indices.tobytes())]
            rows = pa.Array.from_buffers(
                pa.binary(bin_indices[0].nbytes), len(bin_indices), buffers
            )
            yield pa.record_batch(
                {"bins": rows.cast(pa.binary()), SALES: sales, "lot": hashes}
            )

    binned_df = packed_df.mapInArrow(
        assign_bins, f"bins binary, {SALES} double, lot bigint"
    )
    n_tasks = max(MIN_TASKS, ceil(n_examples / MAX_TASK_EXAMPLES))
    return BinnedExamples.of(binned_df, n_tasks, settings.max_bins), edges


def _restore_raw_thresholds(
    model: TreeEnsemble, edges: Sequence[np.ndarray]
) -> TreeEnsemble:
    """Replace each split threshold (the last bin index that goes left) with that bin's edge."""
    edges_by_input = dict(zip(model.inputs, edges, strict=True))

    def restore_threshold(node: Node) -> Node:
        if node.is_leaf:
            return node
        return node._replace(
            threshold=float(edges_by_input[node.input][int(node.threshold)])
        )

    trees = (
        Tree(tree.weight, tuple(map(restore_threshold, tree.nodes)))
        for tree in model.trees
    )
    return replace(model, trees=tuple(trees))


def fit_models(
    examples: DataFrame, frequency: Frequency, candidates: Sequence[BoostingSettings]
) -> list[TreeEnsemble]:
    """Fit one model per candidate concurrently, or return an empty list if `examples` is empty.

    All models train on the full data with the first candidate's bins. The examples are read once.
    """
    spark = examples.sparkSession
    packed_df = _pack_examples(examples)
    n_examples = packed_df.agg(F.sum("n_examples")).first()[0]
    if not n_examples:
        return []
    binned, edges = _bin_examples(packed_df, n_examples, candidates[0])

    def fit(settings: BoostingSettings) -> TreeEnsemble:
        model = TreeEnsemble(frequency.sales_lags, trees=())
        for _ in range(settings.n_trees):
            nodes = fit_next_tree(
                binned, model, settings.tree_depth, settings.min_leaf_examples
            )
            tree = Tree(settings.step_size if model.trees else 1.0, nodes)
            model = replace(model, trees=(*model.trees, tree))
        return _restore_raw_thresholds(model, edges)

    with cached(binned.blocks, StorageLevel.DISK_ONLY) as blocks:
        blocks.count()
        with arrow_batches_of(spark, PASS_BATCH_BYTES):
            return map_concurrently(spark, fit, candidates)


def fit_model(
    examples: DataFrame, frequency: Frequency, settings: BoostingSettings
) -> TreeEnsemble | None:
    """Fit one model on all `examples`, or return None if there are none."""
    return next(iter(fit_models(examples, frequency, [settings])), None)


def validation_errors(
    train_df: DataFrame,
    validation_df: DataFrame,
    frequency: Frequency,
    depths: Sequence[int],
    tree_counts: Sequence[int],
) -> dict[tuple[int, int], float | None]:
    """Return the validation RMSE per (depth, tree count), with None values if either set is empty.

    Boosting is additive, so one model is fitted per depth and truncated to each tree count.
    """
    param_grid = list(product(depths, tree_counts))
    full_models = fit_models(
        train_df, frequency, [BoostingSettings(max(tree_counts), d) for d in depths]
    )
    if not full_models:
        return dict.fromkeys(param_grid)
    models = (
        replace(model, trees=model.trees[:n])
        for model, n in product(full_models, tree_counts)
    )
    errors = validation_df.agg(
        *(rmse(one_step_prediction(model)) for model in models)
    ).first()
    return dict(zip(param_grid, errors, strict=True))


def _node_from_mllib(node_data: Row, inputs: list[ModelInput]) -> Node:
    if node_data.leftChild < 0:
        return Node(leaf_value=node_data.prediction)
    (threshold,) = node_data.split.leftCategoriesOrThreshold
    return Node(
        *inputs[node_data.split.featureIndex],
        threshold,
        node_data.leftChild,
        node_data.rightChild,
    )


def from_mllib(
    spark: SparkSession, fitted: GBTRegressionModel, frequency: Frequency
) -> TreeEnsemble:
    """Convert an MLlib model via its saved files, since PySpark does not expose tree nodes."""
    model_path = new_scratch_path(spark, "fitted")
    fitted.save(model_path)
    inputs = model_inputs(frequency.sales_lags)
    nodes = defaultdict(dict)
    for row in spark.read.parquet(f"{model_path}/data").collect():
        nodes[row.treeID][row.nodeData.id] = _node_from_mllib(row.nodeData, inputs)
    trees = (
        Tree(weight, tuple(node for _, node in sorted(nodes[tree_id].items())))
        for tree_id, weight in enumerate(fitted.treeWeights)
    )
    return TreeEnsemble(frequency.sales_lags, tuple(trees))
