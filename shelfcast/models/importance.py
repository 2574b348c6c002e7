"""Exact permutation importance of a model's inputs, computed without cross-joining examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from shelfcast.models.arrays import lists_to_numpy
from shelfcast.models.ensemble import InputValues, ModelInput, TreeEnsemble
from shelfcast.operators.lags import feature_vector
from shelfcast.schema import SALES

INTERVAL_STATS_SCHEMA = (
    "feature string, lag_periods long, interval long, n_inside long, "
    "base_error double, moved_error double"
)


def _compute_interval_stats(
    model: TreeEnsemble,
    model_input: ModelInput,
    values: InputValues,
    residuals: np.ndarray,
) -> pa.RecordBatch:
    """Compute the example count and squared errors for each threshold interval of one input.

    `moved_error` is the total squared error with the input set to that interval in every example.
    """
    affected_trees = [
        tree
        for tree in model.trees
        if any(node.input == model_input for node in tree.nodes)
    ]
    thresholds = {
        node.threshold
        for tree in affected_trees
        for node in tree.nodes
        if node.input == model_input
    }
    bounds = np.array([*sorted(thresholds), np.inf])
    baseline = sum(tree.predict(values) for tree in affected_trees)
    errors = []
    for bound in bounds:
        perturbed = sum(
            tree.predict({**values, model_input: bound}) for tree in affected_trees
        )
        errors.append(np.square(residuals - (perturbed - baseline)).sum())
    return pa.record_batch(
        {
            "feature": pa.repeat(model_input[0], len(bounds)),
            "lag_periods": pa.repeat(model_input[1], len(bounds)),
            "interval": np.arange(len(bounds)),
            "n_inside": np.bincount(
                np.searchsorted(bounds, values[model_input]), minlength=len(bounds)
            ),
            "base_error": np.full(len(bounds), np.square(residuals).sum()),
            "moved_error": errors,
        }
    )


def permutation_importance(examples: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute, per input, the baseline MSE and the expected MSE when only that input is permuted.

    Trees distinguish an input's values only by the threshold interval they fall in. The mean over
    all pairs of examples therefore equals the error with every example moved into an interval,
    weighted by each interval's share of examples. Errors and weights are computed in a single pass.
    """

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = dict(
                zip(model.inputs, lists_to_numpy(batch["inputs"]), strict=True)
            )
            residuals = batch[SALES].to_numpy() - model.predict(values)
            yield from (
                _compute_interval_stats(model, model_input, values, residuals)
                for model_input in model.inputs
            )

    def build_mse_expr(error_col: str) -> str:
        return f"sum(n_inside * {error_col}) / pow(sum(n_inside), 2)"

    return (
        examples.select(feature_vector().alias("inputs"), SALES)
        .mapInArrow(compute_partial_stats, INTERVAL_STATS_SCHEMA)
        .groupBy("feature", "lag_periods", "interval")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_inside", "base_error", "moved_error")
            )
        )
        .groupBy("feature", expr("int(lag_periods) AS lag_periods"))
        .agg(
            F.sum("n_inside").alias("n_examples"),
            expr(f"{build_mse_expr('base_error')} AS base_mse"),
            expr(f"{build_mse_expr('moved_error')} AS shuffled_mse"),
        )
        .withColumn("importance", try_divide("shuffled_mse", "base_mse"))
    )
