"""Exact Shapley values for the change between two predictions.

A leaf is reached when every input on its path satisfies its split conditions. When two rows are
mixed, each input must therefore come from the current row, must come from the previous row, or may
come from either. This cooperative game has a closed-form solution, so the cost is linear in the
number of leaves (Lundberg et al., "From local explanations to global understanding", 2020).
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode

from shelfcast.functions.numbers import snap_to_zero
from shelfcast.models.arrays import numpy_to_lists, lists_to_numpy
from shelfcast.models.ensemble import InputValues, Tree, TreeEnsemble
from shelfcast.schema import DATE, SERIES_KEY


def _iter_leaves(
    tree: Tree, pairs: InputValues, position: int, masks: InputValues
) -> Iterator[tuple[float, InputValues]]:
    """Yield each leaf's weighted value and a mask for each input on its path.

    A mask indicates whether the previous and current values satisfy that input's split conditions.
    """
    node = tree.nodes[position]
    if node.is_leaf:
        yield tree.weight * node.leaf_value, masks
        return
    goes_left = pairs[node.input] <= node.threshold
    mask = masks.get(node.input, True)
    yield from _iter_leaves(
        tree, pairs, node.left_pos, {**masks, node.input: mask & goes_left}
    )
    yield from _iter_leaves(
        tree, pairs, node.right_pos, {**masks, node.input: mask & ~goes_left}
    )


def shapley_values(
    model: TreeEnsemble, previous: np.ndarray, current: np.ndarray
) -> np.ndarray:
    """Compute how much each of `model.split_inputs` contributes to each row's prediction change."""
    pairs = dict(zip(model.inputs, np.stack([previous, current], axis=1), strict=True))
    totals = {name: np.zeros(current.shape[-1]) for name in model.split_inputs}
    # Shapley weights: the probability that, in a random permutation, a given one of `a` inputs
    # comes after the other `a - 1` and before `b` further inputs.
    counts = range(len(totals) + 1)
    weights = np.array(
        [[1 / (a * comb(a + b, a)) if a else 0.0 for b in counts] for a in counts]
    )
    for tree in model.trees:
        for leaf_value, masks in _iter_leaves(tree, pairs, 0, {}):
            reachable_value = leaf_value * np.all(
                [prev | curr for prev, curr in masks.values()], axis=0
            )
            n_curr_only = sum(curr & ~prev for prev, curr in masks.values())
            n_prev_only = sum(prev & ~curr for prev, curr in masks.values())
            for name, (prev, curr) in masks.items():
                totals[name] += (
                    reachable_value * (curr & ~prev) * weights[n_curr_only, n_prev_only]
                )
                totals[name] -= (
                    reachable_value * (prev & ~curr) * weights[n_prev_only, n_curr_only]
                )
    return np.stack(list(totals.values()))


def explain_changes(crossings: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row per crossing and split input, with its Shapley value as `contribution`."""

    @arrow_udf("array<double>")
    def compute_contributions(previous: pa.Array, current: pa.Array) -> pa.Array:
        return numpy_to_lists(
            shapley_values(model, lists_to_numpy(previous), lists_to_numpy(current)),
            like=current,
        )

    def lookup_by_input(values: list, element_type: str) -> Column:
        return lit(values).cast(f"array<{element_type}>")[col("input_no")]

    inputs = model.split_inputs
    position = lookup_by_input([model.inputs.index(name) for name in inputs], "int")
    contributions = (
        compute_contributions("previous", "current")
        if inputs
        else array().cast("array<double>")
    )
    return crossings.select(
        "*", posexplode(contributions).alias("input_no", "contribution")
    ).select(
        *SERIES_KEY,
        lookup_by_input([feature for feature, _ in inputs], "string").alias("feature"),
        lookup_by_input([lag for _, lag in inputs], "int").alias("lag_periods"),
        DATE,
        col("previous")[position].alias("previous_value"),
        col("current")[position].alias("current_value"),
        snap_to_zero(col("contribution")).alias("contribution"),
    )
