"""Data structures and batch prediction for boosted-tree models.

Trees are evaluated with NumPy inside Spark tasks. Expressed as SQL, even a small ensemble
generates a method too large for the JVM to compile, and planning time grows with every tree.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.schema import COVARIATES, SALES

# A series column and its lag, in periods before the predicted date.
ModelInput = tuple[str, int]
InputValues = Mapping[ModelInput, np.ndarray]


def model_inputs(sales_lags: Sequence[int]) -> list[ModelInput]:
    """Return all inputs in feature order: sales lags, current covariates, previous covariates."""
    lagged_sales = [(SALES, lag) for lag in sales_lags]
    return lagged_sales + [(name, lag) for lag in (0, 1) for name in COVARIATES]


class Node(NamedTuple):
    """A tree node. Leaves set only `leaf_value`; splits send values <= `threshold` left."""

    feature: str | None = None
    lag_periods: int | None = None
    threshold: float | None = None
    left_pos: int | None = None
    right_pos: int | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether the node is a leaf."""
        return self.feature is None

    @property
    def input(self) -> ModelInput:
        """The (feature, lag) pair that the node splits on."""
        return self.feature, self.lag_periods


class Tree(NamedTuple):
    """A weighted regression tree whose root is its first node."""

    weight: float
    nodes: tuple[Node, ...]

    def predict(self, values: InputValues) -> np.ndarray:
        """Return the weighted leaf value for each row."""
        position_type = np.min_scalar_type(-len(self.nodes)).type

        def find_leaf_positions(position: int) -> np.ndarray:
            node = self.nodes[position]
            if node.is_leaf:
                return position_type(position)
            # Branchless selection on narrow integers vectorizes; row-by-row traversal does not.
            left = find_leaf_positions(node.left_pos)
            right = find_leaf_positions(node.right_pos)
            return right + (values[node.input] <= node.threshold) * (left - right)

        leaf_values = (
            np.array([node.leaf_value or 0.0 for node in self.nodes]) * self.weight
        )
        return leaf_values.take(find_leaf_positions(0))


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble shared by all series of a given frequency."""

    sales_lags: tuple[int, ...]
    trees: tuple[Tree, ...]

    def __post_init__(self) -> None:
        unknown = set(self.split_inputs) - set(self.inputs)
        if unknown:
            raise ValueError(
                f"The model reads inputs that no example has: {sorted(unknown)}"
            )

    @property
    def inputs(self) -> list[ModelInput]:
        """All available inputs, in feature order."""
        return model_inputs(self.sales_lags)

    @property
    def split_inputs(self) -> list[ModelInput]:
        """The inputs used in at least one split."""
        nodes = (node for tree in self.trees for node in tree.nodes)
        return sorted({node.input for node in nodes if not node.is_leaf})

    def predict(self, values: InputValues) -> np.ndarray:
        """Predict from one array per input. The arrays broadcast against each other."""
        total = np.zeros(
            np.broadcast_shapes(*{column.shape for column in values.values()})
        )
        for tree in self.trees:
            total += tree.predict(values)
        return total

    def predict_next(
        self,
        sales: Sequence[np.ndarray],
        previous: Sequence[np.ndarray],
        current: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Predict the period after `sales`, given its `previous` and `current` covariates."""
        lagged = [sales[-lag] for lag in self.sales_lags]
        return self.predict(
            dict(zip(self.inputs, [*lagged, *current, *previous], strict=True))
        )

    def roll_forward(
        self, history: Sequence[np.ndarray], covariates: Sequence[Sequence[np.ndarray]]
    ) -> list[np.ndarray]:
        """Forecast recursively, feeding each prediction back in as lagged sales.

        `covariates` must start at the last period of `history`.
        """
        sales = list(history)
        for previous, current in zip(covariates, covariates[1:]):
            sales.append(self.predict_next(sales, previous, current))
        return sales[len(history) :]
