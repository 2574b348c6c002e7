"""Test scoring, attribution and price search against brute-force reference implementations."""

from itertools import combinations, product
from math import comb
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.frequency import DAILY, FREQUENCIES
from shelfcast.models.attribution import shapley_values
from shelfcast.models.ensemble import Node, Tree, TreeEnsemble, model_inputs
from shelfcast.models.pricing import PriceSearch, search_price_paths
from shelfcast.operators.lags import INPUT_COLUMNS
from shelfcast.plans.evaluation import explain_forecasts, feature_importance
from shelfcast.plans.planning import optimize_price_path
from shelfcast.schema import (
    CODE,
    COVARIATES,
    DATE,
    FREQUENCY,
    PRICE,
    ROLLING_PRICE_WINDOWS,
    SALES,
    SITE,
)
from shelfcast.workspace import Workspace
from tests.comparing import group_records, run_reference_query

LAGS = (1, 3)
SPLIT_INPUTS = [
    (SALES, 1),
    (SALES, 3),
    (PRICE, 0),
    (PRICE, 1),
    ("base_price_rolling_3", 0),
]


@st.composite
def trees(draw):
    n_splits = draw(st.integers(1, 9))
    splits = [
        Node(
            *draw(st.sampled_from(SPLIT_INPUTS)),
            draw(st.integers(7, 12)),
            2 * n + 1,
            2 * n + 2,
        )
        for n in range(n_splits)
    ]
    leaves = [
        Node(leaf_value=draw(st.integers(-4, 20)) / 2) for _ in range(n_splits + 1)
    ]
    return Tree(draw(st.sampled_from([0.5, 1.0])), (*splits, *leaves))


models = st.lists(trees(), min_size=1, max_size=4).map(
    lambda tree_list: TreeEnsemble(LAGS, tuple(tree_list))
)
generators = st.integers(0, 999).map(np.random.default_rng)
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=40
)


def reference_predict(model, vector):
    values = dict(zip(model.inputs, vector))
    total = 0.0
    for tree in model.trees:
        node = tree.nodes[0]
        while not node.is_leaf:
            goes_left = values[node.input] <= node.threshold
            node = tree.nodes[node.left_pos if goes_left else node.right_pos]
        total += tree.weight * node.leaf_value
    return total


def shapley_by_subsets(model, previous, current):
    features = model.split_inputs
    changes = list(zip(model.inputs, previous, current))
    subset_predictions = {
        frozenset(subset): reference_predict(
            model, [new if name in subset else old for name, old, new in changes]
        )
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    }
    return [
        sum(
            (subset_predictions[subset | {name}] - prediction)
            / len(features)
            / comb(len(features) - 1, len(subset))
            for subset, prediction in subset_predictions.items()
            if name not in subset
        )
        for name in features
    ]


def replay(model, history, recent_prices, covariates, price_path):
    """Forecast sales recursively along a price path, one day at a time."""
    sales = list(history)
    prices = list(recent_prices)
    previous_covariates = list(covariates[0])
    for planned_covariates, price in zip(covariates[1:], price_path):
        prices.append(price)
        current_covariates = dict(zip(COVARIATES, planned_covariates)) | {PRICE: price}
        for name, window_size in ROLLING_PRICE_WINDOWS.items():
            current_covariates[name] = fmean(
                p for p in prices[-window_size:] if p is not None and np.isfinite(p)
            )
        lagged_sales = [sales[-lag] for lag in model.sales_lags]
        sales.append(
            reference_predict(
                model,
                [*lagged_sales, *current_covariates.values(), *previous_covariates],
            )
        )
        previous_covariates = list(current_covariates.values())
    return sales[len(history) :]


def revenue(predictions, price_path):
    return sum(
        max(round(prediction), 0) * price
        for prediction, price in zip(predictions, price_path)
    )


@deterministic_settings
@given(models, generators)
def test_batch_predictions_match_row_by_row_predictions(model, rng):
    vectors = rng.integers(6, 14, (len(model.inputs), 30)).astype(float)
    scores = model.predict(dict(zip(model.inputs, vectors)))
    assert scores.tolist() == [reference_predict(model, vector) for vector in vectors.T]


@pytest.mark.parametrize("n_splits", [63, 64, 200])
def test_node_indices_do_not_overflow_in_large_trees(n_splits):
    rng = np.random.default_rng(0)
    inputs = model_inputs(LAGS)
    splits = [Node(*inputs[n % 32], 0.5, 2 * n + 2, 2 * n + 1) for n in range(n_splits)]
    leaves = [Node(leaf_value=float(n)) for n in range(n_splits + 1)]
    model = TreeEnsemble(LAGS, (Tree(1.0, (*splits, *leaves)),))
    vectors = rng.random((32, 500))
    assert model.predict(dict(zip(inputs, vectors))).tolist() == [
        reference_predict(model, v) for v in vectors.T
    ]


def test_model_rejects_target_leakage():
    leaky_tree = Tree(
        1.0, (Node(SALES, 0, 1.0, 1, 2), Node(leaf_value=0.0), Node(leaf_value=1.0))
    )
    with pytest.raises(ValueError, match="no example has"):
        TreeEnsemble(LAGS, (leaky_tree,))


@deterministic_settings
@given(models, generators)
def test_shapley_values_match_subset_enumeration(model, rng):
    previous, current = rng.integers(6, 14, (2, len(model.inputs), 5)).astype(float)
    expected = [shapley_by_subsets(model, a, b) for a, b in zip(previous.T, current.T)]
    np.testing.assert_allclose(
        shapley_values(model, previous, current).T, expected, atol=1e-12
    )


@deterministic_settings
@given(models, generators)
def test_full_width_beam_search_finds_optimal_price_path(model, rng):
    history, recent_prices, covariates = (
        rng.uniform(7, 12, size) for size in [3, 29, (5, 15)]
    )
    recent_prices[-2] = np.nan
    price = covariates[1, 0]
    paths = list(product([0.8 * price, price, 1.2 * price], repeat=4))
    max_revenue = max(
        revenue(replay(model, history, recent_prices, covariates, path), path)
        for path in paths
    )

    single_series_batch = (
        array[..., None] for array in (history, recent_prices, covariates)
    )
    price_percents, predictions, _ = search_price_paths(
        model, PriceSearch((80, 120), 81), *single_series_batch
    )
    assert revenue(
        predictions[:, 0], price * price_percents[:, 0] / 100
    ) == pytest.approx(max_revenue)


def test_explanations_cover_first_holdout_step_of_each_series(spark, awkward_tables):
    explanations = group_records(
        explain_forecasts(spark, awkward_tables), FREQUENCY, SITE, CODE
    )
    examples = group_records(
        run_reference_query("lag_features", awkward_tables), FREQUENCY, SITE, CODE
    )
    models_by_frequency = {
        f.code: (f, Workspace(spark, awkward_tables).model(f)) for f in FREQUENCIES
    }
    assert explanations
    for key, rows in examples.items():
        frequency, model = models_by_frequency[key[0]]
        boundary_pairs = [
            (previous, current)
            for current in rows
            if current["is_holdout"]
            for previous in rows
            if not previous["is_holdout"]
            and (current[DATE] - previous[DATE]).days == frequency.days
        ]
        if not boundary_pairs:
            continue
        first_pair = min(boundary_pairs, key=lambda pair: pair[1][DATE])
        vectors = [
            r["sales_lags"] + r["future_covariates"] + r["past_covariates"]
            for r in first_pair
        ]
        actual = sorted(
            explanations.pop(key), key=lambda row: (row["feature"], row["lag_periods"])
        )
        assert [
            (row["feature"], row["lag_periods"]) for row in actual
        ] == model.split_inputs
        expected_contributions = shapley_by_subsets(model, *vectors)
        assert [row["contribution"] for row in actual] == pytest.approx(
            expected_contributions
        )
        for row, name in zip(actual, model.split_inputs):
            values = [vector[model.inputs.index(name)] for vector in vectors]
            assert [row["previous_value"], row["current_value"]] == values
            assert row[DATE] == first_pair[1][DATE]
    assert explanations == {}


def test_optimized_price_paths_match_replay_and_dominate_flat_prices(
    spark, awkward_tables
):
    model = Workspace(spark, awkward_tables).model(DAILY)
    paths = group_records(
        optimize_price_path(spark, awkward_tables).sort("step"), SITE, CODE
    )
    flat_scenarios = group_records(
        run_reference_query("price_scenarios", awkward_tables), SITE, CODE
    )
    windows = group_records(
        run_reference_query("planned_windows", awkward_tables), FREQUENCY, SITE, CODE
    )
    daily_history = group_records(
        run_reference_query("current_days", awkward_tables).sort_by(DATE), SITE, CODE
    )
    assert paths.keys() == flat_scenarios.keys()
    revenue_gains = []
    for key, path_rows in paths.items():
        (window,) = windows["D", *key]
        price_path, recent_prices = (
            [row[PRICE] for row in rows] for rows in (path_rows, daily_history[key])
        )
        predictions = replay(
            model, window["history"], recent_prices, window["covariates"], price_path
        )
        assert [row["prediction"] for row in path_rows] == predictions
        assert sum(row["revenue"] for row in path_rows) == pytest.approx(
            revenue(predictions, price_path)
        )
        revenue_by_percent = {
            row["price_percent"]: row["revenue"] for row in flat_scenarios[key]
        }
        assert sum(row["current_price_revenue"] for row in path_rows) == pytest.approx(
            revenue_by_percent[100]
        )
        revenue_gains.append(
            revenue(predictions, price_path) - max(revenue_by_percent.values())
        )
    assert min(revenue_gains) > -1e-6 and max(revenue_gains) > 1


def test_permutation_importance_matches_mse_over_all_example_pairs(
    spark, awkward_tables
):
    importances = group_records(
        feature_importance(spark, awkward_tables), FREQUENCY, "feature", "lag_periods"
    )
    examples = group_records(
        run_reference_query("lag_features", awkward_tables), FREQUENCY, "is_holdout"
    )
    assert len(importances) == 39 + 34
    for frequency in FREQUENCIES:
        model = Workspace(spark, awkward_tables).model(frequency)
        rows = examples[frequency.code, True]
        vectors = np.hstack([[row[name] for row in rows] for name in INPUT_COLUMNS])
        values = dict(zip(model.inputs, vectors.T))
        labels = np.array([row[SALES] for row in rows])
        baseline_mse = np.mean((labels - model.predict(values)) ** 2)
        for permuted_input in model.inputs:
            pairwise_predictions = model.predict(
                values | {permuted_input: values[permuted_input][:, None]}
            )
            permuted_mse = np.mean((labels - pairwise_predictions) ** 2)
            (row,) = importances[frequency.code, *permuted_input]
            expected = [
                len(rows),
                baseline_mse,
                permuted_mse,
                permuted_mse / baseline_mse,
            ]
            assert list(row.values())[3:] == pytest.approx(expected)
