"""Jobs that evaluate the stored models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis import errors
from shelfcast.frequency import Frequency
from shelfcast.models.attribution import explain_changes
from shelfcast.models.importance import permutation_importance
from shelfcast.models.scoring import with_predictions, with_residuals
from shelfcast.operators.lags import (
    collection_examples,
    holdout_crossings,
    holdout_examples,
)
from shelfcast.operators.windows import backtest_windows
from shelfcast.plans.serving import compute_holdout_steps
from shelfcast.runtime import run_concurrently
from shelfcast.schema import DATE, SALES, SERIES_KEY
from shelfcast.workspace import Inputs, Workspace


def _compute_residuals(workspace: Workspace, frequency: Frequency) -> DataFrame:
    return with_residuals(
        *workspace.prepared_with_model(collection_examples, frequency)
    )


def holdout_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate each series' forecast against the holdout sales within its horizon.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: errors.compute_series_accuracy(
            compute_holdout_steps(workspace, frequency)
        )
    )


def accuracy_by_step(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute forecast error per site and horizon step, against a naive last-value baseline.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: errors.compute_step_accuracy(
            compute_holdout_steps(workspace, frequency)
        )
    )


def rolling_origin_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest the models from past cutoff dates, one horizon apart, and evaluate each forecast.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)

    def run_backtest(frequency: Frequency) -> DataFrame:
        windows, model = workspace.prepared_with_model(backtest_windows, frequency)
        return errors.compute_window_accuracy(with_predictions(windows, model))

    return workspace.per_frequency(run_backtest)


def one_step_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute one-step-ahead predictions and residuals over the full history, for monitoring.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: _compute_residuals(workspace, frequency)
    )


def compute_error_bands(workspace: Workspace, frequency: Frequency) -> DataFrame:
    """Compute each series' error band from the stored model's one-step training residuals."""
    return errors.compute_residual_bands(
        _compute_residuals(workspace, frequency).filter("NOT is_holdout")
    )


def _compute_intervals(workspace: Workspace, frequency: Frequency) -> DataFrame:
    steps, bands = run_concurrently(
        workspace.spark,
        lambda: compute_holdout_steps(workspace, frequency),
        lambda: compute_error_bands(workspace, frequency),
    )
    return errors.with_prediction_intervals(steps, bands)


def forecast_intervals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add prediction intervals to each forecast from its series' one-step training residuals.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    columns = [
        *SERIES_KEY,
        "step",
        DATE,
        SALES,
        "sales_low",
        "sales_high",
        "n_residuals",
    ]
    return workspace.per_frequency(
        lambda frequency: _compute_intervals(workspace, frequency).select(*columns)
    )


def interval_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how often holdout sales fall inside the prediction intervals at each horizon step.

    Reads both collections and model_trees. The intervals cover 80% of one-step residuals; this
    shows how coverage changes further into the horizon.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: errors.compute_interval_coverage(
            _compute_intervals(workspace, frequency)
        )
    )


def sales_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect periods whose sales deviate strongly from the prediction, such as bulk orders.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: errors.detect_anomalies(
            _compute_residuals(workspace, frequency)
        )
    )


def explain_forecasts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute the change between each series' last training prediction and the next to features.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    return workspace.per_frequency(
        lambda frequency: explain_changes(
            *workspace.prepared_with_model(holdout_crossings, frequency)
        )
    )


def feature_importance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute permutation importance: the increase in holdout error when a feature is permuted.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)

    def compute_importance(frequency: Frequency) -> DataFrame:
        return permutation_importance(
            *workspace.prepared_with_model(holdout_examples, frequency)
        )

    return workspace.per_frequency(compute_importance)
