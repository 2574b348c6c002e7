"""Profiling and data quality jobs for the stored collections."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis.distributions import (
    compute_holdout_drift,
    compute_quantile_edges,
)
from shelfcast.analysis.quality import find_weekly_mismatches, find_stale_covariates
from shelfcast.frequency import FREQUENCIES
from shelfcast.operators.collection import (
    current_rows,
    current_sales,
    grid_profile,
    split_train_holdout,
)
from shelfcast.operators.lags import collection_examples
from shelfcast.runtime import map_concurrently
from shelfcast.schema import PRICE, ROLLING_PRICE_WINDOWS, SALES
from shelfcast.workspace import Inputs, Workspace


def check_frequency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how each stored series deviates from its daily or weekly grid, without imputing.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(grid_profile)


def split_holdout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each series chronologically into training history and a holdout (the last 10%).

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(
        lambda collection, _: split_train_holdout(current_rows(collection, [SALES]))
    )


def lag_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build supervised examples: target sales, lagged sales and two periods of covariates.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(collection_examples)


def audit_stored_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find stored covariates that are inconsistent with their source dates and prices.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(
        lambda collection, _: find_stale_covariates(current_rows(collection))
    )


def reconcile_daily_weekly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the weeks whose sales differ between the daily and weekly collections.

    Reads both collections.
    """
    workspace = Workspace(spark, inputs)
    collections = [workspace.read(frequency.table) for frequency in FREQUENCIES]
    return find_weekly_mismatches(*map_concurrently(spark, current_sales, collections))


def feature_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure per-site drift in sales and each covariate between training and holdout rows.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(
        lambda collection, _: compute_holdout_drift(current_rows(collection))
    )


def approx_feature_quantiles(
    spark: SparkSession, inputs: Inputs, n_bins: int = 32
) -> DataFrame:
    """Approximate quantile bins of sales and prices for split candidates and drift baselines.

    Reads both collections without deduplicating them.
    """
    features = [SALES, PRICE, *ROLLING_PRICE_WINDOWS]
    return Workspace(spark, inputs).per_collection(
        lambda collection, _: compute_quantile_edges(collection, features, n_bins)
    )
