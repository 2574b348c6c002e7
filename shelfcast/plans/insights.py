"""Demand analysis jobs that inform which series to forecast and which features to use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit

from shelfcast.analysis import effects, patterns, workload
from shelfcast.analysis.cold_start import fit_site_sku_factors
from shelfcast.analysis.seasonality import (
    cluster_seasonal_profiles,
    compute_seasonal_profiles,
)
from shelfcast.frequency import DAILY, WEEKLY, Frequency
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.collection import (
    current_rows,
    current_sales,
    drop_null_keys,
    get_training_sales,
)
from shelfcast.operators.covariates import merge_promotion_intervals
from shelfcast.operators.distribution import deduplicate_by_id
from shelfcast.operators.lines import filter_valid_lines
from shelfcast.runtime import materialize
from shelfcast.schema import CODE, PRICE, SALES, SERIES_KEY, SITE, SKU
from shelfcast.sources.json_bodies import parse_requests
from shelfcast.workspace import Inputs, Workspace

# Maximum lag: four weeks for daily series, one quarter for weekly series.
AUTOCORRELATION_LAGS = {DAILY: 28, WEEKLY: 13}


def demand_classes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify daily series as smooth, erratic, intermittent or lumpy.

    Reads daily_features. Also reports each series' longest run of days without sales.
    """
    return patterns.classify_demand(
        current_sales(Workspace(spark, inputs).read(DAILY.table))
    )


def sales_autocorrelation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the sales autocorrelation of each series to guide lag selection.

    Reads both collections.
    """

    def compute_acf(collection: DataFrame, frequency: Frequency) -> DataFrame:
        sales = current_rows(collection, [SALES])
        return patterns.compute_autocorrelation(
            sales, frequency, AUTOCORRELATION_LAGS[frequency]
        )

    return Workspace(spark, inputs).per_collection(compute_acf)


def smoothing_baseline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit simple exponential smoothing to each series' training rows as a baseline and fallback.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(
        lambda collection, _: patterns.fit_exponential_smoothing(
            get_training_sales(collection)
        )
    )


def price_elasticity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the price elasticity of weekly sales per SKU, using only within-site variation.

    Reads weekly_features.
    """
    weekly_sales = current_sales(
        Workspace(spark, inputs).read(WEEKLY.table), [PRICE, "is_promotion"]
    )
    return effects.estimate_within_site_elasticity(weekly_sales)


def promotion_lift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge promotion intervals and compute each one's sales lift over the preceding four weeks.

    Reads promotions and daily_features.
    """
    workspace = Workspace(spark, inputs)
    intervals = merge_promotion_intervals(workspace.read("promotions"))
    return effects.compute_promotion_lift(
        intervals, current_sales(workspace.read(DAILY.table))
    )


def event_sales_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each SKU's sales profile over the weeks leading up to each retail event.

    Reads daily_features.
    """
    daily_sales = current_sales(
        Workspace(spark, inputs).read(DAILY.table), effects.COUNTDOWN_COLUMNS
    )
    return effects.compute_pre_event_profile(daily_sales)


def cluster_seasonal_shapes(
    spark: SparkSession, inputs: Inputs, n_clusters: int = 4
) -> DataFrame:
    """Cluster daily series by annual seasonality to find those that could share a model.

    Reads daily_features.
    """
    daily_sales = current_sales(Workspace(spark, inputs).read(DAILY.table))
    return cluster_seasonal_profiles(compute_seasonal_profiles(daily_sales), n_clusters)


def cold_start_levels(
    spark: SparkSession, inputs: Inputs, n_passes: int = 20
) -> DataFrame:
    """Estimate daily demand for requested site and SKU pairs that have no series.

    Reads daily_features, forecast_requests and sku_codes. The estimate is the product of a site
    factor and a SKU factor fitted on existing series, and is null if either factor is missing.
    """
    workspace = Workspace(spark, inputs)
    daily_sales = current_rows(workspace.read(DAILY.table), [SALES])
    levels = materialize(
        daily_sales.groupBy(*SERIES_KEY).agg(avg(finite_or_null(SALES)).alias("level"))
    )
    site_factors, sku_factors = fit_site_sku_factors(
        levels.filter("level > 0"), n_passes
    )
    return (
        workspace.read("forecast_requests")
        .dropna(subset=SITE)
        .groupBy(SITE, SKU)
        .agg(F.count("*").alias("n_requests"))
        .join(workspace.read("sku_codes"), SKU)
        .join(levels, SERIES_KEY, "left_anti")
        .join(site_factors.withColumnRenamed("factor", "site_factor"), SITE, "left")
        .join(sku_factors.withColumnRenamed("factor", "sku_factor"), CODE, "left")
        .withColumn("daily_sales", col("site_factor") * col("sku_factor"))
        .select(*SERIES_KEY, "n_requests", "site_factor", "sku_factor", "daily_sales")
    )


def top_skus_per_site(
    spark: SparkSession, inputs: Inputs, count: int = 10
) -> DataFrame:
    """Rank each site's best-selling SKUs and show which lack a code or a stored series.

    Reads order_lines, sku_codes and daily_features.
    """
    workspace = Workspace(spark, inputs)
    stored_keys = (
        drop_null_keys(workspace.read(DAILY.table)).select(*SERIES_KEY).distinct()
    )
    return (
        workload.rank_best_sellers(
            filter_valid_lines(workspace.read("order_lines")), count
        )
        .join(workspace.read("sku_codes"), SKU, "left")
        .join(stored_keys.withColumn("is_stored", lit(True)), SERIES_KEY, "left")
        .withColumn("has_series", isnotnull("is_stored"))
        .select(SITE, "sales_rank", SKU, CODE, "units", "unit_share", "has_series")
    )


def approx_active_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate active SKU and series counts per week and per four weeks for capacity planning.

    Reads order_lines.
    """
    return workload.estimate_active_series(
        filter_valid_lines(Workspace(spark, inputs).read("order_lines"))
    )


def frequent_requests(
    spark: SparkSession, inputs: Inputs, one_in: int = 200
) -> DataFrame:
    """Find requests frequent enough that their responses are worth precomputing.

    Reads request_log. A request qualifies if it makes up at least 1 / `one_in` of valid requests.
    """
    request_log = Workspace(spark, inputs).read("request_log").drop("sent_at")
    body_counts = deduplicate_by_id(request_log, "request_id").groupBy("body").count()
    return workload.find_frequent_requests(
        parse_requests(body_counts).filter("status = 'valid'"), one_in
    )
