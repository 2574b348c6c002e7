"""Feature distribution statistics: quantiles and drift between training and holdout data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
)

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.collection import is_in_tail_fraction
from shelfcast.operators.distribution import with_range_slice, get_parallelism
from shelfcast.schema import MEASURES, SERIES_KEY, SITE

# The relative rank error of a bin edge is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def compute_quantile_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Approximate the equal-frequency bin edges of each feature's finite values in one pass."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    summaries = (
        struct(
            lit(name).alias("feature"),
            count(finite_or_null(name)).alias("n_values"),
            percentile_approx(
                finite_or_null(name), probabilities, QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        for name in features
    )
    return (
        # A single task merges the sketches, so cap the partition count regardless of file count.
        df.coalesce(get_parallelism(df.sparkSession))
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode("cuts").alias("position", "cut_value"))
        .selectExpr("feature", "position + 1 AS cut_no", "n_values", "cut_value")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each feature value per site, in the training and holdout splits.

    Null and non-finite values map to null with a count of 0, so features with no values are kept.
    """
    values = ", ".join(f"double({name})" for name in MEASURES)
    return (
        df.withColumn("is_holdout", is_in_tail_fraction(SERIES_KEY))
        .selectExpr(
            SITE, "is_holdout", f"posexplode(array({values})) AS (feature_no, value)"
        )
        .withColumn("value", finite_or_null("value"))
        .groupBy(SITE, "feature_no", "value")
        .agg(
            expr("count(value) FILTER (WHERE NOT is_holdout) AS train"),
            expr("count(value) FILTER (WHERE is_holdout) AS holdout"),
        )
    )


def compute_holdout_drift(df: DataFrame) -> DataFrame:
    """Compute counts, means and the exact Kolmogorov-Smirnov distance per site and feature.

    The data may be skewed toward one site, so cumulative counts are computed per range slice.
    """
    group_cols = [SITE, "feature_no"]
    splits = ("train", "holdout")
    counts = with_range_slice(_value_counts(df), [*group_cols, "value"])

    group_window = Window.partitionBy(*group_cols)
    preceding_slices = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        counts.groupBy(*group_cols, "slice")
        .agg(*(F.sum(split).alias(split) for split in splits))
        .select(
            *group_cols,
            "slice",
            *(
                F.sum(split).over(preceding_slices).alias(f"{split}_before")
                for split in splits
            ),
            *(
                F.sum(split).over(group_window).alias(f"{split}_total")
                for split in splits
            ),
        )
    )

    def empirical_cdf(split: str) -> Column:
        running_count = F.sum(split).over(
            Window.partitionBy(*group_cols, "slice").orderBy("value")
        )
        return try_divide(
            coalesce(f"{split}_before", lit(0)) + running_count, f"{split}_total"
        )

    return (
        # The running sums reuse this join's partitioning, so it adds no extra shuffle.
        counts.join(offsets.hint("shuffle_hash"), [*group_cols, "slice"])
        .withColumn("gap", F.abs(empirical_cdf("train") - empirical_cdf("holdout")))
        .groupBy(SITE, lit(MEASURES)[col("feature_no")].alias("feature"))
        .agg(
            *(F.sum(split).alias(f"n_{split}") for split in splits),
            *(
                expr(f"try_divide(sum(value * {s}), sum({s})) AS mean_{s}")
                for s in splits
            ),
            F.max("gap").alias("ks_distance"),
        )
    )
