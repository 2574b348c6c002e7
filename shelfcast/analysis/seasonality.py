"""Clustering of series by their annual seasonal profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, map_from_arrays, sqrt, zip_with

from shelfcast.functions.numbers import array_sum, has_no_nulls
from shelfcast.runtime import materialize
from shelfcast.schema import DATE, SALES, SERIES_KEY

MONTHS = range(1, 13)
MAX_RESTARTS = 10


def compute_seasonal_profiles(daily: DataFrame) -> DataFrame:
    """Compute monthly means normalized by their average, for each series covering all 12 months."""
    monthly_means = ", ".join(
        f"max(mean) FILTER (WHERE month = {month})" for month in MONTHS
    )
    return (
        daily.groupBy(*SERIES_KEY, F.month(DATE).alias("month"))
        .agg(avg(SALES).alias("mean"))
        .groupBy(*SERIES_KEY)
        .agg(expr(f"array({monthly_means}) AS means"), avg("mean").alias("level"))
        .filter(has_no_nulls("means") & (col("level") > 0))
        .selectExpr(*SERIES_KEY, "transform(means, mean -> mean / level) AS shape")
    )


def cluster_seasonal_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add each profile's k-means `cluster_id` and its `distance` from the cluster centroid.

    Restarts k-means if a cluster is empty despite there being enough distinct profiles. Raises
    RuntimeError if this happens on every attempt, rather than returning too few clusters.
    """
    profiles = materialize(profiles)
    effective_k = profiles.select("shape").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    points = profiles.withColumn("features", array_to_vector(col("shape")))
    kmeans = KMeans(k=effective_k, predictionCol="cluster_id", maxIter=100, tol=1e-3)
    mean_profile = expr(
        f"array({', '.join(f'avg(shape[{month - 1}])' for month in MONTHS)})"
    )
    for seed in range(MAX_RESTARTS):
        clustered = (
            kmeans.setSeed(seed).setInitSteps(2 + seed).fit(points).transform(points)
        )
        centroids = dict(clustered.groupBy("cluster_id").agg(mean_profile).collect())
        if len(centroids) == effective_k:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {MAX_RESTARTS} runs"
        )

    centroid_map = map_from_arrays(lit(list(centroids)), lit(list(centroids.values())))
    squared_diffs = zip_with(
        "shape", centroid_map[col("cluster_id")], lambda a, b: (a - b) * (a - b)
    )
    return clustered.drop("features").withColumn(
        "distance", sqrt(array_sum(squared_diffs))
    )
