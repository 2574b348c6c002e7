"""SparkSession defaults tuned for these jobs. The jobs also run on any user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Series processing is compute-heavy for its input size, so small tables should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing call sites of column expressions and formatting query plans are both slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming and iterative jobs reuse generated code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Initial shuffle partition count on a cluster; AQE then coalesces small partitions.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
CLUSTER_INITIAL_PARTITIONS = 8192


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_configured_partitions(spark: SparkSession) -> int | None:
    """Return the configured initial shuffle partition count, or None if it is not set."""
    conf_keys = INITIAL_PARTITIONS, "spark.sql.shuffle.partitions"
    return next((int(n) for key in conf_keys if (n := spark.conf.get(key, None))), None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; `settings` extend and override the default configuration."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    spark = SparkSession.builder.appName("shelfcast").config(map=conf).getOrCreate()
    if not is_local(spark) and not get_configured_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS, CLUSTER_INITIAL_PARTITIONS)
    return spark
