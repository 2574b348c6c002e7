"""Forecasting workload statistics: best sellers, active series and frequent requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hll_sketch_agg, row_number, xxhash64

from shelfcast.functions.dates import week_end
from shelfcast.operators.distribution import deduplicate_by_id
from shelfcast.runtime import materialize
from shelfcast.schema import DATE, REQUEST_FIELDS, SITE, SKU, SKU_SERIES_KEY

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_WEEKS = 4


def rank_best_sellers(valid_lines: DataFrame, top_n: int) -> DataFrame:
    """Return each site's `top_n` SKUs by net units, with their share of the site's units."""
    units = (
        deduplicate_by_id(
            valid_lines.select("line_id", *SKU_SERIES_KEY, "quantity"), "line_id"
        )
        .groupBy(*SKU_SERIES_KEY)
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 0")
    )
    # Aggregate site totals separately so only a site's top SKUs are shuffled to a single task.
    site_totals = units.groupBy(SITE).agg(F.sum("units").alias("site_units"))
    rank = row_number().over(Window.partitionBy(SITE).orderBy(desc("units"), SKU))
    top_skus = units.withColumn("sales_rank", rank).filter(col("sales_rank") <= top_n)
    return top_skus.join(site_totals, SITE).withColumn(
        "unit_share", expr("units / site_units")
    )


def estimate_active_series(valid_lines: DataFrame) -> DataFrame:
    """Estimate distinct SKUs and series with sales per week, and series over four trailing weeks.

    Trailing counts merge the weekly HyperLogLog sketches, so order lines are scanned only once.
    """
    weekly_sketches = (
        valid_lines.filter("quantity > 0")
        .groupBy(week_end(DATE).alias("own_week"))
        .agg(
            hll_sketch_agg(xxhash64(SKU), SKETCH_BITS).alias("skus"),
            hll_sketch_agg(xxhash64(*SKU_SERIES_KEY), SKETCH_BITS).alias("series"),
        )
    )

    def cardinality_expr(sketches: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketches}))"

    return (
        weekly_sketches.selectExpr(
            "*", f"explode(sequence(0, {TRAILING_WEEKS - 1})) AS weeks_ago"
        )
        .groupBy(expr("date_add(own_week, 7 * weeks_ago) AS week_end"))
        .agg(
            expr(cardinality_expr("if(weeks_ago = 0, skus, NULL)")).alias("n_skus"),
            expr(cardinality_expr("if(weeks_ago = 0, series, NULL)")).alias("n_series"),
            expr(cardinality_expr("series")).alias(f"n_series_{TRAILING_WEEKS}_weeks"),
        )
        .filter("n_series > 0")
    )


def find_frequent_requests(
    request_counts: DataFrame, support_divisor: int
) -> DataFrame:
    """Return request field combinations that make up at least 1 / `support_divisor` of requests.

    Each row of `request_counts` represents `count` requests. Partial aggregation before the
    shuffle makes exact counts practical.
    """
    counts = materialize(
        request_counts.groupBy(*REQUEST_FIELDS).agg(F.sum("count").alias("n_requests"))
    )
    return counts.filter(
        col("n_requests") * support_divisor >= counts.agg(F.sum("n_requests")).scalar()
    )
