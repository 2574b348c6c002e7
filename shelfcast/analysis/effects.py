"""Historical effects of prices, promotions and retail events on sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    min_by,
    posexplode,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from shelfcast.functions.dates import EVENT_DATES
from shelfcast.functions.numbers import snap_to_zero, is_finite
from shelfcast.operators.grid import date_ordered_window, full_series_window
from shelfcast.schema import CODE, DATE, PERIOD_KEY, PRICE, SALES, SERIES_KEY

BASELINE_DAYS = 28
COUNTDOWN_COLUMNS = [f"days_till_{event}" for event in EVENT_DATES]


def estimate_within_site_elasticity(weekly: DataFrame) -> DataFrame:
    """Estimate log-log price elasticity per SKU with site fixed effects, excluding promotions."""
    log_sales, log_price = log(SALES), log(PRICE)
    site_stats = (
        weekly.filter(is_finite(PRICE))
        .filter(f"is_promotion = 0 AND {SALES} > 0 AND {PRICE} > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            regr_sxy(log_sales, log_price).alias("covariation"),
            regr_sxx(log_sales, log_price).alias("price_variation"),
        )
    )
    slope = try_divide(F.sum("covariation"), F.sum("price_variation"))
    return site_stats.groupBy(CODE).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_sites"),
        snap_to_zero(slope).alias("elasticity"),
    )


def compute_promotion_lift(promo_periods: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare mean daily sales in each promotion period with the preceding non-promotion days.

    Promotion starts and sales are unioned into one timeline per series. A single ordered pass then
    assigns days to periods and computes each period's baseline, avoiding a range join.
    """
    starts = promo_periods.withColumn(DATE, col("start_date"))
    timeline = daily.select(*PERIOD_KEY, SALES).unionByName(
        starts, allowMissingColumns=True
    )
    latest_promo = {
        name: F.max(name).over(date_ordered_window(SERIES_KEY))
        for name in ("start_date", "end_date")
    }
    non_promo_sales = f"if({DATE} <= end_date, NULL, {SALES})"
    baseline_window = (
        f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY {DATE} "
        f"RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    )
    return (
        timeline.withColumns(latest_promo)
        .selectExpr(
            "*",
            f"count({non_promo_sales}) OVER ({baseline_window}) AS n_base_days",
            f"avg({non_promo_sales}) OVER ({baseline_window}) AS base_sales",
        )
        .filter(f"{DATE} <= end_date")
        .groupBy(*SERIES_KEY, "start_date", "end_date")
        .agg(
            F.max("n_promotions").alias("n_promotions"),
            count(SALES).alias("n_days"),
            avg(SALES).alias("mean_sales"),
            min_by("n_base_days", DATE).alias("n_base_days"),
            min_by("base_sales", DATE).alias("base_sales"),
        )
        .withColumn(
            "lift", expr("CASE WHEN base_sales > 0 THEN mean_sales / base_sales END")
        )
    )


def compute_pre_event_profile(daily: DataFrame) -> DataFrame:
    """Average sales, normalized by series mean, per SKU, event and whole weeks until the event."""
    countdowns = posexplode(array(*COUNTDOWN_COLUMNS)).alias("event_no", "days_till")
    return (
        daily.withColumn("usual", avg(SALES).over(full_series_window(SERIES_KEY)))
        .filter("usual > 0")
        .select(CODE, try_divide(SALES, "usual").alias("relative"), countdowns)
        .filter("days_till >= 0")
        .groupBy(CODE, "event_no", expr("int(days_till div 7) AS weeks_till"))
        .agg(
            count("*").alias("n_rows"),
            snap_to_zero(avg("relative")).alias("sales_index"),
        )
        .withColumn("event", lit(list(EVENT_DATES))[col("event_no")])
        .select(CODE, "event", "weeks_till", "n_rows", "sales_index")
    )
