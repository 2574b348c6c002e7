"""Per-series demand classification, autocorrelation and exponential smoothing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from shelfcast.frequency import Frequency
from shelfcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero, is_finite
from shelfcast.operators.collection import collect_sorted_by_date
from shelfcast.operators.grid import cumulative_window
from shelfcast.schema import DATE, SALES, SERIES_KEY

# Thresholds for the four demand classes, from Syntetos, Boylan and Croston (2005).
INTERVAL_CUTOFF = 1.32
VARIATION_CUTOFF = 0.49

SMOOTHING_ALPHAS = np.arange(1, 10) / 10


def classify_demand(daily: DataFrame) -> DataFrame:
    """Compute each daily series' demand class and longest no-sales run. Expects finite sales."""
    is_idle = col(SALES) <= 0
    # Gaps and islands: the date minus the running count of idle days is constant within a run.
    idle_run_id = when(
        is_idle, unix_date(DATE) - count_if(is_idle).over(cumulative_window(SERIES_KEY))
    )
    positive_sales = when(~is_idle, col(SALES))
    has_low_variation = col("cv_squared") < VARIATION_CUTOFF
    demand_class = (
        when(col("n_selling") == 0, "none")
        .when((col("mean_interval") < INTERVAL_CUTOFF) & has_low_variation, "smooth")
        .when(col("mean_interval") < INTERVAL_CUTOFF, "erratic")
        .when(has_low_variation, "intermittent")
        .otherwise("lumpy")
    )
    # Days with positive sales have a null run id, so they form a single group per series.
    run_stats = (
        daily.withColumn("idle_run", idle_run_id)
        .groupBy(*SERIES_KEY, "idle_run")
        .agg(
            F.count("*").alias("n"),
            F.count(positive_sales).alias("n_sold"),
            try_divide(var_pop(positive_sales), F.pow(avg(positive_sales), 2)).alias(
                "variation"
            ),
        )
    )
    return (
        run_stats.groupBy(*SERIES_KEY)
        .agg(
            F.sum("n").alias("n_days"),
            F.sum("n_sold").alias("n_selling"),
            expr("try_divide(sum(n), sum(n_sold)) AS mean_interval"),
            F.max("variation").alias("cv_squared"),
            expr("int(max(n - n_sold)) AS longest_idle_days"),
        )
        .select(
            *SERIES_KEY,
            "n_days",
            "n_selling",
            "mean_interval",
            "cv_squared",
            demand_class.alias("demand_class"),
            "longest_idle_days",
        )
    )


def _lagged_correlations(
    days: np.ndarray, sales: np.ndarray, lags: np.ndarray
) -> list[dict]:
    """Return the pair count and Pearson autocorrelation of one series for each lag in days."""
    sales_by_day = np.full(days[-1] - days[0] + 1 + lags[-1], np.nan)
    indices = days - days[0] + lags[-1]
    sales_by_day[indices] = sales
    lagged = sales_by_day[indices - lags[:, None]]
    is_pair = ~np.isnan(lagged)
    n_pairs = is_pair.sum(axis=1)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the first paired value before the mean so constant input centers to exactly 0.
        values = np.broadcast_to(values, lagged.shape)
        first = np.take_along_axis(values, is_pair.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(is_pair, values - first, 0.0)
        return (
            shifted - (shifted.sum(axis=1) / np.maximum(n_pairs, 1))[:, None]
        ) * is_pair

    x, y = mean_center(lagged), mean_center(sales)
    norm_products = np.sqrt(np.vecdot(x, x)) * np.sqrt(np.vecdot(y, y))
    return [
        {
            "n_pairs": count,
            "correlation": dot_product / norm_product if norm_product else None,
        }
        for count, dot_product, norm_product in zip(
            n_pairs, np.vecdot(x, y), norm_products
        )
    ]


def compute_autocorrelation(
    df: DataFrame, frequency: Frequency, max_lag: int
) -> DataFrame:
    """Compute sales autocorrelation per series and lag, pairing values by exact date offset.

    All lags of a series are computed on a single array. Exploding them into rows would multiply
    the table size by `max_lag`.
    """
    lags = np.arange(1, max_lag + 1) * frequency.days
    empty_result = [{"n_pairs": 0, "correlation": None}] * max_lag
    result_type = pa.list_(
        pa.struct({"n_pairs": pa.int64(), "correlation": pa.float64()})
    )

    @arrow_udf("array<struct<n_pairs: bigint, correlation: double>>")
    def correlate(days: pa.Array, sales: pa.Array) -> pa.Array:
        series = (
            (d.values.to_numpy(), s.values.to_numpy()) for d, s in zip(days, sales)
        )
        results = [
            _lagged_correlations(d, s, lags) if len(d) else empty_result
            for d, s in series
        ]
        return pa.array(results, result_type)

    observation = when(is_finite(SALES), struct(unix_date(DATE).alias("day"), SALES))
    return (
        df.groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(observation)).alias("sold"))
        .select(
            *SERIES_KEY,
            posexplode(correlate("sold.day", "sold.sales")).alias("position", "lag"),
        )
        .selectExpr(*SERIES_KEY, "position + 1 AS lag_periods", "lag.*")
        .withColumn("correlation", snap_to_zero(col("correlation")))
    )


def _fit_smoothing_batch(series: pa.Array) -> pa.Array:
    """Return the best fit for each non-empty series using a vectorized grid search over alpha."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    levels = np.tile(values[offsets, None], len(SMOOTHING_ALPHAS))
    sse = np.zeros_like(levels)
    active = np.arange(len(series))
    for position in range(1, lengths.max()):
        active = active[lengths[active] > position]
        errors = values[offsets[active] + position, None] - levels[active]
        sse[active] += errors * errors
        levels[active] += SMOOTHING_ALPHAS * errors
    best_alpha_idx = (
        sse <= sse.min(axis=1, keepdims=True) * (1 + ZERO_TOLERANCE)
    ).argmax(axis=1)
    best_fit_idx = np.arange(len(series)), best_alpha_idx
    return pa.StructArray.from_arrays(
        [SMOOTHING_ALPHAS[best_alpha_idx], sse[best_fit_idx], levels[best_fit_idx]],
        ["alpha", "squared_error", "level"],
    )


def fit_exponential_smoothing(df: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing to each series' finite sales, ignoring date gaps."""
    smoothing_udf = arrow_udf(
        _fit_smoothing_batch, "alpha double, squared_error double, level double"
    )
    return (
        df.filter(is_finite(SALES))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_values"),
            collect_sorted_by_date(SALES)[SALES].alias("sold"),
        )
        .withColumn("best", smoothing_udf("sold"))
        .selectExpr(
            *SERIES_KEY,
            "n_values",
            "best.alpha",
            "best.squared_error",
            f"if(best.level < {ZERO_TOLERANCE}D, 0D, best.level) AS forecast",
        )
    )


def select_top_lags(
    df: DataFrame, frequency: Frequency, max_lag: int, n_lags: int
) -> tuple[int, ...]:
    """Return the top `n_lags` lags by pair-weighted mean autocorrelation, in ascending lag order.

    Lags with no defined correlation rank last, and ties go to the shorter lag.
    """
    mean_correlations = dict(
        compute_autocorrelation(df, frequency, max_lag)
        .groupBy("lag_periods")
        .agg(expr("sum(n_pairs * correlation) / sum(nvl2(correlation, n_pairs, NULL))"))
        .dropna()
        .collect()
    )
    ranked = sorted(
        range(1, max_lag + 1), key=lambda lag: -mean_correlations.get(lag, -np.inf)
    )
    return tuple(sorted(ranked[:n_lags]))
