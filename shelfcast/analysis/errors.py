"""Forecast accuracy metrics and one-step residual diagnostics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    median,
    size,
    sort_array,
    try_divide,
    zip_with,
)

from shelfcast.functions.numbers import array_sum, round_clamp, total_units
from shelfcast.operators.grid import cumulative_window
from shelfcast.schema import DATE, PERIOD_KEY, SALES, SERIES_KEY, SITE

# Scale factor and standard threshold for the Iglewicz-Hoaglin modified z-score.
ROBUST_Z_SCALE = 0.6745
ANOMALY_CUTOFF = 3.5

# Standard control limit for the tracking signal (cumulative error / mean absolute error).
TRACKING_SIGNAL_LIMIT = 4


def _with_errors(steps: DataFrame) -> DataFrame:
    with_actuals = steps.withColumn("actual", element_at("actuals", col("step")))
    return with_actuals.withColumn("error", col(SALES) - col("actual"))


def compute_series_accuracy(steps: DataFrame) -> DataFrame:
    """Compute error metrics per series over the forecast steps with known actuals."""
    return (
        _with_errors(steps)
        .groupBy(*SERIES_KEY)
        .agg(
            expr("int(count(error)) AS n_scored"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(error) AS bias"),
            expr("try_divide(sum(abs(error)), sum(abs(actual))) AS wape"),
        )
    )


def compute_step_accuracy(steps: DataFrame) -> DataFrame:
    """Compute MAE per step for the model and a naive baseline that repeats the last training value.

    Each step has one row per site, plus an overall row with a null site.
    """
    return (
        _with_errors(steps)
        .dropna(subset="actual")
        .selectExpr(
            SITE, "step", "error", "element_at(history, -1) - actual AS naive_error"
        )
        .groupingSets([[SITE, "step"], ["step"]], SITE, "step")
        .agg(
            count("*").alias("n_series"),
            avg(F.abs("error")).alias("model_mae"),
            avg(F.abs("naive_error")).alias("naive_mae"),
        )
        .withColumn("mae_ratio", try_divide("model_mae", "naive_mae"))
    )


def compute_window_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute totals and MAE for each complete forecast window without exploding its arrays."""
    abs_errors = zip_with(
        "predictions", "actuals", lambda pred, actual: F.abs(round_clamp(pred) - actual)
    )
    return forecasts.withColumns(
        {
            "forecast_total": total_units("predictions"),
            "actual_total": array_sum("actuals"),
            "mae": array_sum(abs_errors) / size("actuals"),
        }
    ).drop("history", "actuals", "predictions")


def compute_residual_bands(residuals: DataFrame) -> DataFrame:
    """Compute the 10th and 90th residual percentiles per series using the nearest-rank method."""
    return (
        residuals.groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list("residual")).alias("ranked"), count("*").alias("n")
        )
        .selectExpr(
            *SERIES_KEY,
            "n AS n_residuals",
            "element_at(ranked, int((n + 9) div 10)) AS low_offset",
            "element_at(ranked, int((9 * n + 9) div 10)) AS high_offset",
        )
    )


def with_prediction_intervals(steps: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `sales_low` and `sales_high` to forecast steps; null for series with no residual band."""
    return steps.join(bands, SERIES_KEY, "left").withColumns(
        {
            "sales_low": round_clamp(expr("prediction + low_offset")),
            "sales_high": round_clamp(expr("prediction + high_offset")),
            "n_residuals": coalesce("n_residuals", lit(0)),
        }
    )


def compute_interval_coverage(intervals: DataFrame) -> DataFrame:
    """Compute per-step mean interval width and the fractions of actuals below, inside and above."""
    return (
        _with_errors(intervals)
        .dropna(subset=["actual", "sales_low", "sales_high"])
        .groupBy("step")
        .agg(
            expr("count(*) AS n_series"),
            expr("avg(int(actual < sales_low)) AS share_below"),
            expr("avg(int(actual BETWEEN sales_low AND sales_high)) AS share_inside"),
            expr("avg(int(actual > sales_high)) AS share_above"),
            expr("avg(sales_high - sales_low) AS mean_width"),
        )
    )


def compute_tracking_signals(steps: DataFrame) -> DataFrame:
    """Compute cumulative error (`forecast` minus `actual`) per series and flag persistent bias."""
    window = cumulative_window(SERIES_KEY)
    error = col("forecast") - col("actual")
    cumulative_error = F.sum(error).over(window)
    # Multiply by the step instead of dividing to avoid rounding error exactly at the limit.
    is_alert = F.abs(cumulative_error) * col("step") > TRACKING_SIGNAL_LIMIT * F.sum(
        F.abs(error)
    ).over(window)
    return steps.select(
        *SERIES_KEY,
        "step",
        DATE,
        "forecast",
        "actual",
        cumulative_error.alias("cumulative_error"),
        is_alert.alias("is_alert"),
    )


def detect_anomalies(
    residuals: DataFrame, threshold: float = ANOMALY_CUTOFF
) -> DataFrame:
    """Return periods whose residual is an outlier for its series, labeled as a spike or a drop.

    Scores use the median absolute deviation (MAD), so outliers cannot inflate the scale.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    mad = median(F.abs("deviation")).over(series_window)
    return (
        residuals.withColumn(
            "deviation", col("residual") - median("residual").over(series_window)
        )
        .withColumn("score", try_divide(ROBUST_Z_SCALE * col("deviation"), mad))
        .filter(F.abs("score") > threshold)
        .selectExpr(
            *PERIOD_KEY,
            SALES,
            "prediction",
            "score",
            "if(score > 0, 'spike', 'drop') AS kind",
        )
    )
