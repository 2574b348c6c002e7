"""Pre-split series with no site key: a training file provides sales, a full file the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, isnotnull, size, when

from shelfcast.frequency import Frequency
from shelfcast.functions.dates import is_on_grid, periods_between
from shelfcast.functions.numbers import covariate_vector, finite_or_null
from shelfcast.operators.collection import is_in_tail_fraction, drop_null_keys
from shelfcast.operators.distribution import repartition_unless_skewed, top_n_per_key
from shelfcast.operators.grid import full_series_window
from shelfcast.operators.lags import build_lag_examples
from shelfcast.operators.windows import pack_windows, window_steps
from shelfcast.schema import (
    CODE,
    COVARIATE_TYPES,
    COVARIATES,
    DATE,
    FREQUENCY,
    LOAD_ID,
    PERIOD_KEY,
    SALES,
)


def pooled_periods(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Aggregate across sites into one series per code, flagging its last 10% as `is_holdout`.

    Finite sales are summed, finite prices are averaged, and integer covariates take the maximum.
    Unless the codes are skewed, deduplicating reloads, aggregating and splitting share one shuffle.
    """
    covariate_aggs = (
        (avg(finite_or_null(name)) if dtype == "double" else F.max(name)).alias(name)
        for name, dtype in COVARIATE_TYPES.items()
    )
    on_grid_rows = repartition_unless_skewed(
        drop_null_keys(collection).filter(is_on_grid(DATE, frequency)), [CODE]
    )
    return (
        top_n_per_key(on_grid_rows, PERIOD_KEY, LOAD_ID)
        .groupBy(CODE, DATE)
        .agg(F.sum(finite_or_null(SALES)).alias(SALES), *covariate_aggs)
        .withColumn("is_holdout", is_in_tail_fraction([CODE]))
    )


def align_train_and_full(export_rows: DataFrame, frequency: Frequency) -> DataFrame:
    """Pivot the training and full files into one row per code and date.

    `n_train` and `n_full` are the line counts. A file's values are valid only if its count is 1.
    """

    def max_for_role(name: str, role: str) -> Column:
        return expr(f"max({name}) FILTER (WHERE file_role = '{role}')")

    return (
        export_rows.filter(col(FREQUENCY) == frequency.code)
        .groupBy(CODE, DATE)
        .agg(
            expr("count_if(file_role = 'train') AS n_train"),
            expr("count_if(file_role = 'full') AS n_full"),
            max_for_role(SALES, "train").alias("train_sales"),
            max_for_role(SALES, "full").alias("full_sales"),
            *(max_for_role(name, "full").alias(name) for name in COVARIATES),
        )
        .withColumn("covariates", when(col("n_full") == 1, covariate_vector()))
        .drop(*COVARIATES)
    )


def _is_regular(count_column: str, frequency: Frequency) -> Column:
    """Check that a file has exactly one line per period, from a series' first date to its last."""
    series_window = full_series_window([CODE])
    date = when(col(count_column) > 0, col(DATE))
    n_expected = (
        periods_between(
            F.min(date).over(series_window), F.max(date).over(series_window), frequency
        )
        + 1
    )
    n_valid = count_if((col(count_column) == 1) & is_on_grid(DATE, frequency)).over(
        series_window
    )
    return (n_valid == n_expected) & (
        n_valid == F.sum(count_column).over(series_window)
    )


def _last_train_date() -> Column:
    return F.max(when(col("n_train") == 1, col(DATE))).over(full_series_window([CODE]))


def build_presplit_windows(periods: DataFrame, frequency: Frequency) -> DataFrame:
    """Build each regular series' forecast window at its last training date, if it is complete."""
    steps = window_steps(frequency)
    is_regular = _is_regular("n_train", frequency) & _is_regular("n_full", frequency)
    rows = (
        periods.withColumns(
            {"origin_date": _last_train_date(), "is_regular": is_regular}
        )
        .withColumn("step", periods_between("origin_date", DATE, frequency))
        .filter("is_regular AND (n_train = 1 OR step > 0)")
        .filter(col("step").between(steps[0], steps[-1]))
        .withColumnRenamed("train_sales", SALES)
    )
    windows = pack_windows(rows, [CODE], frequency)
    return windows.filter(
        isnotnull("covariates") & (size("history") >= frequency.longest_lag)
    )


def presplit_examples(periods: DataFrame, frequency: Frequency) -> DataFrame:
    """Build examples from training sales, and holdout examples from full sales after the cutoff.

    All lines with a duplicate code and date in the same file role are excluded.
    """
    unpivot_sql = """stack(2,
        false, if(n_train = 1, train_sales, NULL),
        true, if(n_full = 1, full_sales, NULL))"""
    unpivoted = periods.withColumn("cut_date", _last_train_date()).selectExpr(
        CODE, DATE, "cut_date", "covariates", f"{unpivot_sql} AS (is_holdout, {SALES})"
    )
    examples = build_lag_examples(unpivoted, [CODE, "is_holdout"], frequency)
    return examples.filter(f"NOT is_holdout OR {DATE} > cut_date").drop("cut_date")
