"""Data quality checks for stored collections: derived covariates and daily/weekly consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from shelfcast.functions.dates import week_end
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.covariates import date_covariate_columns, rolling_price_columns
from shelfcast.schema import DATE, PERIOD_KEY, ROLLING_PRICE_WINDOWS, SALES, SERIES_KEY

# Stored prices are rounded to cents.
ROUNDING_TOLERANCE = 0.0051
SALES_TOLERANCE = 1e-6


def find_stale_covariates(df: DataFrame) -> DataFrame:
    """Return a row per derived covariate that is missing or differs from its recomputed value."""
    expected = date_covariate_columns() | rolling_price_columns(SERIES_KEY)
    with_expected = df.withColumns(
        {f"expected_{name}": value for name, value in expected.items()}
        | {name: finite_or_null(name) for name in ROLLING_PRICE_WINDOWS}
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), double(expected_{name})" for name in expected
    )
    return with_expected.selectExpr(
        *PERIOD_KEY,
        f"stack({len(expected)}, {stack_args}) AS (feature, stored_value, expected_value)",
    ).filter(
        "expected_value IS NOT NULL AND "
        f"(abs(stored_value - expected_value) > {ROUNDING_TOLERANCE}D) IS NOT FALSE"
    )


def find_weekly_mismatches(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return weeks where the daily and weekly sales totals differ or either is missing."""
    week = week_end(DATE).alias("week_end")
    combined = daily.select(
        *SERIES_KEY, week, col(SALES).alias("daily_sales")
    ).unionByName(
        weekly.select(*SERIES_KEY, week, col(SALES).alias("weekly_sales")),
        allowMissingColumns=True,
    )
    issue = (
        when(isnull("daily_sales"), "missing_daily")
        .when(isnull("weekly_sales"), "missing_weekly")
        .when(
            F.abs(col("daily_sales") - col("weekly_sales")) > SALES_TOLERANCE, "differs"
        )
    )
    return (
        combined.groupBy(*SERIES_KEY, "week_end")
        .agg(
            F.sum("daily_sales").alias("daily_sales"),
            F.sum("weekly_sales").alias("weekly_sales"),
            count("daily_sales").cast("int").alias("n_days"),
        )
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )
