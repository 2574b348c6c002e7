"""Build, extend, repair and merge feature collections.

`n_rows` is the input row count, such as the number of order lines, and is used to size shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, isnotnull, lit, when

from shelfcast.functions.numbers import finite_or_null, is_finite
from shelfcast.operators.collection import current_rows, drop_null_keys
from shelfcast.operators.covariates import (
    RetailCalendar,
    date_covariate_columns,
    rolling_price_columns,
    with_flags,
)
from shelfcast.operators.distribution import top_n_per_key, repartition_by_keys
from shelfcast.operators.grid import (
    fill_gaps,
    aggregate_weekly_totals,
    full_series_window,
)
from shelfcast.schema import (
    DATE,
    FEATURE_COLUMNS,
    LOAD_ID,
    PERIOD_KEY,
    PRICE,
    SALES,
    SERIES_KEY,
)


def _with_daily_covariates(
    daily_df: DataFrame, calendar: RetailCalendar, n_rows: int = 0
) -> DataFrame:
    flagged_df = with_flags(daily_df, calendar, n_rows=n_rows)
    return flagged_df.withColumns(rolling_price_columns(SERIES_KEY)).withColumns(
        date_covariate_columns()
    )


def daily_features(
    totals: DataFrame, calendar: RetailCalendar, n_rows: int = 0
) -> DataFrame:
    """Build gap-filled daily feature rows from daily totals."""
    filled_df = fill_gaps(totals.select(*PERIOD_KEY, SALES, PRICE), SERIES_KEY)
    return _with_daily_covariates(filled_df, calendar, n_rows).selectExpr(
        *FEATURE_COLUMNS
    )


def weekly_features(
    totals: DataFrame, calendar: RetailCalendar, n_rows: int = 0
) -> DataFrame:
    """Build weekly feature rows from daily totals. Date covariates use the week-ending Sunday."""
    filled_df = fill_gaps(totals.select(*PERIOD_KEY, SALES, PRICE), SERIES_KEY)
    daily_df = with_flags(filled_df, calendar, n_rows=n_rows)
    weekly_df = aggregate_weekly_totals(
        daily_df, SERIES_KEY, flags=["is_holiday", "is_promotion"]
    )
    derived_columns = date_covariate_columns() | rolling_price_columns(SERIES_KEY)
    return weekly_df.withColumns(derived_columns).selectExpr(*FEATURE_COLUMNS)


def recompute_changed_features(
    totals: DataFrame,
    changed_days: DataFrame,
    calendar: RetailCalendar,
    n_rows: int = 0,
) -> DataFrame:
    """Recompute the daily feature rows that `changed_days`, already included in `totals`, may affect.

    For each series, these are the rows after the last day with order lines before its first change.
    """
    first_changes = changed_days.groupBy(*SERIES_KEY).agg(
        F.min(DATE).alias("first_change")
    )
    sales_df = repartition_by_keys(
        totals.select(*PERIOD_KEY, SALES, PRICE), SERIES_KEY, n_rows
    )
    df = sales_df.join(first_changes, SERIES_KEY)
    last_unchanged = F.max(when(col(DATE) < col("first_change"), col(DATE)))
    filled_df = fill_gaps(
        df.withColumn(
            "last_intact", last_unchanged.over(full_series_window(SERIES_KEY))
        ),
        SERIES_KEY,
    )
    features = _with_daily_covariates(filled_df, calendar, n_rows)
    return features.filter(f"({DATE} <= last_intact) IS NOT TRUE").selectExpr(
        *FEATURE_COLUMNS
    )


def build_incremental_features(
    series_ends: DataFrame, totals: DataFrame, calendar: RetailCalendar, n_rows: int = 0
) -> DataFrame:
    """Build daily feature rows from `totals` to append after each series' last stored date.

    Totals up to that date are ignored. Series missing from `series_ends` are built from scratch.
    """
    new_days = (
        totals.join(series_ends.select(*SERIES_KEY, "last_date"), SERIES_KEY, "left")
        .filter(f"last_date IS NULL OR {DATE} > last_date")
        .select(*PERIOD_KEY, SALES, PRICE)
    )
    # Stored days are included with null sales: first to anchor the grid and forward-fill the price,
    # then as lookback for the rolling means.
    last_days = series_ends.selectExpr(
        *SERIES_KEY, f"last_date AS {DATE}", f"last_price AS {PRICE}"
    )
    # Co-partition with the gap-filled rows to avoid reshuffling them after the union.
    recent_days = repartition_by_keys(series_ends, SERIES_KEY, n_rows).select(
        *SERIES_KEY, inline("recent_prices")
    )
    known_days = new_days.unionByName(last_days, allowMissingColumns=True)
    filled_df = fill_gaps(
        repartition_by_keys(known_days, SERIES_KEY, n_rows), SERIES_KEY
    )
    daily_df = filled_df.filter(isnotnull(SALES)).unionByName(
        recent_days, allowMissingColumns=True
    )
    new_features = _with_daily_covariates(daily_df, calendar, n_rows).filter(
        isnotnull(SALES)
    )
    return new_features.selectExpr(*FEATURE_COLUMNS)


def repair_collection(collection: DataFrame, calendar: RetailCalendar) -> DataFrame:
    """Deduplicate, gap-fill and impute a daily collection, recording each row's `outcome`.

    Null or non-finite values are set to 0 for sales and forward-filled for prices. Derived
    covariates are recomputed.
    """
    stored_outcome = (
        when(~(is_finite(SALES) & is_finite(PRICE)), "imputed")
        .when(col("is_repeated"), "deduplicated")
        .otherwise("kept")
    )
    cleaned_df = current_rows(collection, [SALES, PRICE]).select(
        *PERIOD_KEY,
        coalesce(finite_or_null(SALES), lit(0.0)).alias(SALES),
        finite_or_null(PRICE).alias(PRICE),
        stored_outcome.alias("outcome"),
    )
    n_rows = drop_null_keys(collection).count()
    features = _with_daily_covariates(
        fill_gaps(cleaned_df, SERIES_KEY), calendar, n_rows
    )
    return features.selectExpr(
        *FEATURE_COLUMNS, "if(is_added, 'added', outcome) AS outcome"
    )


def merge_feature_changes(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the current rows, setting `outcome` to inserted, updated or kept.

    Each change is treated as the latest load of its date, so deduplication performs the merge
    without a join.
    """
    latest_changes = top_n_per_key(changes, PERIOD_KEY, "feed_id").withColumn(
        LOAD_ID, lit("")
    )
    combined_df = (
        collection.withColumn("is_change", lit(False))
        .unionByName(
            latest_changes.selectExpr(*collection.columns, "true AS is_change")
        )
        .withColumn(LOAD_ID, expr(f"concat(int(is_change), {LOAD_ID})"))
    )
    columns = [
        name for name in combined_df.columns if name not in (LOAD_ID, *PERIOD_KEY)
    ]
    outcome = "if(is_change, if(is_repeated, 'updated', 'inserted'), 'kept')"
    return current_rows(combined_df, columns).selectExpr(
        *FEATURE_COLUMNS, f"{outcome} AS outcome"
    )
