"""Build forecast windows: the periods of a series around its forecast origin.

A window is one row with

- `origin_date`: the last date whose sales are available to the model;
- `history`: sales up to and including the origin, oldest first;
- `covariates`: one vector for the origin and one for each period of the horizon;
- `actuals`, where known: observed sales for each period of the horizon.

Its size depends only on the horizon and the lags, not on the length of the series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    sequence,
    size,
    when,
)

from shelfcast.frequency import HOLDOUT_DIVISOR, Frequency
from shelfcast.functions.dates import (
    add_periods,
    count_grid_dates,
    date_block,
    is_on_grid,
    periods_between,
)
from shelfcast.functions.numbers import covariate_vector, finite_or_null, has_no_nulls
from shelfcast.operators.collection import (
    current_rows,
    grid_profile,
    collect_sorted_by_date,
    get_recent_rows,
)
from shelfcast.operators.distribution import fits_broadcast, top_n_per_key
from shelfcast.operators.grid import full_series_window
from shelfcast.operators.selection import Selection, select_rows_in_blocks
from shelfcast.runtime import materialize
from shelfcast.schema import DATE, LOAD_ID, PERIOD_KEY, SALES, SERIES_KEY


def get_training_ends(
    collection: DataFrame, frequency: Frequency, allow_reloads: bool = False
) -> DataFrame:
    """Return each series' last training date as `origin_date`, with a status based on dates only.

    `status` is irregular_series, short_history, missing_covariates or ok. A date that was loaded
    twice makes its series irregular, unless `allow_reloads` is set.
    """
    is_regular = expr("n_off_grid + n_missing = 0" if allow_reloads else "is_regular")
    n_holdout = expr(f"(n_rows - n_repeated) div {HOLDOUT_DIVISOR}")
    status = (
        when(~is_regular, "irregular_series")
        .when(
            expr("n_rows - n_repeated") - n_holdout < frequency.longest_lag,
            "short_history",
        )
        .when(n_holdout < frequency.horizon, "missing_covariates")
        .otherwise("ok")
    )
    origin = when(is_regular, add_periods("last_date", -n_holdout, frequency))
    profile = grid_profile(collection, frequency)
    return profile.select(
        *SERIES_KEY, origin.alias("origin_date"), status.alias("status")
    )


def get_training_ends_for_series(
    collection: DataFrame,
    frequency: Frequency,
    wanted: Selection,
    allow_reloads: bool = False,
) -> DataFrame:
    """Return the training end date and status of the series in `wanted`."""
    if fits_broadcast(wanted.count):
        return get_training_ends(wanted.pick(collection), frequency, allow_reloads)
    # A selection this large needs a shuffle, so aggregate to one row per series first.
    return wanted.pick(get_training_ends(collection, frequency, allow_reloads))


def select_rows_around_origin(
    collection: DataFrame,
    training_ends: DataFrame,
    frequency: Frequency,
    steps: range,
    max_series: int,
) -> DataFrame:
    """Return the rows of valid series at `steps`, given as period offsets from the origin.

    `training_ends` should be materialized; `max_series` is an upper bound on its row count.
    """
    block_days = len(steps) * frequency.days
    date_bounds = {
        "first_date": add_periods("origin_date", steps[0], frequency),
        "last_date": add_periods("origin_date", steps[-1], frequency),
    }
    blocks = (
        training_ends.filter("status = 'ok'")
        .drop("status")
        .withColumns(date_bounds)
        .withColumn(
            "block",
            explode(
                sequence(*(date_block(bound, block_days) for bound in date_bounds))
            ),
        )
    )
    rows = select_rows_in_blocks(
        collection, blocks, block_days, max_blocks=2 * max_series
    )
    return rows.withColumn("step", periods_between("origin_date", DATE, frequency))


def window_steps(frequency: Frequency) -> range:
    """Return a window's step offsets: the history, ending at 0, followed by the horizon."""
    return range(1 - frequency.history_periods, frequency.horizon + 1)


def _with_usable_values(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {SALES: finite_or_null(SALES), "covariates": covariate_vector()}
    )


def pack_windows(
    rows: DataFrame, keys: Sequence[str], frequency: Frequency
) -> DataFrame:
    """Aggregate rows with `origin_date`, `step`, `sales` and `covariates` into windows.

    Invalid input values must already be null. An incomplete window gets null `covariates`.
    """
    covariates = expr("CASE WHEN step >= 0 THEN covariates END AS covariates")
    is_complete = has_no_nulls("history") & (
        size("covariates") == frequency.horizon + 1
    )
    return (
        rows.groupBy(*keys, "origin_date")
        .agg(collect_sorted_by_date("step", SALES, covariates).alias("periods"))
        .selectExpr(
            *keys,
            "origin_date",
            "filter(periods, period -> period.step <= 0).sales AS history",
            "filter(periods, period -> period.step > 0).sales AS actuals",
            "array_compact(periods.covariates) AS covariates",
        )
        .withColumn("covariates", when(is_complete, col("covariates")))
    )


def holdout_windows(
    collection: DataFrame,
    frequency: Frequency,
    wanted: DataFrame | None = None,
    allow_reloads: bool = False,
) -> DataFrame:
    """Return one row per series (all, or those in `wanted`) with a `status` and, if ok, a window.

    The origin is the last training date, so the horizon overlaps the holdout, which supplies
    its covariates. If `allow_reloads` is set, the latest load of each date is used.
    """
    if wanted is None:
        training_ends = materialize(
            get_training_ends(collection, frequency, allow_reloads)
        )
        max_series = training_ends.count()
    else:
        selection = Selection.of(wanted)
        training_ends = materialize(
            get_training_ends_for_series(
                collection, frequency, selection, allow_reloads
            )
        )
        collection = collection.filter(selection.condition)
        max_series = selection.count
    rows = select_rows_around_origin(
        collection, training_ends, frequency, window_steps(frequency), max_series
    )
    if allow_reloads:
        rows = top_n_per_key(rows, PERIOD_KEY, LOAD_ID)
    cleaned_rows = _with_usable_values(rows)
    status = when(isnotnull("covariates"), "ok").otherwise("non_finite")
    windows = pack_windows(cleaned_rows, SERIES_KEY, frequency).withColumn(
        "status", status
    )
    rejected = training_ends.filter("status != 'ok'")
    return windows.unionByName(rejected, allowMissingColumns=True)


def build_windows_allowing_gaps(
    collection: DataFrame, frequency: Frequency
) -> DataFrame:
    """Build the window at the last training date for each series with complete model inputs.

    Reloads are allowed, as are gaps older than the longest lag.
    """
    lookback_days = frequency.longest_lag * frequency.days
    origin = F.max(when(~col("is_holdout"), col(DATE))).over(
        full_series_window(SERIES_KEY)
    )
    rows = (
        get_recent_rows(collection, frequency, lookback_days, plus_holdout=True)
        .filter(is_on_grid(DATE, frequency))
        .withColumn("origin_date", origin)
        .withColumn("step", periods_between("origin_date", DATE, frequency))
        .filter(col("step").between(1 - frequency.longest_lag, frequency.horizon))
    )
    windows = pack_windows(_with_usable_values(rows), SERIES_KEY, frequency)
    return windows.filter(
        isnotnull("covariates") & (size("history") == frequency.longest_lag)
    )


def _aggregate_regular_series(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Return one row per regular series with `last_date` and `sales` and `covariates` arrays."""
    entries = collect_sorted_by_date(
        finite_or_null(SALES).alias(SALES), covariate_vector().alias("covariates")
    )
    n_valid = count_if(is_on_grid(DATE, frequency) & ~col("is_repeated"))
    return (
        current_rows(collection)
        .groupBy(*SERIES_KEY)
        .agg(
            entries.alias("periods"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            n_valid.alias("n_sound"),
        )
        .withColumn("n_due", count_grid_dates("first_date", "last_date", frequency))
        .filter("n_sound = n_due AND n_sound = size(periods)")
        .select(*SERIES_KEY, "last_date", f"periods.{SALES}", "periods.covariates")
    )


def backtest_windows(collection: DataFrame, frequency: Frequency) -> DataFrame:
    """Build complete windows for regular series, with origins `fold` horizons before the end.

    Each series is aggregated once and then sliced, so overlapping folds add no shuffle data.
    """
    horizon = frequency.horizon
    history_periods = frequency.history_periods
    origin_index = f"size(sales) - fold * {horizon}"
    folds_sql = f"""transform(sequence(1, int((size(sales) - {history_periods}) div {horizon})), fold -> struct(
        fold AS fold,
        date_sub(last_date, fold * {horizon * frequency.days}) AS origin_date,
        slice(sales, {origin_index} + 1 - {history_periods}, {history_periods}) AS history,
        slice(sales, {origin_index} + 1, {horizon}) AS actuals,
        slice(covariates, {origin_index}, {horizon + 1}) AS covariates))"""
    return (
        _aggregate_regular_series(collection, frequency)
        .filter(f"size(sales) >= {history_periods + horizon}")
        .selectExpr(*SERIES_KEY, f"inline({folds_sql})")
        .filter(
            has_no_nulls("history")
            & has_no_nulls("actuals")
            & has_no_nulls("covariates")
        )
    )
