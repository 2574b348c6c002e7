"""Jobs that fit models and save them to the `models` registry in the output directory.

Pass that directory as the model_trees location to make forecast jobs use the serving versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, concat, element_at, inline, lit

from shelfcast.analysis.patterns import select_top_lags
from shelfcast.frequency import DAILY, PRESPLIT_FREQUENCIES, WEEKLY, Frequency
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.scoring import one_step_prediction, with_predictions
from shelfcast.models.training import (
    BoostingSettings,
    fit_model,
    rmse,
    validation_errors,
)
from shelfcast.operators.collection import is_in_tail_fraction, get_training_sales
from shelfcast.operators.lags import INPUT_COLUMNS, collection_examples
from shelfcast.operators.presplit import align_train_and_full, presplit_examples
from shelfcast.operators.responses import flagged_timeline, explode_forecasts
from shelfcast.operators.windows import holdout_windows, build_windows_allowing_gaps
from shelfcast.plans.features import build_daily_features
from shelfcast.runtime import materialize, create_small_df, run_concurrently
from shelfcast.schema import PERIOD_KEY, SALES, SERIES_KEY
from shelfcast.workspace import Inputs, Workspace

# Tuning uses the last fifth of each series' training examples as the validation set.
VALIDATION_DIVISOR = 5

TUNING_SCHEMA = (
    "tree_depth int, n_trees int, n_fit bigint, n_validation bigint, "
    "validation_rmse double, is_best boolean"
)
PROMOTION_SCHEMA = (
    "n_train bigint, n_holdout bigint, stored_rmse double, naive_rmse double, "
    "candidate_rmse double, is_promoted boolean"
)


def _previous_sales() -> Column:
    return col("sales_lags")[0]


def _materialize_examples(examples: DataFrame) -> DataFrame:
    """Materialize examples with zstd. Consecutive rows share most values, so they compress well."""
    return materialize(examples, "zstd")


def _count_by_flag(examples: DataFrame, flag: str) -> tuple[int, int]:
    """Return the (false, true) row counts for the boolean column `flag`."""
    return tuple(
        examples.selectExpr(f"count_if(NOT {flag})", f"count_if({flag})").first()
    )


def _fit_and_score(
    workspace: Workspace,
    examples: DataFrame,
    frequency: Frequency,
    settings: BoostingSettings,
) -> DataFrame:
    """Fit a model on the training examples, release it, and publish its holdout predictions."""
    examples = _materialize_examples(examples)
    holdout = examples.filter("is_holdout").withColumn(
        "previous_sales", _previous_sales()
    )
    model = fit_model(examples.filter("NOT is_holdout"), frequency, settings)
    if model is None:
        scored = holdout.withColumn("prediction", lit(None).cast("double")).limit(0)
    else:
        released_model = workspace.registry().release(frequency, model)
        scored = holdout.withColumn("prediction", one_step_prediction(released_model))
    scores = scored.drop("is_holdout", *INPUT_COLUMNS)
    return workspace.publish(f"{frequency.model_name}_holdout_scores", scores)


def _fit_on_training_rows(
    collection: DataFrame, frequency: Frequency, settings: BoostingSettings
) -> TreeEnsemble | None:
    examples = collection_examples(collection, frequency).filter("NOT is_holdout")
    return fit_model(examples, frequency, settings)


def _train_on_collection(
    workspace: Workspace, frequency: Frequency, settings: BoostingSettings
) -> DataFrame:
    examples = collection_examples(workspace.read(frequency.table), frequency)
    return _fit_and_score(workspace, examples, frequency, settings)


def train_daily_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save one daily model for all sites and SKUs, and score it on the held-out days.

    Reads daily_features. Writes the model, and the result as `daily_holdout_scores`.
    """
    return _train_on_collection(Workspace(spark, inputs, output), DAILY, settings)


def train_weekly_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save one weekly model for all sites and SKUs, and score it on the held-out weeks.

    Reads weekly_features. Writes the model, and the result as `weekly_holdout_scores`.
    """
    return _train_on_collection(Workspace(spark, inputs, output), WEEKLY, settings)


def train_presplit_models(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save the two site-agnostic models from CSV files, and score rows after each cutoff.

    Reads csv_files (or csv_folder). Only sales from training files are used for fitting. Writes
    each model, and its part of the result as `<model>_holdout_scores`.
    """
    workspace = Workspace(spark, inputs, output)
    export_rows = workspace.export_rows().filter("is_usable")

    def train(frequency: Frequency) -> DataFrame:
        examples = presplit_examples(
            align_train_and_full(export_rows, frequency), frequency
        )
        return _fit_and_score(workspace, examples, frequency, settings).drop(
            "previous_sales"
        )

    return workspace.per_frequency(train, PRESPLIT_FREQUENCIES)


def retrain_and_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Build daily features from raw order lines, fit a model, and forecast 30 days.

    Reads order_lines, sku_codes, holiday_dates and promotions. Writes `daily_features`, the model
    with its SKU dictionary, and `forecasts` (history and forecast rows with the `actual` sales).
    """
    workspace = Workspace(spark, inputs, output)
    build_daily_features(spark, inputs, workspace.output)
    collection = workspace.written(DAILY.table).read()

    def train() -> TreeEnsemble | None:
        model = _fit_on_training_rows(collection, DAILY, settings)
        return model and workspace.registry().release(
            DAILY, model, workspace.read("sku_codes")
        )

    model, windows = run_concurrently(
        spark, train, lambda: holdout_windows(collection, DAILY)
    )
    if model is None:
        model, windows = TreeEnsemble(DAILY.sales_lags, trees=()), windows.limit(0)
    entries = arrays_zip(
        flagged_timeline(DAILY).alias("entry"),
        concat("history", "actuals").alias("actual"),
    )
    forecasts = (
        with_predictions(windows.filter("status = 'ok'"), model)
        .select(*SERIES_KEY, inline(entries))
        .select(*SERIES_KEY, "entry.date", "entry.flag", f"entry.{SALES}", "actual")
    )
    return workspace.publish("forecasts", forecasts)


def choose_lags_and_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    n_lags: int = 12,
    max_lag: int = 56,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Select sales lags by autocorrelation, fit and save a daily model, and forecast 30 days.

    Reads daily_features; held-out sales appear only as `actual`. Writes the model and
    `chosen_lag_forecasts`. The forecast uses the lags of the model reloaded from the registry.
    """
    workspace = Workspace(spark, inputs, output)
    collection = workspace.read(DAILY.table)
    frequency = DAILY.with_lags(
        select_top_lags(get_training_sales(collection), DAILY, max_lag, n_lags)
    )
    fitted_model = _fit_on_training_rows(collection, frequency, settings)
    if fitted_model is None:
        model = TreeEnsemble(frequency.sales_lags, trees=())
        collection = collection.limit(0)
    else:
        model = workspace.registry().release(DAILY, fitted_model)
    windows = build_windows_allowing_gaps(collection, DAILY.with_lags(model.sales_lags))
    forecasts = explode_forecasts(with_predictions(windows, model), DAILY)
    lags = lit(list(model.sales_lags)).alias("chosen_lags")
    actual = element_at("actuals", col("step")).alias("actual")
    return workspace.publish(
        "chosen_lag_forecasts", forecasts.select(*PERIOD_KEY, lags, SALES, actual)
    )


def tune_weekly_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    depths: tuple[int, ...] = (2, 4, 6),
    tree_counts: tuple[int, ...] = (10, 20),
) -> DataFrame:
    """Grid-search the weekly model's tree depth and count using a time-based validation split.

    Reads weekly_features, excluding held-out weeks. Refits on all training examples with the best
    hyperparameters and saves the model. Ties go to the smaller model.
    """
    workspace = Workspace(spark, inputs, output)
    train_df = collection_examples(workspace.read(WEEKLY.table), WEEKLY).filter(
        "NOT is_holdout"
    )
    is_validation = is_in_tail_fraction(SERIES_KEY, VALIDATION_DIVISOR)
    examples = _materialize_examples(
        train_df.withColumn("is_validation", is_validation)
    )
    fit_df = examples.filter("NOT is_validation")
    validation_df = examples.filter("is_validation")
    counts = _count_by_flag(examples, "is_validation")
    errors = validation_errors(fit_df, validation_df, WEEKLY, depths, tree_counts)
    depth, n_trees = best_params = min(
        errors, key=lambda params: (errors[params] or 0.0, params)
    )
    model = fit_model(examples, WEEKLY, BoostingSettings(n_trees, depth))
    if model is not None:
        workspace.registry().release(WEEKLY, model)
    rows = [
        (*params, *counts, error, params == best_params)
        for params, error in errors.items()
    ]
    return create_small_df(spark, rows, TUNING_SCHEMA)


def promote_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Retrain each frequency's model and promote it only if it has a lower holdout RMSE.

    Reads both collections. The baseline is the registry's serving model; a new registry is seeded
    from model_trees. The candidate uses the serving model's lags and is saved as a new version
    whether or not it is promoted.
    """
    workspace = Workspace(spark, inputs, output)
    registry = workspace.registry()

    def get_or_seed_serving_model(frequency: Frequency) -> TreeEnsemble:
        version = registry.serving_version(frequency)
        if version is None:
            return registry.release(frequency, workspace.model(frequency))
        return registry.load(frequency, version)

    def retrain_and_promote(collection: DataFrame, frequency: Frequency) -> DataFrame:
        serving_model = get_or_seed_serving_model(frequency)
        frequency = frequency.with_lags(serving_model.sales_lags)
        examples = _materialize_examples(collection_examples(collection, frequency))
        counts = _count_by_flag(examples, "is_holdout")
        if not all(counts):
            return create_small_df(spark, [], PROMOTION_SCHEMA)
        fitted_model = fit_model(examples.filter("NOT is_holdout"), frequency, settings)
        version = registry.save(frequency, fitted_model)
        candidate = registry.load(frequency, version)
        predictions = (
            one_step_prediction(serving_model),
            _previous_sales(),
            one_step_prediction(candidate),
        )
        errors = examples.filter("is_holdout").agg(*map(rmse, predictions)).first()
        stored_rmse, _, candidate_rmse = errors
        is_promoted = candidate_rmse < stored_rmse
        if is_promoted:
            registry.serve(frequency, version)
        return create_small_df(
            spark, [(*counts, *errors, is_promoted)], PROMOTION_SCHEMA
        )

    return workspace.per_collection(retrain_and_promote)
