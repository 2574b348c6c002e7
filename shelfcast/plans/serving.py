"""Jobs that serve forecast requests from the stored collections and models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline_outer, isnull, when

from shelfcast.analysis.outlook import compare_forecasts
from shelfcast.analysis.patterns import fit_exponential_smoothing
from shelfcast.frequency import (
    DAILY,
    FREQUENCIES,
    PRESPLIT_FREQUENCIES,
    WEEKLY,
    Frequency,
)
from shelfcast.functions.numbers import round_clamp, total_units
from shelfcast.models.scoring import with_predictions
from shelfcast.operators.collection import get_training_sales
from shelfcast.operators.distribution import salted_join, with_join_hint
from shelfcast.operators.features import merge_feature_changes
from shelfcast.operators.presplit import align_train_and_full, build_presplit_windows
from shelfcast.operators.requests import (
    filter_valid_requests,
    with_answers,
    with_sku_codes,
)
from shelfcast.operators.responses import (
    flagged_timeline,
    forecast_entries,
    explode_forecasts,
    history_entries,
    with_outcome_partition,
)
from shelfcast.operators.selection import Selection
from shelfcast.operators.windows import holdout_windows
from shelfcast.plans.features import validate_feed_changes
from shelfcast.plans.storage import import_collections
from shelfcast.runtime import materialize
from shelfcast.schema import (
    CODE,
    DATE,
    FREQUENCY,
    REQUEST_FIELDS,
    SALES,
    SERIES_KEY,
    SITE,
    SKU,
)
from shelfcast.workspace import Inputs, Workspace

DEFAULT_SITE = "web-central"
DATED_UNITS_TYPE = f"array<struct<{DATE}: date, {SALES}: bigint>>"
FORECASTS_SCHEMA = (
    f"{FREQUENCY} string, {SITE} string, {CODE} bigint, forecast {DATED_UNITS_TYPE}"
)
BEFORE_FEED = "before_feed"


def compute_holdout_forecasts(
    workspace: Workspace, frequency: Frequency, wanted: DataFrame | None = None
) -> DataFrame:
    """Return each series' status and, if ok, its window and predictions.

    If `wanted` is given, only those series are included.
    """
    windows, model = workspace.prepared_with_model(
        partial(holdout_windows, wanted=wanted), frequency
    )
    return with_predictions(windows, model)


def compute_holdout_steps(workspace: Workspace, frequency: Frequency) -> DataFrame:
    """Return one forecast row per forecastable series and step after its last training date."""
    return explode_forecasts(
        compute_holdout_forecasts(workspace, frequency).filter("status = 'ok'"),
        frequency,
    )


def _format_answers(forecasts: DataFrame, frequency: Frequency) -> DataFrame:
    data = when(col("status") == "ok", flagged_timeline(frequency))
    return forecasts.select(*SERIES_KEY, "status", data.alias("data"))


def build_series_answers(
    workspace: Workspace, frequency: Frequency, wanted: DataFrame | None = None
) -> DataFrame:
    """Build the response `status` and `data` shared by all requests for each series."""
    return _format_answers(
        compute_holdout_forecasts(workspace, frequency, wanted), frequency
    )


def load_coded_requests(
    workspace: Workspace, required: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Load requests with their SKU codes and validation errors, materialized for reuse."""
    requests, sku_codes = workspace.read_all("forecast_requests", "sku_codes")
    return materialize(with_sku_codes(requests, sku_codes, required))


def _build_answer_rows(workspace: Workspace, frequency: Frequency) -> DataFrame:
    requests = filter_valid_requests(load_coded_requests(workspace), frequency)
    answers = build_series_answers(workspace, frequency, requests).filter(
        "status = 'ok'"
    )
    responses = salted_join(requests, answers, SERIES_KEY, "request_id", "inner")
    rows = responses.select("request_id", SITE, SKU, inline_outer("data"))
    return rows.select("request_id", "date", SITE, SKU, SALES, "flag")


def daily_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Serve daily requests with the last 30 training days (flag 1) and 30 forecast days (flag 0).

    Reads forecast_requests, sku_codes, daily_features and model_trees. Requests that cannot be
    served produce no rows; `request_status` reports the reason.
    """
    return _build_answer_rows(Workspace(spark, inputs), DAILY)


def weekly_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Serve weekly requests with the last 30 training weeks (flag 1) and 7 forecast weeks (flag 0).

    Reads forecast_requests, sku_codes, weekly_features and model_trees. Requests that cannot be
    served produce no rows; `request_status` reports the reason.
    """
    return _build_answer_rows(Workspace(spark, inputs), WEEKLY)


def request_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each request can be served and, if not, the first rejection reason.

    Reads forecast_requests, sku_codes and both collections. No model is needed.
    """
    workspace = Workspace(spark, inputs)
    requests = load_coded_requests(workspace)

    def compute_statuses(frequency: Frequency) -> DataFrame:
        valid_requests = filter_valid_requests(requests, frequency)
        windows = holdout_windows(
            workspace.read(frequency.table), frequency, valid_requests
        )
        return windows.select(*SERIES_KEY, "status")

    return with_answers(requests, workspace.per_frequency(compute_statuses)).select(
        "request_id", CODE, "status"
    )


def forecast_responses(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Serve a mixed-frequency batch of requests and write one JSON document per request.

    Reads forecast_requests, sku_codes, both collections and model_trees. Writes `responses`:
    successes go to the `shelf=answered` partition, failures and their status to `shelf=rejected`.
    """
    workspace = Workspace(spark, inputs, output)
    requests = load_coded_requests(workspace)
    answers = workspace.per_frequency(
        lambda frequency: build_series_answers(
            workspace, frequency, filter_valid_requests(requests, frequency)
        )
    )
    responses = with_outcome_partition(
        with_answers(requests, answers).select("request_id", "status", "data")
    )
    published = workspace.publish(
        "responses", responses, file_format="json", partition_by=["shelf"]
    )
    return published.drop("shelf")


def presplit_forecast(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Serve site-agnostic requests from pre-split CSVs, with separate forecast and history arrays.

    Reads forecast_requests, sku_codes, model_trees and the CSV files: daily_full_csv,
    daily_train_csv, weekly_full_csv and weekly_train_csv, or else csv_folder or csv_files. Writes
    `presplit_responses` as JSON. Requests that cannot be served produce no rows.
    """
    workspace = Workspace(spark, inputs, output)
    requests = load_coded_requests(workspace, required=[SKU, FREQUENCY]).filter(
        isnull("problem")
    )
    requested_keys = with_join_hint(requests.select(FREQUENCY, CODE).distinct())
    export_rows = (
        workspace.export_rows()
        .filter("is_usable")
        .join(requested_keys, [FREQUENCY, CODE], "left_semi")
    )

    def build_answers(frequency: Frequency) -> DataFrame:
        model = workspace.model(frequency)
        periods = align_train_and_full(export_rows, frequency)
        windows = build_presplit_windows(periods, frequency.with_lags(model.sales_lags))
        return with_predictions(windows, model).select(
            CODE,
            forecast_entries(frequency).alias("pred_data"),
            history_entries(frequency).alias("last_30_data"),
        )

    answers = workspace.per_frequency(build_answers, PRESPLIT_FREQUENCIES)
    matched_requests = salted_join(
        requests, answers, [FREQUENCY, CODE], "request_id", "inner"
    )
    responses = matched_requests.select("request_id", "pred_data", "last_30_data")
    return workspace.publish("presplit_responses", responses, file_format="json")


def forecast_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Forecast every valid series from its last training date, whether or not it was requested.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    columns = [*SERIES_KEY, "step", DATE, "prediction", SALES]
    return workspace.per_frequency(
        lambda frequency: compute_holdout_steps(workspace, frequency).select(*columns)
    )


def forecast_with_fallback(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate total units over the horizon for every request whose series has any sales.

    Reads forecast_requests, sku_codes, both collections and model_trees. `method` is `model` when
    `status` is ok. Series that the model cannot score fall back to `smoothing`: a flat forecast at
    the smoothed level of the training sales. Other requests have null `method` and `units`.
    """
    workspace = Workspace(spark, inputs)
    requests = load_coded_requests(workspace)

    def estimate_units(frequency: Frequency) -> DataFrame:
        forecasts = compute_holdout_forecasts(
            workspace, frequency, filter_valid_requests(requests, frequency)
        )
        model_totals = materialize(
            forecasts.select(
                *SERIES_KEY, "status", total_units("predictions").alias("by_model")
            )
        )
        fallback_rows = Selection.of(model_totals.filter("status != 'ok'")).pick(
            workspace.read(frequency.table)
        )
        smoothing_totals = fit_exponential_smoothing(
            get_training_sales(fallback_rows)
        ).select(
            *SERIES_KEY,
            round_clamp(col("forecast") * frequency.horizon).alias("by_smoothing"),
        )
        return model_totals.join(smoothing_totals, SERIES_KEY, "left").selectExpr(
            *SERIES_KEY,
            "status",
            "nvl2(by_model, 'model', nvl2(by_smoothing, 'smoothing', NULL)) AS method",
            "coalesce(by_model, by_smoothing) AS units",
        )

    responses = with_answers(requests, workspace.per_frequency(estimate_units))
    return responses.select("request_id", "status", "method", "units")


def answer_site(
    spark: SparkSession,
    inputs: Inputs,
    site: str = DEFAULT_SITE,
    sku: str | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Serve forecasts for all of one site's series, optionally filtered by SKU and frequency.

    Reads sku_codes, the collections and model_trees. For collections written by these jobs, the
    site filter skips most other sites' data.
    """
    workspace = Workspace(spark, inputs)
    frequencies = [freq for freq in FREQUENCIES if frequency in (None, freq.code)]
    if not frequencies:
        raise ValueError(f"The frequency must be D or W, not {frequency!r}")
    sku_codes, predicate = workspace.read("sku_codes"), col(SITE) == site
    if sku is not None:
        sku_codes = sku_codes.filter(col(SKU) == sku)
        predicate &= col(CODE).isin([row[CODE] for row in sku_codes.take(1)])

    def build_site_windows(collection: DataFrame, freq: Frequency) -> DataFrame:
        return holdout_windows(collection.filter(predicate), freq)

    def build_answers(freq: Frequency) -> DataFrame:
        windows, model = workspace.prepared_with_model(build_site_windows, freq)
        return _format_answers(with_predictions(windows, model), freq)

    responses = workspace.per_frequency(build_answers, frequencies).join(
        sku_codes, CODE
    )
    return responses.select(SITE, SKU, FREQUENCY, "status", "data")


def serve_site(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Publish both collections, optimized for per-site reads, and serve one site from them.

    Reads sku_codes, both collections and model_trees. Writes `daily_features` and
    `weekly_features`, which `answer_site` can reuse to serve other sites.
    """
    workspace = Workspace(spark, inputs, output)
    import_collections(spark, inputs, workspace.output)
    published_paths = {
        freq.table: workspace.written(freq.table).path for freq in FREQUENCIES
    }
    other_inputs = {
        name: workspace.location(name) for name in ("sku_codes", "model_trees")
    }
    return answer_site(spark, published_paths | other_inputs, site)


def refresh_forecasts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally refresh stored forecasts from a document feed and return the changes by date.

    Reads document_feed, both collections and model_trees. `series_forecasts` has one row per
    series with its dated `forecast`, and is initialized from the collections on the first run.
    Only series affected by the feed are recomputed and upserted; those that are no longer
    forecastable get an empty array.
    """
    workspace = Workspace(spark, inputs, output)
    forecast_table = workspace.keyed_table("series_forecasts", FORECASTS_SCHEMA)
    changes = validate_feed_changes(workspace)

    def compute_forecasts(
        build_windows: Callable[[DataFrame, Frequency], DataFrame],
    ) -> DataFrame:
        def build_forecast_arrays(frequency: Frequency) -> DataFrame:
            predictions = with_predictions(
                *workspace.prepared_with_model(build_windows, frequency)
            )
            entries = coalesce(
                forecast_entries(frequency).cast(DATED_UNITS_TYPE), array()
            )
            return predictions.select(*SERIES_KEY, entries.alias("forecast"))

        return workspace.per_frequency(build_forecast_arrays)

    def build_changed_windows(collection: DataFrame, frequency: Frequency) -> DataFrame:
        affected_rows = Selection.of(changes[frequency]).pick(collection)
        return holdout_windows(
            materialize(merge_feature_changes(affected_rows, changes[frequency])),
            frequency,
        )

    if forecast_table.bookmarked(BEFORE_FEED) is None:
        initial_version = forecast_table.replace(
            compute_forecasts(partial(holdout_windows, allow_reloads=True))
        )
        forecast_table.bookmark(BEFORE_FEED, initial_version)
    forecast_table.upsert(compute_forecasts(build_changed_windows))
    return compare_forecasts(
        forecast_table.read(as_of=forecast_table.bookmarked(BEFORE_FEED)),
        forecast_table.read(),
    )
