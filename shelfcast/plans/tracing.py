"""Jobs that expose each stage of the serving pipeline, for debugging unexpected responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline_outer, when

from shelfcast.frequency import FREQUENCIES, HISTORY_PERIODS, Frequency
from shelfcast.operators import windows
from shelfcast.operators.collection import drop_null_keys, get_training_sales
from shelfcast.operators.distribution import top_n_per_key
from shelfcast.operators.requests import filter_valid_requests, with_sku_codes
from shelfcast.operators.selection import Selection
from shelfcast.plans.serving import load_coded_requests, build_series_answers
from shelfcast.runtime import materialize
from shelfcast.schema import (
    CODE,
    COVARIATES,
    DATE,
    FREQUENCY,
    REQUEST_FIELDS,
    SERIES_KEY,
)
from shelfcast.workspace import Inputs, Workspace


def lookup_sku(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve each request's SKU to its code and report any request validation error.

    Reads forecast_requests and sku_codes.
    """
    requests = with_sku_codes(
        *Workspace(spark, inputs).read_all("forecast_requests", "sku_codes")
    )
    return requests.select("request_id", *REQUEST_FIELDS, CODE, "problem")


def route_frequency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each request's frequency to its collection, model and horizon, or null if unsupported.

    Reads forecast_requests.
    """

    def lookup_attribute(attribute: str) -> Column:
        cases = (
            when(col(FREQUENCY) == f.code, getattr(f, attribute)) for f in FREQUENCIES
        )
        return coalesce(*cases).alias(attribute)

    requests = Workspace(spark, inputs).read("forecast_requests")
    routing_columns = map(lookup_attribute, ["collection", "model_name", "horizon"])
    return requests.select("request_id", FREQUENCY, *routing_columns)


def select_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored rows of the requested series, including duplicates from reloads.

    Reads forecast_requests, sku_codes and both collections.
    """
    workspace = Workspace(spark, inputs)
    requests = load_coded_requests(workspace)

    def filter_requested_series(
        collection: DataFrame, frequency: Frequency
    ) -> DataFrame:
        return Selection.of(filter_valid_requests(requests, frequency)).pick(
            drop_null_keys(collection)
        )

    return workspace.per_collection(filter_requested_series)


def tail_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return sales for the last 30 training periods of every series, even if not forecastable.

    Reads both collections.
    """
    return Workspace(spark, inputs).per_collection(
        lambda rows, _: top_n_per_key(
            get_training_sales(rows), SERIES_KEY, DATE, HISTORY_PERIODS
        )
    )


def align_covariates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored covariates used by each forecast, to help locate non-finite values.

    Reads both collections. Step 0 is the last training date. Each forecast step uses its own row
    as future covariates and the previous row as past covariates.
    """

    def align_to_origin(collection: DataFrame, frequency: Frequency) -> DataFrame:
        origins = materialize(windows.get_training_ends(collection, frequency))
        steps = range(frequency.horizon + 1)
        rows = windows.select_rows_around_origin(
            collection, origins, frequency, steps, origins.count()
        )
        return rows.select(*SERIES_KEY, "step", DATE, *COVARIATES)

    return Workspace(spark, inputs).per_collection(align_to_origin)


def union_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the history (flag 1) and forecast (flag 0) response rows of every forecastable series.

    Reads both collections and model_trees.
    """
    workspace = Workspace(spark, inputs)
    answers = workspace.per_frequency(
        lambda frequency: build_series_answers(workspace, frequency)
    )
    return answers.filter("status = 'ok'").select(
        FREQUENCY, *SERIES_KEY, inline_outer("data")
    )
