"""Streaming job that responds to forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from shelfcast.operators.distribution import cluster_for_write, deduplicate_by_id
from shelfcast.operators.requests import with_answers, with_sku_codes
from shelfcast.operators.responses import with_outcome_partition
from shelfcast.operators.selection import Selection
from shelfcast.plans.serving import build_series_answers
from shelfcast.runtime import materialize
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.json_bodies import parse_requests
from shelfcast.streaming.runner import run_queries
from shelfcast.workspace import Inputs, Workspace

RESPONSE_SCHEMA = (
    "request_id bigint, status string, data array<struct<date: string, sales: double, flag: int>>, "
    "body string, shelf string"
)


def stream_forecast_responses(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    every: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Respond exactly once to each forecast request in a stream of raw JSON bodies.

    Streams request_log, and reads sku_codes, both collections and model_trees. All forecasts are
    precomputed at each startup, so a micro-batch only performs lookups. Appends JSON to
    `streamed_responses`: successful responses under `shelf=answered`, and the rest, with their
    body and status, under `shelf=rejected`.
    """
    workspace = Workspace(spark, inputs, output)
    forecasts = workspace.per_frequency(
        lambda frequency: build_series_answers(workspace, frequency)
    )
    forecast_lookup = materialize(cluster_for_write(forecasts, SERIES_KEY))
    sku_codes = workspace.read("sku_codes")
    requests = parse_requests(
        deduplicate_by_id(workspace.stream("request_log"), "request_id")
    )
    requests_table = workspace.table("received_requests", requests.schema)
    responses_table = workspace.table(
        "streamed_responses",
        RESPONSE_SCHEMA,
        file_format="json",
        partition_by=["shelf"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch in a table so its joins use adaptive execution, which splits skewed keys.
        staged = requests_table.read_versions(
            requests_table.append_batch(batch_df, batch_id)
        )
        rejection_reason = expr("if(status = 'malformed', status, problem)")
        encoded = (
            with_sku_codes(staged, sku_codes)
            .withColumn("problem", rejection_reason)
            .drop("status")
        )
        requested_forecasts = Selection.of(encoded.filter(isnull("problem"))).pick(
            forecast_lookup
        )
        responses = with_answers(encoded, requested_forecasts).selectExpr(
            "request_id", "status", "data", "if(status = 'ok', NULL, body) AS body"
        )
        responses_table.append_batch(with_outcome_partition(responses), batch_id)

    writer = requests.writeStream.foreachBatch(process_batch)
    run_queries(workspace, every, state_partitions, streamed_responses=writer)
    return responses_table.read().select("request_id", "status", "data")
