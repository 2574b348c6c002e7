"""Helpers for reading operator metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _iter_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(index))


def _sum_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    df.collect()
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if node.nodeName().startswith(operator_prefix)
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written."""
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows decoded by its Parquet scans."""
    return _sum_metric(df, "Scan parquet", "numOutputRows")
