"""Validate raw order lines and aggregate them into daily totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from shelfcast.functions.numbers import finite_or_null, is_finite
from shelfcast.operators.distribution import (
    fits_broadcast,
    measure_key_skew,
    repartition_by_keys,
    with_join_hint,
    deduplicate_by_id,
)
from shelfcast.schema import (
    CODE,
    DATE,
    PRICE,
    SALES,
    SERIES_KEY,
    SITE,
    SKU,
    SKU_SERIES_KEY,
)


def _validation_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that a valid line must satisfy."""
    return {
        "missing_site": isnotnull(SITE),
        "missing_sku": isnotnull(SKU),
        "missing_time": isnotnull("ts"),
        "bad_quantity": is_finite("quantity"),
    }


def _first_failure_reason(rules: dict[str, Column]) -> Column:
    return coalesce(*(when(~condition, reason) for reason, condition in rules.items()))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their calendar date, without deduplicating them."""
    for condition in _validation_rules().values():
        lines = lines.filter(condition)
    return lines.withColumn(DATE, col("ts").cast("date"))


def rejected_lines(lines: DataFrame, sku_codes: DataFrame | None = None) -> DataFrame:
    """Return the invalid lines, deduplicated, with a rejection `reason`.

    If `sku_codes` is given, lines whose SKU is missing from it are also rejected.
    """
    columns = lines.columns
    rules = _validation_rules()
    if sku_codes is not None:
        lines = lines.join(with_join_hint(sku_codes), SKU, "left")
        rules["unknown_sku"] = isnotnull(CODE)
    checked_lines = lines.select(*columns, _first_failure_reason(rules).alias("reason"))
    return deduplicate_by_id(checked_lines.filter(isnotnull("reason")), "line_id")


def get_selling_days(lines: DataFrame) -> DataFrame:
    """Return each distinct site, SKU and date that has an order line, regardless of quantity."""
    dated_lines = lines.dropna(subset=[*SKU_SERIES_KEY, "ts"])
    return dated_lines.select(
        *SKU_SERIES_KEY, col("ts").cast("date").alias(DATE)
    ).distinct()


def _aggregate_lines(
    valid_lines: DataFrame, keys: Sequence[str], **count_conditions: Column
) -> tuple[DataFrame, int]:
    """Return daily totals and the line count used to size their partitions (0 for a stream)."""
    lines = valid_lines.select(
        *keys,
        DATE,
        "line_id",
        "quantity",
        finite_or_null("price").alias("price"),
        *(condition.alias(name) for name, condition in count_conditions.items()),
    )
    n_lines = 0
    if not lines.isStreaming:
        n_lines, is_skewed = measure_key_skew(lines, keys)
        lines = lines if is_skewed else repartition_by_keys(lines, keys, n_lines)
    totals = (
        deduplicate_by_id(lines, "line_id")
        .groupBy(*keys, DATE)
        .agg(
            F.sum("quantity").alias(SALES),
            avg("price").alias(PRICE),
            count("*").alias("n_lines"),
            *(count_if(name).alias(name) for name in count_conditions),
        )
    )
    return totals, n_lines


def daily_totals(
    valid_lines: DataFrame, keys: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """Aggregate units, mean list price and line count per series and day, in batch or streaming.

    Duplicate lines are counted once. Each entry in `count_conditions` adds a column of that name
    with the number of lines that satisfy the condition.
    """
    return _aggregate_lines(valid_lines, keys, **count_conditions)[0]


def aggregate_daily_totals_by_code(
    lines: DataFrame, sku_codes: DataFrame
) -> tuple[DataFrame, int]:
    """Return daily totals by site and code for known SKUs, and the number of lines aggregated.

    A small dictionary is broadcast-joined first, so the totals are partitioned by site and code.
    A large one requires a shuffle, so it is joined after the aggregation.
    """
    valid_lines = filter_valid_lines(lines)
    if fits_broadcast(sku_codes.count()):
        return _aggregate_lines(valid_lines.join(broadcast(sku_codes), SKU), SERIES_KEY)
    totals, n_lines = _aggregate_lines(valid_lines, SKU_SERIES_KEY)
    return totals.join(sku_codes, SKU).drop(SKU), n_lines
