"""Assign SKU codes in alphabetical order without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from shelfcast.operators.distribution import with_range_slice
from shelfcast.schema import CODE, SKU


def get_distinct_skus(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null SKUs in the order lines, without normalizing them."""
    return lines.select(SKU).dropna().distinct()


def assign_codes(skus: DataFrame, first_code: int = 0) -> DataFrame:
    """Assign consecutive codes to distinct SKUs in Unicode code point order."""
    sliced = with_range_slice(skus, [SKU])
    slice_sizes = dict(sliced.groupBy("slice").count().collect())
    ordered_sizes = (
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{code}L" for code in accumulate(ordered_sizes, initial=first_code)
    )
    position = row_number().over(Window.partitionBy("slice").orderBy(SKU)) - 1
    return sliced.select(
        SKU, (expr(f"array({offsets_sql})[slice]") + position).alias(CODE)
    )


def extend_codes(sku_codes: DataFrame, skus: DataFrame) -> DataFrame:
    """Append unseen SKUs to the dictionary with the next available codes, flagged as `is_new`."""
    max_code = sku_codes.agg(F.max(CODE)).first()[0]
    new_skus = skus.join(sku_codes, SKU, "left_anti")
    new_codes = assign_codes(new_skus, 0 if max_code is None else max_code + 1)
    existing_codes = sku_codes.withColumn("is_new", lit(False))
    return existing_codes.unionByName(new_codes.withColumn("is_new", lit(True)))
