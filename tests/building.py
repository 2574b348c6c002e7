"""Builders for small input tables of synthetic test data."""

import json
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schema import (
    CODE,
    COVARIATE_TYPES,
    DATE,
    SALES,
    SITE,
    SKU,
    TABLE_SCHEMAS,
)

LAST_SUNDAY = date(2023, 12, 31)

_ids = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after `LAST_SUNDAY`, the default end of a test series."""
    return LAST_SUNDAY + timedelta(offset)


def feature_row(site, code, row_date, sales=4.0, **covariates) -> dict:
    """Build a feature row. Rows built later get higher load IDs."""
    defaults = {
        name: 900.0 if dtype == "double" else 0
        for name, dtype in COVARIATE_TYPES.items()
    }
    key = {"_id": f"{next(_ids):024x}", SITE: site, CODE: code, DATE: row_date}
    return key | {SALES: sales} | defaults | covariates


def series(site, code, length, step=1, end=LAST_SUNDAY) -> list[dict]:
    """Build a series of feature rows spaced `step` days apart."""
    return [
        feature_row(site, code, end - timedelta(step * n))
        for n in reversed(range(length))
    ]


def with_sales(rows: list[dict], sales: Iterable[float | None]) -> list[dict]:
    """Return copies of the rows with the given sales values, one per row."""
    return [row | {SALES: value} for row, value in zip(rows, sales, strict=True)]


def csv_text(rows: list[dict]) -> str:
    """Serialize feature rows as a CSV export without the site column."""
    columns = [DATE, CODE, *COVARIATE_TYPES, SALES]
    lines = [columns, *([row[name] for name in columns] for row in rows)]
    return "".join(",".join(map(str, fields)) + "\n" for fields in lines)


def make_feed(collection: str, rows: list[dict]) -> list[dict]:
    """Convert feature rows to document feed messages."""
    envelope = {"collection_name": collection, "sent_at": datetime(2024, 1, 1)}
    bodies = (json.dumps(row, default=str) for row in rows)
    return [envelope | {"feed_id": next(_ids), "body": body} for body in bodies]


def make_promotion(start_offset: int, end_offset: int, site="s1", code=0) -> dict:
    """Build a promotion whose start and end dates are given as `day` offsets."""
    dates = {"start_date": day(start_offset), "end_date": day(end_offset)}
    return {"promotion_id": next(_ids), SITE: site, CODE: code} | dates


def line(
    sale_date: date, quantity=1.0, price=10.0, site="s1", sku="A", days_late=0
) -> dict:
    """Build an order line with a unique ID."""
    sold_at = datetime.combine(sale_date, time(23, 59, 59))
    received_at = sold_at + timedelta(days_late)
    values = {
        "ts": sold_at,
        "quantity": quantity,
        "price": price,
        "received_at": received_at,
    }
    return {"line_id": next(_ids), SITE: site, SKU: sku} | values


def dictionary(*skus: str) -> list[dict]:
    """Build SKU lookup rows, assigning codes in the order given."""
    return [{SKU: sku, CODE: code} for code, sku in enumerate(skus)]


def make_requests(*request_params: tuple) -> list[dict]:
    """Build requests from (SKU, frequency, site) tuples, with IDs starting at 0."""
    columns = ("request_id", SKU, "prediction_frequency", SITE)
    return [
        dict(zip(columns, (request_id, *params)))
        for request_id, params in enumerate(request_params)
    ]


def make_stump(
    model_name, weight, feature, lag, threshold, left_value, right_value
) -> dict:
    """Build a model tree row with a single split."""
    split = dict(
        feature=feature, lag_periods=lag, threshold=threshold, left_pos=1, right_pos=2
    )
    nodes = [split, {"leaf_value": left_value}, {"leaf_value": right_value}]
    return {
        "tree_id": next(_ids),
        "model_name": model_name,
        "tree_weight": weight,
        "nodes": nodes,
    }


def make_constant_tree(model_name, value) -> dict:
    """Build a model tree row with a single leaf."""
    return make_stump(model_name, 1.0, None, None, None, None, None) | {
        "nodes": [{"leaf_value": value}]
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's declared schema; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def to_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Convert rows to a DataFrame using the table's declared schema."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every declared table to a directory; tables not provided are written empty."""
    directory.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def table_locations(directory: str, **overrides) -> dict[str, str]:
    """Map each table name to its path in `directory`, applying any overrides."""
    default_paths = {name: f"{directory}/{name}.parquet" for name in TABLE_SCHEMAS}
    return default_paths | {name: str(path) for name, path in overrides.items()}
