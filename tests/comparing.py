"""Helpers for comparing Spark and DuckDB results, ignoring row order and floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.restatements import build_reference_sql
from shelfcast.schema import TABLE_SCHEMAS


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return pa.table(connection.sql(build_reference_sql(name)))


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as a list of dictionaries."""
    return _as_arrow(data).to_pylist()


def group_records(data: DataFrame | pa.Table, *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the `keys` columns, preserving input order within each group."""
    groups = {}
    for row in to_records(data):
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def is_close(left, right) -> bool:
    """Compare nested values recursively, with a float tolerance and NaN treated as equal to NaN."""
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_close, left, right))
    return False


def _sorted_records(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, non-nested column types and rows match, ignoring row order."""
    tables = [_as_arrow(actual), _as_arrow(expected)]
    schemas = [
        [
            (field.name, pa.types.is_nested(field.type) or field.type)
            for field in table.schema
        ]
        for table in tables
    ]
    assert schemas[0] == schemas[1], schemas
    assert tables[0].num_rows == tables[1].num_rows, [
        table.num_rows for table in tables
    ]
    for actual_row, expected_row in zip(*map(_sorted_records, tables)):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
