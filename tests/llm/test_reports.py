"""Test the exact reports against reference SQL, both directly and as written by the CLI."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import cli, queries
from shelfcast.llm.restatements import build_report_sql
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_text

REPORTS = [
    "embedding_duplicate_report",
    "repeated_bytes_report",
    "repeated_phrases_report",
]


def run_reference_query(report, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return pa.table(connection.sql(build_report_sql(report)))


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    passage = make_text(0, 60, "bb")
    ids = [5, 4, 4, 3, 2, 1, 0, None]
    texts = [
        passage,
        make_text(1, 30),
        make_text(1, 30),
        f"é\t{passage}\v!",
        "la " * 99,
        "",
        None,
        passage,
    ]
    vectors = [
        [1, 0],
        [1, 0.4],
        [1, 0.4],
        [1, 0.9],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, 0],
    ]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors}), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, medium_tables, report):
    actual_df = getattr(queries, report)(spark, medium_tables)
    assert_same_rows(actual_df, run_reference_query(report, medium_tables))


@pytest.mark.parametrize("report", REPORTS)
def test_cli_writes_report_for_edge_case_rows(spark, odd_tables, tmp_path, report):
    cli.main([report, "--data", odd_tables, "--output", str(tmp_path)])
    (output_path,) = (tmp_path / report).glob("v*-full")
    assert_same_rows(
        pq.read_table(output_path), run_reference_query(report, odd_tables)
    )
