"""Compare JSON and CSV parsing with Python's standard parsers. Malformed inputs are synthetic."""

import csv
import json
from datetime import date
from random import Random

from pyspark.sql.functions import col

from shelfcast.plans.ingest import scan_csv, scan_documents, validate_requests
from shelfcast.runtime import create_small_df
from shelfcast.schema import CODE, DATE, SALES
from shelfcast.sources.csv_exports import split_fields
from shelfcast.sources.json_bodies import with_json_fields
from tests import awkward
from tests.building import write_tables
from tests.comparing import assert_same_rows

FIELD_TYPES = {"a": "string", "n": "int", "d": "double"}
BODIES = [
    '{"a": "x", "n": 1, "d": 1.5, "z": {"a": "inner", "q": [1, 2]}}',
    '{"a": {"b": [1, "x"], "b": null}, "n": [true], "d": {"e": -2e3}}',
    '{"a": "first", "a": "last", "n": 1, "n": "2"}',
    '\n {"\\u0061" : " \\"\\n\\u00e9 " , "A": "upper", "d": 7}\t',
    '{"n": 1.0, "d": "1.5", "a": 3}',
    '{"n": 3000000000, "d": 1e2, "a": ""}',
    '{"a": "x"} trailing',
    '{"a": "x"}]',
    '{"a": "x"},{"a": "y"}',
    '[{"a": "x"}]',
    '{"a": "x",}',
    '{"a": [1,], "n": 2}',
    '{"a": [NaN], "n": 2}',
    "{'a': 'x'}",
    '{"d": NaN}',
    '{"n": 01}',
    "null",
    "{}",
    "",
]


def expected_fields(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return None, None, None, True
    a, n, d = map(document.get, FIELD_TYPES)
    return (
        a if type(a) is str else None,
        n if type(n) is int and -(2**31) <= n < 2**31 else None,
        float(d) if type(d) in (int, float) else None,
        False,
    )


def corrupt_text(rng, text):
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *'{}[]",:\\ \t1-.ex'])
        + text[pos + rng.randint(0, 1) :]
    )


def test_json_fields_match_strict_parser(spark):
    rng = Random(1)
    bodies = BODIES + [
        corrupt_text(rng, body) for body in BODIES[:6] for _ in range(700)
    ]
    parsed_df = with_json_fields(
        create_small_df(spark, [(body,) for body in bodies], "body string"), FIELD_TYPES
    )
    mismatches = [
        row for row in parsed_df.collect() if row[1:] != expected_fields(row.body)
    ]
    assert mismatches == []


def test_split_fields_matches_csv_module(spark):
    rng = Random(2)
    lines = ["".join(rng.choices('a1,," ', k=rng.randint(1, 12))) for _ in range(2000)]
    lines.append('"' + "long, " * 50_000 + '",1')
    lines_df = create_small_df(spark, [(line,) for line in lines], "line string")
    csv.field_size_limit(10**6)
    for line, fields in lines_df.select("line", split_fields(col("line"))).collect():
        expected = next(csv.reader([line]))
        assert [f.replace('"', "") for f in fields] == [
            f.replace('"', "") for f in expected
        ], line


def test_invalid_csv_field_does_not_affect_other_fields(spark, tmp_path):
    text = "\r\n".join(
        [
            f'\ufeff"{DATE}",{CODE},sales,is_holiday',
            ' 2024-01-01 , +7 ," 1.5e1 ",1,surplus',
            "2024-01-02,7,1f,1.0",
            "2024-01-03,7,0x1p3,3000000000",
            "2024-01-04,7,1e999,-0",
            "2024-01-05,7",
            "2024-02-30,7,1,1",
            "2024-01-06,7.5,1,1",
            "  ",
        ]
    )
    file = {
        "file_id": 1,
        "prediction_frequency": "D",
        "file_role": "full",
        "csv_text": text,
    }
    parsed_df = scan_csv(
        spark, write_tables(tmp_path / "in", csv_files=[file]), tmp_path / "out"
    )
    assert parsed_df.select(DATE, CODE, SALES, "is_holiday").sort(DATE).collect() == [
        (date(2024, 1, 1), 7, 15.0, 1),
        (date(2024, 1, 2), 7, None, None),
        (date(2024, 1, 3), 7, None, None),
        (date(2024, 1, 4), 7, None, 0),
        (date(2024, 1, 5), 7, None, None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/export_rows/*/shelf=quarantine")
    assert sorted(row.line[:10] for row in quarantine_df.collect()) == [
        "2024-01-06",
        "2024-02-30",
    ]


def test_csv_files_on_disk_match_inline_csv_text(spark, awkward_tables, tmp_path):
    for file in awkward.make_tables()["csv_files"]:
        csv_dir = tmp_path / file["prediction_frequency"] / file["file_role"]
        csv_dir.mkdir(parents=True, exist_ok=True)
        (csv_dir / f"{file['file_id']}.csv").write_bytes(file["csv_text"].encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    from_disk_df = scan_csv(small_split_session, {"csv_folder": str(tmp_path)})
    assert_same_rows(
        from_disk_df.drop("file_id"), scan_csv(spark, awkward_tables).drop("file_id")
    )


def test_rejected_requests_are_quarantined_with_raw_body(
    spark, awkward_tables, tmp_path
):
    rejected_df = validate_requests(spark, awkward_tables, tmp_path).filter(
        "status != 'valid'"
    )
    log_df = spark.read.parquet(f"{awkward_tables}/request_log.parquet").distinct()
    columns = ["request_id", "body", "status"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/requests/*/shelf=quarantine")
    assert_same_rows(
        quarantine_df.select(columns),
        rejected_df.join(log_df, "request_id").select(columns),
    )


def test_invalid_documents_are_quarantined_with_raw_body(
    spark, awkward_tables, tmp_path
):
    invalid_df = scan_documents(spark, awkward_tables, tmp_path).filter(
        "status != 'ok'"
    )
    feed_df = spark.read.parquet(f"{awkward_tables}/document_feed.parquet").distinct()
    columns = ["feed_id", "body", "status"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/documents/*/shelf=quarantine")
    assert_same_rows(
        quarantine_df.select(columns),
        invalid_df.join(feed_df, "feed_id").select(columns),
    )
