"""Test the corpus pipeline end to end, with a synthetic test case for each stage."""

import pytest

import corpus_pipeline
from shelfcast.runtime import materialize, create_small_df
from tests.llm.corpora import SYLLABLES, make_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_text(900, 25)
PASSAGE = make_text(901, 60, "bb")


def write_folder(spark, data_dir, documents):
    rows = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in documents
    ]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items_df = create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_rows = [
        (n, make_text(n, 120, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 8)
    ]
    clean_rows += [(None, make_text(50, 80), None), (51, make_text(51, 20_000), "aa")]
    dirty_rows = [
        (100, None, "aa"),
        (101, "12345 ---", None),
        (110, clean_rows[0][1], "aa"),
        (111, clean_rows[1][1] + " ende", "bb"),
        (120, f"{make_text(120, 90, 'bb')}1{PASSAGE}", "bb"),
        (121, f"{make_text(121, 90, 'bb')}2{PASSAGE}", "bb"),
        (130, f"{make_text(130, 40)} {BENCHMARK_ITEM} {make_text(131, 40)}", "aa"),
        clean_rows[2],
    ]
    data_dir = write_folder(spark, tmp_path, clean_rows + dirty_rows)
    docs_df = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    schema = docs_df.schema.simpleString()
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema.simpleString() == schema
        removed_ids_by_stage.append(
            input_ids - {row.doc_id for row in docs_df.collect()}
        )
    assert removed_ids_by_stage == [{100, 101}, {110, 111}, set(), {130}]

    expected = {
        row[0]: row[1]
        for row in [*clean_rows, dirty_rows[4], (121, make_text(121, 90, "bb") + "2")]
    }
    actual = docs_df.select("doc_id", "text", "n_chars").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((doc_id, text, len(text)) for doc_id, text in expected.items()), key=str
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == set(expected)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_folder(
        spark, tmp_path, [(n, make_text(n, 9), "aa") for n in range(4)]
    )
    output_dir, calls = str(tmp_path / "out"), []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 0"))
    failing_expr = "assert_true(doc_id < 3, 'stop') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_expr))],
    )
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id < 3"))],
    )
    actual = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    assert sorted(row.doc_id for row in actual) == [1, 2]
    assert calls == ["doc_id > 0", failing_expr, "doc_id < 3"]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
