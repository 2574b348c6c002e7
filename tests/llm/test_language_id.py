"""Test the lattice against brute-force segmentation and predictions against held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from shelfcast.llm import queries
from shelfcast.llm.language_id import (
    Lattice,
    PieceTrie,
    fit_language_model,
    with_language,
)
from shelfcast.runtime import create_small_df
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    make_text,
    with_clashing_columns,
)

PIECES = ["▁", "a", "b", "ab", "▁a", "ba", "▁aba", "bab", "é"]
LABELLED_SCHEMA = "text string, lang string"


def segmentations(text):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        prefix = text[:length]
        if prefix in PIECES or length == 1:
            piece_id = PIECES.index(prefix) + 1 if prefix in PIECES else 0
            yield from ([piece_id, *rest] for rest in segmentations(text[length:]))


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "b", "aéxba", "aba"]
    counts = np.array([2.0, 1.0, 5.0, 3.0])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES) + 1))
    likelihoods = []
    expected = np.zeros(len(probabilities))
    for word, count in zip(words, counts, strict=True):
        paths = [
            (path, math.prod(probabilities[path])) for path in segmentations("▁" + word)
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(expected, path, count * path_prob / likelihoods[-1])
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.forward(probabilities)[lattice.lasts] == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert lattice.expected_counts(probabilities, counts) == pytest.approx(expected)


def test_handles_edge_case_texts(spark):
    train_rows = [
        (make_text(n, 80, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    train_rows += [
        (None, "aa"),
        ("", "bb"),
        ("text without a label", None),
        train_rows[0],
    ]
    model = fit_language_model(
        with_clashing_columns(create_small_df(spark, train_rows, LABELLED_SCHEMA))
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 … ☃ ́", "und"),
        (make_text(99, 12, "cc").upper(), "cc"),
        (make_text(99, 300) + " " + make_text(99, 50_000, "bb"), "bb"),
        ("ción" * 30_000, "cc"),
        ("1(keitß)2", "bb"),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] * 2
    docs_df = with_clashing_columns(make_documents(spark, rows))
    result = with_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in result] == [
        language for _, language in cases for _ in "12"
    ]
    assert all(0 <= row.lang_score <= 1 and row.score == "unrelated" for row in result)
    assert all((row.lang_score == 0) == (row.lang_pred == "und") for row in result)
    assert (
        with_language(make_documents(spark, [(0, "文字")]), model).first().lang_pred
        in SYLLABLES
    )


@pytest.mark.parametrize("sample_size", [10, 20])
def test_duplicates_affect_priors_but_not_training_sample(spark, sample_size):
    train_rows = [
        (make_text(n, 40, language), language)
        for language in ("aa", "bb")
        for n in range(20)
    ]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            create_small_df(spark, rows, LABELLED_SCHEMA),
            documents_per_language=sample_size,
        )
        for rows in (train_rows, train_rows + [train_rows[0]] * 1960)
    )
    np.testing.assert_allclose(
        model_with_duplicates.probabilities, baseline_model.probabilities
    )
    assert model_with_duplicates.priors == pytest.approx([0.99, 0.01])


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    assert with_language(make_documents(spark, [(None, "words")]), model).first()[
        2:
    ] == ("und", 0)
    assert with_language(make_documents(spark, []), model).collect() == []


def test_language_report_is_accurate_on_held_out_documents(spark, medium_tables):
    report_df = queries.language_report(spark, medium_tables)
    labelled_df = queries.read(spark, medium_tables, "documents")
    joined_df = report_df.filter("held_out").join(labelled_df, "doc_id")
    assert joined_df.select(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.98
