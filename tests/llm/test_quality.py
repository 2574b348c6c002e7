"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shelfcast.llm import queries
from shelfcast.llm.learning import sample_texts
from shelfcast.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpora import make_documents, make_text, with_clashing_columns


def make_sentences(seed, n_sentences):
    return " ".join(
        make_text(seed * 10_000 + n, 12).capitalize() + "." for n in range(n_sentences)
    )


def junk(seed):
    """Generate one of four kinds of deliberately corrupted text, selected by `seed`."""
    tokens = make_text(seed, 90).split()
    variants = [
        "$$$ ".join(tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "spam " * seed,
    ]
    return variants[seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((40_000, 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        majority_vote == is_good
    )


def test_unseen_prose_scores_high_and_junk_scores_low(spark):
    texts = (
        [make_sentences(n, 8) for n in range(200)]
        + [junk(n) for n in range(60, 100)]
        + [None, ""]
    )
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    model = fit_quality_model(with_clashing_columns(make_documents(spark, rows)))
    good_texts = [
        make_sentences(300, 9),
        make_sentences(300, 9),
        make_sentences(301, 5000),
    ]
    bad_texts = [
        *map(junk, range(200, 204)),
        make_sentences(302, 9) + " spam" * 50_000,
        None,
        "",
        " ",
    ]
    scored_df = with_quality(
        with_clashing_columns(make_documents(spark, enumerate(good_texts + bad_texts))),
        model,
    )
    scores = [row.quality_score for row in scored_df.orderBy("doc_id").collect()]
    assert [score > 0.5 for score in scores] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert scores[0] == scores[1] and scores[-3:] == [0, 0, 0]


def test_clean_corpus_has_no_low_quality_scores(spark):
    docs_df = make_documents(
        spark, [(n, make_sentences(n, 2 + n % 9)) for n in range(300)]
    )
    assert (
        with_quality(docs_df, fit_quality_model(docs_df))
        .filter("quality_score < 0.5")
        .count()
        == 0
    )


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(make_documents(spark, []))
    assert (
        with_quality(make_documents(spark, [(1, "Some words.")]), model)
        .first()
        .quality_score
        == 0.5
    )
    assert with_quality(make_documents(spark, []), model).collect() == []


def test_sampling_respects_limits_and_returns_distinct_untruncated_texts(spark):
    texts = [make_text(n % 50, 20) for n in range(200)] + ["long " * 1000]
    docs_df = make_documents(spark, enumerate(texts))
    sample = sample_texts(docs_df, 30, 2000).to_pylist()
    assert 10 < len(set(sample)) == len(sample) <= 30 and set(sample) <= set(texts)
    assert sum(map(len, sample)) <= 2000
    assert sample_texts(docs_df.repartition(3), 30, 2000).to_pylist() == sample


def test_quality_report_agrees_with_stored_labels(spark, medium_tables):
    report_df = queries.quality_report(spark, medium_tables)
    joined_df = report_df.join(queries.read(spark, medium_tables, "labels"), "doc_id")
    retention_rates = dict(
        joined_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.98
