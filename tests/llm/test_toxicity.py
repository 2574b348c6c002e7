"""Test toxicity model gradients against finite differences and scores against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shelfcast.llm import queries
from shelfcast.llm.recurrent import ForwardPass, init_parameters
from shelfcast.llm.toxicity import fit_toxicity_model, with_toxicity
from shelfcast.runtime import create_small_df
from tests.llm.corpora import make_documents, make_text, with_clashing_columns, words

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["zorblax", "zorblaxes", "quibfump", "quibfumpy"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(900, None), (901, ""), (None, "no id")]
    labels = [(900, 1), (901, 0), (902, 1)]
    for doc_id in range(400):
        tokens = words(rng, rng.randint(1, 150))
        for _ in range(rng.randint(1, 3) if doc_id % 4 == 0 else 0):
            tokens.insert(rng.randint(0, len(tokens)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(tokens)))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    labels += [(1, None), (None, 1), labels[-1]]
    training_dfs = make_documents(spark, rows), create_small_df(
        spark, labels, LABEL_SCHEMA
    )
    return fit_toxicity_model(*map(with_clashing_columns, training_dfs))


def score_texts(spark, model, texts):
    documents_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    return [
        row.toxicity
        for row in with_toxicity(documents_df, model).orderBy("doc_id").collect()
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: v.astype(float) for name, v in init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    upstream_gradients = rng.normal(size=4)
    token_mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    gradients, input_gradients = ForwardPass(parameters, inputs, token_mask).gradients(
        upstream_gradients
    )
    pairs = [(parameters[name], gradients[name]) for name in parameters]
    for values, gradient in [(inputs, input_gradients), *pairs]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    ForwardPass(parameters, inputs, token_mask).logits
                    @ upstream_gradients
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_single_insult_at_any_position_and_in_unseen_forms(spark, model):
    tokens = make_text(1000, 70).split()
    texts = [" ".join([*tokens[:n], "zorblax", *tokens[n:]]) for n in range(71)]
    texts += [
        f"{make_text(1001, 60_000)} QUIBFUMP!!",
        f"{make_text(1002, 9)} quibfumping",
    ]
    assert min(score_texts(spark, model, texts)) > 0.5


def test_clean_and_edge_case_texts_score_low(spark, model):
    scores = score_texts(
        spark,
        model,
        [None, "", " \n", "a", "!", make_text(1003, 60_000), "x" * 100_000],
    )
    assert scores[:3] == [0, 0, 0] and 0 <= max(scores) < 0.5
    assert score_texts(spark, model, []) == []
    assert score_texts(spark, model, [None]) == [0]
    assert len(set(score_texts(spark, model, [make_text(5, 30)] * 3))) == 1


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        make_documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, model, ["zorblax"])[0] < 0.5


def test_classifies_most_holdout_documents_correctly(spark, medium_tables):
    holdout_df = queries.toxicity_report(spark, medium_tables).filter("held_out")
    labeled_df = holdout_df.join(queries.read(spark, medium_tables, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.6
