"""Toxicity scoring with a bidirectional GRU over word and character features.

The network scores all overlapping windows of a text. Each word is represented by its embedding
concatenated with the sum of its character n-gram embeddings, so the model generalizes to unseen
variants of known words. Labels are document-level, so training alternates between selecting each
text's highest-scoring window and fitting the network on those windows.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfcast.llm.learning import (
    Adam,
    Parameters,
    sample_by_lowest_hash,
    sample_texts,
    sigmoid,
)
from shelfcast.llm.recurrent import ForwardPass, init_parameters
from shelfcast.llm.text import VOCABULARY_BATCH_BYTES, Words, with_text_measures
from shelfcast.llm.toxicity_inputs import (
    PADDING,
    Spelling,
    Windows,
    split_normalized_words,
    extract_word_features,
    select_features,
)
from shelfcast.operators.distribution import with_join_hint
from shelfcast.runtime import materialize

# Pooling weights (see `_WindowScorer.summaries`) that use only a text's maximum window logit.
MAX_POOLING_WEIGHTS = (1.0, 0.0, 0.0, 0.0)
POOLING_PRIOR = 1.0
POOLING_STEPS = 60


@dataclass(frozen=True)
class ToxicityTraining:
    """Per-label limits on the training sample, and network hyperparameters."""

    texts_per_label: int = 4000
    bytes_per_label: int = 10 * 2**20
    window_words: int = 24
    stride_words: int = 16
    n_embedding: int = 8
    n_hidden: int = 12
    n_frequent_words: int = 256
    max_features: int = 8192
    rounds: int = 3
    steps_per_round: int = 150
    batch_windows: int = 96
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier whose `parameters` include one embedding table per feature kind."""

    settings: ToxicityTraining
    features: dict[str, pd.Index]
    parameters: Parameters
    pooling: tuple[float, ...] = MAX_POOLING_WEIGHTS

    def score(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is toxic."""
        words = split_normalized_words(texts)
        logits = (_WindowScorer(self, words).summaries() * self.pooling).sum(axis=1)
        return (sigmoid(logits) * (words.sizes > 0),)


class _WindowScorer:
    """Applies a model to the sliding `windows` of a batch of texts."""

    def __init__(self, model: ToxicityModel, words: Words):
        self.windows = Windows(
            words, model.settings.window_words, model.settings.stride_words
        )
        self._parameters = model.parameters
        self._spellings = {
            kind: extract_word_features(words.vocabulary, kind, index)
            for kind, index in model.features.items()
        }
        # Padding maps to the last row, which has no associated word and is therefore all zeros.
        self._n_rows = len(words.vocabulary) + 1

    def totals(self, feature_scores: dict[str, np.ndarray]) -> np.ndarray:
        """Sum the feature scores in each window, across all feature kinds."""
        spellings = self._spellings.items()
        word_scores = sum(
            spelling.embedded(feature_scores[kind], self._n_rows)
            for kind, spelling in spellings
        )
        return np.concatenate(
            [word_scores[ids].sum(axis=0) for ids in self.windows.batches()]
        )

    def logits(self) -> np.ndarray:
        """Return the network's logit for each window."""
        embeddings = self._embed(self._spellings, self._n_rows)
        passes = (
            ForwardPass(self._parameters, embeddings.take(ids, axis=0), ids != PADDING)
            for ids in self.windows.batches()
        )
        return np.concatenate([forward.logits for forward in passes])

    def summaries(self) -> np.ndarray:
        """Return the pooling features for each text.

        The columns are the maximum logit, log1p of the expected number of toxic windows, log1p of
        the total number of windows, and a constant 1 for the intercept.
        """
        logits = self.logits().astype(float)
        starts = self.windows.firsts
        counts = np.add.reduceat(sigmoid(logits), starts), self.windows.sizes
        max_logits = np.maximum.reduceat(logits, starts)
        return np.column_stack([max_logits, *np.log1p(counts), np.ones(len(starts))])

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the mean logistic loss over a batch of windows."""
        ids = self.windows.words_of(batch)
        unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
        spellings = {
            kind: spelling.of(unique_ids) for kind, spelling in self._spellings.items()
        }
        embeddings = self._embed(spellings, len(unique_ids))
        forward = ForwardPass(
            self._parameters, embeddings[inverse_indices], ids != PADDING
        )
        errors = (sigmoid(forward.logits) - labels).astype(embeddings.dtype)
        gradients, grad_inputs = forward.gradients(errors / len(batch))
        grad_embeddings = np.zeros_like(embeddings)
        np.add.at(grad_embeddings, inverse_indices, grad_inputs)
        grads_by_kind = np.hsplit(grad_embeddings, len(spellings))
        for (kind, spelling), grad in zip(
            spellings.items(), grads_by_kind, strict=True
        ):
            gradients[kind] = np.zeros_like(self._parameters[kind])
            np.add.at(gradients[kind], spelling.features, grad[spelling.words])
        return gradients

    def _embed(self, spellings: dict[str, Spelling], n_words: int) -> np.ndarray:
        tables = self._parameters
        return np.hstack(
            [
                spelling.embedded(tables[kind], n_words)
                for kind, spelling in spellings.items()
            ]
        )


def _fit_pooling(summaries: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit pooling weights by logistic regression, regularized toward `MAX_POOLING_WEIGHTS`.

    The weights deviate from max pooling when offensive terms also have benign uses, making a single
    match in a long text weak evidence.
    """
    weights = np.array(MAX_POOLING_WEIGHTS)
    for _ in range(POOLING_STEPS):
        probs = sigmoid(summaries @ weights)
        gradient = (probs - labels) @ summaries + POOLING_PRIOR * (
            weights - MAX_POOLING_WEIGHTS
        )
        hessian = summaries.T * (probs * (1 - probs)) @ summaries
        step = np.linalg.solve(hessian + POOLING_PRIOR * np.eye(len(weights)), gradient)
        weights -= step / max(2, 2 * np.abs(step).max())
    return tuple(weights)


def train_network(
    clean_texts: pa.Array, toxic_texts: pa.Array, settings: ToxicityTraining
) -> ToxicityModel:
    """Fit a model on sampled texts. If only one class is present, the model always predicts it."""
    rng = np.random.default_rng(settings.seed)
    parameters = init_parameters(2 * settings.n_embedding, settings.n_hidden, rng)
    labels = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
    words = split_normalized_words(pa.concat_arrays([clean_texts, toxic_texts]))
    features, feature_scores = {}, {}
    for kind, n_frequent in {
        "words": settings.n_frequent_words,
        "characters": 0,
    }.items():
        index, scores = select_features(
            words, kind, labels, settings.max_features, n_frequent
        )
        embeddings = rng.normal(0, 0.01, (len(index), settings.n_embedding)).astype(
            np.float32
        )
        embeddings[:, 0] += 0.1 * scores
        features[kind], parameters[kind], feature_scores[kind] = (
            index,
            embeddings,
            scores**2,
        )
    model = ToxicityModel(settings, features, parameters)
    if not (len(clean_texts) and len(toxic_texts)):
        return replace(
            model, pooling=(0.0, 0.0, 0.0, 5.0 if len(toxic_texts) else -5.0)
        )

    scorer = _WindowScorer(model, words)
    optimizer = Adam(parameters, rate=0.02, decay=0.02)
    hard_negatives = np.empty(0, np.int64)
    n_toxic = settings.batch_windows // 3
    for round_index in range(settings.rounds):
        top_windows = scorer.windows.worst(
            scorer.logits() if round_index else scorer.totals(feature_scores)
        )
        # Every window of a clean text is clean, so hard negatives from earlier rounds remain valid.
        hard_negatives = np.union1d(hard_negatives, top_windows[labels == 0])
        for _ in range(settings.steps_per_round):
            batch = np.append(
                rng.choice(top_windows[labels == 1], n_toxic),
                rng.choice(hard_negatives, settings.batch_windows - n_toxic),
            )
            optimizer.step(
                scorer.gradients(batch, labels[scorer.windows.owners[batch]])
            )
        optimizer.rate /= 2
    return replace(model, pooling=_fit_pooling(scorer.summaries(), labels))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `toxic` value in `labels` is 0 or 1.

    Ids are sampled before being joined to the texts, so no text outside the sample is shuffled. An
    id with both labels is treated as toxic, and rows with a null id or label are ignored.
    """
    max_texts = settings.texts_per_label
    max_bytes = settings.bytes_per_label
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), xxhash64("doc_id").alias("lot"))
    )
    label_predicates = ["toxic = 0", "toxic = 1"]
    ids_by_label = (
        sample_by_lowest_hash(valid_labels.where(predicate), max_texts)
        for predicate in label_predicates
    )
    sampled_ids = with_join_hint(DataFrame.union(*ids_by_label), 2 * max_texts)
    train_df = materialize(
        documents.select("doc_id", "text").join(sampled_ids, "doc_id")
    )
    samples = (
        sample_texts(train_df.where(predicate), max_texts, max_bytes)
        for predicate in label_predicates
    )
    return train_network(*samples, settings)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed over all windows of the full `text`.

    Null or blank text scores 0. All rows are preserved, including duplicates. An existing
    `toxicity` column is replaced, and all other columns are unchanged.
    """
    return with_text_measures(
        documents, model.score, "toxicity double", VOCABULARY_BATCH_BYTES
    )
