"""A weakly supervised text quality classifier that needs no labeled data.

Overlapping heuristics vote on each text. Expectation-maximization over the votes of the whole
corpus estimates each heuristic's accuracy (Dawid and Skene, 1979), which turns the votes into
posterior labels. These labels train a linear scorer on hashed features, which also handles texts
where the heuristics abstain or disagree (Ratner et al., 2016).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import GOLDEN_GAMMA, group_sums, is_new, mix64, rolling_hash
from shelfcast.llm.learning import Adam, sample_texts, sigmoid
from shelfcast.llm.text import (
    is_in_byte_set,
    raw_bytes,
    split_words,
    text_batch_slices,
    with_text_measures,
)
from shelfcast.operators.distribution import repartition_if_few_files

ABSTAIN, BAD, GOOD = range(3)
MAX_HEURISTICS = 12
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
SENTENCE_ENDS = b".!?"
PUNCTUATION = ".,;:!?'\"()"
MAX_SHORT_LETTERS = 3


class Heuristic(NamedTuple):
    """Votes good if its metric is within `usual`, bad if outside `tolerable`, else abstains."""

    usual: tuple[float, float]
    tolerable: tuple[float, float]


# Except for `n_words`, each metric is the fraction of a text's words that have the named trait.
HEURISTICS = {
    "n_words": Heuristic((50, inf), (10, inf)),
    "is_alphabetic": Heuristic((0.9, 1), (0.7, 1)),
    "has_symbol": Heuristic((0, 0.02), (0, 0.1)),
    "has_digit": Heuristic((0, 0.05), (0, 0.3)),
    "is_upper_case": Heuristic((0, 0.05), (0, 0.3)),
    "is_short": Heuristic((0.2, 0.6), (0.1, 0.75)),
    "ends_sentence": Heuristic((0.03, 0.2), (0.01, 0.4)),
    "echoes_word": Heuristic((0, 0.05), (0, 0.2)),
    "repeats_phrase": Heuristic((0, 0.2), (0, 0.5)),
    "is_fresh_prose": Heuristic((0.7, 1), (0.5, 1)),
}


@dataclass(frozen=True)
class QualityTraining:
    """Training settings: the heuristics, the scorer's size and limits on its training sample."""

    heuristics: Mapping[str, Heuristic] = field(default_factory=HEURISTICS.copy)
    hash_bits: int = 16
    max_texts: int = 8000
    max_bytes: int = 24 * 2**20
    steps: int = 120


class _WordFeatures:
    """The words in a batch of texts, with boolean features (`traits`) for each word."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts)
        self.hashes = words.hashes()
        data, bounds = raw_bytes(words.vocabulary)
        trimmed = pc.ascii_trim(words.vocabulary, PUNCTUATION)
        self.n_letters = pc.utf8_length(trimmed).to_numpy()
        n_punct = np.diff(bounds) - pc.binary_length(trimmed).to_numpy()
        is_alphabetic = np.asarray(pc.utf8_is_alpha(trimmed)) & (n_punct <= 1)
        vocab_traits = {
            "is_alphabetic": is_alphabetic,
            "has_symbol": (group_sums(is_in_byte_set(data, SYMBOLS), bounds) > 0)
            | (n_punct > 2),
            "has_digit": group_sums(is_in_byte_set(data, b"0123456789"), bounds) > 0,
            "is_upper_case": np.asarray(pc.utf8_is_upper(trimmed))
            & (self.n_letters > 1),
            "is_short": is_alphabetic & (self.n_letters <= MAX_SHORT_LETTERS),
            "ends_sentence": is_in_byte_set(data, SENTENCE_ENDS)[bounds[1:] - 1]
            & (n_punct == 1),
        }
        self.traits = {
            name: mask.take(words.ids) for name, mask in vocab_traits.items()
        }
        text_indices = words.owners()
        self.is_first = is_new(text_indices)
        self.traits["echoes_word"] = ~is_new(words.ids) & ~self.is_first
        self.traits["repeats_phrase"] = self._ends_known_phrase(text_indices)
        is_repeated = self.traits["echoes_word"] | self.traits["repeats_phrase"]
        self.traits["is_fresh_prose"] = self.traits["is_alphabetic"] & ~is_repeated

    def _ends_known_phrase(
        self, text_indices: np.ndarray, width: int = 3
    ) -> np.ndarray:
        """Return whether each word ends a `width`-word n-gram seen earlier in the same text."""
        ngrams = mix64(
            rolling_hash(
                self.hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA, width
            )
        )
        index_bits = len(ngrams).bit_length()
        sorted_keys = np.sort(
            ngrams << index_bits | np.arange(len(ngrams), dtype=np.uint64)
        )
        repeats = (
            sorted_keys[~is_new(sorted_keys >> index_bits)] & (1 << index_bits) - 1
        )
        is_repeated = np.zeros(len(text_indices), dtype=bool)
        is_repeated[width - 1 :][repeats] = True
        return is_repeated

    def votes(self, heuristics: Mapping[str, Heuristic]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per heuristic."""
        sizes, votes = self.words.sizes, []
        for name, (usual, tolerable) in heuristics.items():
            value = sizes
            if name != "n_words":
                value = group_sums(self.traits[name], self.words.bounds) / np.maximum(
                    1, sizes
                )
            is_usual, is_tolerable = (
                value.clip(*limits) == value for limits in (usual, tolerable)
            )
            votes.append(np.select([is_usual, is_tolerable], [GOOD, ABSTAIN], BAD))
        return np.column_stack(votes)

    def features(self, hash_bits: int) -> list[np.ndarray]:
        """Return hashed features for each word: shape, shape bigram, identity and text length.

        All but short words are replaced by their length so that the scorer cannot learn topics.
        """
        shapes = np.zeros(len(self.hashes), np.uint16)
        for bit, mask in enumerate(self.traits.values()):
            shapes |= mask.astype(np.uint16) << bit
        shape_bigrams = (np.roll(shapes, 1) * ~self.is_first).astype(
            np.uint64
        ) << 16 | shapes
        lengths = np.minimum(self.n_letters, 30).astype(np.uint64).take(self.words.ids)
        unigrams = np.where(self.traits["is_short"], self.hashes, lengths)
        text_sizes = np.repeat(np.frexp(self.words.sizes)[1], self.words.sizes)
        groups = enumerate([shapes, shape_bigrams, unigrams, text_sizes])
        hashed = (
            (values.astype(np.uint64) << 2 | group) * GOLDEN_GAMMA
            for group, values in groups
        )
        return [(values >> 64 - hash_bits).view(np.int64) for values in hashed]


@dataclass(frozen=True)
class LabelModel:
    """Priors for bad and good texts (`shares`), and vote probabilities per class and heuristic."""

    shares: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns and their counts by expectation-maximization.

        A weak prior that the heuristics are mostly correct determines which class is the good one.
        """
        prior = np.array([[1.0, 2.0, 1.0], [1.0, 0.1, 3.0]])[:, None]
        one_hot_votes = votes[..., None] == np.arange(3)
        model = cls(np.array([0.5, 0.5]), np.repeat(prior / 4, votes.shape[1], axis=1))
        for _ in range(iterations):
            p_good = model.posterior(votes)
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("cr,rhv->chv", weights, one_hot_votes) + prior
            class_priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(
                class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        likelihoods = self.vote_chances[:, np.arange(votes.shape[1]), votes]
        log_bad, log_good = np.log(self.shares)[:, None] + np.log(likelihoods).sum(
            axis=2
        )
        return sigmoid(log_good - log_bad)

    def accuracies(self) -> np.ndarray:
        """Return each heuristic's estimated accuracy, excluding abstentions."""
        bad, good = self.shares[:, None, None] * self.vote_chances
        correct = bad[:, BAD] + good[:, GOOD]
        return correct / (correct + bad[:, GOOD] + good[:, BAD])


@dataclass(frozen=True)
class QualityModel:
    """The label model and linear scorer. A text's logit averages feature weights over its words."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is good."""
        extractor = _WordFeatures(texts)
        features = extractor.features(hash_bits=len(self.weights).bit_length() - 1)
        totals = group_sums(
            sum(self.weights.take(ids) for ids in features), extractor.words.bounds
        )
        sizes = extractor.words.sizes
        return (sigmoid(totals / np.maximum(1, sizes)) * (sizes > 0),)


def fit_scorer(
    texts: pa.Array, label_model: LabelModel, settings: QualityTraining
) -> QualityModel:
    """Fit a logistic regression on hashed features, using the posterior labels as targets."""
    weights = np.zeros(2**settings.hash_bits)
    if not len(texts):
        return QualityModel(label_model, weights)
    batches = []
    for chunk in text_batch_slices(texts):
        extractor = _WordFeatures(texts[chunk])
        row_offsets = extractor.words.owners() << settings.hash_bits
        flat_indices = np.concatenate(
            [row_offsets | ids for ids in extractor.features(settings.hash_bits)]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(weights))
        targets = label_model.posterior(extractor.votes(settings.heuristics))
        batches.append(
            (rows + chunk.start, columns, counts / extractor.words.sizes[rows], targets)
        )
    rows, columns, values, targets = map(np.concatenate, zip(*batches, strict=True))
    optimizer = Adam({"weights": weights}, rate=0.3, decay=0.01)
    for _ in range(settings.steps):
        errors = (
            sigmoid(np.bincount(rows, values * weights[columns], len(texts))) - targets
        )
        gradient = np.bincount(columns, values * errors[rows], len(weights)) / len(
            texts
        )
        optimizer.step({"weights": gradient})
    return QualityModel(label_model, weights)


def fit_quality_model(
    documents: DataFrame, settings: QualityTraining = QualityTraining()
) -> QualityModel:
    """Fit the label model to the votes on all documents, and the scorer to a bounded sample.

    Only the count of each vote pattern is collected to the driver, which is at most 3**n rows for
    n heuristics.
    """
    if len(settings.heuristics) > MAX_HEURISTICS:
        raise ValueError(f"At most {MAX_HEURISTICS} heuristics can vote")
    powers_of_three = 3 ** np.arange(len(settings.heuristics))

    def encode_votes(texts: pa.Array) -> tuple[np.ndarray]:
        return (_WordFeatures(texts).votes(settings.heuristics) @ powers_of_three,)

    texts = repartition_if_few_files(documents.select("doc_id", "text"), "doc_id")
    pattern_counts = (
        with_text_measures(texts, encode_votes, "ballot long").groupBy("ballot").count()
    )
    encoded_votes, counts = (
        column.to_numpy() for column in pattern_counts.toArrow().columns
    )
    label_model = LabelModel.fit(encoded_votes[:, None] // powers_of_three % 3, counts)
    sample = sample_texts(documents, settings.max_texts, settings.max_bytes)
    return fit_scorer(sample, label_model, settings)


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality_score` column: the probability, from 0 to 1, that the whole `text` is good.

    Null or blank texts score 0. A model fitted on an empty table scores all other texts 0.5. All
    rows (including duplicates) and columns are preserved, except that an existing `quality_score`
    column is replaced.
    """
    return with_text_measures(documents, model.score, "quality_score double")
