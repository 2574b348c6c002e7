"""Inputs to the toxicity network: sliding windows of words and per-word features."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    sizes_to_bounds,
    is_new,
    mix64,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
    rolling_hash,
)
from shelfcast.llm.text import Words, hash_strings, raw_bytes, split_words_batched

GRAM_BYTES = (4, 6, 8)
PADDING = -1
WINDOWS_PER_BATCH = 256
WORDS_PER_BATCH = 10_000
# G-statistic threshold that about 1 in 100,000 features exceeds by chance.
MIN_ASSOCIATION = 20.0


class Spelling(NamedTuple):
    """Parallel arrays of (word ID, feature) pairs, sorted by word ID."""

    words: np.ndarray
    features: np.ndarray

    def of(self, word_ids: np.ndarray) -> "Spelling":
        """Select the pairs for the given words, reindexing the words from 0."""
        word_ids = word_ids.astype(self.words.dtype)
        starts, ends = (
            np.searchsorted(self.words, word_ids, side) for side in ("left", "right")
        )
        return Spelling(
            sizes_to_group_ids(ends - starts),
            self.features[concat_ranges(starts, ends - starts)],
        )

    def embedded(self, embeddings: np.ndarray, n_words: int) -> np.ndarray:
        """Embed each word as the sum of its feature embeddings."""
        vectors = np.zeros((n_words, *embeddings.shape[1:]), embeddings.dtype)
        starts = np.flatnonzero(is_new(self.words))
        vectors[self.words[starts]] = np.add.reduceat(embeddings[self.features], starts)
        return vectors


def _word_features(vocabulary: pa.Array) -> Spelling:
    return Spelling(np.arange(len(vocabulary)), hash_strings(vocabulary))


def _character_ngram_features(vocabulary: pa.Array) -> Spelling:
    """Hash each word's byte n-grams, padding the word with a space to mark each boundary."""
    padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    data, bounds = raw_bytes(padded)
    word_ids = sizes_to_group_ids(np.diff(bounds))
    hashes = mix64(data)
    ngrams = np.empty((len(data), len(GRAM_BYTES)), np.uint64)
    is_within_word = np.zeros(ngrams.shape, dtype=bool)
    for column, width in enumerate(GRAM_BYTES):
        ngrams[: 1 - width, column] = rolling_hash(hashes, width)
        is_within_word[: 1 - width, column] = (
            word_ids[: 1 - width] == word_ids[width - 1 :]
        )
    valid_indices = np.flatnonzero(is_within_word)
    return Spelling(
        word_ids[valid_indices // len(GRAM_BYTES)], ngrams.ravel()[valid_indices]
    )


FEATURE_KINDS: dict[str, Callable[[pa.Array], Spelling]] = {
    "words": _word_features,
    "characters": _character_ngram_features,
}


def extract_word_features(
    vocabulary: pa.Array, kind: str, known_hashes: pd.Index | None = None
) -> Spelling:
    """Extract hashed features for every word in the vocabulary.

    If `known_hashes` is given, keep only those features and return their indices in it instead.
    """
    batches = []
    for start in range(0, max(1, len(vocabulary)), WORDS_PER_BATCH):
        word_ids, features = FEATURE_KINDS[kind](
            vocabulary[start : start + WORDS_PER_BATCH]
        )
        if known_hashes is not None:
            feature_ids = known_hashes.get_indexer(features)
            word_ids = word_ids[feature_ids >= 0]
            features = feature_ids[feature_ids >= 0]
        batches.append((word_ids.astype(np.int32) + start, features))
    return Spelling(*map(np.concatenate, zip(*batches, strict=True)))


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
    tokens = split_words_batched(texts)
    normalized = pc.utf8_lower(
        pc.ascii_trim(tokens.vocabulary, string.punctuation)
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[tokens.ids], tokens.bounds
    )


class Windows:
    """Sliding windows that cover every word of each text, with at least one window per text."""

    def __init__(self, words: Words, width: int, stride: int):
        last_starts = np.maximum(0, words.sizes - width)
        self.sizes = -(-last_starts // stride) + 1
        self.firsts, self.owners = sizes_to_bounds(self.sizes)[:-1], sizes_to_group_ids(
            self.sizes
        )
        offsets = np.minimum(
            stride * concat_ranges(0, self.sizes), last_starts[self.owners]
        )
        self._starts = words.bounds[self.owners] + offsets
        self._ends = words.bounds[self.owners + 1]
        self._steps = np.arange(width)[:, None]
        self._ids = np.append(words.ids, np.int32(PADDING))

    def words_of(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the word IDs in the given windows, with `PADDING` past the end of a text."""
        positions = self._starts[window_ids] + self._steps
        return self._ids[np.where(positions < self._ends[window_ids], positions, -1)]

    def batches(self) -> Iterator[np.ndarray]:
        """Yield the word IDs of all windows in batches of `WINDOWS_PER_BATCH` windows."""
        for start in range(0, len(self.owners), WINDOWS_PER_BATCH):
            yield self.words_of(slice(start, start + WINDOWS_PER_BATCH))

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text."""
        return np.lexsort((-scores, self.owners))[self.firsts]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[is_new(pairs)], 2**32)


def _document_frequency_by_label(
    words: Words, word_features: Spelling, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Count the texts that contain each feature, indexed by label and feature ID."""
    counts = np.zeros(2 * n_features, np.int32)
    for batch in batch_slices(words.sizes, WORDS_PER_BATCH):
        word_ids = words.ids[words.bounds[batch.start] : words.bounds[batch.stop]]
        word_ids, text_ids = _distinct_pairs(
            word_ids, sizes_to_group_ids(words.sizes[batch])
        )
        batch_pairs = word_features.of(word_ids)
        feature_ids, text_ids = _distinct_pairs(
            batch_pairs.features, text_ids[batch_pairs.words]
        )
        np.add.at(
            counts, labels[batch][text_ids] * n_features + feature_ids, np.int32(1)
        )
    return counts.reshape(2, n_features)


def select_features(
    words: Words, kind: str, labels: np.ndarray, max_predictive: int, n_frequent: int
) -> tuple[pd.Index, np.ndarray]:
    """Select the features to embed, and return their hashes and toxicity log-likelihood ratios.

    Keeps the most frequent features and those significantly more common in toxic texts; only the
    latter get a nonzero ratio. Embedding the remaining, mostly rare features would only let the
    network overfit its training sample.
    """
    toxic_word_ids = np.unique(words.ids[np.repeat(labels == 1, words.sizes)])
    hashes = pd.Index(
        pd.unique(
            extract_word_features(words.vocabulary.take(toxic_word_ids), kind).features
        )
    )
    counts = _document_frequency_by_label(
        words,
        extract_word_features(words.vocabulary, kind, hashes),
        labels,
        len(hashes),
    )
    has_min_support = counts[1] > 1
    counts = counts[:, has_min_support]
    hashes = hashes[has_min_support]
    class_sizes = np.maximum(1, np.bincount(labels, minlength=2))[:, None]
    observed = np.stack([counts, class_sizes - counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    clean_rate, toxic_rate = (counts + class_sizes / class_sizes.sum()) / class_sizes
    is_predictive = (g_statistic >= MIN_ASSOCIATION) & (toxic_rate > clean_rate)
    predictive_ids = np.argsort(-g_statistic * is_predictive)[
        : min(max_predictive, is_predictive.sum())
    ]
    selected_ids = np.union1d(
        predictive_ids, np.argsort(-counts.sum(axis=0))[:n_frequent]
    )
    return (
        hashes[selected_ids],
        (np.log(toxic_rate / clean_rate) * is_predictive)[selected_ids],
    )
