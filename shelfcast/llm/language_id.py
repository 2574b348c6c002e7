"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own distribution over the same subword pieces. The forward algorithm sums a
text's likelihood over all segmentations, and training runs expectation-maximisation (EM) on the
same lattice (Kudo, 2018). Pieces never cross word boundaries, so the likelihood factors by word
and a task only needs to score each distinct word once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.llm.arrays import sizes_to_bounds, group_sums
from shelfcast.llm.text import (
    VOCABULARY_BATCH_BYTES,
    Words,
    limit_arrow_batches,
    sanitize_text,
    split_words_batched,
    split_words,
    text_measures,
    text_batch_slices,
    with_text_measures,
)
from shelfcast.llm.tokenizing import resolve_tokenizer_path
from shelfcast.runtime import materialize, create_small_df

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, lang_score double"
WORD_COUNTS_SCHEMA = "language int, word string, count double"
VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
MAX_LANGUAGES = 500
# Longer runs of letters are split into multiple words to prevent probability underflow.
MAX_WORD_LETTERS = 24
WORDS_PER_BATCH = 10_000
SMOOTHING = 0.05
CHARACTER_BITS = 21
UNKNOWN_CHARACTER = 0
NO_PIECE = -1

# Lattice edges of equal length: (start nodes, length, piece ids).
Edges = tuple[np.ndarray, int, np.ndarray]


class PieceTrie:
    """A trie of vocabulary pieces for vectorised prefix matching. Piece ids start at 1."""

    def __init__(self, pieces: Sequence[str]):
        transitions: dict[int, int] = {}
        piece_id_by_state = {}
        for piece_id, piece in enumerate(pieces, start=1):
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << CHARACTER_BITS | ord(character), len(transitions) + 1
                )
            piece_id_by_state[state] = piece_id
        self.n_pieces = len(pieces) + 1
        self._moves = pd.Index(list(transitions), dtype=np.int64)
        self._pieces = np.array(
            [piece_id_by_state.get(n, NO_PIECE) for n in range(len(transitions) + 1)]
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceTrie":
        """Build a trie from the lowercase pieces of a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        return cls(
            [piece for piece in pieces if piece == piece.lower() and "<" not in piece]
        )

    def edges_from(self, code_points: np.ndarray, nodes: np.ndarray) -> Iterator[Edges]:
        """Yield edges for all pieces starting at `nodes`, including unknown single characters."""
        states, length = np.zeros(len(nodes), np.int64), 0
        while len(nodes):
            transition_keys = states << CHARACTER_BITS | code_points[nodes + length]
            states = self._moves.get_indexer(transition_keys) + 1
            length = length + 1
            pieces = self._pieces[states]
            if length == 1:
                pieces = np.maximum(pieces, UNKNOWN_CHARACTER)
            yield nodes[pieces != NO_PIECE], length, pieces[pieces != NO_PIECE]
            nodes = nodes[states > 0]
            states = states[states > 0]


class Lattice:
    """A batched segmentation lattice with a node before each character and after each word."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        lengths = pc.utf8_length(words).to_numpy() + len(WORD_START)
        joined = (
            WORD_START
            + f"\0{WORD_START}".join(words.to_numpy(zero_copy_only=False))
            + "\0"
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.n_nodes = len(code_points)
        self.firsts = sizes_to_bounds(lengths + 1)[:-1]
        self.lasts = self.firsts + lengths
        self.edges = [
            edges
            for offset in range(lengths.max(initial=0))
            for edges in trie.edges_from(
                code_points, self.firsts[lengths > offset] + offset
            )
        ]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the probability of the word prefix at each node, summed over all segmentations."""
        alpha = np.zeros(self.n_nodes)
        alpha[self.firsts] = 1
        for nodes, length, pieces in self.edges:
            alpha[length:][nodes] += alpha[nodes] * probabilities[pieces]
        return alpha

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts over all words using the forward-backward algorithm."""
        alpha = self.forward(probabilities)
        beta = np.zeros(self.n_nodes)
        beta[self.lasts] = word_counts / alpha[self.lasts]
        counts = np.zeros(len(probabilities))
        for nodes, length, pieces in reversed(self.edges):
            edge_beta = probabilities[pieces] * beta[length:][nodes]
            beta[nodes] += edge_beta
            np.add.at(counts, pieces, alpha[nodes] * edge_beta)
        return counts


def _letter_runs(tokens: pa.Array) -> Words:
    """Extract lowercased runs of letters from each token."""
    pattern = rf"\P{{L}}*(\p{{L}}[\p{{L}}\p{{M}}]{{0,{MAX_WORD_LETTERS - 1}}})?"
    lowercased = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?"))
    is_short = pc.less_equal(pc.binary_length(lowercased), MAX_WORD_LETTERS)
    needs_split = pc.invert(pc.and_(pc.utf8_is_alpha(lowercased), is_short))
    delimited = pc.replace_substring_regex(
        lowercased.filter(needs_split), pattern, r"\1 "
    )
    return split_words(pc.replace_with_mask(lowercased, needs_split, delimited))


@dataclass(frozen=True)
class LanguageModel:
    """A unigram classifier with per-language piece `probabilities` and document-share `priors`."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        tokens = split_words_batched(texts)
        words = _letter_runs(tokens.vocabulary)
        log_joint = np.repeat(np.log(self.priors)[:, None], len(texts), axis=1)
        for lang_id, word_log_probs in enumerate(
            self._log_likelihoods(words.vocabulary)
        ):
            token_log_probs = group_sums(
                word_log_probs.take(words.ids), words.bounds
            ).astype(float)
            log_joint[lang_id] += group_sums(
                token_log_probs.take(tokens.ids), tokens.bounds
            )
        has_letter = group_sums((words.sizes > 0).take(tokens.ids), tokens.bounds) > 0
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )

    def _log_likelihoods(self, words: pa.Array) -> np.ndarray:
        log_probs = np.empty((len(self.languages), len(words)), np.float32)
        for start in range(0, len(words), WORDS_PER_BATCH):
            chunk = slice(start, start + WORDS_PER_BATCH)
            lattice = Lattice(self.trie, words[chunk])
            for lang_id, probabilities in enumerate(self.probabilities):
                log_probs[lang_id, chunk] = np.log(
                    lattice.forward(probabilities)[lattice.lasts]
                )
        return log_probs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            for chunk in text_batch_slices(texts, VOCABULARY_BATCH_BYTES):
                tokens = split_words_batched(texts[chunk])
                words = _letter_runs(tokens.vocabulary)
                counts = np.bincount(words.ids, np.bincount(tokens.ids)[words.owners()])
                columns = (
                    pa.repeat(lang_id, len(counts)),
                    words.vocabulary,
                    counts.astype(float),
                )
                yield pa.record_batch(
                    list(columns), names=["language", "word", "count"]
                )


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. Collects at most one count per piece and language to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(probabilities)
        for batch in batches:
            for lang_id in pc.unique(batch["language"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
                lattice = Lattice(trie, lang_batch["word"])
                counts[lang_id] += lattice.expected_counts(
                    probabilities[lang_id], lang_batch["count"].to_numpy()
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.flat[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros_like(probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Smooth all languages to the same floor so unseen pieces do not favour those with less data.
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return (1 - SMOOTHING) * frequencies + SMOOTHING / trie.n_pieces


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities on the `text` of rows with a non-null `lang`.

    Languages with more than `documents_per_language` distinct texts are downsampled by hash to
    about that many whole texts. Duplicates only affect the priors. The vocabulary is loaded from
    a SentencePiece model and is not retrained.
    """
    trie = PieceTrie.from_file(
        vocabulary_path or resolve_tokenizer_path(VOCABULARY_FILE)
    )
    rows = labelled_df.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    counts_df = rows.groupBy("lang").agg(count("*"), count_distinct(xxhash64("text")))
    lang_counts = sorted(counts_df.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values"
        )
    fractions = [
        (lang, lang_id, documents_per_language / n)
        for lang_id, (lang, _, n) in enumerate(lang_counts)
    ]
    languages = create_small_df(
        rows.sparkSession, fractions, "lang string, language int, share double"
    )
    sample = (
        rows.join(broadcast(languages), "lang")
        .where(shiftrightunsigned(xxhash64("text"), 11) < col("share") * 2**53)
        .select("language", "text")
        .distinct()
    )
    limit_arrow_batches(rows.sparkSession)
    partial_counts = sample.mapInArrow(_count_words, WORD_COUNTS_SCHEMA)
    totals = partial_counts.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    word_counts = materialize(totals)
    probabilities = np.full((len(lang_counts), trie.n_pieces), 1 / trie.n_pieces)
    for _ in range(iterations):
        probabilities = _run_em_step(word_counts, trie, probabilities)
    n_documents = np.array([n for _, n, _ in lang_counts])
    labels = [lang for lang, _, _ in lang_counts]
    return LanguageModel(
        trie, labels, probabilities, n_documents / max(1, n_documents.sum())
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `lang_score`, computed on the full `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Other texts get one of the model's languages, with ties broken by name. All
    rows (including duplicates) and columns are preserved, except that existing `lang_pred` and
    `lang_score` columns are overwritten.
    """
    return with_text_measures(
        documents, model.predict, PREDICTION_SCHEMA, VOCABULARY_BATCH_BYTES
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` has a language score of at least `min_score`. Adds no columns."""
    prediction = text_measures(
        documents, model.predict, PREDICTION_SCHEMA, VOCABULARY_BATCH_BYTES
    )
    return documents.where(prediction["lang_score"] >= min_score)
