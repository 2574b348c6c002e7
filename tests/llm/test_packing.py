"""Test that sequence packing preserves all tokens, respects the window size and adds little padding."""

import random
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from shelfcast.llm.packing_plan import non_negative_least_squares, plan_placements
from shelfcast.llm.tokenizing import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpora import make_documents, make_text, with_clashing_columns

FRAGMENTS = [
    "Éa",
    "ab",
    "'s",
    "'",
    ".",
    "!!",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "1",
    "<|endoftext|>",
    "İ",
]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3))).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = CachingEncoder(tokenizer_json, 2)
    assert encoder.is_word_by_word == (request.param == TOKENIZER_FILE)
    return encoder, Tokenizer.from_str(tokenizer_json)


def encode_token_ids(tokenizer, text) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


def sequence_lengths(pieces, window):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window and list(lengths) == list(
        range(len(lengths))
    )
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    encoded = [part.tobytes() for part in np.split(token_ids, offsets[1:-1])]
    assert encoded == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(6, 7))
    target = rng.normal(size=6)
    min_residual = np.linalg.norm(target)
    for columns in (list(c) for n in range(1, 7) for c in combinations(range(7), n)):
        weights = np.linalg.lstsq(matrix[:, columns], target)[0]
        if weights.min() >= 0:
            min_residual = min(
                min_residual, np.linalg.norm(matrix[:, columns] @ weights - target)
            )
    solution = non_negative_least_squares(matrix, target)
    assert solution.min() >= 0
    assert np.linalg.norm(matrix @ solution - target) == pytest.approx(
        min_residual, abs=1e-9
    )


@pytest.mark.parametrize("lengths", [[1], [2100], [4096], [1400, 3000], "skewed"])
def test_plans_for_billions_of_pieces_are_small_and_dense(lengths):
    if lengths == "skewed":
        lengths = (
            np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int) % 4096 + 1
        )
    histogram = np.bincount(lengths, minlength=4097) * (10**10 // len(lengths))
    plan = plan_placements(histogram)
    placed_counts = np.zeros_like(histogram)
    for placement in plan:
        assert placement.first_rank == placed_counts[placement.length]
        placed_counts[placement.length] += placement.n_pieces
    assert placed_counts.tolist() == histogram.tolist() and len(plan) < 50_000
    end_position = max(
        p.position
        + (p.n_pieces // p.side_by_side - 1) * 4096
        + p.side_by_side * p.length
        for p in plan
    )
    assert histogram @ np.arange(4097) > 0.985 * end_position


def test_packed_pieces_reconstruct_every_document(spark, tokenizer):
    rng = random.Random(1)
    rows = [(n, make_text(n, rng.randint(1, 60), "bb")) for n in range(400)]
    rows += [(n, make_text(1, 9)) for n in range(400, 600)]
    rows += [
        (600, None),
        (601, ""),
        (602, make_text(2, 20_000)),
        (None, "no id"),
        (7, rows[7][1]),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    packed_df = pack_documents(docs_df, window=300, pieces_per_salt=16)
    pieces = packed_df.collect()

    def explode_tokens(doc_id, start, ids):
        return [
            (str(doc_id), start + n, ids[4 * n : 4 * n + 4])
            for n in range(len(ids) // 4)
        ]

    actual = [
        token
        for piece in pieces
        for token in explode_tokens(piece.doc_id, piece.start, piece.ids)
    ]
    expected = [
        token
        for n, text in rows
        for token in explode_tokens(n, 0, encode_token_ids(tokenizer, text))
    ]
    assert sorted(actual) == sorted(expected)
    assert np.mean(sequence_lengths(pieces, 300)) > 0.98 * 300
    repacked_df = pack_documents(docs_df.repartition(3), window=300, pieces_per_salt=16)
    assert sorted(repacked_df.collect(), key=repr) == sorted(pieces, key=repr)


@pytest.mark.parametrize(("text", "n_padded"), [("a b", 16), ("a b c", 4)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, text, n_padded
):
    packed_df = pack_documents(make_documents(spark, [(5, text)]), window=16)
    (sequence,) = assemble_sequences(packed_df, window=16).collect()
    assert sequence.ids == encode_token_ids(tokenizer, text).ljust(4 * n_padded, b"\0")
    assert sequence.doc_ids == [5]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_packing_report_has_correct_checksum_for_each_piece(
    spark, small_tables, tokenizer
):
    rows = (
        queries.read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded_docs = {doc_id: encode_token_ids(tokenizer, text) for doc_id, text in rows}
    pieces = queries.packing_report(spark, small_tables).collect()
    for piece in pieces:
        encoded_doc = encoded_docs[piece.doc_id]
        assert piece.doc_tokens == len(encoded_doc) // 4
        assert piece.ids_crc32 == zlib.crc32(
            encoded_doc[4 * piece.start :][: 4 * piece.length]
        )
    lengths = sequence_lengths(pieces, 4096)
    assert 4 * sum(lengths) == sum(map(len, encoded_docs.values()))
    assert np.mean(lengths[:-1]) > 0.99 * 4096
