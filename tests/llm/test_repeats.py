"""Test byte and phrase deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import phrase_dedup, queries
from shelfcast.llm.blocks import Blocks
from shelfcast.llm.phrase_dedup import remove_repeated_phrases
from shelfcast.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from shelfcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import make_documents, make_text, with_clashing_columns


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force(rows, tokenize, window_size):
    """Yield (doc ID, token count, removed spans, retained tokens) for each row in sorted order."""
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], as_bytes(row[1]))
    ):
        tokens = tokenize(text)
        removal_mask = bytearray(len(tokens))
        for start in range(len(tokens) - window_size + 1):
            if (window := tokens[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        retained = [
            token
            for token, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        ]
        yield doc_id, len(tokens), spans, retained


def collect_sorted(result_df, size_column):
    rows = result_df.select("doc_id", size_column, "removed_spans", "kept").collect()
    return sorted(
        ((r[0], r[1], [tuple(span) for span in r[2]], r[3]) for r in rows), key=repr
    )


def make_edge_case_rows():
    rng = random.Random(5)
    passages = [make_text(n, rng.randint(3, 70), "cc") for n in range(12)]
    rows = []
    for doc_id in rng.sample(range(-50, 400), 150):
        parts = [
            make_text(1000 + doc_id * 7 + n, rng.randint(0, 30), "bb") for n in range(3)
        ]
        parts += [
            passage[rng.randint(0, 9) :] for passage in rng.choices(passages, k=2)
        ]
        rng.shuffle(parts)
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(parts)))
    return rows + [
        (500, None),
        (501, ""),
        (502, " \n "),
        (503, "a" * 99),
        (504, "a" * 102),
        (505, "é ü " * 30_000),
        (506, make_text(1, 15_000)),
        (507, "x y " + make_text(1, 15_000)),
        (508, passages[0] * 3),
        (508, passages[0] * 3),
        (509, "\0" * 150),
        (510, make_text(77, 30)[:90]),
        (511, make_text(77, 30)[90:]),
        (512, " x ".join("la " * length for length in rng.sample(range(10, 600), 150))),
        (2**62, make_text(77, 30)),
        (None, " ".join(passages)),
    ]


LAYOUTS = [{}, {"block_bytes": 20_000, "max_anchor_count": 3}]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=5), st.integers(1, 90)), min_size=1
    )
)
def test_concatenated_buckets_match_suffix_array(parts):
    text = b"".join(part * repeats for part, repeats in parts) * 2
    buckets = SuffixSorter(text).sorted_buckets(
        np.arange(len(text)), bucket_suffixes=50
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_byte_dedup_matches_brute_force(spark, layout):
    rows = make_edge_case_rows()
    result_df = remove_repeated_bytes(
        with_clashing_columns(make_documents(spark, rows)), **layout
    )
    expected = [(*row[:3], bytes(row[3])) for row in brute_force(rows, as_bytes, 100)]
    assert collect_sorted(result_df, "n_bytes") == sorted(expected, key=repr)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_phrase_dedup_matches_brute_force(spark, monkeypatch, layout):
    if layout:
        monkeypatch.setattr(phrase_dedup, "AUTOMATON_BYTES", 2000)
    rows = make_edge_case_rows()
    result_df = remove_repeated_phrases(
        with_clashing_columns(make_documents(spark, rows)), **layout
    )
    expected = [(*row[:3], " ".join(row[3])) for row in brute_force(rows, as_words, 20)]
    assert collect_sorted(result_df, "n_words") == sorted(expected, key=repr)


def test_null_id_row_order_is_independent_of_block_count(spark):
    documents_df = make_documents(
        spark, [(None, f"{chr(n)} a passage that all share") for n in range(48, 120)]
    )
    result_dfs = (
        remove_repeated_bytes(documents_df, 20, block_bytes=size)
        for size in (150, 2**20)
    )
    first, second = (
        result_df.filter("length(kept) > 1").collect() for result_df in result_dfs
    )
    assert first == second and len(first) == 1


def test_skewed_ids_are_split_across_blocks_preserving_order(spark):
    passage = make_text(0, 30)
    rows = [(7, f"{make_text(n, 9, 'bb')} {passage}") for n in range(100)]
    rows += [(None, make_text(1, 40, "cc"))] * 100 + [
        (n, make_text(n, 40)) for n in range(1, 101)
    ]
    documents_df = make_documents(spark, rows)
    block_counts_df = (
        Blocks.of(documents_df, (), block_bytes=4000).rows.groupBy("address").count()
    )
    assert max(block["count"] for block in block_counts_df.collect()) < 30

    byte_dedup_df = remove_repeated_bytes(documents_df, block_bytes=4000)
    expected = [(*row[:3], bytes(row[3])) for row in brute_force(rows, as_bytes, 100)]
    assert collect_sorted(byte_dedup_df, "n_bytes") == sorted(expected, key=repr)
    phrase_dedup_df = remove_repeated_phrases(documents_df, block_bytes=4000)
    expected = [(*row[:3], " ".join(row[3])) for row in brute_force(rows, as_words, 20)]
    assert collect_sorted(phrase_dedup_df, "n_words") == sorted(expected, key=repr)


def test_whole_characters_preserves_valid_utf8_and_passthrough_columns(spark):
    # The characters on either side of the digits share one of their two UTF-8 bytes across documents.
    documents_df = make_documents(spark, [(1, "ĩ0123456789é"), (2, "aé0123456789èz")])
    joined_df = with_clashing_columns(documents_df).join(
        documents_df.select("doc_id"), "doc_id"
    )
    result_df = remove_repeated_bytes(
        joined_df, 10, whole_characters=True, carry=["address", "kept"]
    )
    assert result_df.columns == [
        "doc_id",
        "address",
        "n_bytes",
        "removed_spans",
        "kept",
    ]
    assert result_df.filter("doc_id = 2").select("address", "kept").first() == (
        "unrelated",
        b"az",
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_report_counts_and_hashes_match_brute_force(spark, small_tables):
    rows = (
        queries.read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    byte_report_df = queries.repeated_bytes_report(spark, small_tables)
    assert sorted(byte_report_df.collect()) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, as_bytes, 100)
    ]
    assert sorted(queries.repeated_phrases_report(spark, small_tables).collect()) == [
        (
            doc_id,
            size,
            size - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, _, retained in brute_force(rows, as_words, 20)
    ]
    final_plan = (
        byte_report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2
