"""Test benchmark matching against brute force and check that the Hamming radius join is exact."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    flag_contaminated_documents,
    join_within_hamming_radius,
)
from shelfcast.operators import distribution
from shelfcast.runtime import create_small_df
from tests.llm.corpora import make_documents, make_text, with_clashing_columns

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]


def brute_force(rows, items):
    """Return the best window similarity for each (document, item) pair scoring at least 0.8."""
    item_counts = {
        item_id: Counter(shingles(text)) for item_id, text in items if shingles(text)
    }
    item_frequency = Counter(
        shingle for counts in item_counts.values() for shingle in counts
    )

    def total_idf_weight(counts):
        return sum(
            n * (len(item_counts) // max(1, item_frequency[s])).bit_length()
            for s, n in counts.items()
        )

    best_scores = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in item_counts.items():
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            for start in range(len(doc_shingles)):
                window = Counter(doc_shingles[start : start + item_shingles.total()])
                overlap = total_idf_weight(window & item_shingles)
                if (
                    overlap
                    and (
                        similarity := overlap / total_idf_weight(window | item_shingles)
                    )
                    >= 0.8
                ):
                    best_scores[doc_id, item_id] = max(
                        similarity, best_scores.get((doc_id, item_id), 0)
                    )
    return best_scores


@pytest.mark.parametrize("broadcast_limit", [distribution.BROADCAST_MAX_ROWS, 0])
def test_benchmark_matches_agree_with_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", broadcast_limit)
    texts = [make_text(n, 5 + 9 * n, "cc") for n in range(9)]
    texts += [
        f"answer the following question in full {make_text(n, 12)}"
        for n in (20, 21, 22)
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (30, None),
        (31, "too short"),
        (32, "ha " * 20),
    ]
    one_edit = texts[8].split()
    many_edits = texts[8].split()
    one_edit[30], many_edits[::6] = "changed", ["changed"] * len(many_edits[::6])
    rows = [
        (n, f"{make_text(50 + n, 3 * n)} {text} {make_text(n, n)}")
        for n, text in enumerate(texts)
    ]
    rows += [
        (20, texts[3].upper().replace(" ", "!! ")),
        (21, f"{make_text(70, 20)} {' '.join(one_edit)}"),
        (22, " ".join(many_edits)),
        (23, " ".join(texts[7].split()[:-3])),
        (24, f"{make_text(71, 6000)} {texts[2]} {texts[5]} {texts[2]}"),
        (25, f"answer the following question in full {make_text(72, 12)}"),
        (26, "ha " * 500),
        (27, None),
        (28, ""),
        (None, texts[1]),
        rows[4],
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    matches_df = find_benchmark_matches(
        docs_df, with_clashing_columns(create_small_df(spark, items, ITEM_SCHEMA))
    )
    actual = {(row.doc_id, row.item_id): row for row in matches_df.collect()}
    assert {pair: row.similarity for pair, row in actual.items()} == brute_force(
        rows, items
    )
    assert actual[24, 2][2:] == (1.0, 6000, 23) and 0.8 < actual[21, 8].similarity < 1
    flags = flag_contaminated_documents(docs_df, matches_df).collect()
    assert len(flags) == len(rows)
    assert {row.doc_id for row in flags if not row.contaminated} == {22, 25, 27, 28}


def test_similarity_ignores_positions_past_document_end(spark):
    instruction = make_text(99, 24, "bb")
    items = [(n, make_text(n, 59, "cc")) for n in range(60)]
    items += [(n, f"{instruction} {make_text(n, 30)}") for n in range(60, 130)]
    rows = [(n, " ".join(text.split()[:48])) for n, text in items[:60]]
    rows += [
        (200, " ".join(items[0][1].split()[:50])),
        (201, " ".join(items[0][1].split()[:47])),
    ]
    # Document 203 contains under 80% of its item's shingles by count, but over 80% by weight.
    rows += [
        (202, f"{rows[60][1]} {make_text(200, 30)}"),
        (203, " ".join(items[60][1].split()[20:])),
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, rows), create_small_df(spark, items, ITEM_SCHEMA)
    )
    actual = {(row.doc_id, row.item_id): row for row in matches_df.collect()}
    assert {doc_id for doc_id, _ in actual} == {*range(60), 200, 203}
    assert actual[200, 0][2:] == (46 / 55, 0, 50)
    assert {pair: row.similarity for pair, row in actual.items()} == brute_force(
        rows, items
    )


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(radius=3, n_blocks=4)]
)
def test_hamming_join_returns_exactly_the_fingerprints_within_radius(spark, matching):
    rng = random.Random(0)
    target = rng.getrandbits(64)
    distances = [n % (matching.radius + 4) for n in range(900)]
    candidates = [
        target ^ sum(1 << bit for bit in rng.sample(range(64), n)) for n in distances
    ]

    def make_df(id_column, fingerprints):
        rows = [
            (n, 9, fingerprint - 2**63) for n, fingerprint in enumerate(fingerprints)
        ]
        return create_small_df(
            spark, rows, f"{id_column} long, size long, fingerprint long"
        )

    actual = join_within_hamming_radius(
        make_df("stretch", candidates), make_df("item", [target]), 1, matching
    ).collect()
    expected = [
        n for n, distance in enumerate(distances) if distance <= matching.radius
    ]
    assert sorted(row.stretch for row in actual) == expected


@pytest.mark.parametrize(("n_rows", "n_items"), [(0, 1), (1, 0)])
def test_empty_input_returns_no_matches(spark, n_rows, n_items):
    rows = [(1, make_text(0, 20))]
    items_df = create_small_df(spark, rows * n_items, ITEM_SCHEMA)
    assert (
        find_benchmark_matches(make_documents(spark, rows * n_rows), items_df).collect()
        == []
    )


def test_contamination_report_matches_brute_force(spark, small_tables):
    rows = (
        queries.read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.read(spark, small_tables, "benchmark").collect()
    flagged = (
        queries.contamination_report(spark, small_tables)
        .filter("contaminated")
        .collect()
    )
    assert (
        {row.doc_id for row in flagged}
        == {doc_id for doc_id, _ in brute_force(rows, items)}
        != set()
    )
