"""Test MinHash estimates against exact weighted Jaccard similarity and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.arrays import sizes_to_bounds, mix64
from shelfcast.llm.components import connected_components
from shelfcast.llm.darts import WeightedSets, dart_minhash_signatures
from shelfcast.llm.minhash_dedup import NearDuplicateSettings, cluster_near_duplicates
from shelfcast.operators import distribution
from shelfcast.runtime import create_small_df
from tests.llm.corpora import (
    connected_component_roots,
    make_documents,
    make_text,
    with_clashing_columns,
    words,
)


def similarity(first: Counter, second: Counter) -> float:
    overlap = sum(min(first[key], second[key]) for key in first.keys() & second.keys())
    return overlap / (first.total() + second.total() - overlap)


def brute_force(rows):
    def count_shingles(text):
        tokens = tuple((text or "").lower().split())
        return Counter(tokens[n : n + 5] for n in range(max(1, len(tokens) - 4)))

    shingles = {
        doc_id: count_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if similarity(shingles[a], shingles[b]) >= 0.8
    ]
    return sorted(
        (doc_id, root, doc_id == root)
        for doc_id, root in connected_component_roots(shingles, edges).items()
    )


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.random()}"
    return tokens


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 100, 2: 5}, {1: 70, 3: 9}),
        (dict.fromkeys(range(40_000), 1), dict.fromkeys(range(10_000, 50_000), 1)),
        ({n: n % 7 + 1 for n in range(90)}, {n: n % 5 + 1 for n in range(100)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    sets = WeightedSets(
        mix64(np.array([*first, *second])),
        np.array([*first.values(), *second.values()]),
        sizes_to_bounds([len(first), len(second)]),
    )
    signatures = dart_minhash_signatures(sets, 4096)
    expected = similarity(Counter(first), Counter(second))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    assert (
        dart_minhash_signatures(sets.take(np.array([1])), 4096) == signatures[1]
    ).all()


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, is_large):
    rng = random.Random(3)
    base_tokens = words(rng, 120)
    edit_chain = [words(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        " ".join(apply_random_edits(rng, base_tokens, rng.randint(0, 5)))
        for _ in range(90)
    ]
    texts += [" ".join(tokens) for tokens in edit_chain] + [
        make_text(n, 40) for n in range(30)
    ]
    texts += [
        None,
        "",
        " ",
        "two words",
        "Two\nWORDS",
        "two",
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    texts += [make_text(0, 40_000), make_text(0, 39_000)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-5), (-5, texts[0]), (None, texts[1])]
    settings = (
        NearDuplicateSettings(block_bytes=30_000)
        if is_large
        else NearDuplicateSettings()
    )
    if is_large:
        monkeypatch.setattr(distribution, "BROADCAST_MAX_ROWS", 0)
    result_df = cluster_near_duplicates(
        with_clashing_columns(make_documents(spark, rows)), settings
    )
    assert sorted(result_df.collect()) == brute_force(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_duplicate_report_matches_brute_force(spark, small_tables):
    rows = (
        queries.read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.near_duplicate_report(spark, small_tables).collect()
    ) == brute_force(rows)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100, 140), 40)
    edges = list(zip(path, path[1:], strict=False)) + [
        (999, n) for n in range(200, 300)
    ]
    edges += [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(5, 5)]
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    roots = connected_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
