"""Test the embedding similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.embedding_dedup import PivotIndex, embedding_components, assign_tiles
from shelfcast.runtime import create_small_df
from tests.llm.corpora import connected_component_roots, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.9
    roots = connected_component_roots(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    degrees = zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    return sorted(
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in degrees
    )


def make_clustered_rows(dimension):
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(40, dimension))
    vectors = centroids[rng.integers(40, size=600)] + 0.3 * rng.normal(
        size=(600, dimension)
    )
    vectors[:200] = centroids[0] + 0.01 * rng.normal(size=(200, dimension))
    vectors[200:260] = vectors[300]
    return list(
        zip((rng.permutation(600) - 100).tolist(), vectors.tolist(), strict=True)
    )


@pytest.mark.parametrize(("dimension", "cell_rows"), [(6, 12), (48, 30), (48, 4096)])
def test_degrees_and_components_match_brute_force(spark, dimension, cell_rows):
    rows = make_clustered_rows(dimension)
    vectors_df = with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    assert sorted(
        embedding_components(vectors_df, cell_rows=cell_rows).collect()
    ) == brute_force(rows)


def test_pivot_index_prunes_distant_cells(spark):
    vectors_df = create_small_df(
        spark, make_clustered_rows(6), VECTOR_SCHEMA
    ).selectExpr("*", "1L AS n_copies")
    index = PivotIndex.around_sample(
        vectors_df, min_cosine=0.95, cell_rows=10, max_pivots=100
    )
    cell_counts = index.loads(vectors_df)
    assert (
        cell_counts.n_home.sum() == 600
        and cell_counts.n_near.sum() < 600 * len(index.pivots[6]) / 4
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    vectors[100:] = vectors[100] + 0.02 * rng.normal(size=(2900, 64))
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    weighted_df = vectors_df.selectExpr("*", "1L AS n_copies")
    index = PivotIndex.around_sample(
        weighted_df, min_cosine=0.9, cell_rows=100, max_pivots=100
    )
    tiles_df = assign_tiles(weighted_df, index, index.loads(weighted_df), cell_rows=100)
    assert tiles_df.filter("vec_id >= 100").count() == 0
    expected = [
        (n, 0, n, True) if n < 100 else (n, 2899, 100, n == 100) for n in range(3000)
    ]
    assert sorted(embedding_components(vectors_df, cell_rows=100).collect()) == expected


def test_edges_between_adjacent_cores_and_nearby_vectors_are_counted_once(spark):
    vectors = np.random.default_rng(2).normal(size=(700, 3))
    vectors[:50] = vectors[50:100]
    rows = list(enumerate(vectors.tolist()))
    result_df = embedding_components(
        create_small_df(spark, rows, VECTOR_SCHEMA), cell_rows=4, max_pivots=40
    )
    assert sorted(result_df.collect()) == brute_force(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [(20, [3.0, 0.0, 1.0]), (21, [3.0, 1.0, 0.0]), (22, [3.0, -1.0001, 0.0])]
    rows += [
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (31, [1e-300, 1e-300]),
        (31, None),
    ]
    rows += [(40, [1.0, 1.0, 0.0, 0.0]), (None, [1.0, 1.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 22, 40]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    actual = embedding_components(create_small_df(spark, rows, VECTOR_SCHEMA)).collect()
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_components(create_small_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_embedding_duplicate_report_matches_brute_force(spark, small_tables):
    rows = queries.read(spark, small_tables, "embeddings").collect()
    actual = queries.embedding_duplicate_report(spark, small_tables).collect()
    assert sorted(actual) == brute_force(rows)
