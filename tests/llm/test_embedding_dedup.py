"""Test NN-descent embedding deduplication against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests import brute_force
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm.embedding_dedup import find_near_duplicate_vectors
from transitgraph.llm.neighbour_lists import (
    NNDescentSettings,
    run_nn_descent,
    compute_exact_degrees,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Singletons, pairs, a cluster far larger than a neighbour list, exact duplicates and a chain, with two labels."""
    random = np.random.default_rng(0)
    base_vectors = random.normal(size=(150, 16))
    near_duplicates = base_vectors[:30] + random.normal(0, 0.15, (30, 16))
    cluster = base_vectors[30] + random.normal(0, 0.1, (120, 16))
    chain = [
        [math.cos(0.19 * step), math.sin(0.19 * step), *[0] * 14] for step in range(12)
    ]
    embeddings = np.vstack(
        [base_vectors, near_duplicates, cluster, cluster[:3], cluster[:3], chain]
    )
    return [
        (int(n), vector, int(n % 11 == 0))
        for n, vector in zip(random.permutation(len(embeddings)), embeddings.tolist())
    ]


def brute_force_duplicate_clusters(records):
    ids, matrix, labels = map(np.array, zip(*records))
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (matrix @ matrix.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    graph = brute_force.build_undirected_graph(
        map(tuple, ids[np.argwhere(adjacency)].tolist()), nodes=ids.tolist()
    )
    return sorted(
        (node, len(graph[node]), cluster_id, node == cluster_id)
        for node, cluster_id, _ in brute_force.components(graph)
    )


def test_neighbour_lists_grow_to_full_recall_with_small_leaves_and_tiles(
    spark, vectors
):
    settings = NNDescentSettings(leaf_rows=16, tile_rows=50, target_recall=1)
    result = rows(find_near_duplicate_vectors(table(spark, vectors, SCHEMA), settings))
    expected = brute_force_duplicate_clusters(vectors)
    assert max(row[1] for row in expected) > 100
    assert [row[:5] for row in result] == [(*row, 1.0) for row in expected]


def test_counts_edges_beyond_neighbour_list_limit_in_cliques_and_stars(spark):
    random = np.random.default_rng(1)
    axes = np.eye(64)
    cliques = [
        centre + random.normal(0, 1e-3, (90, 64))
        for centre in (axes[0], axes[0] + 0.18 * axes[1], axes[2])
    ]
    star = [axes[3], *(axes[3] + 0.17 * axes[4:])]
    embeddings = np.vstack(
        [*cliques, star, star[:2], cliques[0][:2], random.normal(size=(50, 64))]
    )
    records = [
        (int(n), vector, 0)
        for n, vector in zip(random.permutation(len(embeddings)), embeddings.tolist())
    ]
    result = rows(
        find_near_duplicate_vectors(
            table(spark, records, SCHEMA), NNDescentSettings(tile_rows=40)
        )
    )
    assert result == [
        (*row, 1.0, 3 * 90 + 61) for row in brute_force_duplicate_clusters(records)
    ]


def test_single_pair_merges_large_clusters_only_above_threshold(spark):
    random = np.random.default_rng(3)
    records = []
    for label, cosine in enumerate([0.98 + 1e-9] * 3 + [0.98 - 1e-9]):
        # Vectors lie at a fixed radius from their cluster centre. Only the two clusters' first vectors share an offset.
        offsets = random.normal(size=(2, 700, 30))
        offsets[1, 0] = offsets[0, 0]
        offsets *= 0.1 / np.linalg.norm(offsets, axis=2, keepdims=True)
        for angle, cluster_offsets in zip(
            [0, math.acos(1.01 * cosine - 0.01)], offsets.tolist()
        ):
            records += [
                (n, [math.cos(angle), math.sin(angle), *v], label)
                for n, v in enumerate(cluster_offsets, len(records))
            ]
    vectors = np.array([vector for _, vector, _ in records]).reshape(
        4, 1400, -1
    ) / math.sqrt(1.01)
    degrees = ((vectors @ vectors.mT >= 0.98).sum(axis=2) - 1).ravel().tolist()
    assert degrees.count(700) == 6 and set(degrees) == {699, 700}
    cluster_ids = np.repeat([0, 0, 1400, 1400, 2800, 2800, 4200, 4900], 700).tolist()
    expected = [
        (n, degree, cluster_id, n == cluster_id)
        for n, (degree, cluster_id) in enumerate(zip(degrees, cluster_ids))
    ]
    assert [
        row[:4]
        for row in rows(find_near_duplicate_vectors(table(spark, records, SCHEMA)))
    ] == expected


def test_neighbour_lists_are_bounded_in_large_near_duplicate_cluster(spark):
    cluster = 1 + np.random.default_rng(2).normal(0, 0.01, (600, 8))
    records = [(n, vector, 0) for n, vector in enumerate(cluster.tolist())]
    nodes_df = table(spark, records, "id long, vector array<double>, scope long")
    settings = NNDescentSettings()
    list_sizes_df = (
        run_nn_descent(nodes_df, compute_exact_degrees(nodes_df, settings), settings)
        .groupBy("src", "full")
        .count()
    )
    assert rows(list_sizes_df) == [(n, True, settings.longest_list) for n in range(600)]


def test_audit_reports_low_recall_when_search_stops_early(spark, vectors):
    settings = NNDescentSettings(trees=1, leaf_rows=8, max_rounds=0)
    with pytest.warns(UserWarning, match="recall is only"):
        result = rows(
            find_near_duplicate_vectors(table(spark, vectors, SCHEMA), settings)
        )
    recalls = [
        actual[1] / expected[1]
        for actual, expected in zip(result, brute_force_duplicate_clusters(vectors))
        if expected[1]
    ]
    assert max(recalls) <= 1
    assert result[0][4] == pytest.approx(np.mean(recalls), abs=0.03)


def test_recall_is_null_when_audit_sample_has_no_edges(spark):
    base_vectors = np.random.default_rng(4).normal(size=(300, 16))
    records = [
        (n, vector, 0)
        for n, vector in enumerate(
            [*base_vectors.tolist(), (base_vectors[0] + 0.01).tolist()]
        )
    ]
    result = rows(
        find_near_duplicate_vectors(
            table(spark, records, SCHEMA), NNDescentSettings(audit_rows=5)
        )
    )
    assert (
        result == [(*row, None, 0) for row in brute_force_duplicate_clusters(records)]
        and result[0][1] == 1
    )


def test_handles_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    records = [
        *[(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)],
        *[(1, [1.0, 0.0], 1)] * 2,
        (1, None, 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 2),
        (31, make_unit_vector(0.98 + 1e-12), 2),
        (32, [1.0, 0.0], 3),
        (33, make_unit_vector(0.98 - 1e-12), 3),
    ]
    result = rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                table(spark, records, SCHEMA), "id", "size", "kept", "vector"
            )
        )
    )
    clustered = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    singletons = [(n, 0, n, True) for n in (4, 5, 6, *range(10, 22), 32, 33)]
    assert [row[:4] for row in result] == sorted(clustered + singletons)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(table(spark, [], SCHEMA))) == []
