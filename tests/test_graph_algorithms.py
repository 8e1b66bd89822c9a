"""Test graph algorithms against brute force on graphs with cycles, parallel corridors, ties and multiple hubs."""

from __future__ import annotations
from itertools import combinations, count, pairwise
from random import Random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, rows
from transitgraph.graph.centrality import (
    estimate_neighbourhood_sizes,
    pagerank,
    estimate_betweenness,
)
from transitgraph.graph.cohesion import compute_core_numbers, to_undirected_links
from transitgraph.graph.communities import detect_communities
from transitgraph.graph.components import (
    connected_components,
    spanning_forest,
    strongly_connected_components,
)
from transitgraph.sources.scratch import materialize


def generate_track_links(seed: int) -> list[tuple[int, int, int]]:
    """Generate links with few distinct lengths, so that many paths tie."""
    random, new_ids = Random(seed), count(20)
    corridors = [(hub, random.randrange(12)) for hub in (0, 1) for _ in range(11)]
    corridors += [(random.randrange(2, 12), random.randrange(2, 17)) for _ in range(10)]
    paths = [
        [a, *(next(new_ids) for _ in range(random.randrange(2 * (a == b), 4))), b]
        for a, b in corridors
    ]
    paths += [
        [200, 201, 202, 203, 200],
        [210, 211, 212, 210],
        [220, 221],
        [230, 231, 232, 233],
        [5, *range(240, 262)],
    ]
    node_ids = dict(zip(range(300), random.sample(range(-500, 500), 300)))
    links = {frozenset(link): link for path in paths for link in pairwise(path)}
    return [
        (node_ids[a], node_ids[b], random.choice([1, 1, 1, 2, 2, 9]))
        for a, b in links.values()
    ]


def make_df(spark, records, *columns):
    return materialize(
        spark.createDataFrame(
            records, ", ".join(f"{name} long" for name in columns)
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def links():
    return generate_track_links(seed=3)


@pytest.fixture(scope="module")
def demand(links):
    random = Random(0)
    pairs = combinations(brute_force.build_undirected_graph(links), 2)
    return [
        (*random.sample(pair, 2), random.randrange(1, 9))
        for pair in pairs
        if random.random() < 0.3
    ]


def test_connected_components_with_long_path_and_isolated_nodes(spark, links):
    pairs = [*(link[:2] for link in links), *pairwise(range(1000, 1400)), (1000, 1000)]
    graph = brute_force.build_undirected_graph(pairs, nodes=[2000])
    result = connected_components(
        make_df(spark, [(node,) for node in graph], "node"),
        make_df(spark, pairs, "src", "dst"),
    )
    assert_same_rows(rows(result), brute_force.components(graph))


def test_spanning_forest_preserves_components_and_is_acyclic(spark, links):
    forest = rows(spanning_forest(make_df(spark, links, "src", "dst", "length")))
    expected = brute_force.components(brute_force.build_undirected_graph(links))
    assert_same_rows(
        brute_force.components(brute_force.build_undirected_graph(forest)), expected
    )
    assert len(forest) == sum(node != component for node, component, _ in expected)


@pytest.fixture(scope="module")
def arcs():
    """Return weighted arcs with a chain of directed cycles, dangling nodes and random connections."""
    random = Random(5)
    cycles = [
        (start + step, start + (step + 1) % 4)
        for start in range(0, 20, 4)
        for step in range(4)
    ]
    random_arcs = [tuple(random.sample(range(18, 60), 2)) for _ in range(70)]
    return [
        (*arc, random.randrange(1, 50))
        for arc in dict.fromkeys([*cycles, *pairwise(range(0, 20, 4)), *random_arcs])
    ]


def test_strongly_connected_components(spark, arcs):
    arcs_with_self_loop = [*arcs, (77, 77, 1)]
    result = strongly_connected_components(
        make_df(spark, arcs_with_self_loop, "src", "dst", "weight")
    )
    assert_same_rows(
        rows(result),
        brute_force.components(brute_force.build_directed_graph(arcs_with_self_loop)),
    )


def test_pagerank_converges_with_directed_cycles_and_dangling_nodes(spark, arcs):
    result = pagerank(make_df(spark, arcs, "src", "dst", "weight"))
    assert_same_rows(
        rows(result),
        brute_force.pagerank(brute_force.build_directed_graph(arcs)),
        tolerance=1e-8,
    )


def test_core_numbers(spark, arcs):
    pairs = [*(arc[:2] for arc in arcs), *combinations(range(55, 62), 2)]
    result = compute_core_numbers(
        to_undirected_links(make_df(spark, pairs, "src", "dst"))
    )
    assert_same_rows(
        rows(result),
        brute_force.core_numbers(brute_force.build_undirected_graph(pairs)),
    )


def test_neighbourhood_size_estimates_beyond_exact_sketch_range(spark):
    tree = [(child // 8, child) for child in range(1, 9000)]
    graph = brute_force.build_directed_graph(tree)
    for node, sizes in rows(
        estimate_neighbourhood_sizes(make_df(spark, tree, "src", "dst"))
    ):
        depths = [hops for _, hops in brute_force.dijkstra(graph, node).values()]
        assert len(sizes) > max(depths)
        assert sizes == pytest.approx(
            [sum(d <= radius for d in depths) for radius in range(len(sizes))], rel=0.07
        )


def test_sampled_betweenness_approximates_exact_values(spark):
    random, size = Random(1), 5000
    parents = {
        node: node - 1 if node % 50 else random.randrange(node // 2, node)
        for node in range(1, size)
    }
    subtree_sizes = [1] * size
    sum_squares = [0] * size
    for node in reversed(parents):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        sum_squares[parents[node]] += subtree_sizes[node] ** 2
    exact = [
        (size - 1) ** 2 - sum_squares[node] - (size - subtree_sizes[node]) ** 2
        for node in range(size)
    ]

    estimates = dict(
        rows(estimate_betweenness(make_df(spark, list(parents.items()), "src", "dst")))
    )
    assert (
        max(abs(estimates[node] - exact[node]) for node in range(size)) < 0.02 * size**2
    )
    assert sum(estimates.values()) == pytest.approx(sum(exact), rel=0.02)
    assert all(estimates[node] == 0 for node in range(size) if exact[node] == 0)


def test_communities_have_near_optimal_modularity(spark):
    random = Random(2)
    arcs = [
        (*pair, random.randrange(1, 20))
        for pair in random.sample(list(combinations(range(9), 2)), 13)
    ]
    communities = dict(
        rows(detect_communities(make_df(spark, arcs, "src", "dst", "weight")))
    )
    assert (
        brute_force.modularity(arcs, communities)
        >= brute_force.max_modularity(arcs) - 0.05
    )


def test_communities_recover_planted_partition(spark):
    random = Random(3)
    pairs = combinations(range(150), 2)
    arcs = [
        (a, b, 1)
        for a, b in pairs
        if random.random() < (0.3 if a // 25 == b // 25 else 0.02)
    ] + [(200, 201, 1)]
    communities = dict(
        rows(detect_communities(make_df(spark, arcs, "src", "dst", "weight")))
    )
    assert (
        brute_force.modularity(arcs, communities)
        >= brute_force.modularity(arcs, {n: n // 25 for n in communities}) - 0.02
    )
    assert [node for node in communities if communities[node] == 200] == [200, 201]
