"""Brute-force, single-machine reference implementations used to validate the Spark graph algorithms."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

import numpy as np

Graph = dict[int, dict[int, int]]


def build_directed_graph(edges: Iterable[tuple], nodes: Iterable[int] = ()) -> Graph:
    """Build an adjacency map from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    graph = {node: {} for node in nodes}
    for src, dst, *weight in edges:
        graph.setdefault(dst, {})
        graph.setdefault(src, {})[dst] = weight[0] if weight else 1
    return graph


def build_undirected_graph(edges: Iterable[tuple], nodes: Iterable[int] = ()) -> Graph:
    return build_directed_graph(
        [edge for a, b, *rest in edges for edge in ((a, b, *rest), (b, a, *rest))],
        nodes,
    )


def dijkstra(graph: Graph, source: int) -> dict[int, tuple[int, int]]:
    """Return the shortest distance to each reachable node and the minimum hop count at that distance."""
    settled, queue = {}, [(0, 0, source)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (distance, hops)
            for neighbour, weight in graph.get(node, {}).items():
                heapq.heappush(queue, (distance + weight, hops + 1, neighbour))
    return settled


def shortest_paths(graph: Graph, source: int, target: int) -> list[list[int]]:
    """Return all shortest paths from ``source`` to ``target`` in an undirected graph."""
    distances = dijkstra(graph, target)

    def find_paths_from(node: int) -> list[list[int]]:
        if node == target:
            return [[node]]
        next_hops = [
            dst
            for dst, weight in graph[node].items()
            if distances[dst][0] + weight == distances[node][0]
        ]
        return [[node, *rest] for dst in next_hops for rest in find_paths_from(dst)]

    return find_paths_from(source) if source in distances else []


def components(graph: Graph) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node id and size of its strongly connected component."""
    reachable = {node: dijkstra(graph, node) for node in graph}
    component_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in graph
    }
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def find_bridges(edges: list[tuple]) -> list[tuple]:
    bridges = []
    for edge in edges:
        subgraph = build_undirected_graph(other for other in edges if other != edge)
        src_component = dijkstra(subgraph, edge[0])
        dst_component = dijkstra(subgraph, edge[1])
        if edge[1] not in src_component:
            bridges.append(
                (*edge[:2], *sorted((len(src_component), len(dst_component))))
            )
    return bridges


def find_detours(edges: list[tuple], max_ratio: float) -> list[tuple]:
    distances = [
        (
            edge,
            dijkstra(
                build_undirected_graph(other for other in edges if other != edge),
                edge[0],
            ),
        )
        for edge in edges
    ]
    return [
        (*edge, dist[edge[1]][0])
        for edge, dist in distances
        if edge[1] in dist and dist[edge[1]][0] <= max_ratio * edge[2]
    ]


def find_corridors(edges: list[tuple]) -> list[tuple]:
    """Return each corridor's lexicographically smallest edge, endpoints, edge count and total length."""
    degree = Counter(node for edge in edges for node in edge[:2])
    edge_ids = range(len(edges))
    adjacent_pairs = [
        (i, j)
        for i in edge_ids
        for j in edge_ids
        if any(degree[n] == 2 for n in {*edges[i][:2]} & {*edges[j][:2]})
    ]
    edges_by_corridor = defaultdict(list)
    for edge_id, corridor, _ in components(
        build_directed_graph(adjacent_pairs, edge_ids)
    ):
        edges_by_corridor[corridor].append(edges[edge_id])
    corridors = []
    for corridor in edges_by_corridor.values():
        endpoints = sorted(
            node for edge in corridor for node in edge[:2] if degree[node] != 2
        ) or [None, None]
        lengths = [edge[2] for edge in corridor]
        min_edge = min(sorted(edge[:2]) for edge in corridor)
        corridors.append(
            (
                *min_edge,
                *endpoints,
                len(corridor),
                None if None in lengths else sum(lengths),
            )
        )
    return corridors


def compute_link_loads(graph: Graph, demand: Iterable[tuple]) -> Counter:
    loads = Counter()
    for origin, target, amount in demand:
        paths = shortest_paths(graph, origin, target)
        for path in paths:
            loads.update(
                {frozenset(edge): amount / len(paths) for edge in zip(path, path[1:])}
            )
    return loads


def betweenness_centrality(graph: Graph) -> Counter:
    centrality = Counter()
    for origin, target in permutations(graph, 2):
        paths = shortest_paths(graph, origin, target)
        for path in paths:
            centrality.update({node: 1 / len(paths) for node in path[1:-1]})
    return centrality


def pagerank(graph: Graph) -> list[tuple[int, float]]:
    nodes = list(graph)
    weights = np.array(
        [
            [graph[src].get(dst, 0) if graph[src] else 1 for src in nodes]
            for dst in nodes
        ]
    )
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), teleport
    )
    return list(zip(nodes, scores.tolist()))


def core_numbers(graph: Graph) -> list[tuple[int, int, int]]:
    remaining, core, results = set(graph), 0, []
    while remaining:
        degree, node = min(
            (len(remaining & graph[node].keys()), node) for node in remaining
        )
        core = max(core, degree)
        results.append((node, len(graph[node]), core))
        remaining.remove(node)
    return results


def modularity(edges: list[tuple], community: dict[int, int]) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def max_modularity(edges: list[tuple]) -> float:
    """Return the maximum modularity over all node partitions. Only feasible for very small graphs."""
    partitions = [{}]
    for node in build_directed_graph(edges):
        partitions = [
            {**partition, node: label}
            for partition in partitions
            for label in {*partition.values(), node}
        ]
    return max(modularity(edges, partition) for partition in partitions)


def pareto_optimal_arrivals(
    rides: list[tuple], origin: int, earliest_departure: float
) -> list[tuple[int, int, int]]:
    """Return Pareto-optimal ``(station, ride count, arrival)`` for one day's ``(src, dst, start, duration)`` rides."""
    best = {origin: earliest_departure - 2}
    results = []
    for ride_count in range(1, len(rides) + 1):
        improved = {}
        for src, dst, start, duration in rides:
            if start >= best.get(src, math.inf) + 2 and start + duration < improved.get(
                dst, best.get(dst, math.inf)
            ):
                improved[dst] = start + duration
        if not improved:
            break
        best |= improved
        results += [
            (station, ride_count, arrival) for station, arrival in improved.items()
        ]
    return results


def count_best_journey_transfers(
    rides: list[tuple], origin: int, earliest_departure: int
) -> Counter:
    """Count transfers per station on earliest-arrival journeys from ``origin``; ties prefer the lower previous station id."""
    best = {origin: (earliest_departure - 2, ())}
    while True:
        candidates = defaultdict(list)
        for src, dst, start, duration in rides:
            if (
                src in best
                and start >= best[src][0] + 2
                and start + duration < best.get(dst, (math.inf,))[0]
            ):
                candidates[dst].append((start + duration, (src, *best[src][1])))
        if not candidates:
            return Counter(
                station
                for _, boarding_stations in best.values()
                for station in boarding_stations[:-1]
            )
        best |= {station: min(journeys) for station, journeys in candidates.items()}


def count_reachable_stations(rides: list[tuple]) -> dict[int, int]:
    """Count the other stations reachable from each departure station using one day's rides."""
    stations = sorted({station for ride in rides for station in ride[:2]})
    ready_times = dict(zip(stations, np.where(np.eye(len(stations)), -np.inf, np.inf)))
    for src, dst, start, duration in sorted(rides, key=lambda ride: ride[2]):
        np.minimum(
            ready_times[dst],
            start + duration + 2,
            out=ready_times[dst],
            where=ready_times[src] <= start,
        )
    reachable_counts = dict(
        zip(stations, sum(minutes < np.inf for minutes in ready_times.values()) - 1)
    )
    return {ride[0]: int(reachable_counts[ride[0]]) for ride in rides}
