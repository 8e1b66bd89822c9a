"""Node centrality measures: PageRank, betweenness and neighbourhood sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.sketches import sketch_version
from transitgraph.graph.iteration import (
    ends,
    iterate_until_converged,
    reverse_arcs,
    propagate_state,
)
from transitgraph.graph.junctions import JunctionGraph
from transitgraph.graph.routing import Routes
from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.sources.scratch import materialize, materialize_and_measure

_PAGERANK_STEPS_PER_PASS = 10
# 2^11 registers give a standard error of 2.3% on neighbourhood sizes. Small neighbourhoods are counted exactly.
_HLL_PRECISION = 11


def pagerank(
    arcs: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each node's PageRank ``score``, weighted by ``weight``, to a relative error of about ``tolerance``.

    Scores are proportional to the solution of x = 1 + damping * P'x, even with dangling nodes. Iterating on this form
    needs no global aggregation, so several steps can run between checkpoints.
    """
    out_weights = arcs.selectExpr(
        "stack(2, src, weight, dst, 0L) AS (src, weight)"
    ).groupBy("src")
    out_weights = materialize(out_weights.agg(F.sum("weight").alias("sent")))
    transitions = arcs.join(out_weights, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / sent AS share"
    )
    # Add zero-weight self-loops so that nodes without incoming arcs are not dropped from the scores.
    transitions = materialize(
        transitions.union(out_weights.selectExpr("src", "src", "0D")).hint(
            "rebalance", "dst"
        )
    )
    target_node = F.col("dst").alias("src")
    updated_score = F.expr("1 + sum(score * share) AS score")
    error_factor = damping**_PAGERANK_STEPS_PER_PASS / (
        1 - damping**_PAGERANK_STEPS_PER_PASS
    )

    def update_scores(state: DataFrame) -> DataFrame:
        # Without the shuffle_hash hint, Spark would broadcast the scores, collecting them on the driver at every step.
        scores = state
        for _ in range(_PAGERANK_STEPS_PER_PASS):
            scores = (
                scores.hint("shuffle_hash")
                .join(transitions, "src")
                .groupBy(target_node)
                .agg(updated_score)
            )
        return scores.join(
            state.selectExpr("src", "score AS before").hint("shuffle_hash"), "src"
        )

    not_converged = f"abs(score - before) * {error_factor}D > {tolerance}D * score"
    scores = iterate_until_converged(
        out_weights.selectExpr("src", f"{1 / (1 - damping)}D AS score"),
        update_scores,
        not_converged,
    )
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select(
        F.col("src").alias("node"), (F.col("score") / total_score).alias("score")
    )


def estimate_neighbourhood_sizes(
    arcs: DataFrame, max_radius: int | None = None
) -> DataFrame:
    """Estimate the number of nodes reachable from each node, including itself, within 0, 1, 2, ... hops.

    Each node keeps a HyperLogLog sketch and merges those of its successors (Boldi and Vigna 2013), which avoids
    enumerating node pairs. Only changed sketches are propagated. ``sizes`` is non-decreasing and ends at
    ``max_radius`` or when all sketches have converged.
    """
    reversed_arcs = materialize(reverse_arcs(arcs.select("src", "dst")))
    initial_sketches = (
        ends(reversed_arcs)
        .groupBy("node")
        .agg(F.hll_sketch_agg("node", _HLL_PRECISION).alias("sketch"))
    )
    sizes_sql = "array_append(sizes, greatest(element_at(sizes, -1), hll_sketch_estimate(sketch))) AS sizes"
    previous_state_aggs = [
        F.expr("max(if(moved, NULL, sizes)) AS sizes"),
        F.expr("max(if(moved, NULL, version)) AS before"),
    ]

    def merge_sketches(state: DataFrame) -> DataFrame:
        merged = propagate_state(state, reversed_arcs, "changed").groupBy("node")
        merged = merged.agg(
            F.hll_union_agg("sketch").alias("sketch"), *previous_state_aggs
        )
        merged = merged.withColumn(
            "version", sketch_version(F.col("sketch"), _HLL_PRECISION)
        )
        return merged.selectExpr(
            "node", "sketch", sizes_sql, "version", "version != before AS changed"
        )

    pending_condition = (
        "changed" if max_radius is None else f"changed AND size(sizes) <= {max_radius}"
    )
    initial_state = initial_sketches.selectExpr(
        "*", "array(1L) AS sizes", "1L AS version", "true AS changed"
    )
    return iterate_until_converged(
        initial_state, merge_sketches, pending_condition
    ).select("node", "sizes")


def estimate_betweenness(
    links: DataFrame, max_error: float = 0.02, failure_prob: float = 0.001
) -> DataFrame:
    """Estimate betweenness centrality: the ordered pairs of other nodes whose shortest paths pass ``through`` a node.

    Paths are unweighted, and each pair contributes the fraction of its shortest paths that include the node. Uses
    stratified sampling: connected pairs are ordered by corridor and split into strata, and one pair per stratum is
    sampled, routed and weighted by the stratum size. That size follows from Hoeffding's inequality so that, except with
    probability ``failure_prob``, every estimate is within ``max_error`` times the number of pairs. On a small graph
    each stratum holds one pair, and the result is exact.
    """
    graph = JunctionGraph(links.selectExpr("src", "dst", "1L AS length"))
    node_positions = materialize(
        graph.places.select("node", "corridor", "position").join(
            graph.components, "node"
        )
    )
    ranked = with_position(
        node_positions,
        Ordering(("component",), ("corridor", "position", "node")),
        "rank",
        size="size",
    )
    metrics = (
        "count(*)",
        "sum(double(size - 1))",
        "sum(double(size - 1) * (size - 2) / size)",
    )
    ranked, node_count, pair_count, other_pair_count = materialize_and_measure(
        ranked.filter("size > 2"), *metrics
    )
    stratum_size = (
        max(
            int(
                2
                * (max_error * other_pair_count) ** 2
                / pair_count
                / math.log(2 * node_count / failure_prob)
            ),
            1,
        )
        if node_count
        else 1
    )

    samples = (
        ranked.filter("rank = 1")
        .selectExpr(
            "component",
            "size",
            f"explode(sequence(0L, size * (size - 1) - 1, {stratum_size}L)) AS first",
        )
        .selectExpr("*", f"least({stratum_size}L, size * (size - 1) - first) AS amount")
        .selectExpr("*", "first + pmod(xxhash64(component, first), amount) AS pair")
        .selectExpr("*", "pair DIV (size - 1) AS origin_rank")
        .selectExpr("*", "(origin_rank + pair % (size - 1) + 1) % size AS target_rank")
    )
    for endpoint in ("origin", "target"):
        lookup = ranked.selectExpr(
            "component", f"rank - 1 AS {endpoint}_rank", f"node AS {endpoint}"
        )
        samples = samples.join(lookup, ["component", f"{endpoint}_rank"])
    demand = materialize(
        samples.selectExpr("origin", "target", "double(amount) AS amount")
    )

    # Flow through a node is counted on two incident links; flow that starts or ends there is counted on one.
    incident_loads = (
        Routes(graph, demand)
        .loads()
        .selectExpr("explode(array(src, dst)) AS node", "load", "0D AS own")
    )
    endpoint_demand = demand.selectExpr(
        "explode(array(origin, target))", "0D", "amount"
    )
    betweenness = F.expr(
        "if(sum(load) > sum(own) * (1 + 1e-9), (sum(load) - sum(own)) / 2, 0) AS through"
    )
    return incident_loads.union(endpoint_demand).groupBy("node").agg(betweenness)
