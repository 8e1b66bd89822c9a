"""Local cohesion measures: triangle counts and k-core decomposition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.graph.iteration import (
    to_bidirectional_arcs,
    iterate_until_converged,
    propagate_state,
)
from transitgraph.sources.scratch import materialize


def to_undirected_links(arcs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert arcs to deduplicated undirected links, dropping self-loops."""
    links = arcs.filter("src != dst").selectExpr(
        *keys, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return materialize(links.distinct())


def count_neighbours(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (
        to_bidirectional_arcs(links)
        .groupBy(*keys, F.col("src").alias("node"))
        .agg(F.count("*").alias("neighbours"))
    )


def count_triangles(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ``neighbours`` and ``triangles`` of each node.

    Links are oriented toward the higher-degree endpoint. This bounds the out-degree by sqrt(2 * number of links),
    so the adjacency lists being intersected stay short even for high-degree nodes.
    """
    degrees = materialize(count_neighbours(links, keys))
    arcs = to_bidirectional_arcs(links)
    for endpoint in ("src", "dst"):
        arcs = arcs.join(
            degrees.selectExpr(
                *keys, f"node AS {endpoint}", f"(neighbours, node) AS {endpoint}_rank"
            ),
            [*keys, endpoint],
        )
    adjacency = (
        arcs.filter("src_rank < dst_rank")
        .groupBy(*keys, "src")
        .agg(F.collect_list("dst").alias("above"))
    )
    adjacency = materialize(adjacency)

    wedges = adjacency.withColumn("dst", F.explode("above")).join(
        adjacency.selectExpr(*keys, "src AS dst", "above AS beyond"), [*keys, "dst"]
    )
    triangles = wedges.selectExpr(
        *keys, "src", "dst", "explode(array_intersect(above, beyond)) AS third"
    )
    triangle_nodes = triangles.selectExpr(
        *keys, "explode(array(src, dst, third)) AS node"
    )
    counts = triangle_nodes.groupBy(*keys, "node").agg(F.count("*").alias("triangles"))
    return degrees.join(counts, [*keys, "node"], "left").fillna(0, "triangles")


def compute_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each node's degree (``neighbours``) and k-core number (``core``).

    Estimates start at the degree. Until convergence, each node takes the largest k such that k neighbours have an
    estimate of at least k (Montresor et al. 2013). Neighbours are pre-aggregated by estimate, so high-degree nodes
    sort only distinct values.
    """
    arcs = to_bidirectional_arcs(links)
    degrees = materialize(count_neighbours(links))
    cumulative_count = F.sum("votes").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )

    def update_cores(state: DataFrame) -> DataFrame:
        grouped = propagate_state(state, arcs, "true").groupBy("node", "core")
        neighbour_counts = grouped.agg(
            F.expr("count_if(moved) AS votes"), F.expr("bool_or(NOT moved) AS own")
        )
        candidates = neighbour_counts.withColumn(
            "supported", F.least("core", cumulative_count)
        ).groupBy("node")
        return candidates.agg(
            F.expr("max(supported) AS core"),
            F.expr("max(supported) < max(if(own, core, NULL)) AS lowered"),
        )

    cores = iterate_until_converged(
        degrees.selectExpr("node", "neighbours AS core"),
        update_cores,
        "lowered",
        steps=3,
    )
    return degrees.join(cores.select("node", "core"), "node")
