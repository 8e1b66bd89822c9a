"""Connected components, spanning forests and strongly connected components."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.graph.iteration import (
    to_bidirectional_arcs,
    ends,
    propagate_min_labels,
    reverse_arcs,
)
from transitgraph.sources.scratch import materialize, materialize_and_measure


def connected_components(
    nodes: DataFrame, links: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node ID, and the ``component_size``."""
    return assign_component_ids(
        resolve_merged_groups(
            nodes.selectExpr(*keys, "node", "node AS group"),
            _contract_graph(links, keys),
            keys,
        ),
        keys,
    )


def spanning_forest(links: DataFrame) -> DataFrame:
    """Return an acyclic subset of the links that preserves connectivity, with the smaller node ID as ``src``."""
    forest_links = [
        level.select("link.src", "link.dst") for level in _contract_graph(links, ())
    ]
    return reduce(
        DataFrame.union, forest_links, links.select("src", "dst").limit(0)
    ).distinct()


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """Return each ``link`` in the minimum spanning forest. That column ranks the links and must be unique."""
    forest_links = [
        level.select("link") for level in _contract_graph(links, (), rank="link")
    ]
    return reduce(
        DataFrame.union, forest_links, links.select("link").limit(0)
    ).distinct()


def _contract_graph(
    links: DataFrame, keys: Sequence[str], rank: str | None = None
) -> list[DataFrame]:
    """Contract the graph until no links remain (Boruvka's algorithm), ranking links by ``rank`` or by a hash.

    Each node selects a parent via its minimum-rank ``link`` and follows parent pointers to its ``group``. Each level
    leaves about a third of the nodes, so the number of levels is logarithmic regardless of the graph's diameter.
    """
    min_node = "least(src, dst)"
    max_node = "greatest(src, dst)"
    rank = (
        rank
        or f"struct(xxhash64({min_node}, {max_node}) AS rank, {min_node} AS src, {max_node} AS dst)"
    )
    ranked = links.filter("src != dst").selectExpr(
        *keys, "src", "dst", f"{rank} AS link"
    )
    ranked, link_count = materialize_and_measure(ranked, "count(*)")
    levels = []
    while link_count:
        min_links = (
            to_bidirectional_arcs(ranked)
            .groupBy(*keys, "src")
            .agg(F.expr("min(struct(link, dst)) AS hook"))
        )
        level = materialize(
            min_links.selectExpr(
                *keys,
                "src AS node",
                "hook.link",
                "hook.dst AS parent",
                "least(src, hook.dst) AS group",
            )
        )
        parents = level.selectExpr(
            *keys, "node AS parent", "parent AS next_parent", "group"
        )
        for _ in range(3):
            level = level.drop("group").join(parents, [*keys, "parent"])
            level = level.selectExpr(
                *keys, "node", "link", "next_parent AS parent", "group"
            )
        level = materialize(level.drop("parent"))
        levels.append(level)

        for endpoint in ("src", "dst"):
            ranked = ranked.join(
                level.selectExpr(
                    *keys, f"node AS {endpoint}", f"group AS {endpoint}_group"
                ),
                [*keys, endpoint],
            )
        cross_group_links = ranked.filter("src_group != dst_group").selectExpr(
            *keys,
            "least(src_group, dst_group) AS src",
            "greatest(src_group, dst_group) AS dst",
            "link",
        )
        ranked = cross_group_links.groupBy(*keys, "src", "dst").agg(
            F.expr("min(link) AS link")
        )
        ranked, link_count = materialize_and_measure(ranked, "count(*)")
    return levels


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """Return each node's strongly connected ``component``, identified by its smallest node ID, and its size.

    Forward and backward label propagation finds each node's minimum-rank ancestor and descendant. If both are the same
    node, it belongs to that node's component. Arcs whose endpoints have different labels cannot be on a cycle and are
    dropped, and the process repeats on the remaining graph.
    """
    groups = ends(arcs).selectExpr("node", "node AS group", "false AS found")
    arcs, arc_count = materialize_and_measure(
        arcs.filter("src != dst").select("src", "dst"), "count(*)"
    )
    while arc_count:
        seeds = ends(arcs).selectExpr("node", "(xxhash64(node), node) AS label")
        seeds = seeds.withColumn("onward", F.expr("explode(array(true, false))"))
        bidirectional_arcs = arcs.selectExpr("*", "true AS onward").union(
            reverse_arcs(arcs).selectExpr("*", "false")
        )
        labels = propagate_min_labels(
            seeds, bidirectional_arcs, "label", ["onward"]
        ).groupBy("node")
        label_pairs = materialize(
            labels.agg(
                F.expr("max_by(label.node, onward) AS above"),
                F.expr("min_by(label.node, onward) AS below"),
            )
        )
        groups = groups.union(
            label_pairs.filter("above = below").selectExpr("node", "above", "true")
        )
        unresolved = label_pairs.filter("above != below")
        remaining_arcs = arcs.join(unresolved.withColumnRenamed("node", "src"), "src")
        remaining_arcs = remaining_arcs.join(
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "above", "below"],
            "left_semi",
        )
        arcs, arc_count = materialize_and_measure(
            remaining_arcs.select("src", "dst"), "count(*)"
        )
    return assign_component_ids(
        groups.groupBy("node").agg(F.max_by("group", "found").alias("group"))
    )


def resolve_merged_groups(
    groups: DataFrame, levels: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Resolve each node's final ``group`` through successive merge levels, each mapping ``node`` to ``group``.

    A group missing from a level is final. Levels shrink quickly, so they are joined in reverse order.
    """
    merged = None
    for level in [*reversed(levels), groups]:
        if merged is not None:
            level = level.join(
                merged.toDF(*keys, "group", "final"), [*keys, "group"], "left"
            )
            level = level.withColumn("group", F.coalesce("final", "group"))
        merged = level.select(*keys, "node", "group")
    return merged


def assign_component_ids(groups: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace ``group`` with ``component``, the group's smallest node ID, and add ``component_size``."""
    groups = materialize(groups)
    components = groups.groupBy(*keys, "group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return groups.join(materialize(components), [*keys, "group"]).select(
        *keys, "node", "component", "component_size"
    )
