"""Cluster distinct items by connected component, and propagate the assignments to their exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.graph.components import connected_components
from transitgraph.graph.iteration import to_bidirectional_arcs, ends
from transitgraph.llm.skew import group_size, salted_join
from transitgraph.sources.scratch import materialize, materialize_and_measure


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` (``src``, ``dst``) with its ``component``, identified by its smallest node.

    Duplicate clusters are dense, so contracting each node into its smallest neighbour removes nearly all links at once.
    Graphs that shrink slowly, such as long chains, fall back to the general algorithm, which takes O(log n) passes.
    """
    return _compute_components(
        *materialize_and_measure(links.select("src", "dst"), "count(*)")
    )


def _compute_components(links: DataFrame, link_count: int) -> DataFrame:
    parents = (
        to_bidirectional_arcs(links)
        .groupBy("src")
        .agg(F.min("dst").alias("dst"), group_size())
    )
    parents = materialize(
        parents.selectExpr("src AS node", "least(src, dst) AS hook", "size")
    )
    for endpoint in ("src", "dst"):
        links = salted_join(
            links, parents.withColumnRenamed("node", endpoint), endpoint, ["src", "dst"]
        )
        links = links.withColumnRenamed("hook", f"{endpoint}_hook").drop("size")
    contracted = links.selectExpr(
        "least(src_hook, dst_hook) AS src", "greatest(src_hook, dst_hook) AS dst"
    )
    contracted, remaining_count = materialize_and_measure(
        contracted.filter("src != dst").distinct(), "count(*)"
    )
    if not remaining_count:
        return parents.selectExpr("node", "hook AS component")

    components = (
        _compute_components(contracted, remaining_count)
        if 2 * remaining_count <= link_count
        else connected_components(ends(contracted), contracted)
    )
    # A node's degree bounds its number of children, so it serves as the key size for the salted join.
    components = materialize(
        components.join(parents, "node").selectExpr("node AS hook", "component", "size")
    )
    nodes = salted_join(parents.drop("size"), components, "hook", ["node"], "left")
    return nodes.selectExpr("node", "coalesce(component, hook) AS component")


def assign_duplicate_clusters(
    members: DataFrame, representatives: DataFrame, degrees: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each member's ``id`` with its ``n_links`` and ``component``.

    ``members`` holds each ``id`` and its content ``digest``, which is null if the member cannot match anything.
    ``representatives`` holds the smallest ``id`` and the group ``size`` per digest. ``links`` connects representatives,
    and ``degrees`` counts the members of other groups ``linked`` to each representative's ``id``. Exact duplicates all
    count as linked to each other.
    """
    components = find_connected_components(links).withColumnRenamed("node", "id")
    groups = (
        representatives.join(degrees, "id", "left")
        .filter("size > 1 OR linked > 0")
        .join(components, "id", "left")
    )
    groups = groups.selectExpr(
        "digest",
        "size",
        "size - 1 + coalesce(linked, 0) AS n_links",
        "coalesce(component, id) AS component",
    )
    members_with_digest = salted_join(
        members.filter("digest IS NOT NULL"),
        materialize(groups),
        "digest",
        ["id"],
        "left",
    )
    all_members = members_with_digest.unionByName(
        members.filter("digest IS NULL"), allowMissingColumns=True
    )
    return all_members.selectExpr(
        "id", "coalesce(n_links, 0L) AS n_links", "coalesce(component, id) AS component"
    )
