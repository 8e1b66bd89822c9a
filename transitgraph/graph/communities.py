"""Modularity-based community detection: parallel agglomerative merging followed by local node moves."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.graph.components import assign_component_ids, resolve_merged_groups
from transitgraph.graph.iteration import to_bidirectional_arcs
from transitgraph.operators.ordered import Ordering, with_running_sum
from transitgraph.sources.scratch import materialize, materialize_and_measure

# Stop moving nodes once two consecutive sweeps improve modularity by less than this.
_MIN_MODULARITY_GAIN = 1e-3


def detect_communities(arcs: DataFrame) -> DataFrame:
    """Assign each node a ``community``, identified by its smallest node ID.

    Arcs are treated as undirected, with an integer ``weight``. The result is deterministic, and no community spans
    two connected components.
    """
    graph, total_weight = materialize_and_measure(
        _sum_weights(to_bidirectional_arcs(arcs.filter("src != dst"))),
        "sum(double(weight))",
    )
    volumes = materialize(_compute_node_volumes(graph))
    groups = volumes.selectExpr("node", "node AS group")
    if total_weight:
        groups = _move_nodes(
            graph,
            volumes,
            materialize(
                resolve_merged_groups(groups, _merge_groups(graph, total_weight))
            ),
            total_weight,
        )
    return assign_component_ids(groups).selectExpr("node", "component AS community")


def _sum_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_node_volumes(graph: DataFrame) -> DataFrame:
    return graph.groupBy(F.col("src").alias("node")).agg(
        F.expr("double(sum(weight)) AS volume")
    )


def _merge_groups(graph: DataFrame, total_weight: float) -> list[DataFrame]:
    """Merge groups until no merge improves modularity. Return one ``node`` to ``group`` mapping per level.

    Each group selects the neighbour whose link weight has the highest z-score against its expected weight. Unlike raw
    modularity gain, this stops hubs from absorbing their neighbours first. A merge is accepted if the target group
    does not move and the gain is still positive after all higher-priority merges into that target.
    """
    levels = []
    for level in count():
        volumes = _compute_node_volumes(graph)
        arcs = graph.join(volumes.toDF("src", "volume"), "src").join(
            volumes.toDF("dst", "host"), "dst"
        )
        candidates = arcs.filter(
            f"src != dst AND weight * {total_weight}D > volume * host"
        )
        priority_sql = (
            f"-(weight - volume * host / {total_weight}D) / sqrt(volume * host)"
        )
        best_candidate = F.expr(
            f"min(({priority_sql} AS claim, xxhash64(src ^ dst) AS lot, dst, weight, volume, host)) AS pick"
        )
        proposals, proposal_count = materialize_and_measure(
            candidates.groupBy("src").agg(best_candidate).select("src", "pick.*"),
            "count(*)",
        )
        if not proposal_count:
            return levels

        # If two groups select each other, the larger stays in place. For other groups, a hash decides pseudo-randomly.
        stays_sql = f"if(answer = src, volume > host OR volume = host AND src < dst, xxhash64(src, {level}) < 0) AS stays"
        decisions = proposals.join(
            proposals.selectExpr("src AS dst", "dst AS answer"), "dst"
        ).selectExpr("*", stays_sql)
        eligible = decisions.filter("NOT stays").join(
            decisions.filter("stays").selectExpr("src AS dst"), "dst", "left_semi"
        )
        ranked = with_running_sum(
            eligible,
            Ordering(("dst",), ("claim", "src"), proposal_count),
            F.col("volume"),
            "joined",
        )
        accepted = ranked.filter(
            f"weight * {total_weight}D > volume * (host + joined - volume)"
        )
        group_mapping = volumes.join(
            accepted.selectExpr("src AS node", "dst"), "node", "left"
        )
        group_mapping = materialize(
            group_mapping.selectExpr("node", "coalesce(dst, node) AS group")
        )
        levels.append(group_mapping)
        graph = graph.join(group_mapping.toDF("src", "group1"), "src").join(
            group_mapping.toDF("dst", "group2"), "dst"
        )
        graph = materialize(
            _sum_weights(graph.selectExpr("group1 AS src", "group2 AS dst", "weight"))
        )


def _move_nodes(
    graph: DataFrame, volumes: DataFrame, groups: DataFrame, total_weight: float
) -> DataFrame:
    """Move nodes to the neighbouring group with the highest modularity gain and return the best assignment found.

    Each sweep allows moves in only one direction of the groups' hash order, which prevents nodes from swapping groups.
    """
    best_groups, scores = groups, []
    for sweep in count():
        members = groups.join(volumes, "node")
        group_volumes = materialize(
            members.groupBy("group").agg(F.sum("volume").alias("size"))
        ).toDF("option", "size")
        group_weights = graph.join(groups.toDF("dst", "option"), "dst").selectExpr(
            "src AS node", "option", "weight"
        )
        group_weights = (
            group_weights.union(groups.selectExpr("*", "0"))
            .groupBy("node", "option")
            .agg(F.sum("weight").alias("weight"))
        )
        gain_sql = f"weight - volume * (size - if(option = group, volume, 0)) / {total_weight}D"
        is_allowed = (
            f"option = group OR (xxhash64(option) < xxhash64(group)) = {sweep % 2 == 0}"
        )
        candidates = (
            group_weights.join(members, "node")
            .join(group_volumes, "option")
            .filter(is_allowed)
        )
        assignments = candidates.groupBy("node").agg(
            F.expr(f"max_by(option, ({gain_sql}, option = group, option)) AS group"),
            F.expr(
                f"sum(if(option = group, weight - volume * size / {total_weight}D, 0)) / {total_weight}D AS modularity"
            ),
        )
        assignments, modularity = materialize_and_measure(
            assignments, "sum(cast(modularity AS decimal(28, 24)))"
        )
        if not scores or modularity > max(scores):
            best_groups = groups
        scores.append(modularity)
        if (
            len(scores) > 2
            and max(scores[-2:]) - max(scores[:-2]) < _MIN_MODULARITY_GAIN
        ):
            return best_groups
        groups = assignments.select("node", "group")
