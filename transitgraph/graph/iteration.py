"""Fixed-point iteration and message passing, with reliable checkpoints between passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize_and_measure

# A checkpoint costs more than a step, so steps that read their state only once are chained between checkpoints.
STEPS_PER_PASS = 4


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    pending_condition: str,
    steps: int = 1,
) -> DataFrame:
    """Apply ``step``, ``steps`` times per pass, until no row matches the SQL predicate ``pending_condition``."""
    while True:
        for _ in range(steps):
            state = step(state)
        state, pending_count = materialize_and_measure(
            state, f"count_if({pending_condition})"
        )
        if not pending_count:
            return state


def to_bidirectional_arcs(links: DataFrame) -> DataFrame:
    """Expand each link into two arcs, one in each direction."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def ends(arcs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct nodes that appear as ``src`` or ``dst``."""
    return arcs.selectExpr(*keys, "explode(array(src, dst)) AS node").distinct()


def propagate_state(
    state: DataFrame, arcs: DataFrame, active_condition: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all ``state`` rows, plus a copy at each successor for rows matching ``active_condition``, flagged ``moved``."""
    copies = state.selectExpr(
        "*",
        f"explode(if({active_condition}, array(false, true), array(false))) AS moved",
    )
    outgoing_arcs = arcs.withColumnRenamed("src", "node").selectExpr(
        "*", "true AS moved"
    )
    messages = copies.join(outgoing_arcs, [*keys, "node", "moved"], "left").filter(
        "NOT moved OR dst IS NOT NULL"
    )
    return messages.withColumn("node", F.expr("coalesce(dst, node)"))


def propagate_min_labels(
    seeds: DataFrame, arcs: DataFrame, next_label_sql: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum ``label`` of each node reachable from the seeds (Bellman-Ford).

    ``next_label_sql`` computes the label at an arc's destination from ``label`` and the arc's columns.
    """
    min_label = F.expr(
        f"min(struct(if(moved, {next_label_sql}, label) AS label, moved AS improved)) AS best"
    )

    def relax_arcs(state: DataFrame) -> DataFrame:
        candidates = propagate_state(state, arcs, "improved", keys)
        return (
            candidates.groupBy(*keys, "node")
            .agg(min_label)
            .selectExpr(*keys, "node", "best.*")
        )

    return iterate_until_converged(
        seeds.selectExpr("*", "true AS improved"),
        relax_arcs,
        "improved",
        STEPS_PER_PASS,
    ).drop("improved")


def spread(seeds: DataFrame, arcs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Propagate each seed's ``amount`` through a DAG, multiplying it by each arc's ``share``.

    Returns the total ``amount`` that originates at or flows through each node.
    """
    flow_aggs = (
        F.expr("sum(if(moved, pending * share, amount)) AS amount"),
        F.expr("sum(if(moved, pending * share, 0)) AS pending"),
    )

    def propagate_flow(state: DataFrame) -> DataFrame:
        return (
            propagate_state(state, arcs, "pending > 0", keys)
            .groupBy(*keys, "node")
            .agg(*flow_aggs)
        )

    return iterate_until_converged(
        seeds.selectExpr("*", "amount AS pending"),
        propagate_flow,
        "pending > 0",
        STEPS_PER_PASS,
    ).drop("pending")
