"""Aggregate partial rankings (ballots) into a total order of items.

An item *precedes* another if more ballots rank it before the other than after. Items are selected greedily by fewest
remaining predecessors, with ties broken by smallest ID. Without cycles this is a topological sort; an item selected to
break a cycle is marked as *forced*.

A group of up to ``WINDOW_ITEMS`` items is ordered in one task. For a larger group, one task computes a trial order for
a window of the best candidates. The remaining items are checked in parallel for the first step at which one of them
would have been selected instead, and all earlier steps are confirmed. Votes are compared in matrix blocks, so item
pairs are never materialized as rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.sources.scratch import materialize, materialize_and_measure

WINDOW_ITEMS = 2048

_ORDERED_SCHEMA = "item long, position long, forced boolean"
_TAKEN_SENTINEL = 1 << 62

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def order_by_votes(items: DataFrame) -> DataFrame:
    """Return each ``item`` with its 1-based ``position`` within its ``group`` and a ``forced`` flag.

    Items are longs, unique across groups. An item's ``votes`` is an array of (``ballot``, ``place``) structs.
    """
    part_counts = items.groupBy("group").agg(
        F.ceil(F.count("*") / WINDOW_ITEMS).alias("parts")
    )
    large_groups, max_parts = materialize_and_measure(
        part_counts.filter("parts > 1"), "max(parts)"
    )
    ordered = (
        items.join(large_groups, "group", "left_anti")
        .groupBy("group")
        .applyInArrow(_order_whole_group, _ORDERED_SCHEMA)
    )
    if not max_parts:
        return ordered
    return ordered.unionByName(
        _order_in_windows(items.join(large_groups, "group"), max_parts * WINDOW_ITEMS)
    )


def _order_in_windows(items: DataFrame, max_group_size: int) -> DataFrame:
    items = materialize(items.withColumn("part", F.pmod(F.xxhash64("item"), "parts")))
    replicated = items.withColumn("other", F.expr("explode(sequence(0L, parts - 1))"))
    transposed = replicated.selectExpr(
        "group", "other AS part", "part AS other", "item", "votes"
    )
    blocks = replicated.groupBy("group", "part", "other").cogroup(
        transposed.groupBy("group", "part", "other")
    )
    counts = blocks.applyInArrow(_count_preceding, "item long, waiting long")
    pending = materialize(
        items.join(
            counts.groupBy("item").agg(F.sum("waiting").alias("waiting")), "item"
        )
    )

    batches, pending_count = [], True
    while pending_count:
        taken = _get_confirmed_steps(pending, max_group_size)
        batches.append(
            taken.select(
                "group", "item", "waiting", "step", F.lit(len(batches)).alias("turn")
            )
        )
        pending = _apply_to_cogroups(
            pending.join(taken, "item", "left_anti").select(*pending.columns),
            taken,
            _decrement_waiting_counts,
            pending.schema.toDDL(),
        )
        pending, pending_count = materialize_and_measure(pending, "count(*)")
    selection_order = Ordering(["group"], ["turn", "step"], max_group_size)
    ordered = with_position(
        reduce(DataFrame.union, batches), selection_order, "position"
    )
    return ordered.selectExpr("item", "position", "waiting > 0 AS forced")


def _get_confirmed_steps(pending: DataFrame, max_group_size: int) -> DataFrame:
    """Return each group's next items (at least one) with their ``step`` and predecessor count (``waiting``)."""
    ranked = with_position(
        pending, Ordering(["group"], ["waiting", "item"], max_group_size), "by_waiting"
    )
    ranked = with_position(
        ranked, Ordering(["group"], ["item"], max_group_size), "by_item"
    )
    candidates = ranked.filter(
        f"least(by_waiting, by_item) <= {WINDOW_ITEMS // 2}"
    ).select(*pending.columns)
    trial = materialize(
        candidates.groupBy("group").applyInArrow(
            _order_greedily, f"{pending.schema.toDDL()}, step long"
        )
    )
    violations = _apply_to_cogroups(
        pending.join(trial, "item", "left_anti"),
        trial,
        _find_first_order_violation,
        "item long",
    )
    cutoffs = (
        trial.join(violations, "item").groupBy("group").agg(F.min("step").alias("end"))
    )
    return materialize(
        trial.join(cutoffs, "group", "left").filter("end IS NULL OR step < end")
    )


def _apply_to_cogroups(
    items: DataFrame,
    shared_items: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition of a group's ``items``, cogrouped with all of that group's ``shared_items``."""
    replicated = shared_items.selectExpr(
        "group",
        "explode(sequence(0L, parts - 1)) AS part",
        "item",
        "votes",
        "waiting",
        "step",
    )
    return (
        items.groupBy("group", "part")
        .cogroup(replicated.groupBy("group", "part"))
        .applyInArrow(func, schema)
    )


def _index_ballots(items: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each ballot ID to the row indices and ranks of its items."""
    votes = items["votes"].combine_chunks()
    rows, ballots, ranks = (
        column.to_numpy()
        for column in (votes.value_parent_indices(), *votes.flatten().flatten())
    )
    order = ballots.argsort()
    ballot_ids, starts = np.unique(ballots[order], return_index=True)
    return {
        ballot_id: (rows[indices], ranks[indices])
        for ballot_id, indices in zip(ballot_ids.tolist(), np.split(order, starts[1:]))
    }


def _build_precedence_matrix(row_items: pa.Table, column_items: pa.Table) -> np.ndarray:
    """Return a boolean matrix whose entry ``[i, j]`` is true if row item ``i`` precedes column item ``j``."""
    row_ballots = _index_ballots(row_items)
    column_ballots = _index_ballots(column_items)
    margins = np.zeros((len(row_items), len(column_items)), np.int32)
    for ballot_id in row_ballots.keys() & column_ballots.keys():
        (rows, row_ranks), (columns, column_ranks) = (
            row_ballots[ballot_id],
            column_ballots[ballot_id],
        )
        margins[rows[:, None], columns] += np.sign(column_ranks - row_ranks[:, None])
    return margins > 0


def _order_greedily(items: pa.Table) -> pa.Table:
    """Return the items in greedy order, each with its ``step`` and its predecessor count (``waiting``) at that step.

    If the items are only a window of their group, the input must already include the group-wide ``waiting`` counts.
    """
    items = items.sort_by("item")
    precedes = _build_precedence_matrix(items, items)
    if "waiting" not in items.column_names:
        items = items.append_column("waiting", pa.array(precedes.sum(axis=0)))
    in_degrees = items["waiting"].to_numpy().copy()
    order, counts = [], []
    for _ in range(len(items)):
        order.append(in_degrees.argmin())
        counts.append(in_degrees[order[-1]])
        in_degrees -= precedes[order[-1]]
        in_degrees[order[-1]] = _TAKEN_SENTINEL
    return _with_waiting_counts(items.take(order), counts).append_column(
        "step", pa.array(np.arange(len(items)))
    )


def _with_waiting_counts(items: pa.Table, counts: np.ndarray | list[int]) -> pa.Table:
    return items.set_column(
        items.column_names.index("waiting"), "waiting", pa.array(counts, pa.int64())
    )


def _count_preceding(items: pa.Table, others: pa.Table) -> pa.Table:
    return pa.table(
        {
            "item": items["item"],
            "waiting": _build_precedence_matrix(others, items).sum(axis=0),
        }
    )


def _order_whole_group(items: pa.Table) -> pa.Table:
    ordered = _order_greedily(items)
    position = ordered["step"].to_numpy() + 1
    forced = ordered["waiting"].to_numpy() > 0
    return pa.table({"item": ordered["item"], "position": position, "forced": forced})


def _find_first_order_violation(outside: pa.Table, trial: pa.Table) -> pa.Table:
    """Return the first ``trial`` item, if any, at whose step an ``outside`` item would have been selected instead."""
    trial = trial.sort_by("step")
    precedes = _build_precedence_matrix(trial, outside)
    in_degree_diff = trial["waiting"].to_numpy()[:, None] - (
        outside["waiting"].to_numpy() - precedes.cumsum(axis=0) + precedes
    )
    is_violation = (in_degree_diff > 0) | (in_degree_diff == 0) & (
        outside["item"].to_numpy() < trial["item"].to_numpy()[:, None]
    )
    return trial.select(["item"]).filter(is_violation.any(axis=1))[:1]


def _decrement_waiting_counts(items: pa.Table, taken: pa.Table) -> pa.Table:
    return _with_waiting_counts(
        items,
        items["waiting"].to_numpy()
        - _build_precedence_matrix(taken, items).sum(axis=0),
    )
