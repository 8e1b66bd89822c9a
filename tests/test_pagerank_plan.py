"""Test that PageRank keeps its scores on the executors instead of broadcasting them."""

from __future__ import annotations

from tests.support import assert_same_rows, get_physical_plan, rows, spy_on
from transitgraph.graph import iteration
from transitgraph.graph.centrality import pagerank


def test_pagerank_iteration_does_not_broadcast(spark, monkeypatch):
    materialize_calls = spy_on(monkeypatch, iteration, "materialize_and_measure")
    cycle_edges = spark.range(4).selectExpr(
        "id AS src", "(id + 1) % 4 AS dst", "1L AS weight"
    )
    assert_same_rows(rows(pagerank(cycle_edges)), [(node, 0.25) for node in range(4)])
    (state, *_), *_ = materialize_calls
    state.collect()
    assert "Broadcast" not in get_physical_plan(state)
