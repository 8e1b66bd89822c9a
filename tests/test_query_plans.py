"""Test that event query plans stay in the JVM, prune columns, push down filters and minimise shuffles."""

from __future__ import annotations

import pytest

from transitgraph import Railway
from transitgraph.operators.edges import leg_totals
from transitgraph.operators.rides import ride_totals, rides
from transitgraph.operators.trips import legs


@pytest.mark.parametrize(
    ("operator", "shuffles"), [(legs, 1), (rides, 1), (leg_totals, 2), (ride_totals, 2)]
)
def test_event_query_plans_are_optimised(spark, odd, capsys, operator, shuffles):
    operator(Railway.open(spark, odd.folder).trips).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("Arguments: hashpartitioning") == shuffles
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )
    assert "prognose" not in plan
    assert any(
        "faellt_aus_tf" in line
        for line in plan.splitlines()
        if line.startswith("PushedFilters")
    )
    assert plan.count("regexp_replace(abfahrtszeit") == 1
