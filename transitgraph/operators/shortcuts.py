"""Distinguish physical track links from shortcuts created by express trains skipping stops.

Two stations that a train serves consecutively are not necessarily adjacent on the track. A trip is a *witness* that
such a link is a shortcut if it calls at both endpoints but never consecutively. A path that combines different trips
does not count as evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.edges import PAIR
from transitgraph.operators.ordered import Ordering, with_lead
from transitgraph.operators.stations import attach_endpoint_columns
from transitgraph.operators.trips import Trips


def serving_trips(links: DataFrame, trips: Trips, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per link and trip that calls at both of its endpoints.

    Links are joined on the endpoint with fewer visits first, to avoid pairing all of a hub's trips with all its links.
    """
    visits = trips.calls.filter("bpuic IS NOT NULL").select(*trips.key, "bpuic")
    visit_counts = visits.groupBy("bpuic").agg(F.count("*").alias("visits"))
    keyed_links = attach_endpoint_columns(
        links.select(*by, *PAIR), visit_counts, "visits"
    ).selectExpr(
        *by,
        *PAIR,
        "if(visits1 <= visits2, bpuic1, bpuic2) AS bpuic",
        "if(visits1 <= visits2, bpuic2, bpuic1) AS far",
    )
    candidates = keyed_links.join(visits.distinct(), [*by, "bpuic"])
    link_trips = candidates.join(
        visits.withColumnRenamed("bpuic", "far"), [*trips.key, "far"], "left_semi"
    )
    return link_trips.select(*PAIR, *trips.key)


def shortcuts(links: DataFrame, trips: Trips, by: Sequence[str] = ()) -> DataFrame:
    """Return links that have a witness, with their ``witness_trips`` count. Each ``by`` group is checked separately."""
    steps = trips.select("bpuic").in_feed_order(
        lambda calls, order: with_lead(calls, order, {"next": "bpuic"})
    )
    steps = steps.calls.dropna(subset=["bpuic", "next"])
    adjacent = steps.selectExpr(
        *trips.key, "least(bpuic, next) AS low", "greatest(bpuic, next) AS high"
    ).distinct()
    link_trips = serving_trips(links, trips, by).withColumns(
        {"low": F.least(*PAIR), "high": F.greatest(*PAIR)}
    )
    witnesses = link_trips.join(adjacent, [*trips.key, "low", "high"], "left_anti")
    return witnesses.groupBy(*by, *PAIR).agg(F.sum("weight").alias("witness_trips"))


def stops_between(links: DataFrame, trips: Trips) -> DataFrame:
    """Return the minimum number of calls between a link's endpoints for each of its ``serving_trips``.

    The calls must have a ``stop_no`` column. After filtering to calls at either endpoint, the closest two are
    consecutive, so a single ordered pass finds them.
    """
    endpoints = serving_trips(links, trips).withColumn(
        "bpuic", F.explode(F.array_distinct(F.array(*PAIR)))
    )
    calls = endpoints.join(
        trips.calls.select(*trips.key, "bpuic", "stop_no"), [*trips.key, "bpuic"]
    )
    ordering = Ordering((*PAIR, *trips.key), ("stop_no",), trips.most_calls)
    steps = with_lead(
        calls, ordering, {"next_bpuic": "bpuic", "next_stop_no": "stop_no"}
    )
    gap = F.expr(
        "if(bpuic != next_bpuic OR bpuic1 = bpuic2, next_stop_no - stop_no - 1, NULL)"
    )
    return steps.groupBy(*PAIR, *trips.key).agg(F.min(gap).alias("stops_between"))
