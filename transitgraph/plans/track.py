"""Jobs that derive the track graph from the next-stop graph, with one table per step.

All pairs are unordered and written with the smaller registry name first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitgraph.operators.edges import PAIR
from transitgraph.operators.patterns import representative_trips
from transitgraph.operators.shortcuts import stops_between
from transitgraph.operators.trips import TRIP
from transitgraph.railway import Railway, Source


def undirected_links(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse the next-stop graph into unordered pairs of registered stations, the candidates for track links."""
    return Railway.open(spark, source).candidate_links


def link_serving_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """List representative trips serving both ends of each candidate link, with the minimum intermediate stop count."""
    railway = Railway.open(spark, source)
    serving_trips = stops_between(
        railway.candidate_links, representative_trips(railway.trips)
    )
    return serving_trips.select(*PAIR, *TRIP, "stops_between")


def shortcut_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find links that exist only because express trains skip stations, and count the trips that stop in between."""
    return Railway.open(spark, source).shortcuts


def track_links(spark: SparkSession, source: Source) -> DataFrame:
    """Derive which stations are adjacent on the track: drop shortcuts, then apply manual removals and additions."""
    return Railway.open(spark, source).track_links


def line_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the track distance in kilometres between consecutive served stations on each railway line."""
    return Railway.open(spark, source).line_segments.selectExpr(
        "ord",
        "linie",
        "bpuic1 AS from_bpuic",
        "bpuic2 AS to_bpuic",
        "km1 AS from_km",
        "km2 AS to_km",
        "km",
    )


def track_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum track distance per station pair across all lines, and report discrepancies between lines."""
    return Railway.open(spark, source).track_distances
