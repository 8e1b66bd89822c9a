"""Weighted edges and unordered station pairs.

*Edge totals* are the additive form of a weighted edge: ``num_connections``, ``timed_connections`` (those with a known
duration) and their ``total_minutes``. Totals can be summed across days or deliveries, and totals with a negative weight
retract connections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.numbers import round_exact
from transitgraph.operators.trips import Trips, legs

PAIR = ["bpuic1", "bpuic2"]
TOTALS = ("num_connections", "timed_connections", "total_minutes")
DURATION_PLACES = 2


def as_totals(
    connections: DataFrame, minutes_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each weighted leg or ride to edge totals."""
    return connections.selectExpr(
        *keep_cols,
        *PAIR,
        "weight AS num_connections",
        f"if({minutes_col} IS NULL, 0, weight) AS timed_connections",
        f"weight * coalesce({minutes_col}, 0) AS total_minutes",
    )


def sum_totals(
    totals: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Sum edge totals per ordered station pair and compute any ``extra_aggs``."""
    return totals.groupBy(*by, *PAIR).agg(
        *[F.sum(name).alias(name) for name in TOTALS], *extra_aggs
    )


def leg_totals(trips: Trips, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate trip legs into edge totals per ordered station pair."""
    return sum_totals(as_totals(legs(trips), "minutes", by), by)


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add the rounded ``avg_duration``. It is null if any connection has no duration, to avoid a biased mean."""
    mean = F.expr(
        "if(timed_connections = num_connections, try_divide(total_minutes, num_connections), NULL)"
    )
    rounded = round_exact(F.col("avg_duration"), DURATION_PLACES)
    return totals.withColumn("avg_duration", mean).withColumn("avg_duration", rounded)


def weighted_edges(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert edge totals to the published schema, with ``num_connections`` and ``avg_duration``."""
    return with_mean_duration(totals).select(
        *by, *PAIR, "num_connections", "avg_duration"
    )


def orient_by_name(pairs: DataFrame) -> DataFrame:
    """Swap ids and names so that the endpoint with the smaller name comes first, breaking ties by id."""
    is_ordered = "name1 < name2 OR name1 = name2 AND bpuic1 <= bpuic2"
    swaps = {"bpuic1": "bpuic2", "bpuic2": "bpuic1", "name1": "name2", "name2": "name1"}
    return pairs.withColumns(
        {
            name: F.expr(f"if({is_ordered}, {name}, {other})")
            for name, other in swaps.items()
        }
    )


def undirected(named_edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse edges between registered stations into unordered pairs, counting the ``directions`` served."""
    oriented = orient_by_name(named_edges.dropna(subset=["name1", "name2"]))
    return oriented.groupBy(*by, *PAIR, "name1", "name2").agg(
        F.count("*").alias("directions")
    )
