"""Rides: a call paired with any later call of the same trip, in feed order.

A trip with n calls has n(n-1)/2 rides. Short trips are exploded from one bounded array each. A long trip, such as a
placeholder id shared by millions of rows, is split in half recursively, so each ride boards in the first half and
alights in the second half of exactly one *span*. The halves can be pre-aggregated before they are joined, and the
join is distributed across many tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.operators.edges import PAIR, as_totals, sum_totals
from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.operators.tiling import tiled_join
from transitgraph.operators.trips import Trips
from transitgraph.sources.scratch import materialize

# Minimum transfer time between trains.
CHANGE_MINUTES = 2

_Summary = Callable[[DataFrame, Sequence[str], str], DataFrame]


def rides(
    trips: Trips, boarding: Sequence[str] = (), alighting: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ride: trip key, both calls' ``ord`` and ``bpuic``, and ``start`` and ``duration`` in minutes.

    ``boarding`` and ``alighting`` list extra call columns. Call columns are output as ``<column>1`` and ``<column>2``.
    """
    # Include `ord` to keep duplicate calls distinct, so the rides of a long trip are distributed across all tiles.
    endpoints = _RideEndpoints(trips, ("ord", *boarding), ("ord", *alighting))
    pairs = endpoints.short_pairs()
    if trips.long is not None:
        pairs = pairs.unionByName(
            endpoints.long_pairs(lambda calls, span_keys, suffix: calls)
        )
    return _with_times(pairs)


def counted_rides(trips: Trips, boarding: Sequence[str] = ()) -> DataFrame:
    """Like ``rides``, for aggregation jobs. The ``rides`` column counts the identical rides each row represents."""
    endpoints = _RideEndpoints(trips, boarding, ())
    pairs = endpoints.short_pairs().withColumn("rides", F.col("weight"))
    if trips.long is not None:
        long_df = endpoints.long_pairs(_count_identical_calls).withColumn(
            "rides", F.expr("weight * calls1 * calls2")
        )
        pairs = pairs.unionByName(long_df.select(*pairs.columns))
    return _with_times(pairs)


def usable_rides(trips: Trips) -> DataFrame:
    """Return the ``counted_rides`` that connect different stations and have a non-negative duration."""
    return counted_rides(trips).filter("bpuic1 != bpuic2 AND duration >= 0")


def repartition_by_pair(rides_df: DataFrame, trips: Trips) -> DataFrame:
    """Repartition the rides of ``trips`` by service day and station pair, so downstream steps share one shuffle.

    Skipped if there are long trips: these can skew a pair with any number of rides, which should be aggregated first.
    """
    if trips.long is not None:
        return rides_df
    partition_keys = ["service_day", *PAIR]
    return (
        rides_df.repartition(trips.tasks, *partition_keys)
        if trips.tasks
        else rides_df.repartition(*partition_keys)
    )


def pareto_optimal_rides(
    rides_df: DataFrame, is_partitioned: bool = False
) -> DataFrame:
    """Return the distinct non-dominated rides per service day and station pair.

    A ride is dominated if another starts no earlier and ends no later. Unless ``is_partitioned`` marks the input as
    already partitioned by pair, it is first reduced to one ride per start minute, which bounds the rows per pair.
    """
    # Stations have much higher cardinality than days, so putting them first speeds up the sort.
    keys = [*PAIR, "service_day"]
    if is_partitioned:
        candidates = rides_df.select("service_day", *PAIR, "start", "duration")
    else:
        candidates = rides_df.groupBy("service_day", *PAIR, "start").agg(
            F.min("duration").alias("duration")
        )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("start"), "duration")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_earliest_end = candidates.withColumn(
        "rival_end", F.expr("min(start + duration)").over(window)
    )
    return with_earliest_end.filter(
        "rival_end IS NULL OR start + duration < rival_end"
    ).drop("rival_end")


def ride_totals(trips: Trips, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate rides into edge totals per ordered station pair, without enumerating the rides of long trips."""
    return sum_totals(ride_subtotals(trips), by)


def ride_subtotals(trips: Trips) -> DataFrame:
    """Return partial edge totals, with their trip key and station pair, that sum to ``ride_totals``."""
    endpoints = _RideEndpoints(trips, (), ())
    totals = as_totals(_with_times(endpoints.short_pairs()), "duration", trips.key)
    if trips.long is None:
        return totals
    return totals.unionByName(
        endpoints.long_pairs(_sum_by_station).selectExpr(
            *trips.key,
            "bpuic1",
            "bpuic2",
            "weight * calls1 * calls2 AS num_connections",
            "weight * timed1 * timed2 AS timed_connections",
            "weight * (timed1 * minutes2 - timed2 * minutes1) AS total_minutes",
        )
    )


class _RideEndpoints:
    """Pairs boarding and alighting calls, selecting the requested columns from each."""

    def __init__(self, trips: Trips, boarding: Sequence[str], alighting: Sequence[str]):
        self.key = trips.key
        self.boarding = ("bpuic", "departure_minute", *boarding)
        self.alighting = ("bpuic", "arrival_minute", *alighting)
        self.trips = trips

    def short_pairs(self) -> DataFrame:
        return (
            self.trips.short_as_arrays(*self.boarding, *self.alighting)
            .selectExpr("*", "posexplode(stops) AS (place, first)")
            .selectExpr(
                *self.key,
                "first",
                "explode(slice(stops, place + 2, size(stops))) AS second",
            )
            .filter("first.bpuic IS NOT NULL AND second.bpuic IS NOT NULL")
            .selectExpr(
                *self.key,
                *[f"first.{name} AS {name}1" for name in self.boarding],
                *[f"second.{name} AS {name}2" for name in self.alighting],
            )
        )

    def long_pairs(self, pre_aggregate: _Summary) -> DataFrame:
        """Pair the calls of long trips. Two calls join in the span given by their positions' highest differing bit."""
        valid_calls = self.trips.select(*self.boarding, *self.alighting).long.dropna(
            subset="bpuic"
        )
        numbered = materialize(
            with_position(
                valid_calls, Ordering(self.key, ["ord"]), "stop_no", "trip_calls"
            )
        )
        spans = numbered.selectExpr(
            "*", "explode(sequence(0, length(bin(trip_calls - 1)) - 1)) AS level"
        ).selectExpr(
            "*",
            "shiftright(stop_no - 1, level + 1) AS span",
            "1 + getbit(stop_no - 1, level) AS half",
        )
        keys = (*self.key, "level", "span")

        def build_half(end: str, columns: Sequence[str]) -> DataFrame:
            calls = spans.filter(f"half = {end}").selectExpr(
                *keys, *[f"{name} AS {name}{end}" for name in columns]
            )
            return materialize(pre_aggregate(calls, keys, end))

        return tiled_join(
            build_half("1", self.boarding), build_half("2", self.alighting), keys
        ).drop("level", "span")


def _count_identical_calls(half: DataFrame, span: Sequence[str], end: str) -> DataFrame:
    return half.groupBy(*half.columns).agg(F.count("*").alias(f"calls{end}"))


def _sum_by_station(half: DataFrame, span: Sequence[str], end: str) -> DataFrame:
    minute_col = {"1": "departure_minute1", "2": "arrival_minute2"}[end]
    return half.groupBy(*span, f"bpuic{end}").agg(
        F.count("*").alias(f"calls{end}"),
        F.count(minute_col).alias(f"timed{end}"),
        F.coalesce(F.sum(minute_col), F.lit(0)).alias(f"minutes{end}"),
    )


def _with_times(pairs: DataFrame) -> DataFrame:
    with_duration = pairs.withColumn(
        "duration", F.expr("arrival_minute2 - departure_minute1")
    )
    return with_duration.withColumnRenamed("departure_minute1", "start").drop(
        "arrival_minute2"
    )
