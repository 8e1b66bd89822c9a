"""Group calls into trips and order the calls within each trip.

A *trip* is the set of calls with the same service day and trip id. Calls have two orderings, which differ when the
feed is not chronological: *feed order* sorts by ``ord``, and *time order* sorts by departure, with the terminus (null
departure) last. A *leg* connects a call to the next one in time order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.functions.times import minute_of_day
from transitgraph.operators.ordered import Ordering, with_lead, with_position
from transitgraph.sources.scratch import materialize, materialize_and_measure, stage

TRIP = ("service_day", "trip_id")

# Trips with up to about this many calls are collected into one array; longer trips stay distributed as rows.
ARRAY_CALLS = 1024
# Approximate maximum number of calls per task for per-trip operations, regardless of the session's partition count.
TASK_CALLS = 500_000

STOPS_IN_TIME_ORDER = """array_sort(stops, (a, b) -> CASE
    WHEN a.departure_minute <=> b.departure_minute THEN int(a.ord > b.ord) - int(a.ord < b.ord)
    WHEN a.departure_minute < b.departure_minute OR b.departure_minute IS NULL THEN -1
    ELSE 1 END)"""

_SCHEDULE = ("bpuic", "arrival_minute", "departure_minute")
# Most trips visit each station once and skip the call comparison. The one-element array binds the schedules to a name.
_DISTINCT_STOPS = """if(size(array_except(stops.bpuic, array(bigint(NULL)))) = size(stops), stops, transform(
    array(transform(stops, stop -> struct(stop.bpuic, stop.arrival_minute, stop.departure_minute))),
    listed -> filter(stops, (stop, place) -> stop.bpuic IS NOT NULL AND array_position(listed, listed[place]) > place)
)[0])"""

OrderedOperation = Callable[[DataFrame, Ordering], DataFrame]


@dataclass(frozen=True)
class TripSizes:
    """Size statistics needed before grouping rows into trips.

    ``overlong`` holds the ``trip_hash`` of each trip id with too many rows on any day, such as a placeholder id, or is
    None if there are none. ``tasks`` is the number of partitions needed, or None if the rows fit in a single task.
    """

    overlong: DataFrame | None
    tasks: int | None


def trip_sizes(
    df: DataFrame, day: str = "service_day", trip_id: str = "trip_id"
) -> TripSizes:
    """Count rows per trip. Only hashes are shuffled; at worst, a collision makes a short trip count as long."""
    sizes = (
        df.filter(F.col(trip_id) != "")
        .groupBy(F.xxhash64(day), F.xxhash64(trip_id).alias("trip_hash"))
        .count()
    )
    long_trip_hash = F.when(F.col("count") > ARRAY_CALLS, F.col("trip_hash")).alias(
        "trip_hash"
    )
    totals = sizes.groupBy(long_trip_hash).agg(F.sum("count").alias("calls"))
    totals, num_long, num_calls = materialize_and_measure(
        totals, "count(trip_hash)", "coalesce(sum(calls), 0)"
    )
    return TripSizes(
        totals.select("trip_hash").dropna() if num_long else None,
        _num_partitions_for(df.sparkSession, num_calls),
    )


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, sized by row count. This triggers a count, so ``df`` should be materialized."""
    num_partitions = _num_partitions_for(df.sparkSession, df.count())
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _num_partitions_for(spark: SparkSession, calls: int) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(calls / TASK_CALLS / cores) if calls > TASK_CALLS else None


@dataclass(frozen=True)
class Trips:
    """Calls grouped into trips, with separate DataFrames for ``short`` trips and any ``long`` trips.

    In addition to their input columns, calls have ``arrival_minute``, ``departure_minute`` and ``weight``, the number
    of trips their trip represents. ``key`` lists the columns that identify a trip, including ``weight``.
    If set, ``tasks`` is the partition count for short trips, and ``arrays`` holds them as one array of stops per trip.
    """

    key: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None
    tasks: int | None = None
    arrays: DataFrame | None = None

    @classmethod
    def of(cls, calls: DataFrame, layers: Sequence[str] = ()) -> Trips:
        """Group calls into trips, dropping those without a trip id. ``layers`` adds columns to the trip key."""
        return cls.split(calls, trip_sizes(calls), layers)

    @classmethod
    def split(
        cls, calls: DataFrame, sizes: TripSizes, layers: Sequence[str] = ()
    ) -> Trips:
        """Like ``of``, using precomputed ``trip_sizes``."""
        key = (*TRIP, *layers, "weight")
        day = F.col("service_day")
        calls = calls.filter("trip_id IS NOT NULL").withColumns(
            {
                "arrival_minute": minute_of_day(day, F.col("arrival")),
                "departure_minute": minute_of_day(day, F.col("departure")),
                "weight": (
                    F.col("weight") if "weight" in calls.columns else F.lit(1)
                ).cast("long"),
            }
        )
        if sizes.overlong is None:
            return cls(key, calls, None, sizes.tasks)
        join_condition = F.xxhash64("trip_id") == F.col("trip_hash")
        short_df, long_df = (
            calls.join(sizes.overlong, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(key, short_df, stage(long_df), sizes.tasks)

    @property
    def calls(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)

    @property
    def most_calls(self) -> int | None:
        """The approximate upper bound on calls per trip, or None if unbounded."""
        return ARRAY_CALLS if self.long is None else None

    def transform(self, operation: Callable[[DataFrame], DataFrame]) -> Trips:
        """Apply an operation that filters calls or changes their columns."""
        return Trips(
            self.key,
            operation(self.short),
            None if self.long is None else operation(self.long),
            self.tasks,
        )

    def select(self, *columns: str) -> Trips:
        """Select the trip key, ``ord`` and the given columns."""
        return self.transform(
            lambda calls: calls.select(*dict.fromkeys((*self.key, "ord", *columns)))
        )

    def with_columns(self, **columns: Column) -> Trips:
        return self.transform(lambda calls: calls.withColumns(columns))

    def in_feed_order(self, operation: OrderedOperation) -> Trips:
        return self._in_order(("ord",), operation)

    def in_time_order(self, operation: OrderedOperation) -> Trips:
        return self._in_order(("departure_minute", "ord"), operation)

    def _in_order(
        self, order_cols: Sequence[str], operation: OrderedOperation
    ) -> Trips:
        short_df = operation(
            self.short_by_train(), Ordering(self.key, order_cols, largest=ARRAY_CALLS)
        )
        long_df = (
            None
            if self.long is None
            else operation(self.long, Ordering(self.key, order_cols))
        )
        return Trips(self.key, short_df, long_df, self.tasks)

    def has_arrays(self, *columns: str) -> bool:
        """Return whether ``arrays`` is set and its stop structs contain all the given columns."""
        return self.arrays is not None and set(columns) <= set(
            self.arrays.schema["stops"].dataType.elementType.names
        )

    def with_arrays(self, arrays: DataFrame) -> Trips:
        """Rebuild the short trips from ``arrays``, whose stop structs must contain all non-key call columns."""
        short_df = arrays.select(*self.key, F.inline("stops")).select(
            *self.short.columns
        )
        return replace(self, short=short_df, arrays=arrays)

    def short_as_arrays(self, *columns: str) -> DataFrame:
        """Return one row per short trip, with a ``stops`` array in feed order."""
        if self.has_arrays(*columns):
            return self.arrays
        stops = F.sort_array(
            F.collect_list(F.struct(*dict.fromkeys(("ord", *columns))))
        )
        return self.short_by_train().groupBy(*self.key).agg(stops.alias("stops"))

    def short_by_train(self) -> DataFrame:
        """Repartition the short trips by trip id if ``tasks`` is set, allowing map-side aggregation across days."""
        return (
            self.short.repartition(self.tasks, "trip_id") if self.tasks else self.short
        )

    def grouped(self, *columns: str) -> Trips:
        """Return a copy with ``arrays`` of the stations, scheduled minutes and given columns."""
        return replace(self, arrays=self.short_as_arrays(*_SCHEDULE, *columns))

    def packed(self, *columns: str) -> Trips:
        """Like ``grouped``, but stage the arrays so the calls are grouped only once."""
        return replace(self, arrays=stage(self.grouped(*columns).arrays, compact=True))


def deduplicate_calls(trips: Trips, *columns: str) -> Trips:
    """Drop calls without a station and deduplicate by trip, station and scheduled times, keeping the lowest ``ord``."""
    dedup_keys = (*trips.key, "bpuic", "arrival_minute", "departure_minute")
    first_values = F.min("ord").alias("ord"), *[
        F.min_by(name, "ord").alias(name) for name in columns
    ]
    valid = trips.transform(lambda calls: calls.filter("bpuic IS NOT NULL"))
    # Partition short trips by trip only, so downstream per-trip operations need no further shuffle.
    partitioned = replace(
        valid,
        short=valid.short_by_train() if trips.tasks else valid.short.repartition(*TRIP),
    )
    deduplicated = partitioned.transform(
        lambda calls: calls.groupBy(*dedup_keys).agg(*first_values)
    )
    if not trips.has_arrays(*_SCHEDULE, *columns):
        return deduplicated
    return deduplicated.with_arrays(
        trips.arrays.withColumn("stops", F.expr(_DISTINCT_STOPS))
    )


def ordered_stops(trips: Trips) -> DataFrame:
    """Return calls with their ``stop_no`` in time order and a ``trip_calls`` count, excluding single-call trips."""
    numbered = trips.in_time_order(
        lambda calls, order: with_position(calls, order, "stop_no", size="trip_calls")
    )
    return numbered.calls.filter("trip_calls > 1")


def legs(
    trips: Trips, leaving: Sequence[str] = (), reaching: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per leg, with ``ord1``, ``bpuic1``, ``bpuic2``, ``departure_minute`` and scheduled ``minutes``.

    ``leaving`` lists extra columns of the first call, and ``reaching`` maps output names to columns of the second.
    Calls without a station stay in the ordering, so no leg skips over them.
    """
    reaching = {
        "bpuic2": "bpuic",
        "reached_minute": "arrival_minute",
        **(reaching or {}),
    }
    projected = trips.select("departure_minute", *leaving, *reaching.values())
    paired = projected.in_time_order(
        lambda calls, order: with_lead(calls, order, reaching)
    ).calls
    return paired.dropna(subset=["bpuic", "bpuic2"]).selectExpr(
        *trips.key,
        "ord AS ord1",
        "bpuic AS bpuic1",
        "departure_minute",
        "reached_minute - departure_minute AS minutes",
        *leaving,
        *reaching,
    )


def collapse_identical_trips(trips: Trips, by: Sequence[str] = ()) -> Trips:
    """Merge trips with identical stops and running times into one *run*, weighted by the number of trips.

    Timetables repeat hourly and daily, so the result has a small fraction of the calls and is enough to build any graph
    that ignores the time of day. A run's minutes are relative, so only their differences are meaningful. Trips are
    merged only within each ``by`` group, whose columns must be part of the trip key. Each long trip is its own run.
    """
    key = (*by, "run", "weight")
    schedule_expr = """transform(stops, (stop, place) -> struct(
        bigint(place) AS ord,
        stop.bpuic, stop.arrival_minute - origin AS arrival_minute, stop.departure_minute - origin AS departure_minute
    )) AS shape"""
    runs = (
        trips.short_as_arrays(*_SCHEDULE)
        .withColumn("origin", F.expr("coalesce(array_min(stops.departure_minute), 0)"))
        .selectExpr(*by, "weight", schedule_expr)
        .groupBy(*by, "shape")
        .agg(F.sum("weight").alias("weight"))
    )
    if by and trips.tasks:
        # With `by`, there are nearly as many runs as trips. Partition by route so their rides aggregate map-side.
        runs = runs.repartition(trips.tasks, *by, F.col("shape.bpuic"))
    arrays = materialize(
        runs.withColumn("run", F.monotonically_increasing_id()).selectExpr(
            *key, "shape AS stops"
        )
    )
    short_df = arrays.select(*key, F.inline("stops"))
    if trips.long is None:
        return Trips(key, short_df, None, arrays=arrays)
    run_ids = (
        trips.long.select(*trips.key)
        .distinct()
        .withColumn("run", -1 - F.monotonically_increasing_id())
    )
    long_df = trips.long.join(materialize(run_ids), list(trips.key)).select(
        *key, "ord", *_SCHEDULE
    )
    return Trips(key, short_df, long_df, arrays=arrays)


def merge_runs_by_route(runs: Trips, by: Sequence[str] = ()) -> Trips:
    """Merge short runs that differ only in their times, for jobs that only need the station sequence."""
    by_route = runs.short_as_arrays("bpuic").groupBy(
        *by, F.col("stops.bpuic").alias("route")
    )
    merged = materialize(
        by_route.agg(F.min("run").alias("run"), F.sum("weight").alias("weight"))
    )
    calls = merged.selectExpr(*runs.key, "posexplode(route) AS (ord, bpuic)")
    return Trips(
        runs.key,
        calls.withColumn("ord", F.col("ord").cast("long")),
        runs.select("bpuic").long,
    )
