"""Delays and cancellations on the next-stop graph."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitgraph.functions.times import epoch_second, seconds_between
from transitgraph.graph.components import connected_components
from transitgraph.operators.cleaning import is_running, is_train, passenger_events
from transitgraph.operators.edges import PAIR
from transitgraph.operators.histograms import percentile, with_cumulative_counts
from transitgraph.operators.trips import TRIP, Trips, legs
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize

LATE_THRESHOLD_SECONDS = 180
PROPAGATION_WINDOW_SECONDS = 600

_TIME_BUCKET_SECONDS = 6 * PROPAGATION_WINDOW_SECONDS


def timed_legs(
    trips: Trips,
    src_columns: Sequence[str] = (),
    dst_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``legs`` between distinct stations with non-null ``departure_delay`` and ``arrival_delay``, in seconds."""
    with_delays = trips.with_columns(
        departure_delay=seconds_between(
            F.col("departure"), F.col("departure_forecast")
        ),
        own_arrival_delay=seconds_between(F.col("arrival"), F.col("arrival_forecast")),
    )
    legs_df = legs(
        with_delays,
        ["departure_delay", *src_columns],
        {"arrival_delay": "own_arrival_delay", **(dst_columns or {})},
    )
    return legs_df.filter("bpuic1 != bpuic2").dropna(
        subset=["departure_delay", "arrival_delay"]
    )


def edge_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate arrival delay and delay gain per next-stop edge to show where trains lose time."""
    by_delay = timed_legs(Railway.open(spark, source).trips).groupBy(
        *PAIR, "arrival_delay"
    )
    histogram = by_delay.agg(
        F.count("*").alias("legs"),
        F.expr("sum(arrival_delay - departure_delay) AS gain"),
    )
    edges = with_cumulative_counts(histogram, PAIR, "arrival_delay", "legs").groupBy(
        *PAIR
    )
    return edges.agg(
        F.sum("legs").alias("legs"),
        F.expr("sum(legs * arrival_delay) / sum(legs) AS mean_delay"),
        F.expr("sum(gain) / sum(legs) AS mean_gain"),
        percentile("arrival_delay", 90).alias("p90_delay"),
    )


def delay_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group late legs into episodes by station and time to show how far each disruption propagates.

    A leg is late if it arrives three minutes or more behind schedule. Two late legs are adjacent if they are consecutive
    in a trip, or if one is forecast to depart from a station within ten minutes after the other's forecast arrival there.
    An episode is a connected component of late legs, identified by the minimum ``ord`` of their departure events.
    """
    trips = Railway.open(spark, source).trips
    legs_df = timed_legs(
        trips, ["departure_forecast"], {"ord2": "ord", "reached_at": "arrival_forecast"}
    )
    columns = (
        "ord1",
        "ord2",
        *TRIP,
        *PAIR,
        "departure_forecast",
        "reached_at",
        "arrival_delay",
    )
    late_legs = materialize(
        legs_df.filter(F.col("arrival_delay") >= LATE_THRESHOLD_SECONDS).select(
            *columns
        )
    )

    nodes = late_legs.selectExpr("ord1 AS node")
    trip_links = late_legs.selectExpr("ord1 AS src", "ord2 AS dst").join(
        nodes.toDF("dst"), "dst", "left_semi"
    )
    episodes = connected_components(
        nodes, _build_propagation_links(late_legs).unionByName(trip_links)
    )
    episode_legs = materialize(
        late_legs.join(
            episodes.selectExpr("node AS ord1", "component AS episode"), "ord1"
        )
    )
    summaries = episode_legs.groupBy("episode").agg(
        F.count("*").alias("legs"),
        F.count_distinct(*TRIP).alias("trips"),
        F.min("departure_forecast").alias("began"),
        F.max("reached_at").alias("ended"),
        F.max("arrival_delay").alias("max_delay"),
    )
    stations = (
        episode_legs.select("episode", F.explode(F.array(*PAIR)))
        .distinct()
        .groupBy("episode")
    )
    summaries = summaries.join(stations.agg(F.count("*").alias("stations")), "episode")
    return summaries.select(
        "episode", "legs", "trips", "stations", "began", "ended", "max_delay"
    )


def _build_propagation_links(late_legs: DataFrame) -> DataFrame:
    """Build at most four links per leg, with the same connectivity as linking all adjacent legs at each station.

    Any event at a station between an adjacent arrival and departure is also adjacent to one of them, so events can be
    sessionized and each leg linked to one representative of its session. Events are assigned to overlapping time
    buckets and aggregated per second, which bounds the window partition size at any station.
    """
    group_keys = ["bpuic", "slice", "second"]
    events = late_legs.selectExpr(
        "ord1",
        "stack(2, bpuic1, departure_forecast, false, bpuic2, reached_at, true) AS (bpuic, time, arrives)",
    ).withColumn("second", epoch_second(F.col("time")))
    buckets_expr = f"sequence(floor((second - {PROPAGATION_WINDOW_SECONDS}) / {_TIME_BUCKET_SECONDS}), floor(second / {_TIME_BUCKET_SECONDS}))"
    events = events.withColumn("slice", F.explode(F.expr(buckets_expr)))
    per_second = events.groupBy(*group_keys).agg(
        F.expr("max(if(arrives, second, NULL)) AS arrival"),
        F.expr("max(if(arrives, NULL, second)) AS departure"),
        F.min("ord1").alias("leg"),
    )

    bucket_window = Window.partitionBy("bpuic", "slice")
    asc_window = bucket_window.orderBy("second")
    desc_window = bucket_window.orderBy(F.desc("second"))
    next_departure = F.min("departure").over(desc_window)
    previous_arrival = F.max("arrival").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_second = per_second.withColumns(
        {
            "touched": next_departure - F.max("arrival").over(asc_window)
            <= PROPAGATION_WINDOW_SECONDS,
            "opens_run": F.coalesce(
                next_departure - previous_arrival > PROPAGATION_WINDOW_SECONDS,
                F.lit(True),
            ),
        }
    )
    sessions = per_second.filter("touched").withColumn(
        "run", F.count_if("opens_run").over(asc_window)
    )
    sessions = sessions.withColumn(
        "dst", F.min("leg").over(Window.partitionBy("bpuic", "slice", "run"))
    )
    return events.join(sessions, group_keys).selectExpr("ord1 AS src", "dst")


def cancellation_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report the next-stop connections that cancellations remove, or introduce by skipping a stop."""
    railway = Railway.open(spark, source)
    planned = railway.with_aliases(passenger_events(railway.events).filter(is_train()))
    scenarios = F.when(is_running(), F.lit([True, False])).otherwise(F.lit([True]))
    trips = railway.trips_of(
        planned.withColumn("as_planned", F.explode(scenarios)), layers=["as_planned"]
    )
    edges = legs(trips).groupBy("service_day", *PAIR)
    counts = edges.agg(
        F.expr("count_if(as_planned) AS planned_legs"),
        F.expr("count_if(NOT as_planned) AS run_legs"),
    )
    return counts.filter("planned_legs != run_legs")
