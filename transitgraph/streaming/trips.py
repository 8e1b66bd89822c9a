"""Streaming jobs that operate on complete trips, whose calls may arrive out of order and across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.edges import PAIR, as_totals
from transitgraph.operators.patches import EXCLUDE
from transitgraph.operators.rides import rides
from transitgraph.operators.trips import TRIP, Trips, repartition_by_row_count, legs
from transitgraph.plans.deliveries import (
    CALLS,
    EDGE_SCHEMA,
    add_calls,
    as_patched_edges,
    signed_trip_deltas,
    net_totals,
)
from transitgraph.railway import Railway
from transitgraph.sources.store import Transaction, StoredTable
from transitgraph.streaming.batches import apply_batches

LEG_EDGES = StoredTable("edges", EDGE_SCHEMA)
RIDES = StoredTable(
    "rides",
    "ord1 bigint, ord2 bigint, service_day date, bpuic1 bigint, bpuic2 bigint, start bigint, duration bigint",
    day_column="service_day",
)
TRIP_SUMMARIES = StoredTable(
    "trip_summaries",
    """service_day date, trip_id string, calls bigint, stations bigint, origin bigint, destination bigint,
    first_departure timestamp_ntz, last_arrival timestamp_ntz""",
    day_column="service_day",
)


def stream_space_of_stops(
    events: DataFrame, lookups: Railway, output_path: str
) -> DataFrame:
    """Incrementally update the next-stop graph. A late-arriving call splits its leg, and unused edges are removed."""

    def update_edges(transaction: Transaction, calls: DataFrame) -> None:
        edge_deltas = as_totals(
            legs(Trips.of(signed_trip_deltas(add_calls(transaction, calls)))), "minutes"
        )
        transaction.accumulate(LEG_EDGES, edge_deltas, net_totals)

    totals = net_totals(
        apply_batches(_build_calls(events, lookups), output_path, update_edges).read(
            LEG_EDGES
        )
    )
    return as_patched_edges(totals, lookups, EXCLUDE).select(
        *PAIR, "num_connections", "avg_duration"
    )


def stream_temporal_network(
    events: DataFrame, lookups: Railway, output_path: str
) -> DataFrame:
    """Append each possible ride once, as soon as both of its calls have arrived."""

    def append_rides(transaction: Transaction, calls: DataFrame) -> None:
        calls = add_calls(transaction, calls)
        candidate_rides = rides(
            Trips.of(calls), boarding=["is_new"], alighting=["is_new"]
        )
        transaction.append(
            RIDES,
            candidate_rides.filter("is_new1 OR is_new2"),
            most_days=len(CALLS.days_of(calls)),
        )

    return apply_batches(_build_calls(events, lookups), output_path, append_rides).read(
        RIDES
    )


def stream_trip_summaries(
    events: DataFrame, lookups: Railway, output_path: str
) -> DataFrame:
    """Aggregate each trip's calls into a summary: origin, destination, times and number of stops."""

    def get_latest_summaries(summaries: DataFrame) -> DataFrame:
        by_trip = repartition_by_row_count(summaries, TRIP).groupBy(*TRIP)
        return by_trip.agg(F.max_by(F.struct("*"), "calls").alias("newest")).select(
            "newest.*"
        )

    def upsert_summaries(transaction: Transaction, calls: DataFrame) -> None:
        calls = add_calls(transaction, calls)
        trips = Trips.of(calls)
        summaries = summarise_trips(trips.short_by_train())
        if trips.long is not None:
            summaries = summaries.unionByName(summarise_trips(trips.long))
        _, affected_days = transaction.append(TRIP_SUMMARIES, summaries)
        transaction.compact(TRIP_SUMMARIES, affected_days, get_latest_summaries)

    return get_latest_summaries(
        apply_batches(
            _build_calls(events, lookups), output_path, upsert_summaries
        ).read(TRIP_SUMMARIES)
    )


def summarise_trips(calls: DataFrame) -> DataFrame:
    """Return one row per trip; origin and destination are the stations of its first and last call in time order."""
    time_order = F.struct(F.isnull("departure"), "departure", "ord")
    return calls.groupBy(*TRIP).agg(
        F.count("*").alias("calls"),
        F.count_distinct("bpuic").alias("stations"),
        F.min_by("bpuic", time_order).alias("origin"),
        F.max_by("bpuic", time_order).alias("destination"),
        F.min("departure").alias("first_departure"),
        F.max("arrival").alias("last_arrival"),
    )


def _build_calls(events: DataFrame, lookups: Railway) -> DataFrame:
    return lookups.with_tables(stop_events=events).calls.select(*CALLS.columns)
