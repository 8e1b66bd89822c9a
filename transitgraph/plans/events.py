"""Intermediate tables between raw stop events and graphs: typed events, calls, trips, legs and stop patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.operators.cleaning import CALL_COLUMNS, EVENT_COLUMNS
from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.operators.patterns import distinct_patterns, representative_trips
from transitgraph.operators.trips import TRIP, legs, ordered_stops
from transitgraph.railway import Railway, Source
from transitgraph.session import run_concurrently
from transitgraph.sources.folders import Location
from transitgraph.sources.scratch import output_folder


def parse_stop_events(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each stop event into typed columns and record the first ``defect`` in its day, schedule or forecasts."""
    return Railway.open(spark, source).events.select("ord", *EVENT_COLUMNS, "defect")


def clean_stop_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Filter events to calls of running passenger trains, merge satellite stops and attach registry names.

    Writes ``calls``, partitioned by service day, and ``quarantine``. Returns the calls as written.
    """
    railway = Railway.open(spark, source)
    folder = output_folder(spark, output, "calls")
    calls = railway.named_calls.select(*CALL_COLUMNS)
    path = (folder / "calls").path
    writer = calls.hint("rebalance", "service_day").write.partitionBy("service_day")
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    run_concurrently(
        spark, lambda: writer.parquet(path), lambda: write_quarantine(railway, folder)
    )
    return spark.read.schema(calls.schema).parquet(path).select(*CALL_COLUMNS)


def write_quarantine(railway: Railway, folder: Location) -> None:
    """Write corrupt records and events with an unparseable day or scheduled time to quarantine, in raw form."""
    railway.quarantine.write.parquet((folder / "quarantine").path, mode="overwrite")


def ordered_trip_stops(spark: SparkSession, source: Source) -> DataFrame:
    """Number the calls of each trip in time order and compute dwell times, excluding single-call trips."""
    return ordered_stops(Railway.open(spark, source).trips).selectExpr(
        "ord",
        *TRIP,
        "stop_no",
        "trip_calls",
        "bpuic",
        "arrival",
        "departure",
        "departure_minute - arrival_minute AS dwell_minutes",
    )


def consecutive_legs(spark: SparkSession, source: Source) -> DataFrame:
    """List every leg between consecutive stops of a trip, with its scheduled duration in minutes."""
    trips = Railway.open(spark, source).trips
    return legs(
        trips,
        leaving=["departure"],
        reaching={"ord2": "ord", "next_arrival": "arrival"},
    ).select(
        "ord1",
        "ord2",
        *TRIP,
        "bpuic1",
        "bpuic2",
        "departure",
        F.col("next_arrival").alias("arrival"),
        "minutes",
    )


def stop_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Find the distinct stop sequences, each with its trip count and a representative trip."""
    return distinct_patterns(Railway.open(spark, source).trips)


def station_trip_index(spark: SparkSession, source: Source) -> DataFrame:
    """Build the inverted index from each station to the calls of the trips that represent a stop pattern."""
    calls = representative_trips(Railway.open(spark, source).trips).calls.filter(
        "bpuic IS NOT NULL"
    )
    entries = with_position(calls, Ordering(("bpuic",), ("ord",)), "entry_no")
    return entries.select("bpuic", "entry_no", *TRIP, "stop_no")
