"""Variants of the four graphs: by mode of transport, by hour, across midnight and from forecast times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.functions.times import MINUTES_PER_DAY, day_type, second_of_day
from transitgraph.operators.cleaning import (
    is_running,
    passenger_events,
    product_or_train,
)
from transitgraph.operators.edges import (
    PAIR,
    as_totals,
    leg_totals,
    sum_totals,
    weighted_edges,
)
from transitgraph.operators.patches import EXCLUDE
from transitgraph.operators.rides import rides
from transitgraph.operators.stations import attach_names
from transitgraph.operators.trips import legs
from transitgraph.railway import Railway, Source


def stops_network_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Build a multilayer next-stop graph with one layer per mode of transport. Edge patches are not applied."""
    railway = Railway.open(spark, source)
    calls = (
        passenger_events(railway.events)
        .filter(is_running())
        .withColumn("product", product_or_train())
    )
    trips = railway.trips_of(railway.with_aliases(calls), layers=["product"])
    return weighted_edges(leg_totals(trips, by=["product"]), by=["product"])


def time_sliced_network(spark: SparkSession, source: Source) -> DataFrame:
    """Build a snapshot of the next-stop graph per departure hour and day type (weekday or weekend)."""
    railway = Railway.open(spark, source)
    slice_cols = {
        "day_type": day_type(F.col("service_day")),
        "departure_hour": F.hour("departure").cast("long"),
    }
    sliced_legs = (
        legs(railway.trips, leaving=["departure"])
        .filter("departure IS NOT NULL")
        .withColumns(slice_cols)
    )
    group_cols = list(slice_cols)
    totals = attach_names(
        sum_totals(as_totals(sliced_legs, "minutes", group_cols), group_cols),
        railway.registry,
    )
    return weighted_edges(EXCLUDE.apply(totals, railway.patches), group_cols)


def continuous_temporal_network(
    spark: SparkSession, source: Source, origin: date | None = None
) -> DataFrame:
    """Put the rides of all days on one time axis, for analyses across midnight.

    Start times are in minutes since 00:00 on ``origin``, which defaults to the first service day.
    """
    railway = Railway.open(spark, source)
    first_day = (
        F.lit(str(origin)).cast("date")
        if origin
        else railway.calls.agg(F.min("service_day")).scalar()
    )
    day_offset = F.datediff("service_day", first_day).cast("long")
    return rides(railway.trips).select(
        "ord1",
        "ord2",
        "trip_id",
        *PAIR,
        (day_offset * MINUTES_PER_DAY + F.col("start")).alias("start"),
        "duration",
    )


def realised_temporal_network(spark: SparkSession, source: Source) -> DataFrame:
    """Build the temporal graph from forecast times, in seconds, to reflect actual rather than scheduled rides."""
    day = F.col("service_day")
    trips = Railway.open(spark, source).trips.with_columns(
        left=second_of_day(day, F.col("departure_forecast")),
        came=second_of_day(day, F.col("arrival_forecast")),
    )
    forecast_rides = rides(trips, boarding=["left"], alighting=["came"]).dropna(
        subset=["left1", "came2"]
    )
    return forecast_rides.selectExpr(
        "service_day",
        *PAIR,
        "left1 AS start_seconds",
        "came2 - left1 AS duration_seconds",
        "came2 - left1 - 60 * duration AS extra_seconds",
    )
