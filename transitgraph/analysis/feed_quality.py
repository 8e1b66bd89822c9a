"""Data quality reports on the feed and how its issues affect the graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitgraph.functions.names import normalize_name
from transitgraph.operators.cleaning import (
    is_car_train,
    is_running,
    is_train,
    train_calls,
)
from transitgraph.operators.edges import PAIR
from transitgraph.operators.ordered import with_position
from transitgraph.operators.patches import LOOP
from transitgraph.operators.similar_names import word_prefix_join, edit_distance_join
from transitgraph.operators.trips import TRIP, legs
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize

MAX_SUGGESTION_EDIT_DISTANCE = 2


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count input rows by file date and outcome: the first cleaning rule that drops the row, or ``kept``."""
    removal_reason = (
        F.when(~F.col("readable"), "malformed")
        .when(~is_train(), "not_train")
        .when(~is_running(), "cancelled")
        .when(is_car_train(), "car_train")
        .when(F.isnull("trip_id"), "no_trip")
    )
    events = Railway.open(spark, source).events.withColumn("removed_as", removal_reason)
    # Pre-aggregate so the window sees one row per trip and file date, regardless of the number of calls.
    counts = events.groupBy(
        "file_date",
        "removed_as",
        "service_day",
        F.expr("if(removed_as IS NULL, trip_id, NULL) AS trip_id"),
    ).count()
    calls_per_trip = F.sum("count").over(Window.partitionBy(*TRIP))
    outcome = F.coalesce(
        "removed_as", F.when(calls_per_trip == 1, "single_call").otherwise("kept")
    )
    return (
        counts.withColumn("outcome", outcome)
        .groupBy("file_date", "outcome")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(service_day < file_date, count, 0)) AS late_rows"),
        )
    )


def stop_order_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips whose feed order differs from time order, which makes next-stop and direct-ride graphs disagree."""
    railway = Railway.open(spark, source)
    trips = railway.trips_of(train_calls(railway.events)).select("departure_minute")
    feed_ranked_trips = trips.in_feed_order(
        lambda calls, order: with_position(calls, order, "listed_no")
    )
    ranked_calls = feed_ranked_trips.in_time_order(
        lambda calls, order: with_position(calls, order, "running_no")
    ).calls
    conflict_position = F.expr("nullif(listed_no, running_no)")
    conflicts = ranked_calls.groupBy(*TRIP).agg(
        F.count("*").alias("calls"),
        F.count(conflict_position).alias("misplaced_calls"),
        F.min(conflict_position).alias("first_conflict"),
    )
    return conflicts.filter("misplaced_calls > 0")


def node_list_differences(spark: SparkSession, source: Source) -> DataFrame:
    """List the registered stations that are in some but not all of the stops, changes and temporal graphs."""
    railway = Railway.open(spark, source)
    graphs = {
        "stops": railway.stops_edges,
        "changes": railway.changes_edges,
        "temporal": railway.ride_totals,
    }
    stops, changes, temporal = (
        edges.selectExpr(
            f"'{name}' AS graph", "explode(array(bpuic1, bpuic2)) AS bpuic"
        )
        for name, edges in graphs.items()
    )
    flags = [F.bool_or(F.col("graph") == name).alias(f"in_{name}") for name in graphs]
    membership = stops.union(changes).union(temporal).groupBy("bpuic").agg(*flags)
    inconsistent_nodes = membership.filter(
        "NOT (in_stops AND in_changes AND in_temporal)"
    )
    return railway.registry.select("bpuic", "station_name").join(
        inconsistent_nodes, "bpuic"
    )


def self_loop_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find stations that a trip visits more than once, and flag those already covered by a loop patch."""
    railway = Railway.open(spark, source)
    runs = railway.runs
    repeat_visits = (
        runs.calls.filter("bpuic IS NOT NULL")
        .groupBy(*runs.key, "bpuic")
        .count()
        .filter("count > 1")
    )
    loops = repeat_visits.groupBy("bpuic").agg(
        F.expr("sum(weight * (count * (count - 1) DIV 2)) AS loop_rides"),
        F.sum("weight").alias("trips"),
    )
    loop_legs = railway.leg_totals.filter("bpuic1 = bpuic2").selectExpr(
        "bpuic1 AS bpuic", "num_connections"
    )
    patched = railway.patches.filter(F.col("patch_kind") == LOOP.kind).selectExpr(
        "name1 AS station_name"
    )
    patched = railway.registry.join(patched, "station_name", "left_semi").selectExpr(
        "bpuic", "true AS listed"
    )
    return (
        loops.join(loop_legs, "bpuic", "left")
        .join(patched, "bpuic", "left")
        .selectExpr(
            "bpuic",
            "loop_rides",
            "trips",
            "coalesce(num_connections, 0) AS loop_legs",
            "listed IS TRUE AS listed",
        )
    )


def suspect_leg_times(spark: SparkSession, source: Source) -> DataFrame:
    """Find next-stop edges whose mean duration is distorted by null, zero or negative running times."""

    def count_legs_if(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, weight, 0))")

    positive_minutes = F.expr("sum(if(minutes > 0, weight * minutes, 0))")
    legs_by_edge = legs(Railway.open(spark, source).runs).groupBy(*PAIR)
    return legs_by_edge.agg(
        F.sum("weight").alias("legs"),
        count_legs_if("minutes IS NULL").alias("missing_legs"),
        count_legs_if("minutes = 0").alias("zero_legs"),
        count_legs_if("minutes < 0").alias("negative_legs"),
        F.try_divide(positive_minutes, count_legs_if("minutes > 0")).alias(
            "positive_mean"
        ),
    ).filter("missing_legs + zero_legs + negative_legs > 0")


def stop_name_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """List feed stop names that differ from the registry. These matter because corrections are matched by name.

    A mismatch is ``cosmetic`` if the names differ only in surrounding spaces, Unicode normalization or case.
    """
    railway = Railway.open(spark, source)
    name_counts = railway.calls.groupBy("bpuic", "stop_name").agg(
        F.count("*").alias("calls")
    )
    mismatches = name_counts.join(railway.registry, "bpuic").filter(
        "stop_name != station_name"
    )
    is_cosmetic = normalize_name("stop_name") == normalize_name("station_name")
    return mismatches.select(
        "bpuic", "stop_name", "station_name", "calls", is_cosmetic.alias("cosmetic")
    )


def stale_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest matching stations for names that appear in corrections or the feed but not in the registry.

    Matching ignores surrounding spaces, Unicode normalization and case. A service point is suggested if its name is
    within edit distance 2 of the unknown name or is a whole-word prefix of it. ``distance`` is the edit distance in
    both cases, and ``source`` is the origin of the name: ``patch``, ``elevation`` or ``feed``.
    """
    railway = Railway.open(spark, source)
    referenced_names = (
        railway.patches.selectExpr(
            "'patch' AS source", "explode(array(name1, name2)) AS name"
        )
        .union(
            railway.table("elevation_overrides").selectExpr(
                "'elevation'", "station_name"
            )
        )
        .union(railway.table("stop_events").selectExpr("'feed'", "haltestellen_name"))
    )
    return suggest_stations(referenced_names, railway.registry)


def suggest_stations(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Fuzzy-match distinct rows with an unregistered ``name``, returning each candidate station and ``distance``."""
    stations = materialize(
        registry.select(
            "bpuic", "station_name", normalize_name("station_name").alias("text2")
        )
    )
    unmatched = (
        names.dropna()
        .distinct()
        .join(stations.selectExpr("station_name AS name"), "name", "left_anti")
    )
    unmatched = materialize(unmatched.withColumn("text1", normalize_name("name")))

    join_inputs = unmatched.selectExpr("text1 AS text"), stations.selectExpr(
        "text2 AS text"
    )
    left, right = (df.filter("text != ''").distinct() for df in join_inputs)
    pairs = (
        edit_distance_join(left, right, MAX_SUGGESTION_EDIT_DISTANCE)
        .union(word_prefix_join(left, right))
        .distinct()
    )
    suggestions = pairs.join(unmatched, "text1").join(stations, "text2")
    distance = F.levenshtein("text1", "text2").cast("long").alias("distance")
    return suggestions.select(*names.columns, "bpuic", "station_name", distance)
