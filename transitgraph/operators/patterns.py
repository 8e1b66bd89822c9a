"""Stop patterns: the distinct sequences of stations that trips call at, in feed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.operators.trips import TRIP, Trips
from transitgraph.sources.scratch import materialize

STOP_SEPARATOR = ">"
UNKNOWN_STOP = "?"

_PIECE_CALLS = 65_536


def distinct_patterns(trips: Trips, digest_long: bool = False) -> DataFrame:
    """Return one row per ``pattern``, with its ``stops`` and ``trips`` counts and a representative trip.

    The representative has the highest trip id, with ties broken by latest service day. With ``digest_long``, full
    chunks of a long trip's pattern are replaced by their hashes, for callers that only need to distinguish patterns.
    """
    patterns = trips.short_as_arrays("bpuic").select(
        *TRIP,
        _format_pattern(F.col("stops.bpuic")).alias("pattern"),
        F.size("stops").cast("long").alias("stops"),
    )
    if trips.long is not None:
        patterns = patterns.unionByName(_long_patterns(trips.long, digest_long))
    grouped = patterns.groupBy("pattern", "stops").agg(
        F.count("*").alias("trips"),
        F.max(F.struct("trip_id", "service_day")).alias("representative"),
    )
    return grouped.select(
        "pattern",
        "stops",
        "trips",
        "representative.service_day",
        "representative.trip_id",
    )


def representative_trips(trips: Trips) -> Trips:
    """Return each pattern's representative trip, with its calls numbered by ``stop_no`` in feed order."""
    trip_keys = materialize(distinct_patterns(trips, digest_long=True).select(*TRIP))
    selected = trips.select("bpuic").transform(
        lambda calls: calls.join(trip_keys, list(TRIP), "left_semi")
    )
    return selected.in_feed_order(
        lambda calls, order: with_position(calls, order, "stop_no")
    ).transform(materialize)


def pattern_stops(trips: Trips) -> DataFrame:
    """Return one row per stop of each pattern, with a numeric ``pattern`` id, ``trips``, ``stop_no`` and ``bpuic``."""
    patterns = distinct_patterns(trips, digest_long=True).withColumnRenamed(
        "pattern", "text"
    )
    patterns = materialize(
        patterns.withColumn("pattern", F.monotonically_increasing_id())
    )
    is_hashed = F.col("stops") >= _PIECE_CALLS
    stops = patterns.filter(~is_hashed).select(
        "pattern", "trips", F.posexplode(F.split("text", STOP_SEPARATOR))
    )
    stops = stops.selectExpr(
        "pattern", "trips", "pos + 1L AS stop_no", "try_cast(col AS bigint) AS bpuic"
    )
    if trips.long is None:
        return stops
    calls = trips.long.select(*TRIP, "ord", "bpuic").join(
        patterns.filter(is_hashed).drop("text"), list(TRIP)
    )
    return stops.unionByName(
        with_position(calls, Ordering(TRIP, ["ord"]), "stop_no").select(*stops.columns)
    )


def pattern_stations(pattern: Column) -> Column:
    """Return a sorted array of the distinct station ids in a pattern."""
    known_stops = F.array_remove(F.split(pattern, STOP_SEPARATOR), UNKNOWN_STOP)
    return F.sort_array(F.array_distinct(known_stops.cast("array<bigint>")))


def _format_pattern(items: Column) -> Column:
    return F.array_join(items.cast("array<string>"), STOP_SEPARATOR, UNKNOWN_STOP)


def _long_patterns(calls: DataFrame, hash_chunks: bool) -> DataFrame:
    def concat_ordered(order_col: str, value_col: str) -> Column:
        return _format_pattern(
            F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
        )

    numbered = with_position(
        calls.select(*TRIP, "ord", "bpuic"), Ordering(TRIP, ["ord"]), "stop_no"
    )
    chunk_text = concat_ordered("stop_no", "bpuic")
    if hash_chunks:
        # Hash only full chunks, so identical trips get the same pattern on the long-trip and short-trip paths.
        chunk_text = F.when(
            F.count("*") == _PIECE_CALLS, F.sha2(chunk_text, 256)
        ).otherwise(chunk_text)
    chunks = numbered.groupBy(
        *TRIP, F.expr(f"(stop_no - 1) DIV {_PIECE_CALLS} AS piece_no")
    )
    chunks = chunks.agg(chunk_text.alias("piece"), F.count("*").alias("stops"))
    pattern = concat_ordered("piece_no", "piece")
    return chunks.groupBy(*TRIP).agg(
        pattern.alias("pattern"), F.sum("stops").alias("stops")
    )
