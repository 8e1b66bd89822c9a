"""Match as many arrivals as possible to subsequent departures at the same place, within a maximum wait.

All arrivals share the same maximum wait, so assigning each departure the longest-waiting arrival (FIFO) gives a maximum
matching (Glover, 1967). A regular place is collected into one row and matched by scanning two sorted arrays. An
oversized place needs only per-minute counts: its arrivals and departures are numbered in order and joined on row
number, so candidate pairs are never enumerated, however many trains turn around there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.operators import ordered
from transitgraph.operators.lookups import join_lookup
from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.sources.scratch import materialize, materialize_and_measure

_PLACE_MINUTE_KEYS = ["place", "minute"]


def match_fifo(arrivals: DataFrame, departures: DataFrame, max_wait: int) -> DataFrame:
    """Return each arrival with its ``candidates`` count and its match's ``next_id`` and ``wait`` (null if unmatched).

    Both inputs need a non-null ``place``, integer ``minute`` and ``id``, which must be unique per place. Ties within a
    minute are broken by ascending id.
    """
    events = arrivals.withColumn("arrives", F.lit(True)).unionByName(
        departures.withColumn("arrives", F.lit(False))
    )
    sizes = events.groupBy(F.xxhash64("place").alias("place_hash")).count()
    hot_keys, num_hot_keys = materialize_and_measure(
        sizes.filter(F.col("count") > ordered.GROUP_ROWS), "count(*)"
    )
    if not num_hot_keys:
        return _match_with_arrays(events, max_wait)
    join_condition = F.xxhash64("place") == F.col("place_hash")
    regular, oversized = (
        events.join(hot_keys, join_condition, how) for how in ("left_anti", "left_semi")
    )
    return _match_with_arrays(regular, max_wait).unionByName(
        _match_by_row_number(oversized, max_wait)
    )


def _match_with_arrays(events: DataFrame, max_wait: int) -> DataFrame:
    @F.udf("struct<candidates: array<bigint>, turns: array<int>>", useArrow=False)
    def match_sorted(arrivals, departures):
        candidate_counts = []
        match_indices = []
        next_free = 0
        for minute in arrivals:
            start = bisect_left(departures, minute)
            end = bisect_right(departures, minute + max_wait)
            next_free = max(next_free, start)
            candidate_counts.append(end - start)
            match_indices.append(next_free if next_free < end else None)
            next_free = min(next_free + 1, end)
        return candidate_counts, match_indices

    places = events.groupBy("place").agg(
        F.expr("sort_array(collect_list(if(arrives, (minute, id), NULL))) AS coming"),
        F.expr("sort_array(collect_list(if(arrives, NULL, (minute, id)))) AS leaving"),
    )
    match_arrays = places.withColumn(
        "walk", match_sorted("coming.minute", "leaving.minute")
    ).select("*", "walk.*")
    matched = match_arrays.selectExpr(
        "place", "leaving", "inline(arrays_zip(coming, candidates, turns))"
    )
    return matched.selectExpr(
        "place",
        "coming.minute",
        "coming.id",
        "candidates",
        "get(leaving, turns).id AS next_id",
        "get(leaving, turns).minute - coming.minute AS wait",
    )


def _match_by_row_number(events: DataFrame, max_wait: int) -> DataFrame:
    events = materialize(
        with_position(
            events, Ordering(("place", "arrives"), ("minute", "id")), "number"
        )
    )
    counts = materialize(_counts_by_minute(events, max_wait))

    departures = join_lookup(
        events.filter("NOT arrives"),
        _queue_offsets(counts),
        _PLACE_MINUTE_KEYS,
        spread_by="number",
    )
    assignments = departures.selectExpr(
        "place",
        "number + shift AS number",
        "id AS next_id",
        "minute AS leaves",
        "arrived",
    )
    arrivals = join_lookup(
        events.filter("arrives"),
        counts.select(*_PLACE_MINUTE_KEYS, "candidates"),
        _PLACE_MINUTE_KEYS,
        spread_by="number",
    )
    matched = arrivals.join(
        assignments.filter("number <= arrived"), ["place", "number"], "left"
    )
    return matched.selectExpr(
        *_PLACE_MINUTE_KEYS, "id", "candidates", "next_id", "leaves - minute AS wait"
    )


def _counts_by_minute(events: DataFrame, max_wait: int) -> DataFrame:
    """Compute arrival and departure counts per place and minute.

    ``arrived`` counts arrivals so far, ``expired`` those older than ``max_wait``, ``left`` earlier departures, and
    ``candidates`` departures within the next ``max_wait`` minutes.
    """
    count_exprs = F.expr("count_if(arrives) AS coming"), F.expr(
        "count_if(NOT arrives) AS leaving"
    )
    counts = events.groupBy(*_PLACE_MINUTE_KEYS).agg(*count_exprs)
    frames = {
        "arrived": ("coming", Window.unboundedPreceding, 0),
        "expired": ("coming", Window.unboundedPreceding, -max_wait - 1),
        "left": ("leaving", Window.unboundedPreceding, -1),
        "candidates": ("leaving", 0, max_wait),
    }
    window = Window.partitionBy("place").orderBy("minute")
    sums = {
        name: F.sum(column).over(window.rangeBetween(*bounds))
        for name, (column, *bounds) in frames.items()
    }
    return counts.withColumns(sums).fillna(0, list(sums))


def _queue_offsets(minute_counts: DataFrame) -> DataFrame:
    """Compute each minute's offset (``shift``) from a departure's row number to its matching arrival's.

    A match is valid only if the shifted number is at most ``arrived``. The queue resets once all earlier arrivals have
    expired, so each busy period is processed independently.
    """
    window = Window.partitionBy("place").orderBy("minute")
    busy_minutes = minute_counts.filter("leaving > 0 AND arrived > expired")
    busy_minutes = busy_minutes.withColumn(
        "afresh", F.col("expired") >= F.lag("arrived").over(window)
    )
    busy_minutes = busy_minutes.withColumn("stretch", F.count_if("afresh").over(window))
    sorted_minutes = F.sort_array(
        F.collect_list(F.struct("minute", "arrived", "expired", "left", "leaving"))
    )
    dequeued_sql = """aggregate(moment, array(0L), (used, now) ->
        concat(used, array(least(greatest(element_at(used, -1), now.expired) + now.leaving, now.arrived))))"""
    busy_periods = (
        busy_minutes.groupBy("place", "stretch")
        .agg(sorted_minutes.alias("moment"))
        .withColumn("used", F.expr(dequeued_sql))
    )
    queue_states = busy_periods.selectExpr(
        "place", "inline(arrays_zip(moment, used))"
    ).filter("moment IS NOT NULL")
    offset_sql = "greatest(used, moment.expired) - moment.left AS shift"
    return queue_states.selectExpr(
        "place", "moment.minute", "moment.arrived", offset_sql
    )
