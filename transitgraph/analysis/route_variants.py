"""Detect stop patterns that are variants of the same route or share a route segment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.operators.patterns import (
    STOP_SEPARATOR,
    distinct_patterns,
    pattern_stations,
    pattern_stops,
)
from transitgraph.operators.shared_runs import closed_runs
from transitgraph.operators.tiling import tiled_join
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize, materialize_and_measure

MIN_SIMILARITY = Fraction(4, 5)
MIN_SHARED_RUN_LENGTH = 3


def similar_stop_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of stop patterns whose station sets have a Jaccard similarity of at least 0.8.

    These are variants of the same route: reversed, shortened or with a stop skipped.
    """
    patterns = distinct_patterns(Railway.open(spark, source).trips)
    patterns = patterns.select(
        "pattern", pattern_stations(F.col("pattern")).alias("items")
    ).filter("size(items) > 0")
    patterns = materialize(
        patterns.withColumn("set_id", F.unhex(F.md5(F.col("items").cast("string"))))
    )
    sets, max_set_size = materialize_and_measure(
        patterns.select("set_id", "items").distinct(), "max(size(items))"
    )

    self_matches = sets.selectExpr(
        "set_id AS set_id1", "set_id AS set_id2", "1D AS similarity"
    )
    matches = find_similar_sets(sets, MIN_SIMILARITY, max_set_size).unionByName(
        self_matches
    )
    left_patterns = materialize(
        matches.join(
            patterns.selectExpr("set_id AS set_id1", "pattern AS one"), "set_id1"
        )
    )
    pairs = tiled_join(
        left_patterns,
        patterns.selectExpr("set_id AS set_id2", "pattern AS other"),
        ["set_id2"],
    )
    return pairs.filter("set_id1 != set_id2 OR one < other").selectExpr(
        "least(one, other) AS pattern1",
        "greatest(one, other) AS pattern2",
        "similarity",
    )


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, max_set_size: int | None = None
) -> DataFrame:
    """Return each unordered ``set_id`` pair whose ``items`` meet the Jaccard threshold, with its ``similarity``.

    Uses prefix filtering (Xiao et al. 2008): with items sorted by ascending frequency, similar sets must share a prefix
    item. There are no false negatives, and hubs sort last as the most frequent items, so they generate no candidates.
    """
    num = threshold.numerator
    denom = threshold.denominator
    members = sets.selectExpr("set_id", "size(items) AS size", "explode(items) AS item")
    item_counts = materialize(members.groupBy("item").count())
    ranked = with_position(
        members.join(item_counts, "item"),
        Ordering(("set_id",), ("count", "item"), max_set_size),
        "rank",
    )
    prefixes = materialize(
        ranked.filter(f"{denom} * (size - rank + 1) >= {num} * size")
    )
    # The overlap must cover a larger fraction of the smaller set in a pair, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(
        f"{num + denom} * (size - rank + 1) >= {2 * num} * size"
    )
    candidates = tiled_join(
        short_prefixes.selectExpr("item", "set_id AS set_id1", "size AS size1"),
        prefixes.selectExpr("item", "set_id AS set_id2", "size AS size2"),
        ["item"],
    )
    candidates = candidates.filter(
        "size1 < size2 OR size1 = size2 AND set_id1 < set_id2"
    )
    candidates = (
        candidates.filter(f"{denom} * size1 >= {num} * size2")
        .select("set_id1", "set_id2")
        .distinct()
    )
    for side in "12":
        candidates = candidates.join(
            sets.selectExpr(f"set_id AS set_id{side}", f"items AS items{side}"),
            f"set_id{side}",
        )
    overlaps = candidates.selectExpr(
        "*",
        "size(array_intersect(items1, items2)) AS shared",
        "size(array_union(items1, items2)) AS either",
    )
    matches = overlaps.filter(f"{denom} * shared >= {num} * either")
    return matches.selectExpr("set_id1", "set_id2", "shared / either AS similarity")


def shared_stop_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find sequences of three or more consecutive stops shared by multiple stop patterns, with their trip counts.

    Only closed sequences are returned: one is omitted if all its patterns share a longer sequence containing it. A
    trunk section therefore appears alongside longer sequences that only some of its patterns follow. Sequences are
    directional and break at any stop without a station.
    """
    stops = pattern_stops(Railway.open(spark, source).trips).toDF(
        "sequence", "weight", "place", "item"
    )
    return closed_runs(stops, MIN_SHARED_RUN_LENGTH).select(
        F.array_join(F.col("items").cast("array<string>"), STOP_SEPARATOR).alias("run"),
        F.size("items").cast("long").alias("stops"),
        F.col("sequences").alias("patterns"),
        F.col("weight").alias("trips"),
    )
