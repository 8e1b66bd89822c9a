"""Distances between stations: track distances from kilometre marks and geodesic distances from coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.geodesy import with_geodesic_km
from transitgraph.functions.numbers import finite, round_exact
from transitgraph.operators.edges import PAIR, orient_by_name
from transitgraph.operators.ordered import Ordering, with_lead
from transitgraph.operators.patches import apply_overrides
from transitgraph.operators.stations import attach_endpoint_columns

DISTANCE_PLACES = 4
# Path lengths are integer decimetres, so sums are exact and paths of the same length compare equal.
LENGTH_UNITS_PER_KM = 10**DISTANCE_PLACES


def line_segments(
    line_points: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive nodes on a railway line, skipping junctions and unserved stops.

    Columns are ``ord``, ``linie``, ``km``, and the id, name and kilometre mark of both endpoints.
    """
    km_marks = line_points.filter("linie IS NOT NULL").select(
        "ord", "linie", "bpuic", finite(F.col("km")).alias("km1")
    )
    points = km_marks.join(nodes, "bpuic")
    points = points.selectExpr(
        *by, "ord", "linie", "bpuic AS bpuic1", "station_name AS name1", "km1"
    )
    lead_cols = {"bpuic2": "bpuic1", "name2": "name1", "km2": "km1"}
    segments = with_lead(points, Ordering((*by, "linie"), ("km1", "ord")), lead_cols)
    return segments.filter("bpuic2 IS NOT NULL").withColumn("km", F.expr("km2 - km1"))


def track_distances(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum track distance and the line count for each unordered station pair."""
    by_pair = orient_by_name(segments).groupBy(*by, *PAIR)
    return by_pair.agg(
        F.min("km").alias("km"),
        F.max("km").alias("max_km"),
        F.count_distinct("linie").alias("line_count"),
    )


def with_straight_km(
    pairs: DataFrame,
    stations: DataFrame,
    output_col: str = "km",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the geodesic distance between the stations' registry coordinates, or null if either has none."""
    pairs_with_coords = attach_endpoint_columns(
        pairs, stations, "latitude", "longitude", by=by
    )
    return with_geodesic_km(pairs_with_coords, output_col).select(
        *pairs.columns, output_col
    )


def measure_links(
    links: DataFrame,
    stations: DataFrame,
    distances: DataFrame,
    overrides: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each link's rounded ``distance_geodesic`` and ``distance_exact``, then apply the overrides."""
    keys = [*by, *PAIR]
    track_km = distances.selectExpr(*keys, "km AS distance_exact")
    measured = with_straight_km(
        links.select(*keys), stations, "distance_geodesic", by
    ).join(track_km, keys, "left")
    rounded = {
        name: round_exact(F.col(name), DISTANCE_PLACES)
        for name in ("distance_geodesic", "distance_exact")
    }
    return apply_overrides(measured.withColumns(rounded), overrides, "distance_exact")


def link_length() -> Column:
    """Return a link's length in decimetres: the first positive of its track and geodesic distances, or null."""

    def to_positive_units(distance_col: str) -> Column:
        units = F.rint(
            round_exact(F.col(distance_col), DISTANCE_PLACES) * LENGTH_UNITS_PER_KM
        ).try_cast("long")
        return F.when(units > 0, units)

    return F.coalesce(
        to_positive_units("distance_exact"), to_positive_units("distance_geodesic")
    )


def length_km(length_col: str) -> Column:
    """Convert a sum of link lengths from decimetres to kilometres."""
    return F.col(length_col) / LENGTH_UNITS_PER_KM
