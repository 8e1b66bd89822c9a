"""Check the track graph against station coordinates for wrong distances, missing links and undetected express skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.analysis.track_network import track_components
from transitgraph.functions.geodesy import is_valid_position
from transitgraph.functions.numbers import round_exact
from transitgraph.graph.least_squares import fit_differences
from transitgraph.operators.arcs import find_points_near_arcs
from transitgraph.operators.closest_pairs import minimum_spanning_links
from transitgraph.operators.distances import DISTANCE_PLACES
from transitgraph.operators.edges import PAIR, orient_by_name
from transitgraph.operators.ordered import Ordering, with_position
from transitgraph.operators.stations import attach_endpoint_columns, attach_names
from transitgraph.railway import Railway, Source
from transitgraph.sources.delimited import write_delimited
from transitgraph.sources.scratch import (
    materialize,
    materialize_and_measure,
    output_folder,
)

DRAFT_TABLE = "drafted_distance_overrides"
# A detour factor error of 0.1 has the same cost as shifting a kilometre marker by 1 km.
DETOUR_WEIGHT = 100
DRAFT_SHARE = 0.25
MAX_PASSING_DISTANCE_KM = 0.5


def proposed_distance_overrides(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Draft distance overrides for review by reconciling each line's kilometre markers with straight-line distances.

    A least-squares fit shifts each line's markers as little as possible to bring its links close to the network's median
    detour factor (track length over straight-line distance). One wrong marker causes opposite errors in two links, so a
    single shift fixes both. ``proposed_km`` is never less than the straight-line distance. A link is flagged
    ``drafted`` if it has no override and ``measured_km`` deviates by more than 25% of ``proposed_km``. Flagged links
    are written to ``drafted_distance_overrides`` using the ``distance_overrides`` schema.
    """
    railway = Railway.open(spark, source)
    segments = railway.line_segments.withColumns(
        {"src": F.col("bpuic1"), "dst": F.col("bpuic2")}
    )
    geodesics = railway.stations_edges.filter("distance_geodesic > 0").selectExpr(
        *PAIR, "distance_geodesic AS straight"
    )
    segments = orient_by_name(segments.filter("km IS NOT NULL")).join(
        geodesics.distinct(), PAIR
    )
    links = (
        _with_adjusted_lengths(segments)
        .groupBy(*PAIR)
        .agg(
            F.min("km").alias("measured_km"),
            F.greatest(F.min("adjusted"), F.min("straight")).alias("proposed_km"),
        )
    )
    existing_overrides = (
        railway.table("distance_overrides")
        .selectExpr(*PAIR, "true AS given")
        .distinct()
    )
    drafted_expr = f"given IS NULL AND abs(measured_km - proposed_km) > {DRAFT_SHARE}D * proposed_km AS drafted"
    links = materialize(
        links.join(existing_overrides, PAIR, "left").selectExpr(
            *links.columns, drafted_expr
        )
    )
    rounded_km = round_exact(F.col("proposed_km"), DISTANCE_PLACES).alias(
        "distance_exact"
    )
    write_delimited(
        links.filter("drafted").select(*PAIR, rounded_km),
        output_folder(spark, output, "drafts"),
        DRAFT_TABLE,
    )
    return links


def _with_adjusted_lengths(segments: DataFrame) -> DataFrame:
    segments, count = materialize_and_measure(segments, "count(*)")
    ratios = segments.selectExpr("km / straight AS ratio", "ord")
    ratios = with_position(ratios, Ordering((), ["ratio", "ord"], count), "n")
    median_ratio = (
        ratios.filter(F.col("n").isin((count + 1) // 2, count // 2 + 1))
        .agg(F.avg("ratio"))
        .first()[0]
    )

    markers = segments.selectExpr(
        "linie", "stack(2, src, km1, dst, km2) AS (bpuic, mark)"
    )
    markers = markers.groupBy("linie", "bpuic").agg(F.min("mark").alias("mark"))
    markers = materialize(
        with_position(markers, Ordering(["linie"], ["mark", "bpuic"], count), "n")
    )
    for endpoint in ("src", "dst"):
        segments = segments.join(
            markers.selectExpr("linie", f"bpuic AS {endpoint}", "n"),
            ["linie", endpoint],
        )
        segments = segments.withColumn(endpoint, F.col("n") - 1).drop("n")
    fit_columns = {
        "weight": DETOUR_WEIGHT / F.col("straight") ** 2,
        "difference": median_ratio * F.col("straight") - F.col("km"),
    }
    shifts = fit_differences(segments.withColumns(fit_columns), ["linie"])
    for endpoint in ("src", "dst"):
        segments = segments.join(
            shifts.toDF("linie", endpoint, f"{endpoint}_shift"), ["linie", endpoint]
        )
    return segments.withColumn("adjusted", F.expr("km + dst_shift - src_shift"))


def proposed_connectors(spark: SparkSession, source: Source) -> DataFrame:
    """Propose links forming a minimum spanning tree over the track graph's components, whether or not a line exists.

    Links are ranked by geodesic ``km``, with ties broken by the lower and then the higher station id. Components in
    which no station has valid coordinates are excluded.
    """
    railway = Railway.open(spark, source)
    stations = materialize(
        track_components(spark, railway).join(
            _get_stations_with_coordinates(railway), "bpuic"
        )
    )
    points = stations.selectExpr(
        "bpuic AS node", "component AS group", "latitude", "longitude"
    )
    links = minimum_spanning_links(points, DISTANCE_PLACES).selectExpr(
        "node1 AS bpuic1", "node2 AS bpuic2", "km"
    )
    links = attach_endpoint_columns(
        orient_by_name(attach_names(links, stations)), stations, "component"
    )
    return links.select(*PAIR, "name1", "name2", "component1", "component2", "km")


def links_passing_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Find track links passing within 500 m of other stations, to detect express skips that only coordinates reveal.

    Each link is modelled as the great-circle arc between its endpoints. Returns the number of stations passed and the
    nearest one by distance rounded to metres, with ties broken by the lowest station id.
    """
    railway = Railway.open(spark, source)
    stations = _get_stations_with_coordinates(railway)
    links = attach_endpoint_columns(
        railway.track_graph, stations, "latitude", "longitude"
    ).dropna()
    points = stations.groupBy("latitude", "longitude").agg(
        F.count("*").alias("stations"), F.min("bpuic").alias("bpuic")
    )
    nearest = F.expr(
        "min((bigint(round(1000 * offset_km)) AS offset_metres, bpuic AS nearest_bpuic)) AS nearest"
    )
    nearby_stations = find_points_near_arcs(
        links, points, MAX_PASSING_DISTANCE_KM
    ).groupBy(*PAIR)
    nearby_stations = nearby_stations.agg(
        F.sum("stations").alias("stations_passed"), nearest
    )
    return nearby_stations.select(
        *PAIR, "stations_passed", "nearest.nearest_bpuic", "nearest.offset_metres"
    )


def _get_stations_with_coordinates(railway: Railway) -> DataFrame:
    stations = railway.served.select("bpuic", "station_name", "latitude", "longitude")
    return stations.filter(is_valid_position(F.col("latitude"), F.col("longitude")))
