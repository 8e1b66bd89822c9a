"""Reachability and shortest-path metrics on the static graphs, ignoring the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.analysis.structure import to_weighted_arcs
from transitgraph.graph.centrality import estimate_neighbourhood_sizes
from transitgraph.graph.iteration import propagate_min_labels
from transitgraph.operators.edges import DURATION_PLACES
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize

MAX_TRANSFERS = 8


def fewest_changes_from_hub(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum number of transfers from the busiest station to each other one, and the last transfer stop."""
    railway = Railway.open(spark, source)
    arcs = to_weighted_arcs(railway.changes_edges).selectExpr(
        "src", "dst", "src AS boarded"
    )
    labels = _search_from_hub(
        railway,
        arcs,
        "(-1L AS changes, node AS via)",
        "(label.changes + 1 AS changes, boarded AS via)",
    )
    return labels.selectExpr("node AS bpuic", "label.changes", "label.via")


def travel_times_from_hub(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shortest travel times from the busiest station in the next-stop graph, excluding waiting time."""
    railway = Railway.open(spark, source)
    # Integer hundredths of a minute sum exactly, so equally fast paths tie and the one with fewer legs is chosen.
    units_per_minute = 10**DURATION_PLACES
    arcs = railway.stops_edges.filter("avg_duration >= 0").selectExpr(
        "bpuic1 AS src",
        "bpuic2 AS dst",
        f"bigint(rint(avg_duration * {units_per_minute})) AS units",
    )
    update_expr = "(label.units + units AS units, label.legs + 1 AS legs)"
    labels = _search_from_hub(railway, arcs, "(0L AS units, 0L AS legs)", update_expr)
    return labels.selectExpr(
        "node AS bpuic", f"label.units / {units_per_minute} AS minutes", "label.legs"
    )


def _search_from_hub(
    railway: Railway, arcs: DataFrame, seed_expr: str, update_expr: str
) -> DataFrame:
    hub = F.lit(railway.hub).cast("long")
    seeds = (
        railway.spark.range(1, numPartitions=1)
        .select(hub.alias("node"))
        .selectExpr("node", f"{seed_expr} AS label")
    )
    # Materialize the seed, or Spark would constant-fold it into the first join and leave no join key.
    return propagate_min_labels(
        materialize(seeds), materialize(arcs), update_expr
    ).filter(F.col("node") != hub)


def one_change_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stations reachable from each station directly (exact) and with at most one transfer (estimated)."""
    arcs = materialize(to_weighted_arcs(Railway.open(spark, source).changes_edges))
    out_degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("direct")
    )
    return out_degrees.join(
        estimate_neighbourhood_sizes(arcs, max_radius=2), "node"
    ).selectExpr(
        "node AS bpuic",
        "direct",
        "greatest(direct, element_at(sizes, -1) - 1) AS reach",
    )


def changes_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many ordered station pairs are connected within k transfers, for k from 0 to ``MAX_TRANSFERS``."""
    sizes = estimate_neighbourhood_sizes(
        to_weighted_arcs(Railway.open(spark, source).changes_edges), MAX_TRANSFERS + 1
    )
    reach_counts = sizes.selectExpr(
        "sizes", f"explode(sequence(0L, {MAX_TRANSFERS})) AS max_changes"
    ).selectExpr(
        "max_changes",
        "sizes[int(least(max_changes + 1, size(sizes) - 1))] - 1 AS others",
    )
    zero_counts = spark.range(MAX_TRANSFERS + 1, numPartitions=1).selectExpr("id", "0L")
    return (
        reach_counts.union(zero_counts)
        .groupBy("max_changes")
        .agg(F.sum("others").alias("station_pairs"))
    )


def harmonic_closeness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each station's harmonic closeness centrality: the mean reciprocal hop distance to all other stations."""
    sizes = estimate_neighbourhood_sizes(
        to_weighted_arcs(Railway.open(spark, source).stops_edges)
    )
    harmonic_sum = F.expr(
        "aggregate(sequence(1, size(sizes) - 1), 0D, (sum, r) -> sum + (sizes[r] - sizes[r - 1]) / r)"
    )
    return sizes.select(
        F.col("node").alias("bpuic"),
        (harmonic_sum / (sizes.count() - 1)).alias("closeness"),
    )
