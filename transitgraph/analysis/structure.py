"""Structural metrics for the three static graphs: degrees, clustering, k-cores, centrality and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.graph import components
from transitgraph.graph.centrality import pagerank
from transitgraph.graph.cohesion import (
    compute_core_numbers,
    to_undirected_links,
    count_triangles,
)
from transitgraph.graph.communities import detect_communities
from transitgraph.graph.iteration import to_bidirectional_arcs
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize


def to_weighted_arcs(edges: DataFrame) -> DataFrame:
    """Convert edges to arcs weighted by connection count, dropping self-loops."""
    return edges.filter("bpuic1 != bpuic2").selectExpr(
        "bpuic1 AS src", "bpuic2 AS dst", "num_connections AS weight"
    )


def track_edges_to_links(edges: DataFrame) -> DataFrame:
    return edges.withColumnsRenamed({"bpuic1": "src", "bpuic2": "dst"})


def rename_node_to_bpuic(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("node", "bpuic")


def build_static_graphs(railway: Railway) -> DataFrame:
    """Union the arcs of the ``stops``, ``changes`` and ``stations`` graphs; track links become two arcs of weight 1."""
    stops = to_weighted_arcs(railway.stops_edges).selectExpr("'stops' AS graph", "*")
    changes = to_weighted_arcs(railway.changes_edges).selectExpr("'changes'", "*")
    stations = to_bidirectional_arcs(
        track_edges_to_links(railway.track_graph)
    ).selectExpr("'stations'", "*", "1L")
    return materialize(stops.union(changes).union(stations))


def compute_degrees(graphs: DataFrame) -> DataFrame:
    """Compute the in- and out-degree and strength (weighted degree) of each node in each graph."""
    endpoints = graphs.selectExpr(
        "graph", "weight", "stack(2, src, 1, dst, 0) AS (node, leaving)"
    )
    return endpoints.groupBy("graph", "node").agg(
        F.expr("sum(leaving) AS out_degree"),
        F.expr("sum(1 - leaving) AS in_degree"),
        F.expr("sum(leaving * weight) AS out_strength"),
        F.expr("sum((1 - leaving) * weight) AS in_strength"),
    )


def station_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each station's degree and strength in the three static graphs, excluding self-loops."""
    return rename_node_to_bpuic(
        compute_degrees(build_static_graphs(Railway.open(spark, source)))
    )


def network_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the three static graphs by size, density, reciprocity and degree assortativity."""
    graphs = build_static_graphs(Railway.open(spark, source))
    degrees = materialize(compute_degrees(graphs))
    reversed_arcs = graphs.selectExpr(
        "graph", "dst AS src", "src AS dst", "1 AS returned"
    )
    arcs = (
        graphs.join(reversed_arcs, ["graph", "src", "dst"], "left")
        .join(
            degrees.selectExpr("graph", "node AS src", "out_degree"), ["graph", "src"]
        )
        .join(degrees.selectExpr("graph", "node AS dst", "in_degree"), ["graph", "dst"])
    )
    has_variance = (
        "min(out_degree) < max(out_degree) AND min(in_degree) < max(in_degree)"
    )
    correlation = "try_divide(covar_pop(out_degree, in_degree), stddev_pop(out_degree) * stddev_pop(in_degree))"
    summary = arcs.groupBy("graph").agg(
        F.count("*").alias("edges"),
        F.expr("count(returned) / count(*) AS reciprocity"),
        F.max("out_degree").alias("max_out_degree"),
        F.expr(f"if({has_variance}, {correlation}, NULL) AS assortativity"),
    )
    return summary.join(
        degrees.groupBy("graph").agg(F.count("*").alias("nodes")), "graph"
    ).selectExpr(
        "graph",
        "nodes",
        "edges",
        "edges / (double(nodes) * (nodes - 1)) AS density",
        "reciprocity",
        "max_out_degree",
        "assortativity",
    )


def local_clustering_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each station's triangle count and local clustering coefficient in each static graph."""
    links = to_undirected_links(
        build_static_graphs(Railway.open(spark, source)), ["graph"]
    )
    coefficient = F.expr(
        "if(neighbours < 2, 0, triangles / (double(neighbours) * (neighbours - 1) / 2))"
    )
    return rename_node_to_bpuic(count_triangles(links, ["graph"])).withColumn(
        "coefficient", coefficient
    )


def station_core_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each station's k-core number in the direct-ride graph, separating the dense core from the periphery."""
    return rename_node_to_bpuic(
        compute_core_numbers(
            to_undirected_links(
                to_weighted_arcs(Railway.open(spark, source).changes_edges)
            )
        )
    )


def strong_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the next-stop graph's strongly connected components, revealing stations served in only one direction."""
    arcs = Railway.open(spark, source).stops_edges.selectExpr(
        "bpuic1 AS src", "bpuic2 AS dst"
    )
    return rename_node_to_bpuic(components.strongly_connected_components(arcs))


def station_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stations by PageRank in the next-stop graph, weighted by the number of trains."""
    return rename_node_to_bpuic(
        pagerank(to_weighted_arcs(Railway.open(spark, source).stops_edges))
    )


def station_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of stations in the next-stop graph, weighted by the number of trains."""
    return rename_node_to_bpuic(
        detect_communities(to_weighted_arcs(Railway.open(spark, source).stops_edges))
    )
