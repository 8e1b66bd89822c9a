"""Node embeddings that map stations with similar graph neighbourhoods to nearby vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.analysis.structure import rename_node_to_bpuic, to_weighted_arcs
from transitgraph.graph.iteration import to_bidirectional_arcs
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize

# Floating-point sums depend on summation order; rounding keeps the results deterministic.
_DECIMAL_PLACES = 6


def station_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Learn a unit vector per station from the next-stop and direct-ride graphs.

    The dot product of two vectors measures station similarity and serves as a link prediction score.
    """
    railway = Railway.open(spark, source)
    return rename_node_to_bpuic(
        embed_nodes(
            to_weighted_arcs(railway.stops_edges).union(
                to_weighted_arcs(railway.changes_edges)
            )
        )
    )


def embed_nodes(arcs: DataFrame, dimensions: int = 64, steps: int = 3) -> DataFrame:
    """Compute a unit-length ``embedding`` for each node in ``arcs`` by fast random projection (Chen et al. 2019).

    Each vector is initialized with hashed signs and repeatedly replaced by the weighted mean of its neighbours'
    vectors. This projects the distribution of a random walk of length ``steps`` into a low-dimensional space without
    materializing it. Initial vectors are scaled down by weighted degree so that hubs do not dominate nearby embeddings.
    """
    links = (
        to_bidirectional_arcs(arcs)
        .groupBy("src", "dst")
        .agg(F.log1p(F.sum("weight")).alias("weight"))
    )
    # Self-loops mix vectors across both sides of a tree-like (bipartite) graph, where a walk would otherwise alternate.
    self_loops = (
        links.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .selectExpr("src", "src AS dst", "weight")
    )
    links = materialize(links.union(self_loops))

    axes = range(dimensions)
    initial_values_sql = ", ".join(
        f"if(xxhash64(src, {axis}) < 0, -1, 1) / sqrt(sum(weight))" for axis in axes
    )
    weighted_means_sql = ", ".join(
        f"sum(weight * embedding[{axis}]) / sum(weight)" for axis in axes
    )
    vectors = links.groupBy("src").agg(F.expr(f"array({initial_values_sql})"))
    for _ in range(steps):
        vectors = links.join(materialize(vectors.toDF("dst", "embedding")), "dst")
        vectors = vectors.groupBy("src").agg(F.expr(f"array({weighted_means_sql})"))
    norm = F.expr(
        "sqrt(aggregate(embedding, 1e-300, (sum, value) -> sum + value * value))"
    )
    vectors_with_norm = materialize(
        vectors.toDF("node", "embedding").withColumn("norm", norm)
    )
    return vectors_with_norm.selectExpr(
        "node",
        f"transform(embedding, value -> round(value / norm, {_DECIMAL_PLACES})) AS embedding",
    )
