"""Cluster stations by their daily departure profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.railway import Railway, Source
from transitgraph.sources.delimited import write_delimited
from transitgraph.sources.scratch import (
    materialize,
    materialize_and_measure,
    output_folder,
)

NUM_CLUSTERS = 4
BAND_HOURS = 3

_STATIONS_PER_TASK = 100_000


def station_service_clusters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cluster stations by their distribution of departure times, e.g. into commuter, leisure and all-day stations.

    A station's profile is its share of departures in each three-hour band. Writes the k-means centroids to ``centres``.
    """
    bands = range(0, 24, BAND_HOURS)
    calls = Railway.open(spark, source).calls.dropna(subset=["bpuic", "departure"])
    shares = [
        F.expr(f"count_if(hour >= {start} AND hour < {start + BAND_HOURS}) / count(*)")
        for start in bands
    ]
    profiles = calls.withColumn("hour", F.hour("departure")).groupBy("bpuic")
    profiles = profiles.agg(
        F.count("*").alias("departures"), F.array(*shares).alias("profile")
    )
    profiles, station_count, profiles_differ = materialize_and_measure(
        profiles, "count(*)", "min(profile) < max(profile)"
    )

    if profiles_differ:
        # Seeded initialization depends on partitioning and row order, so derive both from the data alone.
        training = profiles.repartition(
            math.ceil(station_count / _STATIONS_PER_TASK), "bpuic"
        ).sortWithinPartitions("bpuic")
        training = materialize(
            training.withColumn("features", array_to_vector("profile"))
        )
        # The block solver fails when there are fewer distinct profiles than clusters.
        clustered = (
            KMeans(k=NUM_CLUSTERS, solver="row", seed=1, maxIter=300, tol=1e-6)
            .fit(training)
            .transform(training)
        )
    else:
        clustered = profiles.withColumn("prediction", F.lit(0))
    clustered = clustered.withColumn("cluster_no", F.col("prediction").cast("long"))

    means = [
        F.avg(F.col("profile")[index]).alias(f"from_{start:02d}h")
        for index, start in enumerate(bands)
    ]
    centres = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("stations"), *means
    )
    write_delimited(centres, output_folder(spark, output, "clusters"), "centres")
    return clustered.select("bpuic", "departures", "cluster_no")
