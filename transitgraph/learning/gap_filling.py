"""Impute passenger counts and track distances that are missing from the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.functions.numbers import finite
from transitgraph.functions.times import day_type
from transitgraph.learning.cross_fitting import cross_fit, assign_fold
from transitgraph.operators.edges import PAIR, orient_by_name
from transitgraph.operators.stations import attach_endpoint_columns, attach_traffic
from transitgraph.railway import Railway, Source
from transitgraph.sources.delimited import write_delimited
from transitgraph.sources.scratch import (
    materialize,
    materialize_and_measure,
    output_folder,
)

_MAX_LOG = 40


def estimate_station_traffic(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate daily passengers from train service and connectivity features, to impute missing station counts.

    Writes ``held_out_error``: the mean absolute error of log passengers for the model and for a median baseline.
    """
    railway = Railway.open(spark, source)
    service_features = railway.calls.groupBy("bpuic").agg(
        F.count("*").alias("calls"),
        F.count_if(day_type(F.col("service_day")) == "weekend").alias("weekend_calls"),
        F.expr("count_if(arrival IS NULL OR departure IS NULL) AS terminating_calls"),
    )
    out_degrees = railway.stops_edges.groupBy(F.col("bpuic1").alias("bpuic")).agg(
        F.count("*").alias("next_stops")
    )
    stations = attach_traffic(railway.served, railway.traffic)
    stations = stations.select(
        "bpuic", assign_fold("bpuic"), F.col("avg_daily_traffic").alias("measured")
    )
    predictions = cross_fit(
        stations.join(service_features, "bpuic", "left").join(
            out_degrees, "bpuic", "left"
        ),
        features=(
            "log1p(calls)",
            "weekend_calls / calls",
            "terminating_calls / calls",
            "log1p(next_stops)",
        ),
        label="log1p(measured)",
    )
    estimate_sql = f"expm1(least(greatest(prediction, 0), {_MAX_LOG})) AS estimate"
    estimates, median_traffic = materialize_and_measure(
        predictions.selectExpr("bpuic", "fold", "measured", estimate_sql),
        "percentile_approx(measured, 0.5)",
    )
    metrics = estimates.selectExpr(
        "count(measured) AS stations",
        "avg(abs(log1p(estimate) - log1p(measured))) AS model_error",
        f"avg(abs(log1p({median_traffic or 0}) - log1p(measured))) AS baseline_error",
    )
    write_delimited(
        metrics, output_folder(spark, output, "traffic-model"), "held_out_error"
    )
    return estimates


def estimate_track_distance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_detour: float = 3.0,
) -> DataFrame:
    """Estimate track distance from geography and running times, to impute it for links that no line covers.

    The model predicts the log ratio of track to geodesic distance. Measured ratios below 1 or above ``max_detour`` are
    treated as kilometre marker errors and excluded from training, and estimates are clipped to the same range. Writes
    ``held_out_error``: the median relative error for the model and for a geodesic distance baseline.
    """
    railway = Railway.open(spark, source)
    exact_distance = finite(F.col("distance_exact"))
    links = railway.stations_edges.filter("distance_geodesic > 0").distinct()
    links = links.select(
        *PAIR,
        assign_fold("bpuic1"),
        F.when(exact_distance > 0, exact_distance).alias("measured"),
        "distance_geodesic",
    )
    elevations = railway.served.withColumn("elevation", finite(F.col("elevation")))
    running_times = orient_by_name(railway.leg_totals).groupBy(*PAIR)
    running_times = running_times.agg(
        F.expr("try_divide(sum(total_minutes), sum(timed_connections)) AS minutes")
    )
    detour_ratio = "measured / distance_geodesic"
    # Cap the features to limit the leverage of incorrect station coordinates or times.
    predictions = cross_fit(
        attach_endpoint_columns(links, elevations, "elevation").join(
            running_times, PAIR, "left"
        ),
        features=(
            "least(coalesce(abs(elevation1 - elevation2), 0) / distance_geodesic, 200)",
            "elevation1 IS NULL OR elevation2 IS NULL",
            "log1p(least(distance_geodesic, 100))",
            "log1p(least(greatest(minutes / distance_geodesic, 0), 10))",
        ),
        label=f"if({detour_ratio} BETWEEN 1 AND {max_detour}D, ln({detour_ratio}), NULL)",
    )
    estimate_sql = f"distance_geodesic * least(exp(greatest(prediction, 0)), {max_detour}D) AS estimate"
    estimates = materialize(
        predictions.selectExpr(
            *PAIR, "fold", "measured", estimate_sql, "distance_geodesic"
        )
    )
    metrics = estimates.selectExpr(
        "count(measured) AS links",
        "percentile_approx(abs(estimate - measured) / measured, 0.5) AS model_error",
        "percentile_approx(abs(distance_geodesic - measured) / measured, 0.5) AS baseline_error",
    )
    write_delimited(
        metrics, output_folder(spark, output, "distance-model"), "held_out_error"
    )
    return estimates.drop("distance_geodesic")
