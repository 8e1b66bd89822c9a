"""Predict a departing train's arrival delay at its next stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.analysis.disruptions import timed_legs
from transitgraph.operators.histograms import median, with_cumulative_counts
from transitgraph.operators.lookups import join_lookup
from transitgraph.railway import Railway, Source
from transitgraph.sources.delimited import write_delimited
from transitgraph.sources.folders import Location
from transitgraph.sources.scratch import (
    materialize,
    materialize_and_measure,
    output_folder,
)

# Model factors in fitting order, each mapped to the columns that define its levels.
FACTORS = {
    "next_stop": ("bpuic2",),
    "hour": ("hour",),
    "lateness": ("delay_band",),
    "edge": ("bpuic1", "bpuic2"),
}

# Shrinkage prior: an effect estimated from this many legs is shrunk by half.
_PRIOR_LEGS = 5


def predict_arrival_delay(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit a model of the delay gained per leg on earlier days, and predict arrival delays for the latest day.

    Writes the ``model`` and ``held_out_error``: the mean absolute error in seconds of the model and of a baseline that
    assumes the departure delay stays unchanged.
    """
    folder = output_folder(spark, output, "delay-model")
    legs, latest_day = materialize_and_measure(
        extract_leg_features(timed_legs(Railway.open(spark, source).trips)),
        "string(max(service_day))",
    )
    is_latest = F.col("service_day") == F.lit(latest_day).cast("date")
    fit_delay_model(legs.filter(~is_latest), folder / "model")
    predictions = apply_delay_model(legs.filter(is_latest), folder / "model")
    estimates = materialize(
        predictions.select("ord1", "departure_delay", "arrival_delay", "estimate")
    )
    metrics = estimates.selectExpr(
        "count(*) AS legs",
        "avg(abs(estimate - arrival_delay)) AS model_error",
        "avg(abs(departure_delay - arrival_delay)) AS baseline_error",
    )
    write_delimited(metrics, folder, "held_out_error")
    return estimates


def extract_leg_features(legs: DataFrame) -> DataFrame:
    """Select the model's columns from timed legs. All but the label, ``arrival_delay``, are known at departure."""
    return legs.selectExpr(
        "ord1",
        "service_day",
        "bpuic1",
        "bpuic2",
        "pmod(floor(departure_minute / 60), 24) AS hour",
        "floor(signum(departure_delay) * log2(1 + abs(departure_delay))) AS delay_band",
        "departure_delay",
        "arrival_delay",
    )


def fit_delay_model(legs: DataFrame, model_dir: Location) -> None:
    """Fit and save one effects table per factor: each level's shrunken median residual after the preceding factors.

    Medians minimize the absolute error and are robust to outliers, such as a rare hour-long breakdown.
    """
    legs = legs.withColumn("estimate", F.col("departure_delay"))
    for factor, level_columns in FACTORS.items():
        histogram = legs.groupBy(
            *level_columns, F.expr("arrival_delay - estimate AS unexplained")
        ).count()
        by_level = with_cumulative_counts(
            histogram, level_columns, "unexplained", "count"
        ).groupBy(*level_columns)
        shrinkage_factor = F.sum("count") / (F.sum("count") + _PRIOR_LEGS)
        effects = by_level.agg(
            F.rint(median("unexplained") * shrinkage_factor)
            .cast("long")
            .alias("effect")
        )
        effects.write.parquet((model_dir / factor).path, mode="overwrite")
        legs = _add_effect(legs, model_dir, factor)


def apply_delay_model(legs: DataFrame, model_dir: Location) -> DataFrame:
    """Add a saved model's ``estimate`` of the arrival delay."""
    legs = legs.withColumn("estimate", F.col("departure_delay").cast("double"))
    for factor in FACTORS:
        legs = _add_effect(legs, model_dir, factor)
    return legs


def _add_effect(legs: DataFrame, model_dir: Location, factor: str) -> DataFrame:
    level_columns = list(FACTORS[factor])
    schema = ", ".join(f"{name} bigint" for name in (*level_columns, "effect"))
    effects = model_dir.spark.read.schema(schema).parquet((model_dir / factor).path)
    joined = join_lookup(legs, effects, level_columns, spread_by="ord1")
    return joined.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
