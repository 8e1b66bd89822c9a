"""Out-of-fold linear regression: a row's prediction never depends on the labels in its own fold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize_and_measure

NUM_FOLDS = 5

# Large enough to keep the fit well-defined with collinear features or few rows, small enough to add negligible bias.
_RIDGE_PENALTY = 1e-4
# Floating-point sums depend on summation order; rounding keeps the results deterministic.
_PREDICTION_DECIMAL_PLACES = 6


def assign_fold(station_column: str) -> Column:
    return F.pmod(station_column, F.lit(NUM_FOLDS)).alias("fold")


def cross_fit(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Add a ``prediction`` of ``label`` from a model fitted on the labelled rows outside each row's ``fold``.

    ``features`` and ``label`` are SQL expressions. Null features become 0. Without training data, the prediction is 0.
    """
    feature_vector = array_to_vector(
        F.array(*[F.expr(f"coalesce(double({feature}), 0)") for feature in features])
    )
    examples, labelled_folds = materialize_and_measure(
        df.withColumns({"features": feature_vector, "label": F.expr(label)}),
        "collect_set(if(label IS NULL, NULL, fold))",
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.filter(F.col("fold") == fold)
        if not set(labelled_folds) - {fold}:
            return held_out.withColumn("prediction", F.lit(0.0))
        training = examples.filter(f"fold != {fold} AND label IS NOT NULL")
        return (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(training)
            .transform(held_out)
        )

    predictions = reduce(DataFrame.unionByName, map(predict_fold, range(NUM_FOLDS)))
    return predictions.select(
        *df.columns,
        F.round("prediction", _PREDICTION_DECIMAL_PLACES).alias("prediction"),
    )
