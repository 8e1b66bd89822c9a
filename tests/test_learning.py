"""Test that the models outperform their baselines on held-out rows without target leakage."""

from __future__ import annotations

import math
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import InputDataset, make_feed, rows, make_trip
from transitgraph.learning.clusters import station_service_clusters
from transitgraph.learning.cross_fitting import cross_fit, assign_fold
from transitgraph.learning.delays import predict_arrival_delay
from transitgraph.learning.embeddings import station_embeddings
from transitgraph.learning.gap_filling import (
    estimate_station_traffic,
    estimate_track_distance,
)


def written(spark, folder):
    return rows(spark.read.csv(str(folder), sep=";", header=True, inferSchema=True))


def test_cross_fit_excludes_held_out_fold_labels(spark):
    examples = spark.range(50, numPartitions=1).select("id", assign_fold("id"))
    predictions = cross_fit(
        examples, features=["id"], label="if(fold = 0, -1000, 2 * id + 1)"
    )
    assert [row[2] for row in rows(predictions.filter("fold = 0"))] == pytest.approx(
        list(range(1, 100, 10)), abs=1e-2
    )


@pytest.mark.parametrize(
    "job", [estimate_station_traffic, estimate_track_distance, predict_arrival_delay]
)
def test_estimates_are_finite_for_edge_case_rows(odd, job):
    result = odd.run(job)
    assert result and all(math.isfinite(row[-1]) for row in result)


def test_arrival_delay_beats_persistence_baseline_without_target_leakage(spark, sample):
    legs = sample.sql("timed_legs", "service_day, ord1, departure_delay, arrival_delay")
    latest_day = max(legs)[0]
    result = sample.run(predict_arrival_delay)
    assert [row[:3] for row in result] == sorted(
        leg[1:] for leg in legs if leg[0] == latest_day
    )
    assert mean(abs(row[3] - row[2]) for row in result) < 0.97 * mean(
        abs(row[1] - row[2]) for row in result
    )

    on_time_forecast = F.expr(
        f"if(service_day = DATE'{latest_day}', concat(ankunftszeit, ':00'), an_prognose)"
    )
    modified_railway = sample.railway.with_tables(
        stop_events=sample.railway.events.withColumn("an_prognose", on_time_forecast)
    )
    modified_result = rows(predict_arrival_delay(spark, modified_railway))
    assert {(row[0], row[3]) for row in result} <= {
        (row[0], row[3]) for row in modified_result
    }


@pytest.fixture(scope="module")
def one_train(spark, tmp_path_factory):
    forecasts = {
        "ab_prognose": "05.03.2025 08:00:40",
        "an_prognose": "05.03.2025 08:07:00",
    }
    events = make_feed(
        make_trip("T", (1, None, "08:00"), (2, "08:05", None), **forecasts)
    )
    return InputDataset.of(spark, tmp_path_factory.mktemp("train"), stop_events=events)


def test_prediction_falls_back_to_departure_delay_without_history(one_train):
    assert one_train.run(predict_arrival_delay) == [(0, 40, 120, 40)]


def test_single_station_forms_one_cluster(one_train):
    assert one_train.run(station_service_clusters) == [(1, 1, 0)]


def test_fewer_profiles_than_clusters(spark, tmp_path):
    events = make_feed(
        make_trip("T", (1, None, "02:00"), (2, None, "02:30"), (3, None, "14:00"))
    )
    night1, night2, day = (
        row[2]
        for row in InputDataset.of(spark, tmp_path, stop_events=events).run(
            station_service_clusters
        )
    )
    assert night1 == night2 != day


def test_clusters_are_compact_and_converged(spark, sample, tmp_path):
    result = sample.run(station_service_clusters, str(tmp_path))
    counts = {station: np.zeros(8) for station, *_ in result}
    for station, departure in sample.sql("clean_stop_events", "bpuic, departure"):
        if station and departure:
            counts[station][departure.hour // 3] += 1
    assert [row[1] for row in result] == [
        histogram.sum() for histogram in counts.values()
    ]

    profiles = np.array([histogram / histogram.sum() for histogram in counts.values()])
    clusters = np.array([row[2] for row in result])
    centroids = np.array(
        [profiles[clusters == cluster].mean(0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == clusters).mean() >= 0.98
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()
    assert np.allclose(
        [row[2:] for row in written(spark, tmp_path / "centres")], centroids
    )
