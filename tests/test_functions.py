"""Tests for column expressions against Python results and published reference values."""

from __future__ import annotations

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitgraph.functions import parsing, times
from transitgraph.functions.geodesy import (
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
    with_geodesic_km,
)
from transitgraph.functions.numbers import finite, round_exact


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_day,
            {
                "05.03.2025": date(2025, 3, 5),
                "5.3.2025": date(2025, 3, 5),
                "29.02.2024": date(2024, 2, 29),
            },
            [
                "29.02.2025",
                "05.03.25",
                "2025-03-05",
                " 5.3.2025",
                "05.03.2025\n",
                "005.3.2025",
                "٥.٣.٢٠٢٥",
                "0.1.2025",
            ],
        ),
        (
            parsing.parse_minute,
            {
                "5.3.2025 7:05": datetime(2025, 3, 5, 7, 5),
                "29.03.2026 02:30": datetime(2026, 3, 29, 2, 30),
            },
            [
                "05.03.2025 24:00",
                "05.03.2025 7:5",
                "05.03.2025 07:60",
                "05.03.2025 07:05:00",
                "05.03.2025",
                "x",
            ],
        ),
        (
            parsing.parse_second,
            {
                "5.3.2025 7:05:09": datetime(2025, 3, 5, 7, 5, 9),
                "31.12.9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
            },
            [
                "05.03.2025 23:59:60",
                "05.03.2025 07:05",
                "05.03.2025 07:05:09.5",
                "05.03.2025  7:05:09",
            ],
        ),
        (
            parsing.parse_grouped_integer,
            {"12’300": 12300, " ’ 7 ": 7, "0": 0},
            ["<50", "1'200", "-5", "1 2", "9" * 19, "\t7"],
        ),
        (
            parsing.parse_flag,
            {"true": True, "FALSE": False, "True": True},
            ["yes", "1", " true", "t"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parser, readable, unreadable
):
    texts = [*readable, *unreadable, "", None]
    assert dict(zip(texts, apply(spark, parser, texts))) == {
        text: readable.get(text) for text in texts
    }


def test_pattern_checks_match_parsers_for_zero_padded_input_in_non_leap_year(spark):
    days = [f"{day:02d}.{month:02d}.2025" for day in range(40) for month in range(20)]
    minutes = [
        f"28.02.2025 {hour:02d}:{minute:02d}"
        for hour in range(30)
        for minute in range(70)
    ]
    assert all(
        apply(
            spark,
            lambda text: parsing.matches_day_pattern(text)
            == parsing.parse_day(text).isNotNull(),
            days,
        )
    )
    assert all(
        apply(
            spark,
            lambda t: parsing.matches_minute_pattern(t)
            == parsing.parse_minute(t).isNotNull(),
            minutes,
        )
    )


def test_minute_of_day_ignores_dst_and_does_not_wrap_at_midnight(spark):
    def to_minute_of_day(text):
        return times.minute_of_day(
            F.lit("2026-03-29").cast("date"), parsing.parse_minute(text)
        )

    timestamps = [
        "28.03.2026 23:50",
        "29.03.2026 02:30",
        "29.03.2026 04:00",
        "30.03.2026 00:30",
    ]
    assert apply(spark, to_minute_of_day, timestamps) == [-10, 150, 240, 1470]


@pytest.mark.parametrize("places", [2, 4])
def test_round_exact_matches_python_round(spark, places):
    rng = Random(places)
    near_ties = [(step + 0.5) / 10**places for step in range(-3000, 3000)]
    fractions = [
        total / count for total in range(-20, 200) for count in (8, 40, 200, 160, 3)
    ]
    magnitudes = [rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 20) for _ in range(3000)]
    values = [*near_ties, *fractions, *magnitudes, 1e308, math.inf]
    rounded = apply(spark, lambda value: round_exact(value, places), values, "double")
    assert rounded == [round(value, places) for value in values]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert apply(spark, finite, [1.5, math.nan, -math.inf, None], "double") == [
        1.5,
        None,
        None,
        None,
    ]


def distances(spark, pairs):
    schema = "latitude1 double, longitude1 double, latitude2 double, longitude2 double"
    coordinates = [
        [None if value is None else float(value) for value in pair] for pair in pairs
    ]
    return [
        row.km
        for row in with_geodesic_km(
            spark.createDataFrame(coordinates, schema)
        ).collect()
    ]


def test_geodesic_matches_known_distances(spark):
    expected_km = {
        (0, 0, 0, 1): 111.319491,
        (0, 179.5, 0, -179.5): 111.319491,
        (0, 0, 0, 179): 19926.188852,
        (0, 0, 90, 0): 10001.965729,
        (90, 0, -90, 0): 20003.931459,
        (0, 0, 0, 180): 20003.931459,
        (40, -10, -40, 170): 20003.931459,
        (47, 8, 47, 8): 0,
        (90, 10, 90, -70): 0,
        # The two worked examples of the inverse problem in Karney (2013).
        (-30.12345, 0, -30.12344, 0.00005): 0.004944208,
        (-30, 0, 29.9, 179.8): 19989.832828,
    }
    assert distances(spark, expected_km) == pytest.approx(
        list(expected_km.values()), abs=1e-6
    )


def test_geodesic_is_null_for_invalid_coordinates(spark):
    assert (
        distances(
            spark, [(91, 0, 0, 0), (0, 0, 0, 181), (None, 0, 0, 0), (0, 0, math.nan, 0)]
        )
        == [None] * 4
    )


def test_geodesic_matches_runge_kutta_integration(spark):
    rng = np.random.default_rng(0)
    lengths_km = np.concatenate(
        [10 ** rng.uniform(-3, 4, 60), rng.uniform(18_500, 19_950, 60)]
    )
    start = np.stack(
        [
            rng.uniform(-0.9, 0.9, 120),
            rng.uniform(-3, 3, 120),
            rng.uniform(0.6, 2.5, 120),
        ]
    )
    eccentricity_sq = FLATTENING * (2 - FLATTENING)

    def derivative(state):
        latitude, _, azimuth = state
        curvature = np.sqrt(1 - eccentricity_sq * np.sin(latitude) ** 2)
        d_lon = np.sin(azimuth) * curvature / np.cos(latitude)
        return np.stack(
            [
                np.cos(azimuth) * curvature**3 / (1 - eccentricity_sq),
                d_lon,
                d_lon * np.sin(latitude),
            ]
        )

    end = start
    step = lengths_km / EQUATORIAL_RADIUS_KM / 3000
    for _ in range(3000):
        k1 = derivative(end)
        k2 = derivative(end + step / 2 * k1)
        k3 = derivative(end + step / 2 * k2)
        end = end + step / 6 * (k1 + 2 * k2 + 2 * k3 + derivative(end + step * k3))
    pairs = np.degrees(
        [start[0], start[1], end[0], (end[1] + np.pi) % (2 * np.pi) - np.pi]
    ).T
    assert distances(spark, pairs) == pytest.approx(lengths_km.tolist(), abs=2e-7)
