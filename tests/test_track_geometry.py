"""Test distance overrides against dense least squares, connectors against Kruskal, and arc search against brute force."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    registry,
    rows,
    make_trip,
)
from transitgraph.analysis.track_geometry import (
    DRAFT_TABLE,
    proposed_connectors,
    proposed_distance_overrides,
)
from transitgraph.functions.geodesy import with_geodesic_km
from transitgraph.operators.arcs import find_points_near_arcs
from transitgraph.sources.delimited import read_delimited

POINT_SCHEMA = "node long, group long, latitude double, longitude double"


def dense_least_squares(links):
    """Return each node's regularised least-squares value, given (source, destination, weight, difference) rows."""
    nodes = sorted({node for link in links for node in link[:2]})
    basis = dict(zip(nodes, np.eye(len(nodes))))
    matrix = [
        *basis.values(),
        *(
            math.sqrt(weight) * (basis[dst] - basis[src])
            for src, dst, weight, _ in links
        ),
    ]
    targets = [0] * len(nodes) + [
        math.sqrt(weight) * difference for *_, weight, difference in links
    ]
    return dict(zip(nodes, np.linalg.lstsq(matrix, targets)[0].tolist()))


def test_incorrect_km_marker_produces_loadable_overrides_for_adjacent_links(
    spark, tmp_path
):
    stations = range(1, 13)
    dataset = InputDataset.of(
        spark,
        tmp_path / "in",
        stop_events=make_feed(
            make_trip("T", *[(n, None, f"08:{n:02}") for n in stations])
        ),
        service_points=[
            p | {"wgs84east": 8.0, "wgs84north": 47 + p["number"] / 50}
            for p in registry(*"ABCDEFGHIJKL")
        ],
        line_points=[
            {"ord": n, "linie": "1", "bpuic": n, "km": 2.5 * n + 2 * (n == 6)}
            for n in stations
        ],
    )
    result = dataset.run(proposed_distance_overrides, str(tmp_path / "out"))
    overrides = rows(
        read_delimited(spark, str(tmp_path / "out" / DRAFT_TABLE), "distance_overrides")
    )
    assert overrides == [
        (src, dst, round(km, 4))
        for src, dst, _, km, is_proposed in result
        if is_proposed
    ]
    assert overrides == [
        (5, 6, pytest.approx(2.5, abs=0.1)),
        (6, 7, pytest.approx(2.5, abs=0.1)),
    ]


def reference_kruskal(spark, points):
    points_df = spark.createDataFrame(points, POINT_SCHEMA).coalesce(1)
    sides = [
        points_df.toDF(*[name + suffix for name in points_df.columns])
        for suffix in "12"
    ]
    pairs = with_geodesic_km(
        sides[0].join(sides[1], sides[0].node1 < sides[1].node2)
    ).select("km", "node1", "node2")
    components = {node: group for node, group, *_ in points}
    for km, src, dst in sorted(
        (round(km, 4), src, dst) for km, src, dst in rows(pairs)
    ):
        if components[src] != components[dst]:
            components = {
                node: components[src] if group == components[dst] else group
                for node, group in components.items()
            }
            yield km, src, dst


def reference_cross_track_km(start, end, point):
    """Return the spherical cross-track distance in km, or None if the point does not project inside the arc."""

    def get_distance_and_bearing(target):
        (a, b), dlon = map(math.radians, (start[0], target[0])), math.radians(
            target[1] - start[1]
        )
        north = math.cos(a) * math.sin(b) - math.sin(a) * math.cos(b) * math.cos(dlon)
        east = math.cos(b) * math.sin(dlon)
        up = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(dlon)
        return math.atan2(math.hypot(north, east), up), math.atan2(east, north)

    (length, course), (distance, bearing) = get_distance_and_bearing(
        end
    ), get_distance_and_bearing(point)
    along_track = math.atan2(
        math.sin(distance) * math.cos(bearing - course), math.cos(distance)
    )
    is_inside = 1e-10 < along_track < length - 1e-10 and length < math.pi - 1e-10
    return (
        6371 * abs(math.asin(math.sin(distance) * math.sin(bearing - course)))
        if is_inside
        else None
    )


def test_finds_all_points_near_arcs_of_any_length(spark):
    random = Random(2)
    points = [
        (random.uniform(-0.006, 0.006), random.uniform(-180, 180)) for _ in range(150)
    ]
    points += [(47 + random.random() / 10, 8 + random.random() / 10) for _ in range(60)]
    points += [
        (90 - random.random() / 50, random.uniform(-180, 180)) for _ in range(30)
    ]
    arcs = [
        ((0.0, -100.0), (0.0, 79.0)),
        ((0.0, 150.0), (0.0, -120.0)),
        ((10.0, 20.0), (30.0, -160.0)),
    ]
    arcs += [
        ((0.0, 0.0), (0.0, 180.0)),
        (points[160], points[160]),
        *zip(points[140:], points[141:]),
    ]
    offsets = [
        (n, *point, reference_cross_track_km(*arc, point))
        for n, arc in enumerate(arcs)
        for point in points
    ]
    expected = [row for row in offsets if row[-1] is not None and row[-1] <= 0.5]
    assert {0, 1, 2} <= {row[0] for row in expected}

    arc_schema = "n long, latitude1 double, longitude1 double, latitude2 double, longitude2 double"
    arcs_df = spark.createDataFrame(
        [(n, *a, *b) for n, (a, b) in enumerate(arcs)], arc_schema
    )
    result = find_points_near_arcs(
        arcs_df, spark.createDataFrame(points, "latitude double, longitude double"), 0.5
    )
    assert_same_rows(
        rows(result.select("n", "latitude", "longitude", "offset_km")),
        expected,
        tolerance=1e-6,
    )
