"""Tests for the daily graphs with corrections that have a validity period or track station renames."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    registry,
    rows,
    make_trip,
)
from transitgraph.operators.validity import History
from transitgraph.railway import DailyRailway

VALIDITY_SCHEMA = "valid_from date, valid_to date"


def day(number):
    return None if number is None else date(2026, 1, 1) + timedelta(days=number)


def versions_as_of(versions, as_of):
    return [
        version[:-2]
        for version in versions
        if (version[-2] or as_of) <= as_of <= (version[-1] or as_of)
    ]


@pytest.fixture(scope="module")
def renamed(spark, tmp_path_factory):
    """Build a dataset with a trip from A via B to C on two days. B is renamed to Beta on the second day."""
    stops = (1, None, "08:00"), (2, "08:05", "08:06"), (3, "08:10", None)
    a, b, c = registry("A", "B", "C")
    history = [
        a,
        b | {"valid_to": day(0)},
        b | {"designationofficial": "Beta", "valid_from": day(1)},
        c,
    ]
    return InputDataset.of(
        spark,
        tmp_path_factory.mktemp("renamed"),
        stop_events=make_feed(
            *[make_trip("T", *stops, day=f"{n}.1.2026") for n in (1, 2)]
        ),
        service_point_history=history,
        edge_patches=[{"patch_kind": "exclude", "name1": "A", "name2": "B"}],
        elevation_overrides=[{"station_name": "Beta", "elevation": 7.0}],
    )


def test_correction_applies_only_within_validity_period(spark, renamed):
    patches = [("exclude", "A", "B", day(1)), ("exclude", "A", "Beta", day(1))]
    overrides = [
        (bpuic1, bpuic2, 9.0, None, day(0)) for bpuic1, bpuic2 in ((1, 2), (2, 3))
    ]
    railway = renamed.railway.with_corrections(
        edge_patches=spark.createDataFrame(
            patches, "patch_kind string, name1 string, name2 string, valid_from date"
        ),
        distance_overrides=spark.createDataFrame(
            overrides,
            f"bpuic1 int, bpuic2 int, distance_exact double, {VALIDITY_SCHEMA}",
        ),
    )
    edges_df = DailyRailway(railway).stations_edges.drop("distance_geodesic")
    assert rows(edges_df) == [
        (day(0), 1, 2, 9.0),
        (day(0), 2, 3, 9.0),
        (day(1), 2, 3, None),
    ]


def test_follow_renames_matches_per_day_name_lookup(spark):
    rng, versions = Random(0), []
    for key in range(12):
        for start, stop in pairwise([None, *sorted(rng.sample(range(20), 6)), None]):
            name = rng.choices([f"{key}a", f"{key}b", "shared", None], [8, 4, 1, 2])[0]
            versions += (
                [(key, name, day(start), day(None if stop is None else stop - 1))]
                if name
                else []
            )
    names = sorted({version[1] for version in versions}) + ["unknown", None]
    periods = [(None, None), (day(5), None), (day(3), day(11))]
    patches = [(*rng.choices(names, k=2), *rng.choice(periods)) for _ in range(80)] * 2

    history = History.of(
        spark.createDataFrame(versions, f"key long, name string, {VALIDITY_SCHEMA}"),
        "key",
    ).merged()
    resolved_patches = history.follow_renames(
        spark.createDataFrame(patches, f"a string, b string, {VALIDITY_SCHEMA}"),
        "name",
        "a",
        "b",
    )
    merged = rows(history.versions)
    resolved_patches = rows(resolved_patches)
    exclusive_ends = {
        (key, name, valid_to + timedelta(days=1))
        for key, name, _, valid_to in merged
        if valid_to
    }
    assert len(merged) < len(versions) and not exclusive_ends & {
        version[:3] for version in merged
    }
    keys_by_name = {
        name: {version[0] for version in versions if version[1] == name}
        for name in names
    }
    for as_of in map(day, range(-1, 22)):
        name_by_key = dict(versions_as_of(versions, as_of))
        resolved_names = {
            name: name_by_key.get(min(keys), "closed") if len(keys) == 1 else name
            for name, keys in keys_by_name.items()
        }
        expected = [
            (resolved_names[a], resolved_names[b])
            for a, b in versions_as_of(patches, as_of)
        ]
        assert dict(versions_as_of(merged, as_of)) == name_by_key
        assert_same_rows(
            versions_as_of(resolved_patches, as_of),
            [pair for pair in expected if "closed" not in pair],
        )
