"""Test the rules for building edges from events, using cases small enough to verify by hand.

All cases share one feed, and each uses its own range of station IDs.
"""

from __future__ import annotations

import pytest

from tests.support import InputDataset, make_feed, rows, make_trip
from transitgraph.sources.swiss import swiss_corrections


def make_regular_trip(trip_id, *stations, **columns):
    """Build a trip with departures ten minutes apart from 08:00 and a nine-minute travel time per leg."""
    last = len(stations) - 1
    stops = [
        (
            station,
            f"08:{10 * n - 1:02d}" if n else None,
            f"08:{10 * n:02d}" if n < last else None,
        )
        for n, station in enumerate(stations)
    ]
    return make_trip(trip_id, *stops, **columns)


def make_trips_with_total_minutes(first_station, total_minutes, num_trips):
    arrivals = [
        total_minutes // num_trips + (n < total_minutes % num_trips)
        for n in range(num_trips)
    ]
    return [
        make_trip(
            f"{first_station}:{n}",
            (first_station, None, "08:00"),
            (first_station + 1, f"08:{arrival:02d}", None),
        )
        for n, arrival in enumerate(arrivals)
    ]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    a, b, c = make_regular_trip("out of turn", 11, 12, 13)
    before, cancelled, unknown, after = make_regular_trip("skipping", 31, 32, 33, 34)
    events = make_feed(
        [b, a, c],
        make_trip(
            "tied", (22, None, "08:00"), (21, "08:00", "08:00"), (23, "08:05", None)
        ),
        [
            before,
            {**cancelled, "faellt_aus_tf": True},
            {**unknown, "faellt_aus_tf": None},
            after,
        ],
        make_regular_trip(None, 41, 42),
        make_regular_trip("gap", 43, None, 44),
        make_regular_trip("daily", 45),
        make_regular_trip("daily", 46, day="06.03.2025"),
        make_regular_trip("abroad", 51, 59, 52),
        make_regular_trip("timed", 61, 62),
        make_trip("untimed", (61, None, "08:00"), (62, None, None)),
        *make_trips_with_total_minutes(71, 17, 8),
        *make_trips_with_total_minutes(73, 89, 40),
        *make_trips_with_total_minutes(75, 107, 40),
        make_regular_trip("shuttle", 81, 82, 81, 82),
        make_regular_trip("ring", 91, 92, 93, 91),
        *[
            make_regular_trip(str(pair), *pair)
            for pair in ((94, 95), (95, 96), (94, 96))
        ],
        make_regular_trip("patched", 101, 102, 103, 104),
        make_regular_trip("excluded", 111, 112),
    )
    patches = [
        ("loop", 81, 81),
        ("remove", 102, 101),
        ("remove", 101, 104),
        ("add", 102, 103),
        ("exclude", 111, 112),
    ]
    return InputDataset.of(
        spark,
        tmp_path_factory.mktemp("rules"),
        stop_events=events,
        # Station names sort in the reverse order of their IDs.
        service_points=[
            {"number": n, "designationofficial": str(999 - n)}
            for n in range(120)
            if n != 59
        ],
        edge_patches=[
            {"patch_kind": kind, "name1": str(999 - a), "name2": str(999 - b)}
            for kind, a, b in patches
        ],
        distance_overrides=[
            {"bpuic1": 104, "bpuic2": 103, "distance_exact": 1.23456},
            {"bpuic1": 102, "bpuic2": 103, "distance_exact": 9.0},
        ],
    )


@pytest.fixture(scope="module")
def case(world):
    """Return a function that filters a railway table to the ten station IDs starting at ``first_id``."""
    names = (
        "stops_edges",
        "changes_edges",
        "stations_edges",
        "temporal_edges",
        "shortcuts",
        "served",
    )
    tables = {
        name: rows(getattr(world.railway, name).drop("service_day")) for name in names
    }
    return lambda name, first_id: [
        row for row in tables[name] if first_id <= row[0] < first_id + 10
    ]


def test_legs_use_time_order_while_rides_and_shortcuts_use_feed_order(case):
    assert case("stops_edges", 10) == [(11, 12, 1, 9), (12, 13, 1, 9)]
    assert case("changes_edges", 10) == [
        (11, 13, 1, 19),
        (12, 11, 1, None),
        (12, 13, 1, 9),
    ]
    assert case("shortcuts", 10) == [(13, 12, 1)]


def test_feed_order_breaks_ties_and_terminus_sorts_last(case):
    assert case("stops_edges", 20) == [(21, 23, 1, 5), (22, 21, 1, 0)]


def test_legs_skip_stops_with_true_or_null_cancellation_flag(case):
    assert case("stops_edges", 30) == [(31, 34, 1, 29)]


def test_no_legs_for_null_trip_ids_different_days_or_null_stations(case):
    assert case("stops_edges", 40) == []
    assert case("changes_edges", 40) == [(43, 44, 1, 19)]


def test_unregistered_stop_has_next_stop_edges_but_no_track_links(case):
    assert case("stops_edges", 50) == [(51, 59, 1, 9), (59, 52, 1, 9)]
    assert case("stations_edges", 50) == []


def test_mean_duration_is_null_if_any_time_is_missing(case):
    assert case("stops_edges", 60) == [(61, 62, 2, None)]


def test_means_are_rounded_by_binary_float_value(case):
    assert [row[3] for row in case("stops_edges", 70)] == [2.12, 2.23, 2.67]


def test_counts_repeated_connections_and_removes_only_listed_self_loops(case):
    assert [row[:3] for row in case("stops_edges", 80)] == [(81, 82, 2), (82, 81, 1)]
    assert [row[:3] for row in case("changes_edges", 80)] == [
        (81, 82, 3),
        (82, 81, 1),
        (82, 82, 1),
    ]
    assert (81, 81, 480, 19) in case("temporal_edges", 80)


def test_cycles_and_multi_trip_paths_produce_no_shortcuts(case):
    assert case("shortcuts", 90) == []
    assert len(case("stations_edges", 90)) == 6


def test_added_links_are_not_deduplicated_and_overrides_require_name_order(case):
    assert case("stations_edges", 100) == [
        (103, 102, None, None),
        (103, 102, None, None),
        (104, 103, None, 1.23456),
    ]


def test_exclusion_affects_only_next_stop_edges_and_nodes(case):
    assert case("stops_edges", 110) == case("served", 110) == []
    assert case("changes_edges", 110) == [(111, 112, 1, 9)]


def test_swiss_corrections_resolve_station_aliases(spark, tmp_path):
    events = make_feed(
        make_trip("T", (1, None, "08:00"), haltestellen_name="Lugano FLP"),
        make_trip("T", (2, "08:05", None)),
    )
    railway = InputDataset.of(spark, tmp_path, stop_events=events).railway.with_tables(
        **swiss_corrections(spark)
    )
    assert rows(railway.stops_edges) == [(8505300, 2, 1, 5)]
