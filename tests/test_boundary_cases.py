"""Boundary condition tests for the complex reports, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from tests import brute_force
from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    registry,
    rows,
    make_trip,
)
from transitgraph.analysis import disruptions, service
from transitgraph.operators import patterns
from transitgraph.plans import track

DAY = date(2025, 3, 5)


@pytest.fixture
def world(spark, tmp_path):
    return lambda *trips, **tables: InputDataset.of(
        spark, tmp_path, stop_events=make_feed(*trips), **tables
    )


def make_trip_through(trip_id, *stations, **columns):
    """Build a trip that stops at the given stations at ten-minute intervals."""
    times = [f"08:{i}0" for i in range(len(stations))]
    return make_trip(trip_id, *zip(stations, times, times), **columns)


def test_link_serving_patterns_count_minimum_intermediate_stops(world):
    trips = (
        make_trip_through("local", 1, 2, None, 3),
        make_trip_through("fast", 3, 1),
        make_trip_through("faster", 3, 1),
        make_trip_through("twice", 2, 2),
    )
    result = world(*trips, service_points=registry("A", "B", "C")).run(
        track.link_serving_patterns
    )
    assert [(*row[:2], *row[3:]) for row in result] == [
        (1, 2, "local", 0),
        (1, 3, "faster", 0),
        (1, 3, "local", 2),
        (2, 2, "local", None),
        (2, 2, "twice", 0),
    ]


def test_day_changes_compare_with_previous_available_day(world):
    earlier = [(1, 2), (2, 3), (3, 4), (3, 4), (4, 5)]
    later = [(1, 2), (2, 3), (2, 3), (3, 4), (5, 4)]
    legs_by_day = {"28.2.2025": earlier, "5.3.2025": later}
    trips = [
        make_trip_through(f"T{n}", *pair, day=day)
        for day, pairs in legs_by_day.items()
        for n, pair in enumerate(pairs)
    ]
    assert world(*trips).run(service.network_day_changes) == [
        (DAY, 2, 3, 1, 2, "more"),
        (DAY, 3, 4, 2, 1, "fewer"),
        (DAY, 4, 5, 1, 0, "gone"),
        (DAY, 5, 4, 0, 1, "new"),
    ]


def make_delayed_leg(
    trip_id, origin, destination, departure_offset, arrival_offset, delay=180
):
    """Build a leg forecast to depart on time and arrive ``delay`` seconds late. Offsets are seconds after 08:00."""

    def format_time(seconds, pattern="%d.%m.%Y %H:%M:%S"):
        return f"{timestamp_at(seconds):{pattern}}"

    departure = format_time(departure_offset, "%H:%M")
    arrival = format_time(arrival_offset - delay, "%H:%M")
    from_stop, to_stop = make_trip(
        trip_id, (origin, None, departure), (destination, arrival, None)
    )
    return [
        from_stop | {"ab_prognose": format_time(departure_offset)},
        to_stop | {"an_prognose": format_time(arrival_offset)},
    ]


def timestamp_at(seconds):
    return datetime(2025, 3, 5, 8) + timedelta(seconds=seconds)


def test_edge_delays_use_nearest_rank_90th_percentile(world):
    ten_legs = [
        make_delayed_leg(f"a{n}", 1, 2, 30, 600 + 10 * n, delay=10 * n)
        for n in range(-1, 9)
    ]
    eleven_legs = [
        make_delayed_leg(f"b{n}", 2, 1, 0, 600 + n, delay=n) for n in range(11)
    ]
    result = world(
        *ten_legs,
        *eleven_legs,
        make_delayed_leg("ring", 3, 3, 0, 600),
        make_trip_through("untimed", 1, 2),
    ).run(disruptions.edge_delays)
    assert result == [(1, 2, 10, 35, 5, 70), (2, 1, 11, 5, 5, 9)]


def test_cancelled_stop_replaces_two_legs_with_direct_leg(world):
    first, skipped, last = make_trip_through("skips", 1, 2, 3)
    result = world(
        [first, skipped | {"faellt_aus_tf": True}, last],
        make_trip_through("runs", 1, 2, 4),
        make_trip_through("unknown", 5, 6, faellt_aus_tf=None),
        make_trip_through("bus", 7, 8, faellt_aus_tf=True, produkt_id="Bus"),
    ).run(disruptions.cancellation_impact)
    assert [row[1:] for row in result] == [
        (1, 2, 2, 1),
        (1, 3, 0, 1),
        (2, 3, 1, 0),
        (5, 6, 1, 0),
    ]


def test_delay_episodes_link_legs_departing_up_to_ten_minutes_after_arrival(world):
    result = world(
        make_delayed_leg("cause", 1, 2, 0, 600, delay=300),
        make_delayed_leg("at once", 2, 3, 600, 1200),
        make_delayed_leg("just in time", 2, 4, 1200, 1800),
        make_delayed_leg("too early", 2, 5, 599, 1200),
        make_delayed_leg("too late", 2, 6, 1201, 1800),
        make_delayed_leg("nearly on time", 2, 7, 900, 1199, delay=179),
    ).run(disruptions.delay_episodes)
    assert result == [
        (0, 3, 3, 4, timestamp_at(0), timestamp_at(1800), 300),
        (6, 1, 1, 2, timestamp_at(599), timestamp_at(1200), 180),
        (8, 1, 1, 2, timestamp_at(1201), timestamp_at(1800), 180),
    ]


def expected_episodes(dataset):
    forecasts = {
        row[0]: row[1:]
        for row in dataset.sql(
            "clean_stop_events", "ord, arrival_forecast, departure_forecast"
        )
    }
    late_legs = {}
    for (
        ord1,
        ord2,
        day,
        trip_id,
        origin,
        destination,
        departure,
        arrival,
        _,
    ) in dataset.sql("consecutive_legs"):
        dep_forecast = forecasts[ord1][1]
        arr_forecast = forecasts[ord2][0]
        if (
            origin != destination
            and all((departure, arrival, dep_forecast, arr_forecast))
            and arr_forecast - arrival >= timedelta(minutes=3)
        ):
            late_legs[ord1] = (
                ord2,
                (day, trip_id),
                origin,
                destination,
                dep_forecast,
                arr_forecast,
                (arr_forecast - arrival).total_seconds(),
            )

    def propagates_delay(a, b):
        return (
            late_legs[a][0] == b
            or late_legs[a][3] == late_legs[b][2]
            and 0 <= (late_legs[b][4] - late_legs[a][5]).total_seconds() <= 600
        )

    edges = [
        (a, b)
        for a, b in combinations(late_legs, 2)
        if propagates_delay(a, b) or propagates_delay(b, a)
    ]
    legs_by_episode = {}
    for node, episode, _ in brute_force.components(
        brute_force.build_undirected_graph(edges, nodes=late_legs)
    ):
        legs_by_episode.setdefault(episode, []).append(late_legs[node])
    for episode, legs in legs_by_episode.items():
        _, trips, origins, destinations, dep_forecast, arr_forecast, delays = zip(*legs)
        yield episode, len(legs), len(set(trips)), len({*origins, *destinations}), min(
            dep_forecast
        ), max(arr_forecast), int(max(delays))


def test_delay_episodes_match_brute_force_connected_components(world):
    rng, trips = Random(1), []
    for trip_number in range(200):
        (a, b, c), start = rng.sample(range(12), 3), 60 * rng.randrange(800)
        departure_a, arrival_b = make_delayed_leg(trip_number, a, b, start, start + 300)
        departure_b, arrival_c = make_delayed_leg(
            trip_number, b, c, start + 1200, start + 1500
        )
        stops = [
            departure_a,
            arrival_b
            | {name: departure_b[name] for name in ("abfahrtszeit", "ab_prognose")},
            arrival_c,
        ]
        trips.append(
            [
                stop | {"fahrt_bezeichner": f"T{trip_number}"}
                for stop in stops[: rng.choice([2, 3])]
            ]
        )
    dataset = world(*trips)
    expected = list(expected_episodes(dataset))
    assert max(row[2] for row in expected) > 4
    assert_same_rows(dataset.run(disruptions.delay_episodes), expected)
