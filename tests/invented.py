"""Generate a small random rail dataset. All names and malformed values are synthetic test data."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

HUB, SATELLITE, ABROAD = 1, 40, 99
# A Friday, the Sunday of the DST transition and the following Monday.
DAYS = (date(2026, 3, 27), date(2026, 3, 29), date(2026, 3, 30))

TWO_WAY_ROUTES = (
    (HUB, 2, 3, 4, 5, 6, 7, ABROAD),
    (HUB, 4, 7),
    (HUB, 8, 9, 10, 5),
    (SATELLITE, 11, 12, 13, 14),
    (HUB, 12, 14),
    (HUB, 15, 16),
    (HUB, 17, 18, 19, HUB),
    (9, 20, 21, 13),
    (3, 22),
    (4, 22),
    (23, 24, 25, 26, 23),
    (23, 25),
    (27, 28, 29),
    (27, 29),
)
ONE_WAY_ROUTES = ((16, 30, 31), (31, 32, 33, 31), (34, 2))

_EDGE_CASE_NAMES = {
    2: 'Au; "Ost"',
    3: "Zell ",
    8: "Über",
    9: "Twin",
    20: "Twin",
    15: "NA",
    21: "Two\nlines",
    # These two names sort in opposite orders by code point and by UTF-16 code unit.
    30: "\U0001d504u",
    31: "\ufb01eld",
}


def station_id(station: int) -> int:
    """Return an id that exceeds 32 bits and sorts differently from both route order and name order."""
    return 4_100_000_000_000 + station * 37 % 101


def station_name(station: int) -> str:
    return _EDGE_CASE_NAMES.get(station, f"Halt {station * 7 % 43}")


def generate_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    events = _generate_stop_events(random)
    points = _generate_service_points(random)
    return {
        "stop_events": events,
        "service_points": points,
        "service_point_history": _generate_service_point_history(points),
        "passenger_counts": _generate_passenger_counts(random),
        "line_points": _generate_line_points(random),
        "feed_lines": _generate_feed_lines(),
        "station_aliases": [
            {
                "alias_name": station_name(SATELLITE),
                "bpuic": station_id(HUB),
                "station_name": "Main",
            },
            {
                "alias_name": "Main",
                "bpuic": station_id(5),
                "station_name": "never chained",
            },
        ],
        "edge_patches": _generate_edge_patches(),
        "elevation_overrides": [
            {"station_name": "Twin", "elevation": 441.0},
            {"station_name": "Nowhere", "elevation": 1.0},
        ],
        "distance_overrides": [
            {"bpuic1": station_id(src), "bpuic2": station_id(dst), "distance_exact": km}
            for a, b, km in (
                (3, 4, 9.87654),
                (3, 22, 5.0),
                (4, 22, 5.0),
                (HUB, 15, -1.0),
                (11, 12, math.inf),
            )
            for src, dst in ((a, b), (b, a))
        ],
    }


def _generate_stop_events(random: Random) -> list[dict]:
    routes = [
        *TWO_WAY_ROUTES,
        *(route[::-1] for route in TWO_WAY_ROUTES),
        *ONE_WAY_ROUTES,
    ]
    events = []
    for day in DAYS:
        for route_idx, route in enumerate(routes):
            for trip_idx, start_minute in enumerate(
                (random.randrange(110, 150), 470 + random.randrange(60), 560, 1425)
            ):
                trip_id = random.choices(
                    [f"{route_idx}:{trip_idx}", None, ""], [60, 1, 1]
                )[0]
                events += _generate_trip(
                    random, day, trip_id, route, start_minute, careless=27 in route
                )
        events += [
            event
            for _ in range(8)
            for event in _generate_trip(
                random, day, "placeholder", (35, 36, 37), 700, True
            )
        ]
        events += _generate_trip(random, day, "single", (38,), 600, careless=False)
    events.sort(
        key=lambda event: event["file_date"]
        + timedelta(days=random.choice([0] * 400 + [-2]))
    )
    return [
        {**event, "ord": 10**11 * (i // 500) + i - 50} for i, event in enumerate(events)
    ]


def _generate_trip(
    random: Random,
    day: date,
    trip_id: str | None,
    route: tuple,
    start_minute: int,
    careless: bool,
) -> list[dict]:
    midnight = datetime.combine(day, datetime.min.time())
    product = random.choices(
        ["Zug", None, "", "Bus", "BUS", "Zug "], [40, 2, 1, 2, 1, 1]
    )[0]
    line = random.choices(["S1", "IC", None, "", "ATZ"], [10, 10, 2, 1, 1])[0]
    events, minute = [], start_minute
    for stop_idx, station in enumerate(route):
        arrival = midnight + timedelta(minutes=minute) if stop_idx else None
        minute += random.choice([0, 1, 1, 3])
        departure = (
            midnight + timedelta(minutes=minute) if stop_idx < len(route) - 1 else None
        )
        minute += random.choices([4, 7, 0, -3], [20, 8, 1, 3 * careless])[0]
        event = {
            "file_date": day + timedelta(days=random.choice([0, 0, 1, 3]) * careless),
            "betriebstag": random.choice(
                [f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"]
            ),
            "fahrt_bezeichner": trip_id,
            "produkt_id": product,
            "linien_text": line,
            "faellt_aus_tf": random.choices([False, True, None], [60, 1, 1])[0],
            "bpuic": (
                None if careless and random.random() < 0.1 else station_id(station)
            ),
            "haltestellen_name": _random_stop_name(random, station),
            "ankunftszeit": _format_scheduled_time(random, arrival),
            "an_prognose": _random_forecast_time(random, arrival),
            "abfahrtszeit": _format_scheduled_time(random, departure),
            "ab_prognose": _random_forecast_time(random, departure),
        }
        if random.random() < 0.02:
            column = random.choice(["betriebstag", "ankunftszeit", "abfahrtszeit"])
            event[column] = random.choice(
                ["31.02.2026", " 27.03.2026 08:00", "27.03.2026 24:00", "--:--"]
            )
        if random.random() < 0.01:
            event[random.choice(["betriebstag", "ankunftszeit"])] = random.choice(
                [None, ""]
            )
        events.append(event)
        if random.random() < 0.03:
            events.append(
                {**event, "ab_prognose": _random_forecast_time(random, departure)}
            )
    return events


def _random_stop_name(random: Random, station: int) -> str | None:
    name = station_name(station)
    variants = [
        name,
        None,
        "",
        name.upper(),
        f" {name}",
        name.replace("Ü", "U\u0308"),
        "Replacement bus",
    ]
    return (
        name
        if station == SATELLITE
        else random.choices(variants, [40, 1, 1, 1, 1, 4, 1])[0]
    )


def _format_scheduled_time(random: Random, scheduled: datetime | None) -> str | None:
    if scheduled is None:
        return None
    return random.choice(
        [
            f"{scheduled:%d.%m.%Y %H:%M}",
            f"{scheduled.day}.{scheduled.month}.{scheduled.year} {scheduled.hour}:{scheduled:%M}",
        ]
    )


def _random_forecast_time(random: Random, scheduled: datetime | None) -> str | None:
    forecast = (
        scheduled
        and f"{scheduled + timedelta(seconds=30 * random.randrange(-2, 14)):%d.%m.%Y %H:%M:%S}"
    )
    return random.choices([forecast, None, "", "soon"], [30, 3, 1, 1])[0]


def _generate_service_points(random: Random) -> list[dict]:
    points = {
        station: {
            "number": station_id(station),
            "designationofficial": station_name(station),
            "cantonname": random.choice(["West", "East", "east", "", None]),
            "municipalityname": random.choice([" padded ", "back\\slash", "#1", None]),
            "businessorganisationdescriptionen": random.choice(
                ["Rail One", 'Rail "Two"; Ltd', None]
            ),
            "wgs84east": 8 + random.random() / 50,
            "wgs84north": 47 + random.random() / 50,
            "height": random.choices(
                [random.uniform(300, 900), None, math.nan], [10, 1, 1]
            )[0],
        }
        for station in range(1, 42)
    }
    points[6].update(wgs84north=None)
    points[10].update(wgs84east=47.0, wgs84north=8.0)
    points[16].update(wgs84north=95.0)
    points[18].update(
        wgs84east=points[17]["wgs84east"], wgs84north=points[17]["wgs84north"]
    )
    points[23].update(wgs84east=179.9995, wgs84north=10.0)
    points[24].update(wgs84east=-179.9995, wgs84north=10.0)
    points[25].update(wgs84east=20.0, wgs84north=89.9995)
    points[26].update(wgs84east=-150.0, wgs84north=89.9995)
    return list(points.values())


def _generate_service_point_history(points: list[dict]) -> list[dict]:
    """Generate a history in which stations are renamed, moved, closed or opened on day two and revert on day three."""
    changes = {
        20: {"designationofficial": "Aa, a twin no more"},
        34: {"designationofficial": "No longer excluded"},
        12: {"designationofficial": station_name(14)},
        4: {"designationofficial": "Zz", "wgs84north": 47.5},
        16: {"wgs84north": 47.1},
    }
    changes = {station_id(station): values for station, values in changes.items()}
    before = {"valid_to": DAYS[1] - timedelta(days=1)}
    after = {"valid_from": DAYS[2]}
    during = {"valid_from": DAYS[1], "valid_to": DAYS[1]}
    retained = [
        point | changes.get(point["number"], {})
        for point in points
        if point["number"] != station_id(3)
    ]
    new_point = points[0] | {
        "number": station_id(ABROAD),
        "designationofficial": "Border",
    }
    return [point | period for point in points for period in (before, after)] + [
        p | during for p in (*retained, new_point)
    ]


def _generate_passenger_counts(random: Random) -> list[dict]:
    raw_counts = [
        "12’300",
        " 5’000 ",
        "4’999",
        "800",
        "0",
        "<50",
        "1'200",
        "k. A.",
        "",
        None,
        "9" * 19,
    ]
    return [
        {
            "ord": 500 - i,
            "uic": random.choice([None, *map(station_id, range(1, 46))]),
            "jahr_annee_anno": random.choice([2019, 2023, 2023, 2025, None]),
            "dtv_tjm_tgm": random.choice(raw_counts),
            "dwv_tmjo_tfm": random.choice(raw_counts),
            "dnwv_tmjno_tmgnl": random.choice(raw_counts),
        }
        for i in range(120)
    ]


def _generate_line_points(random: Random) -> list[dict]:
    points = []
    for route_idx, route in enumerate([*TWO_WAY_ROUTES[:8], TWO_WAY_ROUTES[0]]):
        km = -2.5
        for station in [route[0], 77, *route[1:], route[-1]]:
            km += random.choice([0, 1.25, 2.00005, 3.5, 3.5])
            km_marker = random.choices([km, None, math.nan, math.inf], [30, 1, 1, 1])[0]
            line = random.choices([str(route_idx), None], [30, 1])[0]
            points.append(
                {"linie": line, "km": km_marker, "bpuic": station_id(station)}
            )
    random.shuffle(points)
    invalid_markers = (11, 1.0), (12, 12.5), (13, 2.3)
    points += [
        {"linie": "mismarked", "km": km, "bpuic": station_id(station)}
        for station, km in invalid_markers
    ]
    return [{**point, "ord": i} for i, point in enumerate(points)]


def _generate_edge_patches() -> list[dict]:
    patches = {
        "exclude": [(34, 2), (34, 2), (8, 9), (7, 14)],
        "loop": [(HUB, 2), (9, 9), (39, 39)],
        "remove": [(16, 30), (HUB, 4)],
        "add": [(14, 7), (14, 7), (2, 3), (5, 5), (9, 2), (39, 2), (HUB, 12)],
        "Add": [(2, 4)],
    }
    return [
        {"patch_kind": kind, "name1": station_name(src), "name2": station_name(dst)}
        for kind, pairs in patches.items()
        for src, dst in pairs
    ]


def _generate_feed_lines() -> list[dict]:
    files = {
        "plain.csv": [
            "\ufeffBETRIEBSTAG;BPUIC;FAELLT_AUS_TF;HALTESTELLEN_NAME;ABFAHRTSZEIT;AB_PROGNOSE",
            "27.03.2026;41;false;Au;27.03.2026 08:00;27.03.2026 08:00:30",
            "27.03.2026;41;false;Au;27.03.2026 08:00;27.03.2026 08:00:30",
            '"29.3.2026";"42";TRUE;"Au; ""Ost""";29.3.2026 2:30;soon',
            '27.03.2026;NA;"NA";"";;',
            "",
            " ",
            "27.03.2026;41;false;Au;8 o'clock;",
            "someday;4x;false;Au;;",
            "someday;41;false;Au;;",
            "27.03.2026;41;yes;Au;;",
            '27.03.2026;41;false;A"u;;',
            '27.03.2026;41;false;"Au" ;;',
            "27.03.2026;41;false;Au;",
            '27.03.2026;41;false;"' + 'long ""remark"";' * 3000 + '";;',
        ],
        "shuffled.csv": [
            'NOTE;"BPUIC";betriebstag;BETRIEBSTAG;BPUIC',
            "x;7;ignored;30.03.2026;8",
            "x;7;;30.03.2026;8;",
        ],
        "broken.csv": ['BETRIEBSTAG;"BPUIC', "27.03.2026;41"],
        "headless.csv": ["", "27.03.2026", "27.03.2026;41"],
        "bare.csv": ["BETRIEBSTAG"],
    }
    return [
        {
            "ord": line_idx * len(files) + file_idx,
            "source_file": filename,
            "raw_line": line,
        }
        for file_idx, (filename, lines) in enumerate(files.items())
        for line_idx, line in enumerate(lines)
    ]
