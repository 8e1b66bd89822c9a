"""Tests for the versioned registry: period validation, snapshot conversion and as-of alias lookups."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from tests.invented import ABROAD, DAYS, generate_tables, station_id, station_name
from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    rows,
    session_setting,
    make_trip,
)
from transitgraph.operators.validity import (
    History,
    InvalidPeriodError,
    versions_from_snapshots,
)
from transitgraph.sources.delimited import read_export
from transitgraph.sources.folders import Location
from transitgraph.streaming.batches import read_event_stream
from transitgraph.streaming.calls import stream_clean_stop_events

VERSION_SCHEMA = "key long, name string, valid_from date, valid_to date"


def day(offset):
    return None if offset is None else date(2026, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize(
    "periods",
    [
        [(1, 5), (5, 9)],
        [(None, 2), (None, 1)],
        [(1, None), (7, 8)],
        [(1, 9), (3, 4)],
        [(2, 2)] * 2,
        [(4, 3)],
    ],
)
def test_rejects_overlapping_or_inverted_periods(spark, periods):
    versions = [
        (6, "sound", None, None),
        *[(7, "x", day(start), day(end)) for start, end in periods],
    ]
    with pytest.raises(InvalidPeriodError, match="key 7"):
        History.of(spark.createDataFrame(versions, VERSION_SCHEMA), "key")


def test_converts_snapshots_to_versions(spark):
    snapshots = {
        0: {1: "A", 2: None, 3: "C"},
        10: {1: "B", 2: None, 4: "D"},
        20: {1: "A", 2: None, 3: "C", 4: "D"},
    }
    records = [
        (key, name, day(offset))
        for offset, names in snapshots.items()
        for key, name in names.items()
    ]
    versions_df = versions_from_snapshots(
        spark.createDataFrame(records * 2, "key long, name string, on date"), "on"
    )
    expected = [
        (1, "A", None, 9),
        (1, "B", 10, 19),
        (1, "A", 20, None),
        (2, None, None, None),
    ]
    expected += [(3, "C", None, 9), (3, "C", 20, None), (4, "D", 10, None)]
    assert_same_rows(
        rows(versions_df),
        [(key, name, day(start), day(end)) for key, name, start, end in expected],
    )


def test_alias_applies_only_within_validity_period_in_batch_and_streaming(
    spark, tmp_path
):
    events = make_feed(
        *[
            make_trip(
                "T", (9, None, "08:00"), day=f"{n}.1.2026", haltestellen_name="Siding"
            )
            for n in (1, 2, 3, 4)
        ]
    )
    dataset = InputDataset.of(spark, tmp_path, stop_events=events)
    aliases = [("Siding", 1, "Old", None, day(1)), ("Siding", 2, "New", day(3), None)]
    schema = "alias_name string, bpuic long, station_name string, valid_from date, valid_to date"
    railway = dataset.railway.with_tables(
        station_aliases=spark.createDataFrame(aliases, schema)
    )
    stream = read_event_stream(spark, f"{tmp_path}/stop_events.*")
    for stop_events_df in (
        railway.calls,
        stream_clean_stop_events(stream, railway, str(tmp_path / "out")),
    ):
        assert rows(stop_events_df.select("ord", "bpuic")) == list(
            enumerate([1, 1, 9, 2])
        )
