"""Test semicolon-delimited I/O, input validation, materialization and the table store."""

from __future__ import annotations

import math
from datetime import date
from functools import partial
from itertools import cycle
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows, session_setting
from transitgraph import Railway
from transitgraph.session import run_concurrently
from transitgraph.sources.delimited import read_delimited, write_delimited
from transitgraph.sources.folders import Location
from transitgraph.sources.schemas import TABLES, MissingColumnError, to_ddl
from transitgraph.sources.scratch import checkpoint_folder, materialize_and_measure
from transitgraph.sources.store import StoredTable, TableStore

LINE_HEADER = "Name Haltestelle;Linie;KM;Linien Text;BPUIC"
VISITS = StoredTable("visits", "station bigint, day date", day_column="day")


def test_delimited_round_trip_preserves_values(spark, odd, tmp_path):
    points = odd.railway.table("service_points")
    write_delimited(points.repartition(3), Location(spark, str(tmp_path)), "points")
    assert_same_rows(
        rows(read_delimited(spark, str(tmp_path / "points"), "service_points")),
        rows(points),
        tolerance=0,
    )


@pytest.mark.parametrize("line_breaks", [[], ["\n", "a\r\nb", "\r", 'x\n"y"\n']])
def test_delimited_round_trip_preserves_special_characters_and_floats(
    spark, tmp_path, line_breaks
):
    texts = [
        '"',
        '""',
        '";"',
        "\\",
        '\\"',
        " ",
        "\t",
        "",
        None,
        "NA",
        "null",
        "#",
        "﻿",
        "a\0b",
        *line_breaks,
    ]
    numbers = cycle([math.inf, -0.0, 4e-4, 1e300, 0.1 + 0.2, None])
    records = [
        (n, text, text, text, text, next(numbers), 0.0, math.nan)
        for n, text in enumerate(texts)
    ]
    points = spark.createDataFrame(records, to_ddl(TABLES["service_points"])).coalesce(
        1
    )
    write_delimited(points, Location(spark, str(tmp_path)), "points")
    assert_same_rows(
        rows(read_delimited(spark, str(tmp_path / "points"), "service_points")),
        records,
        tolerance=0,
    )


def test_rows_are_ordered_by_file_name_and_line_regardless_of_splits(spark, tmp_path):
    for name, numbers in {
        "a [1].csv": range(50),
        "b.csv": range(50, 3000),
        "c%20ü.csv": range(3000, 3500),
    }.items():
        text = "\r\n".join(
            [f"\ufeff{LINE_HEADER}", *(f"x;1;0.5;y;{number}" for number in numbers)]
        )
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        points = rows(
            read_delimited(spark, str(tmp_path), "line_points").select("ord", "bpuic")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [number for _, number in points] == list(range(3500))


def test_missing_column_or_table_raises(spark, odd, tmp_path):
    (tmp_path / "line_points.csv").write_text(
        "Name Haltestelle;Linie;Linien Text;BPUIC\nx;1;y;2\n"
    )
    with pytest.raises(MissingColumnError, match="km"):
        Railway.open(spark, str(tmp_path)).table("line_points")
    with pytest.raises(MissingColumnError, match="bpuic"):
        Railway.of(
            spark, stop_events=odd.railway.table("stop_events").drop("bpuic")
        ).table("stop_events")
    with pytest.raises(FileNotFoundError, match="stop_events"):
        Railway.open(spark, str(tmp_path)).table("stop_events")


def test_reads_table_with_custom_file_name(spark, tmp_path):
    (tmp_path / "marks.txt").write_text(f"{LINE_HEADER}\nx;1;NA;y;2\n")
    railway = Railway.open(
        spark, str(tmp_path), file_names={"line_points": "marks.txt"}
    )
    assert rows(railway.table("line_points").drop("ord")) == [("x", "1", None, "y", 2)]


def test_unparseable_number_raises(spark, tmp_path):
    # The invalid kilometre value is synthetic test data.
    (tmp_path / "points.csv").write_text(f"{LINE_HEADER}\nx;1;far;y;2\n")
    with pytest.raises(
        SparkRuntimeException, match="column km holds a value that is no double: far"
    ):
        read_delimited(spark, str(tmp_path), "line_points").collect()


# Synthetic corruption: each case maps line numbers to functions that corrupt the line's fields.
CORRUPTION_CASES = {
    "unclosed quote": {10: lambda fields: [fields[0], '"open', *fields[2:]]},
    "two stray quotes": {
        10: lambda fields: [*fields[:-1], '"a'],
        14: lambda fields: [*fields[:-1], 'b"'],
    },
    "stray quotes on adjacent lines": {
        10: lambda fields: ['"a', *fields[1:]],
        11: lambda fields: ['b"', *fields[1:]],
    },
    "short line": {10: lambda fields: fields[:-1]},
    "long line": {10: lambda fields: [*fields, "more"]},
}


def write_corrupt_file(path, table, corruptions, count=300):
    """Write rows with their index in every non-boolean column and ``corruptions`` applied. Return the corrupt lines."""
    dtypes = {
        name: dtype
        for name, dtype in TABLES[table].items()
        if name not in ("ord", "file_date")
    }
    records = [
        ["false" if dtype == "boolean" else str(index) for dtype in dtypes.values()]
        for index in range(count)
    ]
    lines = [
        ";".join(corruptions.get(index, list)(fields))
        for index, fields in enumerate(records)
    ]
    path.write_text("\n".join([";".join(dtypes), *lines]))
    return [lines[index] for index in corruptions]


@pytest.mark.parametrize("damage", CORRUPTION_CASES.values(), ids=CORRUPTION_CASES)
def test_quarantines_corrupt_event_lines_and_keeps_valid_lines(spark, tmp_path, damage):
    corrupt_lines = write_corrupt_file(
        tmp_path / "stop_events.csv", "stop_events", damage
    )
    railway = Railway.open(spark, str(tmp_path))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        events = railway.table("stop_events")
    assert len(events.inputFiles()) > 3, "several tasks should have read the file"
    assert [row[1] for row in rows(events.select("ord", "bpuic"))] == [
        None if n in damage else n for n in range(300)
    ]
    quarantined = railway.quarantine.filter(
        "defect = 'shape' AND endswith(damaged_file, 'stop_events.csv')"
    )
    assert [
        row[1] for row in rows(quarantined.select("ord", "damaged_line"))
    ] == corrupt_lines


@pytest.mark.parametrize("damage", CORRUPTION_CASES.values(), ids=CORRUPTION_CASES)
def test_corrupt_lookup_line_raises(spark, tmp_path, damage):
    def assert_read_fails(table):
        write_corrupt_file(tmp_path / table, table, damage)
        with pytest.raises(SparkRuntimeException, match=f"{table} has a damaged line"):
            read_delimited(spark, str(tmp_path / table), table)

    run_concurrently(
        spark,
        *[
            partial(assert_read_fails, table)
            for table in ("service_points", "passenger_counts", "line_points")
        ],
    )


def test_preserves_multiline_field_after_unclosed_quote_and_across_splits(
    spark, tmp_path
):
    notice = "\n".join(["a long notice"] * 400)
    # The unclosed quote is synthetic test data.
    changes = {
        **CORRUPTION_CASES["unclosed quote"],
        12: lambda fields: [fields[0], f'"{notice}"', *fields[2:]],
    }
    write_corrupt_file(tmp_path / "events.csv", "stop_events", changes, count=14)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        events = read_delimited(spark, str(tmp_path), "stop_events")
    assert [row[1] for row in rows(events.select("ord", "fahrt_bezeichner"))][9:] == [
        "9",
        None,
        "11",
        notice,
        "13",
    ]


def test_materialized_rows_are_independent_of_source_and_cache(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(10).write.parquet(path)
    materialized, total = materialize_and_measure(spark.read.parquet(path), "sum(id)")
    spark.range(0).write.parquet(path, mode="overwrite")
    spark.catalog.clearCache()
    assert (total, materialized.count()) == (45, 10)
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_folder(spark).path


def test_cluster_requires_shared_checkpoint_directory():
    cluster = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster)


def make_visits_df(spark, *records):
    values = ", ".join(
        f"({station}L, DATE'2025-03-0{day}')" for station, day in records
    )
    return spark.sql(f"VALUES {values}").toDF("station", "day")


def test_store_step_commits_atomically(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with TableStore(folder).step("first") as step:
        step.append(VISITS, make_visits_df(spark, (1, 1), (2, 2)))
    with pytest.raises(InterruptedError), TableStore(folder).step("stopped") as step:
        step.replace(VISITS, make_visits_df(spark, (9, 1)))
        raise InterruptedError
    with TableStore(folder).step("second") as step:
        step.replace(VISITS, make_visits_df(spark, (3, 2)))

    store = TableStore(folder)
    assert store.applied == ["first", "second"]
    assert rows(store.read(VISITS)) == [(1, date(2025, 3, 1)), (3, date(2025, 3, 2))]
    assert rows(store.read(VISITS, ["2025-03-02", "2025-03-09"])) == [
        (3, date(2025, 3, 2))
    ]


def test_store_deletes_only_superseded_directories_from_current_run(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with TableStore(folder).step("earlier run") as step:
        step.replace(VISITS, make_visits_df(spark, (0, 1)))
    (previous_run_dir,) = (tmp_path / "visits").iterdir()
    store = TableStore(folder)
    for station in range(1, 5):
        with store.step(str(station)) as step:
            step.replace(VISITS, make_visits_df(spark, (station, 1)))
    assert previous_run_dir.exists() and len(list((tmp_path / "visits").iterdir())) == 3


def test_deltas_are_appended_until_compaction_threshold(spark, tmp_path):
    counts = StoredTable("counts", "station bigint, trains bigint")

    def sum_deltas(deltas):
        return deltas.groupBy("station").agg(F.sum("trains").alias("trains"))

    store = TableStore(Location(spark, str(tmp_path)))
    row_counts = []
    for step_id in range(10):
        with store.step(str(step_id)) as step:
            step.accumulate(
                counts, spark.sql("SELECT 1L AS station, 2L AS trains"), sum_deltas
            )
        row_counts.append(store.read(counts).count())
    assert row_counts == [1, 2, 3, 4, 5, 6, 7, 8, 1, 2]
    assert rows(sum_deltas(store.read(counts))) == [(1, 20)]


def test_store_rejects_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        TableStore(Location(spark, str(tmp_path))) for _ in range(2)
    )
    with first_writer.step("one"):
        pass
    with pytest.raises(FileExistsError), second_writer.step("other"):
        pass
