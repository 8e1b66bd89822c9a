"""Test that streaming jobs match their batch results despite out-of-order events and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.support import rows, write_table
from transitgraph.sources.folders import Location
from transitgraph.sources.store import StoredTable, TableStore
from transitgraph.streaming import calls, trips


def test_day_partitions_are_compacted_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("transitgraph.sources.store._EARLIEST_COMPACTION", 2)
    store = TableStore(Location(spark, str(tmp_path)))
    table = StoredTable("sums", "day date, n bigint", "day")

    def sum_deltas(deltas):
        return deltas.groupBy("day").sum("n").toDF("day", "n")

    for num_days in (2, 1, 1):
        with store.step("add") as step:
            step.accumulate(
                table,
                spark.range(num_days).selectExpr(
                    "DATE'2026-01-01' + int(id) AS day", "1L AS n"
                ),
                sum_deltas,
            )
    assert [n for _, n in rows(store.read(table))] == [3, 1]
