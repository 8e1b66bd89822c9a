"""Helpers for building input datasets and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from transitgraph import Railway
from transitgraph.operators import trips
from transitgraph.sources.schemas import TABLES
from transitgraph.sql import build_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def write_table(path: Path, table_name: str, records: Sequence[dict]) -> None:
    """Write records to Parquet using the input table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLES[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


class InputDataset:
    """A directory of input tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.railway = Railway.open(spark, self.folder)
        self._started: dict[Callable, Future] = {}
        self._database = duckdb.connect()
        for table_name in (
            name for name in TABLES if (folder / f"{name}.parquet").exists()
        ):
            self._database.sql(
                f"CREATE VIEW {table_name} AS FROM '{folder / table_name}.parquet'"
            )

    @classmethod
    def of(
        cls, spark: SparkSession, folder: Path, **tables: Sequence[dict]
    ) -> InputDataset:
        """Create a dataset from the given tables. All other tables are written empty."""
        folder.mkdir(exist_ok=True)
        for table_name in TABLES:
            write_table(
                folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
            )
        return cls(spark, folder)

    @contextmanager
    def running(self, jobs: Iterable[Callable]) -> Iterator[None]:
        """Precompute job results concurrently, since a single job on tiny input leaves most cores idle."""
        pool = ThreadPoolExecutor(4)
        self._started = {job: pool.submit(self._compute, job) for job in jobs}
        try:
            yield
        finally:
            pool.shutdown(cancel_futures=True)
            self._started = {}

    def result(self, job: Callable, *args, **kwargs) -> pa.Table:
        if job in self._started and not args and not kwargs:
            return self._started[job].result()
        return self._compute(job, *args, **kwargs)

    def _compute(self, job: Callable, *args, **kwargs) -> pa.Table:
        return job(self.spark, self.railway, *args, **kwargs).toArrow()

    def run(self, job: Callable, *args, **kwargs) -> list[tuple]:
        """Return a job's result as sorted tuples."""
        return sorted(_to_tuples(self.result(job, *args, **kwargs)), key=_sort_key)

    def sql(self, name: str, columns: str = "*") -> list[tuple]:
        """Run the named library SQL statement in DuckDB and return its rows."""
        return self.query(f"SELECT {columns} FROM ({build_statement(name)})")

    def query(self, statement: str) -> list[tuple]:
        return self._database.sql(statement).fetchall()

    def assert_matches(self, result: DataFrame | pa.Table, name: str) -> None:
        """Assert that column names, types and rows match the output of the named SQL statement."""
        actual = result if isinstance(result, pa.Table) else result.toArrow()
        expected = self._database.sql(build_statement(name)).to_arrow_table()
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        unmatched = self._database.sql(
            "FROM actual EXCEPT ALL FROM expected"
        ).fetchall()
        if unmatched or actual.num_rows != expected.num_rows:
            assert_same_rows(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def spy_on(monkeypatch: pytest.MonkeyPatch, target: object, name: str) -> list[tuple]:
    """Patch a function with a spy and return a list that records each subsequent call as ``(*args, result)``."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((*args, result))
        return result

    monkeypatch.setattr(target, name, spy)
    return calls


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_trip(
    trip_id: str | None, *stops: tuple, day: str = "05.03.2025", **columns
) -> list[dict]:
    """Build a train's raw stop events from ``(station, arrival, departure)``, with times such as ``08:05`` or None."""
    return [
        {
            "betriebstag": day,
            "fahrt_bezeichner": trip_id,
            "produkt_id": "Zug",
            "faellt_aus_tf": False,
            "bpuic": station,
            "ankunftszeit": arrival and f"{day} {arrival}",
            "abfahrtszeit": departure and f"{day} {departure}",
            **columns,
        }
        for station, arrival, departure in stops
    ]


def make_feed(*trip_events: Sequence[dict]) -> list[dict]:
    """Concatenate the trips' events into one feed, numbered in input order."""
    events = [event for events in trip_events for event in events]
    return [
        {"ord": i, "file_date": date(2025, 3, 5), **event}
        for i, event in enumerate(events)
    ]


def registry(*names: str) -> list[dict]:
    """Build service point records numbered from 1."""
    return [
        {"number": number, "designationofficial": name}
        for number, name in enumerate(names, start=1)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:+025.5f}" if type(value) in (int, float) else repr(value)
        for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
