"""Streaming jobs that clean, deduplicate and aggregate station calls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.times import seconds_between
from transitgraph.operators.cleaning import CALL_COLUMNS, malformed_events, parse_events
from transitgraph.operators.trips import repartition_by_row_count
from transitgraph.railway import Railway
from transitgraph.sources.folders import Location
from transitgraph.sources.scratch import briefly_staged, unsorted_writes
from transitgraph.sources.store import Transaction, StoredTable
from transitgraph.streaming.batches import apply_batches

DELAY_THRESHOLD_SECONDS = 180

CALL_REPORTS = StoredTable(
    "call_reports",
    """ord bigint, service_day date, trip_id string, bpuic bigint, arrival timestamp_ntz, departure timestamp_ntz,
    cancelled boolean, arrival_forecast timestamp_ntz, departure_forecast timestamp_ntz, reports bigint""",
    day_column="service_day",
)
DEPARTURE_WINDOWS = StoredTable(
    "departure_windows",
    "bpuic bigint, window_start timestamp_ntz, departures bigint, delayed bigint, max_delay bigint, window_day date",
    day_column="window_day",
)


def stream_clean_stop_events(
    events: DataFrame, lookups: Railway, output: str
) -> DataFrame:
    """Clean and enrich stop events as they arrive, appending each call to ``calls`` exactly once.

    Events with an unparseable service day or scheduled time are appended to ``quarantine``.
    """
    spark = events.sparkSession
    folder = Location(spark, output)
    calls = lookups.with_tables(stop_events=events).named_calls.select(
        *CALL_COLUMNS, "file_date"
    )
    writers = {
        "calls": calls.writeStream.partitionBy("service_day"),
        "quarantine": malformed_events(events).writeStream,
    }
    queries = []
    try:
        with unsorted_writes(spark):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", (folder / "_checkpoint" / name).path
                )
                queries.append(
                    writer.trigger(availableNow=True).start(
                        (folder / name).path, format="parquet"
                    )
                )
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return (
        spark.read.schema(calls.schema)
        .parquet((folder / "calls").path)
        .select(*calls.columns)
    )


def stream_latest_call_reports(events: DataFrame, output: str) -> DataFrame:
    """Deduplicate repeated and revised reports in a stream, keeping the latest per call for all transport products."""
    call_keys = ("service_day", "trip_id", "bpuic", "arrival", "departure")
    latest_cols = [
        F.max_by(name, "ord").alias(name)
        for name in ("cancelled", "arrival_forecast", "departure_forecast")
    ]
    reports = parse_events(events).filter(
        "readable AND trip_id IS NOT NULL AND bpuic IS NOT NULL"
    )

    def merge_reports(df: DataFrame) -> DataFrame:
        calls = df.groupBy(*call_keys).agg(
            F.max("ord").alias("ord"), *latest_cols, F.sum("reports").alias("reports")
        )
        return calls.select(*CALL_REPORTS.columns)

    return _aggregate_incrementally(
        reports.withColumn("reports", F.lit(1)),
        output,
        CALL_REPORTS,
        merge_reports,
        call_keys,
    )


def stream_station_departures(
    events: DataFrame, lookups: Railway, output: str
) -> DataFrame:
    """Count departures and delays per station in one-hour sliding windows with a 30-minute slide."""
    calls = lookups.with_tables(stop_events=events).calls.dropna(
        subset=["bpuic", "departure"]
    )
    delay = seconds_between(F.col("departure"), F.col("departure_forecast"))
    windowed_df = calls.select(
        "bpuic", delay.alias("delay"), F.window("departure", "60 minutes", "30 minutes")
    )
    departures = windowed_df.selectExpr(
        "bpuic",
        "window.start AS window_start",
        "date(window.start) AS window_day",
        "1 AS departures",
        f"if(delay >= {DELAY_THRESHOLD_SECONDS}, 1, 0) AS delayed",
        "delay AS max_delay",
    )
    window_keys = ("bpuic", "window_start", "window_day")

    def merge_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(*window_keys).agg(
            F.sum("departures").alias("departures"),
            F.sum("delayed").alias("delayed"),
            F.max("max_delay").alias("max_delay"),
        )

    return _aggregate_incrementally(
        departures, output, DEPARTURE_WINDOWS, merge_stats, window_keys
    ).drop("window_day")


def _aggregate_incrementally(
    stream: DataFrame,
    output: str,
    table: StoredTable,
    merge_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Append each micro-batch's partial aggregates to a periodically compacted table and return the merged result.

    Rows are repartitioned by ``keys`` first because the keys have high cardinality, so map-side aggregation would
    hold most of each task's input in memory.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return merge_fn(repartition_by_row_count(df, keys))

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with briefly_staged(batch_df) as staged_df:
            txn.accumulate(table, staged_df, aggregate)

    return aggregate(
        apply_batches(stream.select(*table.columns), output, append_batch).read(table)
    )
