"""Update graphs incrementally as batches of events arrive, without a full rebuild.

Stored calls are partitioned by service day. Each batch reads back only the affected trips and updates each edge by
the delta between those trips with and without the new calls, so there is no cutoff for late-arriving calls.
Only the deltas are written. Edges are aggregated and patched on read, so patches can change at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitgraph.operators.edges import PAIR, TOTALS, sum_totals, with_mean_duration
from transitgraph.operators.lookups import join_lookup
from transitgraph.operators.patches import LOOP, Removal
from transitgraph.operators.rides import ride_subtotals
from transitgraph.operators.stations import attach_names
from transitgraph.operators.trips import TRIP, Trips, collapse_identical_trips
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize, output_folder
from transitgraph.sources.store import Transaction, StoredTable, TableStore

CALLS = StoredTable(
    "calls",
    "ord bigint, trip_id string, bpuic bigint, arrival timestamp_ntz, departure timestamp_ntz, service_day date",
    day_column="service_day",
)
EDGE_SCHEMA = "bpuic1 bigint, bpuic2 bigint, num_connections bigint, timed_connections bigint, total_minutes bigint"
RIDE_EDGES = StoredTable("edges", f"{EDGE_SCHEMA}, first_day date, last_day date")
DELIVERED_CALLS = StoredTable(
    "calls",
    f"{CALLS.schema}, file_date date, source_file string, first_ord bigint",
    day_column="service_day",
)
MERGED_DELIVERIES = StoredTable(
    "merged",
    "file_date date, events bigint, checksum bigint, last_ord bigint, step_no bigint",
)

_FILE_KEYS = ["file_date", "source_file"]


def add_calls(
    txn: Transaction, calls: DataFrame, table: StoredTable = CALLS
) -> DataFrame:
    """Append new calls and return all calls of the affected trips, with the new ones flagged by ``is_new``."""
    new_calls, days = txn.append(table, calls.filter("trip_id IS NOT NULL"))
    # Only calls for already stored days can match existing trips. They are few, so the stored days need no shuffle.
    overlapping_days = sorted(set(days) & set(txn.store.days(table)))
    late_trips = materialize(
        new_calls.filter(F.col("service_day").isin(overlapping_days))
        .select(*TRIP)
        .distinct()
    )
    stored = txn.store.read(table, overlapping_days).join(
        late_trips, list(TRIP), "left_semi"
    )
    return new_calls.withColumn("is_new", F.lit(True)).unionByName(
        materialize(stored).withColumn("is_new", F.lit(False))
    )


def signed_trip_deltas(calls: DataFrame) -> DataFrame:
    """Emit the trips from ``add_calls`` in their current state with ``weight`` 1 and their previous state with -1."""
    return calls.withColumn(
        "weight", F.expr("explode(if(is_new, array(1), array(1, -1)))")
    )


def net_totals(changes: DataFrame, *extras: Column) -> DataFrame:
    """Sum changes to edge totals, dropping pairs whose changes net to zero."""
    return sum_totals(changes, (), *extras).filter(
        " OR ".join(f"{name} != 0" for name in TOTALS)
    )


def as_patched_edges(
    totals: DataFrame, railway: Railway, removal: Removal
) -> DataFrame:
    """Apply removal patches to the edge totals and add ``avg_duration``."""
    return with_mean_duration(
        removal.apply(attach_names(totals, railway.registry), railway.patches)
    )


def merge_daily_deliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally merge the unprocessed events of each daily delivery into a stored direct-ride graph.

    A late file for an already merged date is merged exactly once. Events are identified by ``source_file`` if present,
    otherwise by ``ord``. Merged events are never retracted. Returns the graph, with the first and last service day of
    each edge's rides.
    """
    railway = Railway.open(spark, source)
    store = TableStore(output_folder(spark, output, "deliveries"))
    merged_dates = set(store.applied)
    for delivery in _find_unmerged_deliveries(
        railway.table("stop_events", ["source_file"]), store
    ):
        _merge_delivery(
            store, railway, delivery, is_late=str(delivery.file_date) in merged_dates
        )
    edges = as_patched_edges(_net_rides(store.read(RIDE_EDGES)), railway, LOOP)
    return edges.select(
        *PAIR, "num_connections", "avg_duration", "first_day", "last_day"
    )


def _find_unmerged_deliveries(events: DataFrame, store: TableStore) -> list[Row]:
    """Return the deliveries that are new or have changed since they were merged, sorted by date."""
    merged = (
        {
            row.file_date: row
            for row in store.read(MERGED_DELIVERIES).orderBy("step_no").collect()
        }
        if store.steps
        else {}
    )
    is_merged = F.col("file_date").isin(*merged)
    deliveries = _summarise_deliveries(
        events.filter(F.isnull("file_date") | ~is_merged)
    )
    if merged:
        # Both checks use Parquet footer statistics, so merged files are rescanned only if data arrived late.
        late_events = events.filter(
            is_merged & (F.col("ord") > max(row.last_ord for row in merged.values()))
        )
        if (
            events.count() != sum(row.events for row in [*merged.values(), *deliveries])
            or not late_events.isEmpty()
        ):
            deliveries = _summarise_deliveries(events)
    if any(row.lacks_date for row in deliveries):
        raise ValueError(
            "every stop event needs a file_date; semicolon files carry it in their name, as YYYY-MM-DD"
        )
    merged_fingerprints = {row[:3] for row in merged.values()}
    return sorted(
        row
        for row in deliveries
        if row.file_date and row[:3] not in merged_fingerprints
    )


def _summarise_deliveries(events: DataFrame) -> list[Row]:
    id_col = "source_file" if "source_file" in events.columns else "ord"
    summaries = events.groupBy("file_date").agg(
        F.count("*").alias("events"),
        F.sum(F.shiftright(F.xxhash64(id_col), 40)).alias("checksum"),
        F.max("ord").alias("last_ord"),
        F.expr("any(file_date IS NULL AND betriebstag IS NOT NULL) AS lacks_date"),
    )
    return summaries.collect()


def _merge_delivery(
    store: TableStore, railway: Railway, delivery: Row, is_late: bool
) -> None:
    calls = railway.calls.filter(F.col("file_date") == delivery.file_date)
    has_source_file = "source_file" in calls.columns
    if has_source_file:
        calls = join_lookup(
            calls, _first_ords(railway, [delivery]), _FILE_KEYS, spread_by="ord"
        )
    else:
        calls = calls.selectExpr(
            "*", "string(NULL) AS source_file", "bigint(NULL) AS first_ord"
        )
    if is_late:
        calls = materialize(calls.select(*DELIVERED_CALLS.columns))
        dedup_keys = _FILE_KEYS if has_source_file else ["ord"]
        stored = store.read(DELIVERED_CALLS, DELIVERED_CALLS.days_of(calls))
        calls = calls.join(
            stored.select(*dedup_keys).distinct(), dedup_keys, "left_anti"
        )

    with store.step(str(delivery.file_date)) as txn:
        calls = add_calls(txn, calls, DELIVERED_CALLS)
        calls = _renumber_calls(calls, railway) if has_source_file else calls
        changes = ride_subtotals(
            collapse_identical_trips(
                Trips.of(signed_trip_deltas(calls)), by=["service_day"]
            )
        )
        changes = changes.selectExpr(
            *PAIR, *TOTALS, "service_day AS first_day", "service_day AS last_day"
        )
        txn.accumulate(RIDE_EDGES, changes, _net_rides)
        record = railway.spark.range(1, numPartitions=1).select(
            *map(F.lit, (*delivery[:4], store.steps))
        )
        txn.append(
            MERGED_DELIVERIES,
            record.toDF(*MERGED_DELIVERIES.columns).to(
                StructType.fromDDL(MERGED_DELIVERIES.schema)
            ),
        )


def _first_ords(railway: Railway, deliveries: list[Row]) -> DataFrame:
    events = railway.events.filter(
        F.col("file_date").isin(*[row.file_date for row in deliveries])
    )
    return materialize(events.groupBy(*_FILE_KEYS).agg(F.min("ord").alias("first_ord")))


def _renumber_calls(calls: DataFrame, railway: Railway) -> DataFrame:
    """Recompute ``ord`` for stored calls. Files are numbered in name order, so a late file shifts those after it."""
    offsets = _first_ords(railway, calls.select("file_date").distinct().collect()).toDF(
        *_FILE_KEYS, "present_ord"
    )
    joined = join_lookup(calls, offsets, _FILE_KEYS, spread_by="ord")
    return joined.withColumn(
        "ord", F.expr("ord + coalesce(present_ord - first_ord, 0)")
    ).select(*calls.columns)


def _net_rides(changes: DataFrame) -> DataFrame:
    return net_totals(
        changes,
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
