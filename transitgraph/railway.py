"""Lazy, cached access to a set of input tables and the datasets derived from them."""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.operators import cleaning, distances, edges, patches, stations
from transitgraph.operators.edges import PAIR
from transitgraph.operators.rides import ride_totals, rides
from transitgraph.operators.shortcuts import shortcuts
from transitgraph.operators.trips import (
    TRIP,
    Trips,
    TripSizes,
    collapse_identical_trips,
    merge_runs_by_route,
    trip_sizes,
)
from transitgraph.operators.validity import PERIOD, History, valid_on_sql, with_period
from transitgraph.sources.delimited import DAMAGE_COLUMNS, read_delimited
from transitgraph.sources.folders import Location
from transitgraph.sources.schemas import CORRECTION_TABLES, conform_to_schema
from transitgraph.sources.scratch import materialize, stage

log = logging.getLogger(__name__)

TableLoader = Callable[[str], DataFrame | None]


def _derived(build: Callable[[Railway], Any]) -> property:
    """Create a thread-safe cached property that is computed once, on first access."""
    return property(
        lambda self: self._once(build.__name__, lambda: build(self)), doc=build.__doc__
    )


def _busiest_station(calls: DataFrame) -> int | None:
    busiest = (
        calls.filter("bpuic IS NOT NULL")
        .groupBy("bpuic")
        .count()
        .orderBy(F.desc("count"), "bpuic")
        .first()
    )
    return busiest.bpuic if busiest else None


class Railway:
    """Stop events with their lookup and correction tables, and the graphs derived from them.

    Each table is built on first access and reads only the inputs it needs. Event-scale tables stay lazy.
    Aggregated tables are checkpointed, so jobs that share a ``Railway`` reuse the results.
    """

    # Grouping columns for the registry and all downstream tables. Each group gets its own graph.
    by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, loader: TableLoader):
        self.spark = spark
        self._loader = loader
        self._built: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._alterations: tuple[str, ...] = ()

    def _once(self, cache_key: str, build: Callable[[], Any]) -> Any:
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._built:
                self._built[cache_key] = build()
            return self._built[cache_key]

    def _load(self, table: str) -> DataFrame | None:
        return self._once(f"input {table}", lambda: self._loader(table))

    @_derived
    def typed_events(self) -> DataFrame | None:
        """The stop events if they were supplied already parsed rather than as raw text, otherwise None."""
        df = self._load("stop_events")
        is_typed = df is not None and {*cleaning.EVENT_COLUMNS, "defect"} <= set(
            df.columns
        )
        return cleaning.with_feed_columns(df) if is_typed else None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        null_tokens: Sequence[str] = (),
        file_names: Mapping[str, str] | None = None,
    ) -> Railway:
        """Open a folder of input tables, or return ``source`` unchanged if it is already a ``Railway``.

        Tables are read from ``<table>.parquet`` or semicolon-delimited ``<table>.csv``; each may be a file or a folder.
        ``file_names`` overrides the name per table. ``null_tokens`` lists the strings to read as null in CSV files.
        """
        if isinstance(source, Railway):
            return source
        folder, file_names = Location(spark, str(source)), file_names or {}

        def read_file(name: str, table: str) -> DataFrame:
            if name.endswith(".parquet"):
                return spark.read.parquet((folder / name).path)
            return read_delimited(spark, (folder / name).path, table, null_tokens)

        def load_table(table: str) -> DataFrame | None:
            default_names = (
                name
                for name in (f"{table}.parquet", f"{table}.csv")
                if (folder / name).exists()
            )
            name = file_names.get(table) or next(default_names, None)
            return read_file(name, table) if name else None

        return cls(spark, load_table)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Railway:
        """Build from DataFrames passed by table name. The stop events may be the typed output of the ingest jobs."""
        return cls(spark, tables.get)

    def with_tables(self, **tables: DataFrame) -> Railway:
        """Return a new ``Railway`` with the given input tables replaced."""
        return Railway(
            self.spark,
            lambda table: tables[table] if table in tables else self._load(table),
        )

    def with_trips(self, trips: Trips, alteration: str | None = None) -> Railway:
        """Return a new ``Railway`` that uses the given trips, e.g. stored ones, instead of deriving them from events.

        If they differ from the derived trips, pass an ``alteration`` label so that the fingerprints differ too.
        """
        railway = self.with_tables()
        railway._built = {
            key: value
            for key, value in self._built.copy().items()
            if key.startswith("checksums")
        }
        railway._built["trips"] = trips
        railway._alterations = (
            (*self._alterations, alteration) if alteration else self._alterations
        )
        return railway

    def with_corrections(self, **tables: DataFrame) -> Railway:
        """Like ``with_tables``, but reuse the trips, which edge patches, overrides and line points do not affect."""
        railway = self.with_tables(**tables)
        railway._built = {
            key: value
            for key, value in self._built.copy().items()
            if key in ("runs", "daily_runs")
        }
        railway._built["trips"], railway._alterations = self.trips, self._alterations
        return railway

    def table(self, name: str, optional_cols: Sequence[str] = ()) -> DataFrame:
        """Load an input table with its declared columns and ``optional_cols``. A missing correction table is empty."""
        df = (
            self.typed_events
            if name == "stop_events" and self.typed_events
            else self._load(name)
        )
        if df is None:
            if name not in CORRECTION_TABLES:
                raise FileNotFoundError(f"the input has no table {name}")
            log.warning(
                "the input has no table %s, so none of these corrections apply", name
            )
            df = self.spark.range(0).selectExpr(
                *[f"NULL AS {column}" for column in CORRECTION_TABLES[name]]
            )
        return conform_to_schema(df, name, optional_cols)

    def corrections(self, name: str) -> DataFrame:
        """Load a table of edge patches or overrides, including the ``by`` grouping columns."""
        return self.table(name)

    def fingerprint(self, *tables: str) -> str:
        """Compute a content hash of the given input tables, independent of file layout and partitioning."""
        checksums = [
            self._once(f"checksums {table}", partial(self._checksums, table))
            for table in tables
        ]
        return hashlib.sha256(
            repr([*checksums, *self._alterations]).encode()
        ).hexdigest()

    def _checksums(self, table: str) -> tuple:
        df = self.table(table, (*DAMAGE_COLUMNS, *PERIOD))
        row_hash = F.xxhash64(
            *[expr for name in df.columns for expr in (F.isnull(name), F.col(name))]
        )
        return tuple(
            df.agg(
                F.count("*"), F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 40))
            ).first()
        )

    @_derived
    def patches(self) -> DataFrame:
        return self.corrections("edge_patches")

    @_derived
    def registry(self) -> DataFrame:
        return stations.registry(self.table("service_points"))

    @_derived
    def traffic(self) -> DataFrame:
        """The latest passenger counts for each station."""
        return stations.latest_traffic(self.table("passenger_counts"))

    @_derived
    def stations(self) -> DataFrame:
        """The registry enriched with passenger counts."""
        return stations.attach_traffic(self.registry, self.traffic)

    def nodes_of(self, graph_edges: DataFrame) -> DataFrame:
        """Return a graph's nodes: the registered stations among its edge endpoints, with elevation overrides."""
        endpoints = stations.filter_endpoint_stations(
            self.stations, graph_edges, self.by
        )
        return patches.apply_overrides(
            endpoints, self.corrections("elevation_overrides"), "elevation"
        )

    @_derived
    def events(self) -> DataFrame:
        """The parsed stop events, including ``source_file`` if present."""
        return self.typed_events or cleaning.parse_events(
            self.table("stop_events", ["source_file"])
        )

    @_derived
    def quarantine(self) -> DataFrame:
        """Corrupt records and events with an unparseable day or scheduled time, in raw form with their ``defect``."""
        malformed = cleaning.malformed_events(self.table("stop_events", DAMAGE_COLUMNS))
        if "damaged_line" not in malformed.columns:
            return malformed
        return malformed.withColumn(
            "defect", F.expr("if(damaged_line IS NULL, defect, 'shape')")
        )

    def with_aliases(self, events: DataFrame) -> DataFrame:
        return cleaning.merge_aliases(events, self.table("station_aliases", PERIOD))

    @_derived
    def calls(self) -> DataFrame:
        """The calls of running passenger trains, with satellite stops merged into their main stations."""
        return self.with_aliases(cleaning.train_calls(self.events))

    @_derived
    def named_calls(self) -> DataFrame:
        return cleaning.attach_station_names(self.calls, self.registry)

    @_derived
    def hub(self) -> int | None:
        """The station with the most calls, with ties broken by smallest id; None if there are no calls."""
        return _busiest_station(self.calls)

    def hub_and_schedules(self) -> tuple[int | None, Trips]:
        """Return the ``hub`` and the trips, with at least their stations and scheduled times, in a single feed scan."""
        if "hub" in self._built or "trips" in self._built:
            return self.hub, self.trips
        calls = stage(
            self.calls.select("ord", *TRIP, "bpuic", "arrival", "departure"),
            compact=True,
        )
        return _busiest_station(calls), Trips.of(calls)

    @_derived
    def _trip_sizes(self) -> TripSizes:
        """Trip sizes computed from two raw columns, which is much cheaper than cleaning the events first."""
        return trip_sizes(
            self.table("stop_events"), day="betriebstag", trip_id="fahrt_bezeichner"
        )

    def trips_of(self, events: DataFrame, layers: Sequence[str] = ()) -> Trips:
        """Group any subset of this railway's events into trips."""
        return Trips.split(events, self._trip_sizes, layers)

    @_derived
    def trips(self) -> Trips:
        return self.trips_of(self.calls)

    def pack_trips(self) -> Trips:
        """Group the calls by trip once and reuse the result for all subsequent runs and rides."""
        return self._once("packed trips", lambda: self.trips.packed())

    @property
    def _trips_at_hand(self) -> Trips:
        return self._built.get("packed trips") or self.trips

    @_derived
    def day_count(self) -> int:
        """The number of distinct service days with trips."""
        trips = self.pack_trips()
        days = trips.arrays.select("service_day")
        return (
            (
                days
                if trips.long is None
                else days.union(trips.long.select("service_day"))
            )
            .distinct()
            .count()
        )

    @_derived
    def runs(self) -> Trips:
        """The trips, with identical ones collapsed across all service days."""
        return collapse_identical_trips(self._trips_at_hand)

    @_derived
    def daily_runs(self) -> Trips:
        """The trips, with identical ones collapsed within each service day."""
        return collapse_identical_trips(self._trips_at_hand, by=["service_day"])

    @_derived
    def leg_totals(self) -> DataFrame:
        """Edge totals of all legs, with station names and a flag for edges ``excluded`` by a patch."""
        named_totals = stations.attach_names(
            edges.leg_totals(self.runs, self.by), self.registry, self.by
        )
        return materialize(
            patches.EXCLUDE.mark(named_totals, self.patches, "excluded", self.by)
        )

    @_derived
    def ride_totals(self) -> DataFrame:
        """Edge totals of all rides, before patches."""
        return materialize(ride_totals(self.runs, self.by))

    @_derived
    def ride_loops(self) -> DataFrame:
        """The self-loops in ``ride_totals``, with station names. These are the only ride edges patches can match."""
        return stations.attach_names(
            self.ride_totals.filter(patches.LOOP.scope), self.registry, self.by
        )

    @_derived
    def _kept_leg_totals(self) -> DataFrame:
        return self.leg_totals.filter("NOT excluded")

    @_derived
    def stops_edges(self) -> DataFrame:
        """The next-stop graph: a train calls at the first station and next at the second."""
        return edges.weighted_edges(self._kept_leg_totals, self.by)

    @_derived
    def changes_edges(self) -> DataFrame:
        """The direct-ride graph: a train calls at the first station and later at the second."""
        patched_totals = patches.LOOP.apply_unnamed(
            self.ride_totals, self.registry, self.patches, self.by
        )
        return edges.weighted_edges(patched_totals, self.by)

    @_derived
    def temporal_edges(self) -> DataFrame:
        """The temporal graph: one edge per ride."""
        return rides(self._trips_at_hand).select(
            "service_day", *PAIR, "start", "duration"
        )

    @_derived
    def served(self) -> DataFrame:
        """The registry entries of the stations in the next-stop graph. They are the nodes of the track graph."""
        return materialize(
            stations.filter_endpoint_stations(
                self.registry, self._kept_leg_totals, self.by
            )
        )

    @_derived
    def candidate_links(self) -> DataFrame:
        """The next-stop graph as unordered pairs of registered stations."""
        return edges.undirected(self._kept_leg_totals, self.by)

    @_derived
    def shortcuts(self) -> DataFrame:
        return materialize(
            shortcuts(
                self.candidate_links, merge_runs_by_route(self.runs, self.by), self.by
            )
        )

    @_derived
    def observed_links(self) -> DataFrame:
        """The candidate links excluding shortcuts, before patches."""
        return self.candidate_links.join(self.shortcuts, [*self.by, *PAIR], "left_anti")

    @_derived
    def track_links(self) -> DataFrame:
        """Adjacent station pairs after manual removals and additions, with their ``origin``. May contain duplicates."""
        link_keys = (*self.by, *PAIR)
        observed = patches.REMOVE.apply(self.observed_links, self.patches, self.by)
        added = patches.added_links(self.patches, self.served, self.by).selectExpr(
            *link_keys, "'added' AS origin"
        )
        return materialize(
            observed.selectExpr(*link_keys, "'observed' AS origin").unionByName(added)
        )

    @_derived
    def line_segments(self) -> DataFrame:
        return distances.line_segments(self.table("line_points"), self.served, self.by)

    @_derived
    def track_distances(self) -> DataFrame:
        return distances.track_distances(self.line_segments, self.by)

    @_derived
    def stations_edges(self) -> DataFrame:
        """The track links with their geodesic and track distances."""
        links = self.track_links
        overrides = self.corrections("distance_overrides")
        return materialize(
            distances.measure_links(
                links, self.served, self.track_distances, overrides, self.by
            )
        )

    @_derived
    def track_graph(self) -> DataFrame:
        """The deduplicated track links, excluding self-loops."""
        return (
            self.track_links.filter("bpuic1 != bpuic2")
            .select(*self.by, *PAIR)
            .distinct()
        )

    @_derived
    def measured_track_graph(self) -> DataFrame:
        """The track graph with each link's ``length`` in decimetres, or null if unknown."""
        links = self.stations_edges.filter("bpuic1 != bpuic2")
        return materialize(
            links.select(
                *self.by, *PAIR, distances.link_length().alias("length")
            ).distinct()
        )


class DailyRailway(Railway):
    """A railway with one graph per service day, each built with the registry and the corrections valid on that day."""

    by = ("service_day",)

    def __init__(self, railway: Railway):
        super().__init__(railway.spark, railway._load)
        self._undated = railway
        self.history = History.of(
            stations.registry(self.table("service_point_history"), *PERIOD), "bpuic"
        )

    @property
    def trips(self) -> Trips:
        return self._undated.trips

    def pack_trips(self) -> Trips:
        return self._once("packed trips", self._undated.pack_trips)

    @property
    def runs(self) -> Trips:
        return self._undated.daily_runs

    @_derived
    def registry(self) -> DataFrame:
        """The registry entries as of each service day, for the stations served on that day."""
        return self.history.as_of(self.runs.calls, "service_day")

    @_derived
    def _days(self) -> list[int]:
        return self.runs.calls.agg(F.collect_set(F.unix_date("service_day"))).first()[0]

    def corrections(self, name: str) -> DataFrame:
        """Explode each correction to one row per valid service day, as it may match on one and be stale on another."""
        service_day = F.explode(
            F.transform(F.lit(self._days).cast("array<int>"), F.date_from_unix_date)
        )
        daily_corrections = with_period(self.table(name, PERIOD)).withColumn(
            "service_day", service_day
        )
        return daily_corrections.filter(valid_on_sql("service_day")).drop(*PERIOD)

    def fingerprint(self, *tables: str) -> str:
        return self._undated.fingerprint(
            *[
                name.replace("service_points", "service_point_history")
                for name in tables
            ]
        )

    @_derived
    def named_calls(self) -> DataFrame:
        joined = self.history.select("station_name").attach(
            self.calls, "service_day", spread_by="ord"
        )
        return joined.withColumn("stop_name", F.coalesce("stop_name", "station_name"))


Source = str | Railway
