"""Parse and clean raw stop events into calls.

A *call* is a stop of a non-cancelled passenger train whose service day and scheduled times can be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.parsing import (
    blank_to_null,
    parse_date_from_file_name,
    format_feed_time,
    matches_day_pattern,
    matches_minute_pattern,
    parse_day,
    parse_minute,
    parse_second,
)
from transitgraph.operators.lookups import join_lookup
from transitgraph.operators.validity import PERIOD, History

# The feed's product name for trains, and its line label for car trains.
TRAIN = "Zug"
CAR_TRAIN_LINE = "ATZ"

TIME_COLUMNS = ("arrival", "departure", "arrival_forecast", "departure_forecast")
EVENT_COLUMNS = (
    "service_day",
    "trip_id",
    "product",
    "line_text",
    "cancelled",
    "bpuic",
    "stop_name",
    *TIME_COLUMNS,
)
CALL_COLUMNS = (
    "ord",
    "service_day",
    "trip_id",
    "line_text",
    "bpuic",
    "stop_name",
    "station_name",
    *TIME_COLUMNS,
)


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Add the typed ``EVENT_COLUMNS``, ``defect`` and ``readable`` to raw stop events.

    ``defect`` is the first of ``day``, ``schedule`` and ``forecast`` that fails to parse. An event is ``readable``
    if it has no defect or only a forecast defect.
    """
    # Every job filters on these three columns. The generator stops Spark from parsing them again for the filter.
    schedule = F.struct(
        parse_day(F.col("betriebstag")).alias("service_day"),
        parse_minute(F.col("ankunftszeit")).alias("arrival"),
        parse_minute(F.col("abfahrtszeit")).alias("departure"),
    )
    events = raw_events.select(
        "*",
        F.inline(F.array(schedule)),
        blank_to_null(F.col("fahrt_bezeichner")).alias("trip_id"),
        blank_to_null(F.col("produkt_id")).alias("product"),
        blank_to_null(F.col("linien_text")).alias("line_text"),
        F.col("faellt_aus_tf").alias("cancelled"),
        blank_to_null(F.col("haltestellen_name")).alias("stop_name"),
        parse_second(F.col("an_prognose")).alias("arrival_forecast"),
        parse_second(F.col("ab_prognose")).alias("departure_forecast"),
    )
    bad_day = F.isnull("service_day")
    bad_schedule = _parse_failed("ankunftszeit", "arrival") | _parse_failed(
        "abfahrtszeit", "departure"
    )
    bad_forecast = _parse_failed("an_prognose", "arrival_forecast") | _parse_failed(
        "ab_prognose", "departure_forecast"
    )
    defect = (
        F.when(bad_day, "day")
        .when(bad_schedule, "schedule")
        .when(bad_forecast, "forecast")
    )
    return events.withColumns({"defect": defect, "readable": ~(bad_day | bad_schedule)})


def _parse_failed(raw_col: str, parsed_col: str) -> Column:
    return F.expr(f"{parsed_col} IS NULL AND coalesce({raw_col}, '') != ''")


def with_feed_columns(events: DataFrame) -> DataFrame:
    """Extend already typed events, such as ingested ones, to the output schema of ``parse_events``.

    The feed's text columns are formatted from the typed ones, which costs nothing unless a job reads them.
    """
    readable = F.expr("coalesce(defect = 'forecast', true)")
    if "file_date" not in events.columns:
        source_file = (
            F.col("source_file") if "source_file" in events.columns else F.lit("")
        )
        events = events.withColumn("file_date", parse_date_from_file_name(source_file))
    return events.withColumns(
        {
            "readable": readable,
            "betriebstag": F.when(readable, format_feed_time(F.col("service_day"), 10)),
            "fahrt_bezeichner": F.col("trip_id"),
            "produkt_id": F.col("product"),
            "linien_text": F.col("line_text"),
            "faellt_aus_tf": F.col("cancelled"),
            "haltestellen_name": F.col("stop_name"),
            "ankunftszeit": format_feed_time(F.col("arrival"), 16),
            "abfahrtszeit": format_feed_time(F.col("departure"), 16),
            "an_prognose": format_feed_time(F.col("arrival_forecast"), 19),
            "ab_prognose": format_feed_time(F.col("departure_forecast"), 19),
        }
    )


def malformed_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw events whose service day or scheduled times fail to parse, with their ``defect``."""
    is_well_formed = F.coalesce(matches_day_pattern(F.col("betriebstag")), F.lit(False))
    for time_col in ("ankunftszeit", "abfahrtszeit"):
        is_well_formed &= F.isnull(time_col) | matches_minute_pattern(F.col(time_col))
    return (
        parse_events(raw_events.filter(~is_well_formed))
        .filter("NOT readable")
        .select(*raw_events.columns, "defect")
    )


def product_or_train() -> Column:
    """Return the event's product, defaulting to train because operators that omit it run trains."""
    return F.coalesce("product", F.lit(TRAIN))


def is_train() -> Column:
    """Whether the product is train. This and the next two predicates use source columns to allow filter pushdown."""
    return F.isnull("produkt_id") | F.col("produkt_id").isin("", TRAIN)


def is_running() -> Column:
    """Whether the call is known not to be cancelled."""
    return F.col("cancelled").eqNullSafe(False)


def is_car_train() -> Column:
    return F.col("linien_text").eqNullSafe(CAR_TRAIN_LINE)


def passenger_events(events: DataFrame) -> DataFrame:
    """Return ``readable`` events of any product, including cancelled events but excluding car trains."""
    return events.filter(~is_car_train() & F.col("readable"))


def train_calls(events: DataFrame) -> DataFrame:
    """Filter parsed events to calls, without resolving station aliases."""
    return passenger_events(events).filter(is_train() & is_running())


def merge_aliases(calls: DataFrame, aliases: DataFrame) -> DataFrame:
    """Remap calls at satellite stops to their main stations, matching on the feed's stop name.

    Aliases with ``valid_from`` and ``valid_to`` apply only to service days in that period.
    """
    alias_lookup = aliases.withColumnsRenamed(
        {"alias_name": "stop_name", "bpuic": "main_bpuic", "station_name": "main_name"}
    )
    if set(PERIOD) <= set(aliases.columns):
        joined = History.of(alias_lookup, "stop_name").attach(
            calls, "service_day", spread_by="ord"
        )
    else:
        joined = join_lookup(calls, alias_lookup, ["stop_name"], spread_by="ord")
    merged = joined.withColumns(
        {
            "bpuic": F.coalesce("main_bpuic", "bpuic"),
            "stop_name": F.coalesce("main_name", "stop_name"),
        }
    )
    return merged.select(*calls.columns)


def attach_station_names(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the registry's ``station_name`` and use it to fill in missing stop names."""
    joined = join_lookup(
        calls, registry.select("bpuic", "station_name"), ["bpuic"], spread_by="ord"
    )
    return joined.withColumn("stop_name", F.coalesce("stop_name", "station_name"))
