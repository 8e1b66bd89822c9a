"""Strict parser for stop event lines that flags malformed lines instead of trying to repair them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.parsing import parse_digits, parse_flag
from transitgraph.operators.cleaning import EVENT_COLUMNS, parse_events
from transitgraph.sources.lines import (
    MISSING_VALUE,
    field_text,
    header_labels,
    split_fields,
)
from transitgraph.sources.schemas import TABLES
from transitgraph.sources.scratch import materialize

_FIELDS = [name for name in TABLES["stop_events"] if name not in ("ord", "file_date")]


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each file's non-empty data lines into typed columns, matched by uppercase header name.

    Two defect codes take precedence over those from ``parse_events``: ``shape`` for invalid quoting or a wrong field
    count, which leaves all values null, and ``value`` for an unparseable station ID or cancellation flag.
    """
    data_lines = lines.join(_parse_headers(lines), "source_file").filter(
        "ord > header_ord AND raw_line != ''"
    )
    split_df = data_lines.withColumn("fields", split_fields(F.col("raw_line")))
    flagged_df = split_df.withColumn(
        "well_formed", F.expr("coalesce(array_size(fields) = width, false)")
    )
    exprs = {
        name: f"if(well_formed, get(fields, place.{name}), NULL)" for name in _FIELDS
    }
    text_df = flagged_df.withColumns(
        {
            name: _null_if_missing(field_text(F.expr(expr)))
            for name, expr in exprs.items()
        }
    )

    station = F.col("bpuic")
    flag = F.col("faellt_aus_tf")
    is_invalid = (station.isNotNull() & parse_digits(station).isNull()) | (
        flag.isNotNull() & parse_flag(flag).isNull()
    )
    typed_df = text_df.withColumns(
        {
            "line_defect": F.when(~F.col("well_formed"), "shape").when(
                is_invalid, "value"
            ),
            "bpuic": parse_digits(station),
            "faellt_aus_tf": parse_flag(flag),
        }
    )
    defect = F.coalesce("line_defect", "defect").alias("defect")
    return parse_events(typed_df).select(
        "ord", "source_file", *EVENT_COLUMNS, defect, "raw_line"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header position (``header_ord``), field count (``width``) and column indexes (``place``)."""
    headers = lines.groupBy("source_file").agg(
        F.min("ord").alias("header_ord"), F.min_by("raw_line", "ord").alias("line")
    )
    names = header_labels(F.col("line"))
    indexes = [
        F.expr(f"nullif(int(array_position(names, '{name.upper()}')), 0) - 1 AS {name}")
        for name in _FIELDS
    ]
    return materialize(
        headers.withColumn("names", names).select(
            "source_file",
            "header_ord",
            F.array_size("names").alias("width"),
            F.struct(*indexes).alias("place"),
        )
    )


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin("", MISSING_VALUE), field)
