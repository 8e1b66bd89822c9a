"""Read text files with line ordering and split semicolon-delimited lines into fields."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.operators.ordered import Ordering, with_running_sum
from transitgraph.sources.scratch import materialize, materialize_and_measure, stage

SEPARATOR = ";"
MISSING_VALUE = "NA"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = f'(?:"(?:[^"]++|"")*+"|[^"{SEPARATOR}]*+)'


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI of each file in a directory as ``source_file``, without opening any files."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("source_file"))
    )


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads exactly that file."""
    return "".join(f"\\{char}" if char in r"\{}[]*?" else char for char in unquote(uri))


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read text files in a single scan, returning ``ord``, ``source_file``, ``raw_line`` and ``near_start``.

    ``near_start`` flags the lines in a file's first split. ``ord`` is a 1-based line number across all files in name
    order, derived from cumulative line counts per split to avoid sorting the lines. The lines are staged first
    because a second scan might split the files differently.
    """
    split_keys = ["source_file", "split_start"]
    lines = stage(
        spark.read.text(list(paths), lineSep=line_end).select(
            F.col("value").alias("raw_line"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row"),
        ),
        compact=True,
    )
    splits = lines.groupBy(*split_keys).agg(
        F.max("row").alias("last_row"), F.count("*").alias("lines")
    )
    splits, split_count = materialize_and_measure(splits, "count(*)")
    splits = materialize(
        with_running_sum(
            splits, Ordering((), split_keys, split_count), F.col("lines"), "last_ord"
        )
    )
    return lines.join(splits, split_keys).selectExpr(
        "last_ord - (last_row - row) AS ord",
        "source_file",
        "raw_line",
        "split_start = 0 AS near_start",
    )


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Return null unless all quotes enclose a field or are doubled within quotes."""
    terminated_line = F.concat(line, F.lit(SEPARATOR))
    has_valid_quoting = terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN}{SEPARATOR})++\z")
    fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({_FIELD_PATTERN}){SEPARATOR}")
    )
    return F.when(~line.contains('"'), F.split(line, SEPARATOR)).when(
        has_valid_quoting, fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def header_labels(line: Column) -> Column:
    """Return the column names in a header line, or null if its quoting is invalid."""
    return F.transform(
        split_fields(F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")), field_text
    )
