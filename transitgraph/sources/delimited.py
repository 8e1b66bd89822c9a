"""Read and write semicolon-delimited UTF-8 files with a header row, the format of the feeds and graph exports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.functions.parsing import parse_date_from_file_name
from transitgraph.operators.ordered import Ordering, with_lead
from transitgraph.sources.folders import Location
from transitgraph.sources.lines import (
    MISSING_VALUE,
    SEPARATOR,
    field_text,
    header_labels,
    read_lines,
    split_fields,
)
from transitgraph.sources.schemas import TABLES, require_columns
from transitgraph.sources.scratch import (
    materialize,
    materialize_and_measure,
    prepare_partitioned_write,
    stage,
)

# Source file and raw text of a malformed stop event line. Both columns are null for well-formed rows.
DAMAGE_COLUMNS = ("damaged_file", "damaged_line")
# Maximum number of lines in a multiline record. A quote left open for longer is treated as unmatched.
MAX_RECORD_LINES = 1000

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# With any other null marker, Spark reads a quoted empty field as null rather than as an empty string.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def write_delimited(
    df: DataFrame,
    folder: Location,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    max_partitions: int | None = None,
    gzip: bool = False,
) -> None:
    """Write ``df`` as the CSV dataset ``name`` in ``folder``, overwriting any existing dataset of that name.

    Headers are uppercased, nulls are written as empty fields and empty strings are quoted. With ``sort_by``, rows are
    sorted across each directory's part files in file name order. ``max_partitions``, an upper bound on the number of
    partition directories, can avoid a shuffle. With ``gzip``, the output is compressed into ``.csv.gz`` files.
    """
    if sort_by:
        df = df.orderBy(*partition_by, *sort_by)
    elif partition_by:
        df = prepare_partitioned_write(df, partition_by, max_partitions)
    output_df = df.toDF(
        *[column if column in partition_by else column.upper() for column in df.columns]
    )
    writer = output_df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {})).csv(
        (folder / name).path, mode="overwrite"
    )


def read_export(folder: Location, name: str, schema: str) -> DataFrame:
    """Read a CSV dataset written by ``write_delimited``."""
    has_strings = "string" in schema
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=_UNUSED_NULL_MARKER, multiLine=has_strings
    )
    return reader.csv((folder / name).path)


def read_delimited(
    spark: SparkSession, path: str, table: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read a file or directory using the schema of an input table. Each file is scanned once, in parallel splits.

    Columns are matched by header name, ignoring case and order, both of which may vary between files. ``ord`` orders
    rows by file name and line position. If a file has no ``file_date`` column, it is parsed from the ISO date in the
    file name. Values in ``null_tokens`` become null. A missing column or an unparseable number or flag fails the job.

    Malformed lines (invalid quoting, or a field count that differs from the header) are never dropped or repaired.
    In a lookup table they fail the job. In stop events they produce a row with null values and populated
    ``DAMAGE_COLUMNS``, which downstream jobs quarantine. Stop events also include a ``source_file`` column.
    """
    schema = TABLES[table]
    column_types = {name: dtype for name, dtype in schema.items() if name != "ord"}
    lines = read_lines(spark, [path], line_end="\n")
    data_lines = lines.join(
        _parse_headers(lines, column_types, path), "source_file"
    ).filter("ord > header_ord")
    records = _merge_multiline_records(data_lines).withColumn(
        "raw_line", _strip_carriage_return(F.col("raw_line"))
    )
    records = records.filter("raw_line != ''").withColumn(
        "fields", split_fields(F.col("raw_line"))
    )

    is_malformed = ~F.array_size("fields").eqNullSafe(F.col("width"))
    fields = {
        name: F.when(~is_malformed, F.get("fields", F.col(f"place.{name}")))
        for name in column_types
    }
    records = records.withColumns(
        {name: field_text(field) for name, field in fields.items()}
    )
    values = {
        name: _cast_field(F.col(name), name, dtype, null_tokens)
        for name, dtype in column_types.items()
    }
    if "file_date" in values:
        file_name_date = parse_date_from_file_name(F.col("source_file"))
        values["file_date"] = F.when(
            F.isnull("place.file_date"), file_name_date
        ).otherwise(values["file_date"])
    records = records.withColumns(values)

    if table == "stop_events":
        error_cols = [
            F.when(is_malformed, F.col(name)) for name in ("source_file", "raw_line")
        ]
        events = records.select(*schema, "source_file", *error_cols).toDF(
            *schema, "source_file", *DAMAGE_COLUMNS
        )
        return stage(events, compact=True)
    error_message = F.format_string(
        "%s has a damaged line: %s", "source_file", F.left("raw_line", F.lit(200))
    )
    validation_col = (
        F.when(is_malformed, F.raise_error(error_message))
        .otherwise(True)
        .alias("checked")
    )
    return stage(records.select(*schema, validation_col)).drop("checked")


def _parse_headers(lines: DataFrame, columns: Collection[str], path: str) -> DataFrame:
    """Return each file's header position (``header_ord``), field count (``width``) and column indexes (``place``)."""
    first_splits = lines.filter("near_start").withColumn(
        "raw_line", _strip_carriage_return(F.col("raw_line"))
    )
    non_empty = first_splits.filter("raw_line != ''")
    first_lines = non_empty.join(
        materialize(non_empty.groupBy("source_file").agg(F.min("ord").alias("ord"))),
        "ord",
        "left_semi",
    )
    names = F.transform(
        header_labels(F.col("raw_line")),
        lambda label: F.translate(F.lower(label), " ", "_"),
    )
    # A remaining carriage return means the file has no line feeds and was read as a single line.
    headers = first_lines.select(
        "source_file",
        "ord",
        F.when(~F.col("raw_line").contains("\r"), names).alias("names"),
    )
    required = [name for name in columns if name != "file_date"]
    headers = headers.withColumn(
        "lacking", ~F.array_size(F.array_except(F.lit(required), "names")).eqNullSafe(0)
    )
    headers, file_count, has_missing_columns = materialize_and_measure(
        headers, "count(*)", "any(lacking)"
    )
    if not file_count:
        raise FileNotFoundError(f"no file with a header line in {path}")
    if has_missing_columns:
        invalid_header = headers.filter("lacking").first()
        require_columns(
            filter(None, invalid_header.names or ()),
            required,
            invalid_header.source_file,
        )
    indexes = [
        F.expr(f"nullif(int(array_position(names, '{name}')), 0) - 1 AS {name}")
        for name in columns
    ]
    return headers.select(
        "source_file",
        F.col("ord").alias("header_ord"),
        F.array_size("names").alias("width"),
        F.struct(*indexes).alias("place"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record that has line breaks inside a quoted field.

    Such a record spans from one line with an odd number of quotes to the next. Lines are merged only if the result is
    well-formed and at most one of them has a full record's delimiter count, so unmatched quotes never consume
    unrelated lines.
    """
    line = F.col("raw_line")
    unbalanced = lines.filter(
        line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)
    )
    unbalanced, unbalanced_count = materialize_and_measure(
        unbalanced.select("source_file", "ord"), "count(*)"
    )
    if unbalanced_count < 2:
        return lines

    def explode_spans(spans: DataFrame) -> DataFrame:
        return spans.selectExpr(
            "first", "last", "explode(sequence(first, last)) AS ord"
        )

    spans = with_lead(
        unbalanced,
        Ordering(["source_file"], ["ord"], unbalanced_count),
        {"last": "ord"},
    )
    spans = spans.withColumnRenamed("ord", "first").filter(
        f"last - first < {MAX_RECORD_LINES}"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("ord", "raw_line")))["raw_line"], "\n"
    )
    complete_line_count = F.count_if(
        F.regexp_count(line, F.lit(SEPARATOR)) == F.col("width") - 1
    )
    merged = explode_spans(spans).join(lines, "ord").groupBy("first", "last", "width")
    merged = merged.agg(
        record_text.alias("record"), complete_line_count.alias("look_whole")
    ).filter("look_whole < 2")
    valid = materialize(
        merged.filter(
            F.array_size(split_fields(_strip_carriage_return(F.col("record"))))
            == F.col("width")
        )
    )
    # A line that ends one record cannot also start another.
    valid = valid.join(valid.selectExpr("last AS first"), "first", "left_anti")
    records = lines.join(explode_spans(valid).filter("ord > first"), "ord", "left_anti")
    records = records.join(valid.selectExpr("first AS ord", "record"), "ord", "left")
    return records.withColumn("raw_line", F.coalesce("record", line)).drop("record")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _cast_field(
    text: Column, name: str, dtype: str, null_tokens: Sequence[str]
) -> Column:
    if dtype == "string":
        return F.when(~text.isin(*null_tokens), text)
    cast_error = F.raise_error(
        F.concat(F.lit(f"column {name} holds a value that is no {dtype}: "), text)
    )
    return F.when(
        ~text.isin("", MISSING_VALUE, *null_tokens),
        F.coalesce(text.try_cast(dtype), cast_error),
    )
