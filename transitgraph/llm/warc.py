"""Write web pages as WARC archives, and read archives in parallel byte ranges by verifying record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore first emit
every candidate record with the offset of its successor. Only candidates reachable from the start of the file are real
records. Pointer jumping finds them in O(log n) passes, where n is the number of ranges in a file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitgraph.llm.batches import to_utf8_bytes
from transitgraph.llm.file_access import FileSystemConfig
from transitgraph.llm.skew import group_size, salted_join
from transitgraph.llm.warc_records import RECORD_END, ArchiveRange
from transitgraph.sources.scratch import materialize, materialize_and_measure, stage

DAMAGED = "damaged"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGES_PER_TASK = 32
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "length": pa.int64(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "jump": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": _HEADER_MAP_TYPE,
        "http_headers": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
    }
)


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32. Every ten hex digits map to eight base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    # Wrap the hash in an array so that it is computed once for all four groups.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to WARC part files in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a
    ``response`` and the others are ``revisit`` records without a payload. Records are timestamped with ``date``, which
    defaults to now. Spark's own writer commits the files, so task retries leave no duplicates.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Line breaks in URLs are percent-encoded.
    Duplicate rows produce duplicate records. A page with a null id is a response that no revisit refers to. Payloads
    are never split across records, and empty input produces no records.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
    )
    df = df.withColumns(
        {"bytes": F.octet_length("payload"), "digest": sha1_base32(F.col("payload"))}
    )
    digests = stage(
        df.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), group_size())
        .where("size > 1")
    )
    revisits = salted_join(
        digests, materialize(originals), "digest", ["page_id"]
    ).where("page_id > original")
    df = df.join(
        materialize(revisits.drop("size").distinct()), ["page_id", "digest"], "left"
    )
    df.select(_format_record(date or datetime.now(UTC))).write.text(
        output_dir, compression="none", lineSep=RECORD_END
    )


def _format_record(date: datetime) -> Column:
    def format_header(*lines: Column | str) -> Column:
        """Join the non-null lines into a header block terminated by a blank line."""
        return F.concat(F.concat_ws("\r\n", *map(F.lit, lines)), F.lit(RECORD_END))

    def format_field(name: str, *parts: Column | str) -> Column:
        return F.concat(
            F.lit(f"{name}: "), *[F.lit(part).cast("string") for part in parts]
        )

    def format_id_field(name: str, page_id: Column) -> Column:
        return format_field(name, "<urn:page:", page_id, ":", F.col("digest"), ">")

    is_revisit = F.col("original").isNotNull()
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    content_length = format_field("Content-Length", F.col("bytes"))
    http_header = format_header(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", content_length
    )
    warc_header = format_header(
        "WARC/1.1",
        format_field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_id_field(
            "WARC-Record-ID",
            F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")),
        ),
        f"WARC-Date: {date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        format_field("WARC-Target-URI", F.coalesce(url, F.lit("about:blank"))),
        format_field("WARC-Payload-Digest", "sha1:", F.col("digest")),
        format_field("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_id_field("WARC-Refers-To", F.col("original")),
        "Content-Type: application/http; msgtype=response",
        format_field(
            "Content-Length",
            F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("bytes")),
        ),
    )
    return F.concat(
        warc_header,
        http_header,
        F.when(is_revisit, "").otherwise(F.col("payload").cast("string")),
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path``, uncompressed or gzipped per record, into one row per record.

    The columns are ``file``, ``offset``, ``record_type``, the maps ``headers`` and ``http_headers`` with lowercase
    keys, and ``payload``. Tasks open files with the session's Hadoop configuration and buffer ``range_bytes`` at a
    time. Empty files and directories produce no rows. A broken record chain fails the job if ``strict``; otherwise
    that file's output ends with a row of type ``damaged`` at the offset of the break.
    """
    fs_config = FileSystemConfig.of(spark)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length")
        .where("length > 0")
    )
    ranges = files.withColumn(
        "offset",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    ranges, num_ranges, max_length = materialize_and_measure(
        ranges, "count(*)", "max(length)"
    )
    num_tasks = max(
        math.ceil(num_ranges / _RANGES_PER_TASK),
        min(num_ranges, 2 * spark.sparkContext.defaultParallelism),
        1,
    )

    def open_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int, ArchiveRange]]:
        for batch in batches:
            for row in batch.to_pylist():
                stop = min(
                    (row["offset"] // range_bytes + 1) * range_bytes, row["length"]
                )
                with closing(
                    ArchiveRange(fs_config.open(row["file"]), row["offset"], stop)
                ) as archive:
                    yield row, stop, archive

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stop, archive in open_ranges(batches):
            yield pa.RecordBatch.from_pylist(
                [row | link for link in _link_candidates(archive, stop)],
                _CANDIDATE_SCHEMA,
            )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stop, archive in open_ranges(batches):
            yield pa.RecordBatch.from_pylist(
                list(
                    _read_range_records(
                        archive, row["file"], row["offset"], stop, strict
                    )
                ),
                _RECORD_SCHEMA,
            )

    candidates = stage(
        ranges.repartition(num_tasks, "file", "offset").mapInArrow(
            scan_ranges, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entry_offsets = _find_range_entry_offsets(
        ranges.where("offset = 0"),
        candidates,
        math.ceil((max_length or 1) / range_bytes),
    )
    return entry_offsets.repartition(num_tasks, "file", "offset").mapInArrow(
        read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _link_candidates(archive: ArchiveRange, stop: int) -> Iterator[dict]:
    """Yield each candidate with its ``successor`` and ``jump``, the offset where its chain exits the range, if any."""
    jumps: dict[int, int | None] = {}
    for offset, successor in reversed(list(archive.candidates())):
        jumps[offset] = successor if successor >= stop else jumps.get(successor)
        yield {"offset": offset, "successor": successor, "jump": jumps[offset]}


def _find_range_entry_offsets(
    starts: DataFrame, candidates: DataFrame, max_ranges_per_file: int
) -> DataFrame:
    """Find the offsets where the record chains from ``starts`` enter a range. Each pass doubles the jump distance."""
    join_keys = ["file", "offset"]

    def select_targets(pointers: DataFrame) -> DataFrame:
        return pointers.selectExpr("file", "length", "jump AS offset")

    pointers = candidates.where("jump < length").drop("successor")
    pointers = pointers.join(
        starts.unionByName(select_targets(pointers)).distinct(), join_keys, "left_semi"
    )
    reachable = starts
    for _ in range((max_ranges_per_file - 1).bit_length()):
        pointers = materialize(pointers)
        reachable = materialize(
            reachable.unionByName(
                select_targets(pointers.join(reachable, join_keys, "left_semi"))
            )
        )
        next_hops = pointers.selectExpr("file", "offset AS jump", "jump AS further")
        pointers = pointers.join(next_hops, ["file", "jump"]).selectExpr(
            "file", "length", "offset", "further AS jump"
        )
    return reachable


def _read_range_records(
    archive: ArchiveRange, file: str, offset: int, stop: int, strict: bool
) -> Iterator[dict]:
    """Yield the records from a verified ``offset`` to the end of its range."""
    while offset < stop:
        successor = archive.successor(offset)
        record = successor and archive.record(offset, successor)
        if record:
            yield {
                "file": file,
                "offset": offset,
                "record_type": record.headers.get("warc-type"),
                **record._asdict(),
            }
        elif strict:
            raise ValueError(f"{file} holds no whole WARC record at offset {offset}")
        else:
            yield {"file": file, "offset": offset, "record_type": DAMAGED}
        offset = successor or stop
