"""Tests for WARC archives: exact round trips and payloads that resemble records. All archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm.file_access import FileSystemConfig
from transitgraph.llm.warc import parse_page_id, read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes, length: int | None = None) -> bytes:
    length = len(payload) if length is None else length
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: %d"
        % length
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, payload)


def test_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    warc_like_html = (record(b"inner") * 3).decode()
    pages = [
        (5, "http://a.test/", "<p>ü</p>"),
        (2, "http://b.test/\r\nContent-Length: 0", "<p>ü</p>"),
        (7, None, None),
        (8, "http://c.test/" + "x" * 70_000, ""),
        *[(3, "", warc_like_html)] * 2,
        (-4, "http://d.test/", prose(Random(0), 50_000)),
        (None, "http://e.test/", "<p>ü</p>"),
    ]
    output_dir = str(tmp_path / "a folder")
    write_archives(
        with_conflicting_columns(
            table(spark, pages, PAGE_SCHEMA), "payload", "digest", "size"
        ),
        output_dir,
    )
    headers = F.col("headers")
    id_cols = parse_page_id(headers["warc-record-id"]), parse_page_id(
        headers["warc-refers-to"]
    )
    records_df = read_archives(spark, output_dir, range_bytes=100_000)
    header_cols = headers["warc-payload-digest"], headers["warc-target-uri"]
    result = rows(records_df.select(*id_cols, "record_type", "payload", *header_cols))

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        original_id = {5: 2, 8: 7}.get(page_id)
        type_and_payload = ("revisit", b"") if original_id else ("response", payload)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        target_uri = "about:blank" if url is None else url.replace("\r\n", "%0D%0A")
        expected.append((page_id, original_id, *type_and_payload, digest, target_uri))
    assert sorted(result, key=repr) == sorted(expected, key=repr)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(n, "http://a.test/", "x" * (2 + n % 2)) for n in range(400)],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    type_counts_df = (
        read_archives(spark, str(tmp_path / "out")).groupBy("record_type").count()
    )
    assert rows(type_counts_df) == [("response", 201), ("revisit", 199)]


@pytest.mark.parametrize(
    "wrap",
    [bytes, lambda data: gzip.compress(data, compresslevel=0)],
    ids=["plain", "gzip"],
)
def test_ignores_nested_records_regardless_of_split_boundaries(spark, tmp_path, wrap):
    rng = Random(1)
    adversarial_payloads = [
        b"",
        b"WARC/1.0\r\n\x1f\x8b\x08",
        wrap(record(b"nested")) * 12,
        record(b"ends just where the true record does")[:-4],
        record(b"announces more than the file holds", length=10**12),
        rng.randbytes(900),
    ]
    payloads = rng.choices(adversarial_payloads, k=40)
    members = [wrap(record(payload)) for payload in payloads]
    (tmp_path / "crawl.warc").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    result = rows(
        read_archives(spark, str(tmp_path), range_bytes=701).select(
            "offset", "payload", "headers.note"
        )
    )
    assert result == [
        (*entry, "a b")
        for entry in zip(accumulate(map(len, members), initial=0), payloads)
    ]


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    valid_record = record(b"sound")
    (tmp_path / "cut.warc").write_bytes(
        valid_record * 2 + record(b"cut short", length=30) + valid_record * 2
    )
    with pytest.raises(
        PythonException, match=f"no whole WARC record at offset {2 * len(valid_record)}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    result = rows(
        read_archives(spark, str(tmp_path), 2 * len(valid_record), strict=False).select(
            "offset", "record_type"
        )
    )
    assert result == [
        (0, "resource"),
        (len(valid_record), "resource"),
        (2 * len(valid_record), "damaged"),
    ]


def test_reads_archives_using_session_filesystem_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawl.link./archives", tmp_path.as_uri())
    (tmp_path / "one.warc").write_bytes(record(b"mounted"))
    assert rows(
        read_archives(session, "viewfs://crawl/archives/one.warc").select("payload")
    ) == [(b"mounted",)]


def test_viewfs_path_resolves_to_mount_point_or_fallback():
    mounts = {
        "fs.viewfs.mounttable.t.link./a": "file:///x/",
        "fs.viewfs.mounttable.t.linkFallback": "file:///y",
    }
    assert [
        FileSystemConfig(mounts).locate(f"viewfs://t/{path}")[1]
        for path in ("a/b c", "ab/c")
    ] == ["/x/b c", "/y/ab/c"]
    with pytest.raises(FileNotFoundError):
        FileSystemConfig(mounts).locate("viewfs://other/a/b")


def test_s3_bucket_config_overrides_global_config(monkeypatch):
    # These are dummy credentials and hosts.
    global_conf = {
        "access.key": "anyone",
        "secret.key": "hush",
        "endpoint": "a.test",
        "connection.ssl.enabled": "false",
    }
    bucket_conf = {
        "bucket.crawl.endpoint": "b.test",
        "bucket.other.access.key": "someone",
    }
    fs_config = FileSystemConfig(
        {f"fs.s3a.{name}": value for name, value in (global_conf | bucket_conf).items()}
    )
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    expected_options = {
        "access_key": "anyone",
        "secret_key": "hush",
        "endpoint_override": "b.test",
        "scheme": "http",
    }
    assert fs_config.locate("s3a://crawl/2026/a.warc") == (
        expected_options,
        "crawl/2026/a.warc",
    )
    assert "hush" not in repr(fs_config)


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert rows(read_archives(spark, str(tmp_path / "out"))) == []
