"""Give tasks random access to the files that the Spark session can read.

Spark's readers cannot seek, so range reads go through PyArrow, which does not see the session's Hadoop configuration.
This module translates the endpoint and credential settings. Anything else, such as an instance role, falls back to
PyArrow's default credential chain.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps PyArrow S3 options to the equivalent Hadoop keys, without the "fs.s3a." prefix.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_HADOOP_CONFIG_PREFIXES = ("fs.", "dfs.", "hadoop.security.", "hadoop.rpc.")


@dataclass(frozen=True)
class FileSystemConfig:
    """Hadoop file system settings, excluded from ``repr`` because they may contain credentials."""

    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> FileSystemConfig:
        """Capture the settings that Spark's own readers would use, including those set at runtime."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        by_prefix = {
            prefix: dict(hadoop_conf.getPropsWithPrefix(prefix))
            for prefix in _HADOOP_CONFIG_PREFIXES
        }
        return cls(
            {
                prefix + name: value
                for prefix, props in by_prefix.items()
                for name, value in props.items()
            }
        )

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop-style URI (not percent-encoded) to a file system and a path within it."""
        scheme, authority, path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", uri
        ).groups("")
        if scheme == "viewfs":
            return self.locate(self._mounted(authority or "default", path))
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self._s3_options(authority)), authority + path
        if scheme == "hdfs":
            host, _, port = authority.partition(":")
            return (
                fs.HadoopFileSystem(
                    host or "default", int(port or 0), extra_conf=dict(self.settings)
                ),
                path,
            )
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return filesystem, root.rstrip("/") + path

    def _mounted(self, mount_table: str, path: str) -> str:
        """Resolve a path to its target URI using a ViewFS mount table."""
        prefix = f"fs.viewfs.mounttable.{mount_table}.link"
        for name, target in self.settings.items():
            mount_point = name.removeprefix(f"{prefix}.").rstrip("/")
            if name.startswith(f"{prefix}.") and f"{path}/".startswith(
                f"{mount_point}/"
            ):
                return target.rstrip("/") + path.removeprefix(mount_point)
        if fallback := self.settings.get(f"{prefix}Fallback"):
            return fallback.rstrip("/") + path
        raise FileNotFoundError(f"the mount table {mount_table} has no link for {path}")

    def _s3_options(self, bucket: str) -> dict[str, str]:
        """Build the PyArrow S3 options for a bucket. Per-bucket settings override global ones."""

        def get_setting(name: str) -> str | None:
            return self.settings.get(
                f"fs.s3a.bucket.{bucket}.{name}"
            ) or self.settings.get(f"fs.s3a.{name}")

        options = {
            option: value
            for option, name in _S3_OPTIONS.items()
            if (value := get_setting(name))
        }
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(bucket)
        return options | {
            "scheme": (
                "http" if get_setting("connection.ssl.enabled") == "false" else "https"
            )
        }
