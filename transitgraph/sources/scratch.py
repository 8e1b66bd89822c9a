"""Checkpoint and stage intermediate results so that they survive executor loss.

Results are stored in the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitgraph.sources.folders import Location

# Applied while caching a plan. Without them, Spark skips AQE partition coalescing and skew handling in the final
# stage, and runs the plan in a cloned session, which recompiles all generated code.
_CACHING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()
# Maximum number of partition directories that a task may write to concurrently.
MAX_OPEN_WRITERS = 32
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet options for feed-sized tables. The v2 writer delta-encodes increasing values such as ``ord``.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory. It may be unset only in local mode, which falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETTINGS_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and f"{urlparse(configured_dir).path.rstrip('/')}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="transitgraph-")
            Location(spark, temp_dir).remove_at_exit()
            sc.setCheckpointDir(temp_dir)
        return Location(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return checkpoint_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, prefix: str) -> Location:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch directory."""
    return Location(spark, output) if output else new_scratch_folder(spark, prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    return materialize_and_measure(rows)[0]


def materialize_and_measure(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``rows`` and return them with the values of the SQL ``aggregates``, computed in the same pass.

    A checkpoint inherits its plan's size estimate, and estimates compound with each join in an iterative job.
    Temporarily caching the rows gives the checkpoint accurate statistics, so Spark broadcasts it only if it is small.
    """
    checkpoint_folder(rows.sparkSession)
    with _override_settings(rows.sparkSession, _CACHING_SETTINGS):
        cached_df = rows.select("*").persist()
    try:
        if not aggregates:
            return (cached_df.checkpoint(),)
        observation = Observation()
        checkpointed_df = cached_df.observe(
            observation, *[F.expr(sql).alias(sql) for sql in aggregates]
        ).checkpoint()
        metrics = observation.get
        return checkpointed_df, *(metrics[sql] for sql in aggregates)
    finally:
        cached_df.unpersist()


def materialize_sorted(
    rows: DataFrame, *keys: str, aggregate: Column | None = None
) -> DataFrame:
    """Checkpoint ``rows``, optionally aggregated, with a partitioning and sort on ``keys`` that joins can reuse."""
    checkpoint_folder(rows.sparkSession)
    # Disable AQE because an adaptive plan does not propagate its output partitioning to the checkpoint.
    partitioned_df = _in_isolated_session(
        rows, {"spark.sql.adaptive.enabled": "false"}
    ).repartition(*keys)
    if aggregate is not None:
        partitioned_df = partitioned_df.groupBy(*keys).agg(aggregate)
    return partitioned_df.sortWithinPartitions(*keys).checkpoint()


def prepare_partitioned_write(
    rows: DataFrame, partition_by: Sequence[str], max_partitions: int | None
) -> DataFrame:
    """Prepare ``rows`` for a write partitioned by ``partition_by``, given an upper bound on the partition count.

    With few partitions, each task keeps one file open per partition, avoiding a shuffle and a sort. If the count is
    large or unknown, that could produce too many small files, so the rows are rebalanced first.
    """
    if max_partitions is None or max_partitions > MAX_OPEN_WRITERS:
        return rows.hint("rebalance", *partition_by)
    return _in_isolated_session(rows, {_MAX_WRITERS_KEY: str(MAX_OPEN_WRITERS + 1)})


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks do not buffer and sort rows by partition.

    Intended for streams, which cannot be moved to another session. An existing writer limit is left unchanged.
    """
    with ExitStack() as stack:
        with _SETTINGS_LOCK:
            if spark.conf.get(_MAX_WRITERS_KEY) == "0":
                stack.callback(spark.conf.unset, _MAX_WRITERS_KEY)
                spark.conf.set(_MAX_WRITERS_KEY, str(MAX_OPEN_WRITERS + 1))
        yield


def _in_isolated_session(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` to a new session via a union with an empty DataFrame, hiding ``settings`` from other threads."""
    session = rows.sparkSession.newSession()
    with _SETTINGS_LOCK:
        merged_settings = {**rows.sparkSession.conf.getAll, **settings}
    for name, value in merged_settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session.read.schema(rows.schema).parquet().union(rows)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a single query is planned."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def stage(rows: DataFrame, *partition_by: str, compact: bool = False) -> DataFrame:
    """Write feed-sized ``rows`` to a Parquet staging table so that later reads can prune columns and partitions.

    The table is written to a new directory that is deleted when the application exits. ``compact`` reduces disk usage.
    """
    folder = new_scratch_folder(rows.sparkSession, "staged")
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(
        folder.path, partitionBy=list(partition_by)
    )
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def briefly_staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the directory on context exit. Intended for short-lived data such as a micro-batch."""
    folder = new_scratch_folder(rows.sparkSession, "staged")
    try:
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
