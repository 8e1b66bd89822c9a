"""Read stop events as a stream and apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitgraph.sources.folders import Location
from transitgraph.sources.schemas import TABLES, to_ddl
from transitgraph.sources.scratch import unsorted_writes
from transitgraph.sources.store import Transaction, TableStore


def read_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the stop event Parquet files that land in ``folder`` as a stream."""
    reader = spark.readStream.schema(to_ddl(TABLES["stop_events"]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def apply_batches(
    stream: DataFrame, output: str, batch_fn: Callable[[Transaction, DataFrame], None]
) -> TableStore:
    """Apply each available micro-batch as one transaction on the store in ``output``.

    On restart, Spark replays the in-flight batch. It is skipped if the store has already committed it.
    """
    folder = Location(stream.sparkSession, output)
    store = TableStore(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label != store.last_label:
            with store.step(label) as txn:
                batch_fn(txn, batch_df)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", (folder / "_checkpoint").path
    )
    with unsorted_writes(stream.sparkSession):
        writer.trigger(availableNow=True).start().awaitTermination()
    return store
