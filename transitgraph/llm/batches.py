"""Apply Python functions to text columns and small groups of rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def iter_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over a binary column, copying one value at a time."""
    return (value.as_py() for value in column)


def slices_by_bytes(column: pa.Array, batch_bytes: int) -> list[slice]:
    """Split a binary column into slices of about ``batch_bytes`` bytes, not counting the first value of each."""
    _, starts = np.unique(
        pc.binary_length(column).to_numpy().cumsum() // batch_bytes, return_index=True
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)])]


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def decode(data: bytes) -> str:
    return data.decode(errors="replace")


def map_text(column: str, func: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply ``func`` to the bytes of each text, returning a column of SQL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_bytes(texts)], arrow_type)

    return F.arrow_udf(apply, spark_type)(to_utf8_bytes(column))


def map_text_batches(
    column: str, func: Callable[[list[bytes]], Any], return_type: str, batch_bytes: int
) -> Column:
    """Like ``map_text``, but ``func`` takes a batch of about ``batch_bytes`` bytes and returns one result per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        slices = slices_by_bytes(texts, batch_bytes)
        return pa.concat_arrays(
            [
                pa.array(func(texts[row_slice].to_pylist()), arrow_type)
                for row_slice in slices
            ]
        )

    return F.arrow_udf(apply, spark_type)(to_utf8_bytes(column))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups; group ``i`` spans rows ``bounds[i]:bounds[i + 1]``.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have two rows. The keys must
    be non-null integers, and the caller must ensure that group sizes are bounded.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            group_starts = np.flatnonzero(
                np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
            )
            if len(group_starts) > 1:
                yield from func(batch.slice(0, group_starts[-1]), group_starts)
            pending_group = batch.slice(group_starts[-1])
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply, schema)
    )
