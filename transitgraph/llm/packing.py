"""Pack tokenized documents into fixed-length sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled context windows at each fill level. Each document is assigned to the level that
minimises the sum of squared counts. This keeps a window open at almost every level, so most later documents find an
exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitgraph.llm.batches import release_memory, to_utf8_bytes
from transitgraph.llm.tokenizing import ID_BYTES, pack_ids, shared_encoder

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
# Per-row overhead used when sizing shards, so that shards of empty documents are also bounded.
_ROW_BYTES = 128
_PIECE_BATCH_SIZE = 512
_MAX_PARTITIONS = 100_000


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer for documents. ``windows`` holds the pieces of each sequence, in order."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.windows: list[list[Piece]] = []
        self._counts = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_idx: int, num_tokens: int) -> None:
        """Pack a document. A document longer than ``capacity`` fills whole windows first."""
        for start in range(0, num_tokens, self.capacity):
            piece = Piece(doc_idx, start, min(self.capacity, num_tokens - start))
            level = self._best_level(piece.length)
            if level:
                window = self._at_level[level].pop()
                self._counts[level] -= 1
            else:
                self.windows.append(window := [])
            window.append(piece)
            if level + piece.length < self.capacity:
                self._at_level[level + piece.length].append(window)
                self._counts[level + piece.length] += 1

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares. Ties go to the highest; 0 means a new window."""
        max_level = self.capacity - length
        levels = np.append(np.flatnonzero(self._counts[: max_level + 1] > 0)[::-1], 0)
        cost_increase = (2 * self._counts[levels + length] + 1) * (levels < max_level)
        cost_decrease = (2 * self._counts[levels] - 1) * (levels > 0)
        return int(levels[(cost_increase - cost_decrease).argmin()])

    def finish(self, max_padding: int) -> list[list[Piece]]:
        """Finish packing: merge windows with more than ``max_padding`` free tokens and return all non-empty windows."""
        underfilled = deque(
            sorted(
                (window for window in self.windows if self._free(window) > max_padding),
                key=self._free,
            )
        )
        while len(underfilled) > 1:
            source = underfilled.pop()
            while source and underfilled:
                piece, target = source.pop(), underfilled[-1]
                num_moved = min(piece.length, self._free(target))
                target.append(piece._replace(length=num_moved))
                if num_moved < piece.length:
                    source.append(
                        Piece(
                            piece.document,
                            piece.start + num_moved,
                            piece.length - num_moved,
                        )
                    )
                if self._free(target) <= max_padding:
                    underfilled.pop()
        return [window for window in self.windows if window]

    def _free(self, window: list[Piece]) -> int:
        return self.capacity - sum(piece.length for piece in window)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 32,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned 32-bit integers.

    Documents are hash-partitioned into shards of about ``shard_bytes``, each packed as one stream, so the result is
    independent of input partitioning and task retries. Sequence ids are unique but not consecutive. A document that
    fits in one sequence is split only when its shard is finalised, to leave at most one sequence per shard with more
    than ``max_padding`` free tokens. Set ``max_padding`` to ``capacity`` to never split such documents.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Long texts span as many sequences as needed. Empty input gives empty output, and other columns are dropped.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file)
    eos_bytes = pack_ids([end_id])

    def tokenize_and_pack(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        encode = get_encoder()
        packer = SumOfSquaresPacker(capacity)
        sort_keys, doc_ids, tokens = [], [], []
        for batch in batches:
            sort_keys += batch["turn"].to_pylist()
            doc_ids += batch["doc_id"].to_pylist()
            tokens += (ids + eos_bytes for ids in encode(batch["text"]))
        for doc_idx in np.argsort(sort_keys).tolist():
            packer.add(doc_idx, len(tokens[doc_idx]) // ID_BYTES)
        return _piece_rows(packer.finish(max_padding), doc_ids, tokens, shard_id << 32)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            tokenize_and_pack(key[0].as_py(), batches), _PIECE_BATCH_SIZE
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
        release_memory()

    df = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    total_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    df = df.withColumn("turn", F.xxhash64("doc_id", "text"))
    df = df.withColumn("shard", F.pmod("turn", F.lit(num_shards)).cast("int"))
    # Assign shards round-robin to balance the load. Hash partitioning would give some tasks several and others none.
    df = df.repartitionById(min(num_shards, _MAX_PARTITIONS), "shard")
    return df.groupBy("shard").applyInArrow(
        pack_shard, from_arrow_schema(_PIECE_SCHEMA)
    )


def _piece_rows(
    windows: list[list[Piece]], doc_ids: list, tokens: list[bytes], first_seq_id: int
) -> Iterator[tuple]:
    for seq_id, window in enumerate(windows, first_seq_id):
        offset = 0
        for doc_idx, start, length in window:
            ids = tokens[doc_idx]
            piece_bytes = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield doc_ids[doc_idx], start, length, len(
                ids
            ) // ID_BYTES, seq_id, offset, piece_bytes
            offset += length
