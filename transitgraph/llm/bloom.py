"""A Bloom filter of bounded size, to discard most non-matching hashes before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORD_BITS = 21
# Each hash sets three bits in one word, indexed by the 6-bit fields at these offsets in the hash.
_SHIFTS = (32, 40, 48)


def broadcast_bloom_filter(
    df: DataFrame, column: str, expected_count: int
) -> Broadcast:
    """Broadcast a filter for about ``expected_count`` 64-bit hashes. The 16 MB cap only increases false positives."""
    words = np.zeros(
        1 << min(expected_count.bit_length() + 1, _MAX_WORD_BITS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in _SHIFTS
    )
    word_index = F.col(column).bitwiseAND(len(words) - 1).alias("word")
    nonzero_words = (
        df.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter may contain."""
    probed_words = words.take((hashes & (len(words) - 1)).view(np.int64))
    indices = np.flatnonzero(probed_words)
    for shift in _SHIFTS:
        indices = indices[
            (probed_words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices
