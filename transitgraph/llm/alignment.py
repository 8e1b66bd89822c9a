"""Smith-Waterman local alignment of two sequences of word hashes, using memory linear in their lengths."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A match on passage words ``first`` through ``last``. ``similarity`` is its score relative to an exact match."""

    similarity: float
    first: int
    last: int


def align(query: np.ndarray, passage: np.ndarray, threshold: float) -> Alignment | None:
    """Return the best local alignment of ``query`` in ``passage``, or None if below the (positive) ``threshold``."""
    # Each query word matches at most once, so word overlap bounds the similarity and rejects most false matches early.
    if np.isin(query, passage).mean() < threshold:
        return None
    score, query_end, passage_end = _find_best_alignment_end(query, passage)
    similarity = score / (MATCH * len(query))
    if similarity < threshold:
        return None
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(similarity, passage_end - length, passage_end - 1)


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the highest score and the exclusive end offsets in ``query`` and ``passage`` where it first occurs."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # With a linear gap penalty, the gap scores within a row reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best
