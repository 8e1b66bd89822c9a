"""Detect periodic runs (consecutively repeated word sequences) in text and collapse each to a single period.

By the runs theorem (Bannai et al., 2017), every run has a period that is the longest Lyndon word starting at its
position, under either the lexicographic order or its inverse. That Lyndon word ends where the next smaller suffix
begins. Each position therefore gives two candidates, each extended in constant time: forwards using the suffix tree of
the text and backwards using that of the reversed text. Runs of any period are found, and a fully periodic text costs
no more than ordinary prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.llm.batches import decode, map_text_batches
from transitgraph.llm.suffix_trees import TERMINATOR, SparseTable, SuffixForest
from transitgraph.llm.word_ids import (
    NOT_LINE_FEED,
    coverage_mask,
    number_characters,
    number_words,
)

UNITS = {
    "words": number_words,
    "characters": number_characters,
    "lines": partial(number_words, alphabet=NOT_LINE_FEED),
}

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Batch short texts to amortise NumPy call overhead while keeping the arrays small enough for the CPU cache.
_BYTES_AT_ONCE = 1 << 16


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = 4, unit: str = "words"
) -> DataFrame:
    """Add the periodic ``runs`` of each row's full ``text`` and the ``collapsed`` text, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of words with a
    given smallest ``period``, whose ``length`` is at least ``min_words`` and at least ``min_repeats`` periods. Runs
    may overlap or be nested, and are sorted by ``start``, then by period. Collapsing removes every word that lies in
    a run after its first period, along with the preceding whitespace.

    ``unit`` selects the token type to use instead of words. ``characters`` are code points, including whitespace, and
    detect repetition in scripts written without spaces. ``lines`` are non-empty and split on line feeds; they detect
    repeated blocks and keep the remaining lines intact.

    A null text has no runs and stays null, duplicate rows are kept and get the same result, and empty input gives
    empty output. A text of n words needs O(n log n) memory, about 0.5 GB for a million words.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be 2 or more")
    if unit not in UNITS:
        raise ValueError(f"choose the unit among {', '.join(UNITS)}")

    def collapse_batch(texts: Sequence[bytes]) -> list[tuple[list, str | None]]:
        tokens = UNITS[unit](texts)
        runs = find_runs(tokens.ids, tokens.bounds, min_words, min_repeats)
        results = [([], None)] * len(texts)
        for row, (start, stop) in enumerate(
            pairwise(runs[:, 0].searchsorted(tokens.bounds))
        ):
            if start < stop:
                run_starts, lengths, periods = runs[start:stop].T
                drop_spans = (
                    tokens.ends[[run_starts + periods - 1, run_starts + lengths - 1]]
                    - tokens.offsets[row]
                )
                output_bytes = np.frombuffer(texts[row], np.uint8)[
                    ~coverage_mask(len(texts[row]), *drop_spans)
                ]
                results[row] = list(
                    zip(run_starts - tokens.bounds[row], lengths, periods)
                ), decode(output_bytes.tobytes())
        return results

    # The UDF returns a null collapsed text when there are no runs, to avoid serialising unchanged text back to the JVM.
    result_col = map_text_batches(
        "text", collapse_batch, _RESULT_SCHEMA, _BYTES_AT_ONCE
    )
    collapsed = F.coalesce(result_col["collapsed"], F.col("text").cast("string"))
    return documents.withColumns({"runs": result_col["runs"], "collapsed": collapsed})


def find_runs(
    ids: np.ndarray, bounds: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return sorted (start, length, period) rows for the runs in each sequence ``ids[bounds[i] : bounds[i + 1]]``."""
    symbols = np.insert(ids + 1, bounds[1:], TERMINATOR)
    seq_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1)
    forest = SuffixForest(symbols)
    rank_orders = forest.ranks, len(symbols) - forest.ranks
    ends = np.concatenate([SparseTable(ranks).next_smaller() for ranks in rank_orders])
    roots, ends = (
        np.flatnonzero(ends < len(symbols)) % len(symbols),
        ends[ends < len(symbols)],
    )
    periods = ends - roots
    lengths = periods + forest.common_extensions(roots, ends)
    thresholds = np.maximum(min_length, min_repeats * periods)

    # Each run is found from its first Lyndon root, which is less than one period from the start of the run.
    roots, periods, lengths, thresholds = (
        arr[lengths + periods > thresholds]
        for arr in (roots, periods, lengths, thresholds)
    )
    left_extensions = _common_suffix_lengths(symbols, seq_ids, roots, roots + periods)
    runs = np.column_stack(
        [roots - left_extensions - seq_ids[roots], left_extensions + lengths, periods]
    )
    runs = np.unique(runs[runs[:, 1] >= thresholds], axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _common_suffix_lengths(
    symbols: np.ndarray, seq_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common suffix length before each pair of positions. Only queried sequences get a reverse tree."""
    if not len(left):
        return left
    positions = np.flatnonzero(np.isin(seq_ids, seq_ids[left]))
    reverse_forest = SuffixForest(np.roll(symbols[positions[::-1]], -1))
    return reverse_forest.common_extensions(
        *(len(positions) - 1 - positions.searchsorted([left, right]))
    )
