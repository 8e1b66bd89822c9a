"""Find runs (contiguous subsequences) shared by multiple sequences, in O(log n) passes for a longest run of length n.

First, windows of 1, 2, 4, ... items are labelled by prefix doubling (Karp, Miller and Rosenberg, 1972): identical
windows get the same label, and windows found in only one sequence are dropped. Each run's length is then built from
its highest bit to its lowest, as in the suffix tree construction of Apostolico et al. (1988). At each bit, an
occurrence yields two candidates: one extended by the next window and one unchanged. Unchanged candidates with the
same next window are merged, since no extension within it can distinguish them. This avoids enumerating all
substrings, even for highly repetitive sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.lookups import join_lookup
from transitgraph.sources.scratch import materialize, materialize_and_measure

_POSITION_KEYS = ["sequence", "place"]
_RUN_KEYS = ["name", "length"]
_IS_SHARED = "min(sequence) < max(sequence)"


def closed_runs(items: DataFrame, min_length: int) -> DataFrame:
    """Return runs shared by two or more sequences, except those contained in a longer run that all of them share.

    The input has one row per item: the ``sequence`` id, the sequence's ``weight``, a consecutive position ``place``
    and the ``item`` itself, all longs. Runs never cross a null item. The output has each run's ``items`` as an array,
    the number of ``sequences`` that contain it and their total ``weight``.
    """
    if min_length < 2:
        raise ValueError("min_length must be 2 or more")
    items = materialize(
        items.filter("item IS NOT NULL").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    levels = _build_labelled_windows(items)
    occurrences = []
    for level, windows in reversed(list(enumerate(levels))):
        if occurrences:
            occurrences = [
                _try_extend_runs(
                    reduce(DataFrame.unionByName, occurrences), windows, 2**level
                )
            ]
        occurrences.append(windows.withColumn("length", F.lit(2**level).cast("long")))
    candidates = reduce(DataFrame.unionByName, occurrences).filter(
        F.col("length") >= min_length
    )
    return _attach_run_items(
        _filter_closed_runs(_with_next_window(candidates, levels[0])), items
    )


def _build_labelled_windows(items: DataFrame) -> list[DataFrame]:
    """Return potentially shared windows for each power of two, with label ``name`` and preceding item ``before``."""
    previous = items.selectExpr("sequence", "place + 1 AS place", "item AS before")
    levels = [
        materialize(
            items.join(previous, _POSITION_KEYS, "left").withColumnRenamed(
                "item", "name"
            )
        )
    ]
    while True:
        window_pairs = _with_next_window(
            levels[-1].withColumn("length", F.lit(2 ** (len(levels) - 1))), levels[-1]
        )
        next_level = _relabel_occurrences(
            window_pairs.filter("next IS NOT NULL"), ["name", "next"], _IS_SHARED
        )
        next_level, num_windows = materialize_and_measure(
            next_level.drop("length", "next"), "count(*)"
        )
        if not num_windows:
            return levels
        levels.append(next_level)


def _with_next_window(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``next``, the label of the window that follows each occurrence, or null if there is none."""
    next_windows = windows.selectExpr("sequence", "place AS end", "name AS next")
    with_end = occurrences.withColumn("end", F.expr("place + length"))
    return with_end.join(next_windows, ["sequence", "end"], "left").drop("end")


def _relabel_occurrences(df: DataFrame, keys: list[str], having_expr: str) -> DataFrame:
    """Label occurrences with the minimum id of their ``keys`` group, keeping groups that satisfy ``having_expr``."""
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("first"), F.expr(having_expr).alias("kept")
    )
    labelled = join_lookup(
        df, groups.filter("kept").drop("kept"), keys, spread_by="id"
    ).filter("first IS NOT NULL")
    return labelled.withColumn("name", F.col("first")).drop("first")


def _varies(column: str) -> str:
    return f"(count({column}) < count(*) OR min({column}) < max({column}))"


def _try_extend_runs(
    occurrences: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Resolve one bit of the run length. Prune runs whose occurrences all share a preceding item or a next window."""
    candidates = _with_next_window(occurrences, windows).withColumn(
        "grows", F.expr("explode(array(false, true))")
    )
    candidates = candidates.filter("next IS NOT NULL OR NOT grows").withColumns(
        {
            "length": F.expr(f"length + if(grows, {window_size}, 0)"),
            "added": F.expr("if(grows, next, 0)"),
            "next": F.expr("if(grows, NULL, next)"),
            "alone_at": F.expr("if(grows OR next IS NULL, place, NULL)"),
        }
    )
    grouped = candidates.groupBy(
        *_RUN_KEYS, "added", "sequence", "weight", "before", "next", "alone_at"
    )
    merged = grouped.agg(F.min("place").alias("place"), F.min("id").alias("id"))
    having_expr = f"{_IS_SHARED} AND {_varies('before')} AND {_varies('next')}"
    return materialize(
        _relabel_occurrences(merged, [*_RUN_KEYS, "added"], having_expr).select(
            *occurrences.columns
        )
    )


def _filter_closed_runs(occurrences: DataFrame) -> DataFrame:
    """Return runs whose one-item extensions all occur in fewer sequences, each with its ``first`` occurrence."""
    stacked = occurrences.selectExpr(
        "*", "stack(3, 0, 0L, -1, before, 1, next) AS (side, item)"
    ).dropna(subset="item")
    per_sequence = stacked.groupBy(
        *_RUN_KEYS, "side", "item", "sequence", "weight"
    ).agg(F.min("place").alias("place"))
    agg_expr = "(count(*) AS sequences, abs(side) AS extended, sum(weight) AS weight, min((sequence, place)) AS first)"
    extensions = per_sequence.groupBy(*_RUN_KEYS, "side", "item").agg(
        F.expr(agg_expr).alias("totals")
    )
    max_support = extensions.groupBy(*_RUN_KEYS).agg(F.max("totals").alias("totals"))
    return max_support.select(*_RUN_KEYS, "totals.*").filter("extended = 0")


def _attach_run_items(runs: DataFrame, items: DataFrame) -> DataFrame:
    positions = runs.selectExpr(
        "*",
        "first.sequence",
        "explode(sequence(first.place, first.place + length - 1)) AS place",
    )
    ordered_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"]
    grouped = positions.join(
        items.select(*_POSITION_KEYS, "item"), _POSITION_KEYS
    ).groupBy(*_RUN_KEYS, "sequences", "weight")
    return grouped.agg(ordered_items.alias("items")).select(
        "items", "sequences", "weight"
    )
