"""Fuzzy string matching using only equi-joins. Each input is a DataFrame of distinct ``text`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.tiling import tiled_join
from transitgraph.sources.scratch import materialize

HEAD_CHARS = 24


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all ``text1``, ``text2`` pairs with a Levenshtein distance of at most ``max_edits``.

    Such strings become equal after deleting at most ``max_edits`` code points from each (Mor and Fraenkel, 1982). The
    same holds for their first ``HEAD_CHARS`` characters, so only these prefixes are expanded and a long string costs
    no more than a typical name. Candidates with matching prefix variants are then compared on the full strings.
    """
    left, right = (
        df.selectExpr(
            f"text AS text{suffix}", f"left(text, {HEAD_CHARS}) AS head{suffix}"
        )
        for df, suffix in ((left, 1), (right, 2))
    )
    matches = tiled_join(
        _deletion_variants(left, "head1", max_edits),
        _deletion_variants(right, "head2", max_edits),
        ["variant"],
    )
    prefix_pairs = materialize(matches.select("head1", "head2").distinct())
    candidates = tiled_join(
        left.join(prefix_pairs, "head1").drop("head1"), right, ["head2"]
    )
    is_match = f"if(abs(length(text1) - length(text2)) <= {max_edits}, levenshtein(text1, text2) <= {max_edits}, false)"
    return candidates.filter(is_match).select("text1", "text2")


def _deletion_variants(df: DataFrame, prefix_col: str, max_edits: int) -> DataFrame:
    """Return each distinct prefix with a hashed ``variant`` for each deletion of up to ``max_edits`` code points."""
    variants_expr = f"array({prefix_col})"
    for _ in range(max_edits):
        deletions_expr = "transform(sequence(0, length(kept)), n -> concat(left(kept, n), substr(kept, n + 2)))"
        variants_expr = f"array_distinct(flatten(transform({variants_expr}, kept -> {deletions_expr})))"
    exploded = (
        df.select(prefix_col)
        .distinct()
        .selectExpr(prefix_col, f"explode({variants_expr}) AS variant")
    )
    return materialize(exploded.withColumn("variant", F.xxhash64("variant")))


def word_prefix_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs where ``text1`` starts with ``text2`` followed by a space."""
    max_length = right.agg(F.max(F.length("text"))).first()[0] or 0
    space_positions = f"filter(sequence(0, least(length(text), {max_length})), n -> substr(text, n + 1, 1) = ' ')"
    prefixes = left.selectExpr(
        "text AS text1",
        f"explode(transform({space_positions}, n -> left(text, n))) AS text2",
    )
    return prefixes.join(right.selectExpr("text AS text2"), "text2").select(
        "text1", "text2"
    )
