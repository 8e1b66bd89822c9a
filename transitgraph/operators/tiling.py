"""A many-to-many join that salts skewed keys to distribute them across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize_and_measure

TILE_ROWS = 1024
_MAX_PARTITIONS = 20_000


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner equi-join, limiting each task to about ``TILE_ROWS`` squared row pairs per join key.

    Adaptive query execution detects skew by input size, so it misses a key with a few thousand rows on each side and
    millions of matches. Such keys are salted into a grid of tiles: each left row is replicated across one grid row and
    each right row across one grid column, so every match is produced exactly once. The salt is a hash of all columns,
    so input rows should be distinct. Both inputs are read more than once.
    """
    keys = list(keys)
    tagged = left.select(*keys, F.lit(1).alias("is_left")).unionByName(
        right.select(*keys, F.lit(0).alias("is_left"))
    )
    key_counts = tagged.groupBy(*keys).agg(
        F.sum("is_left").alias("lefts"), F.sum(1 - F.col("is_left")).alias("rights")
    )
    skewed_keys = key_counts.filter(
        f"double(lefts) * rights > {TILE_ROWS**2}"
    ).selectExpr(
        *keys,
        f"ceil(lefts / {TILE_ROWS}) AS tile_rows",
        f"ceil(rights / {TILE_ROWS}) AS tile_columns",
    )
    skewed_keys, num_tiles = materialize_and_measure(
        skewed_keys, "sum(double(tile_rows) * tile_columns)"
    )
    if not num_tiles:
        return left.join(right, keys)

    tile_keys = [*keys, "tile_row", "tile_column"]

    def salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(skewed_keys, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s")).alias(salt_col),
            F.expr(f"explode(sequence(0L, {replica_col}s - 1))").alias(replica_col),
        )
        return salted.repartition(int(min(num_tiles, _MAX_PARTITIONS)), *tile_keys)

    tiled = salt(left, "tile_row", "tile_column").join(
        salt(right, "tile_column", "tile_row").hint("merge"), tile_keys
    )
    non_skewed = left.join(skewed_keys, keys, "left_anti").join(
        right.join(skewed_keys, keys, "left_anti"), keys
    )
    return non_skewed.unionByName(tiled.drop("tile_row", "tile_column"))
