"""Salted joins and tiled pair generation for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize

_ROWS_PER_SALT = 128
_MAX_SALTS = 4096
_MAX_HOT_KEYS = 2048


def group_size() -> Column:
    return F.count("*").alias("size")


def hash_sample_prefilter(key: str, sample_size: int, total_rows: Column) -> Column:
    """Return whether the hash of a row's ``key`` may be among the ``sample_size`` smallest of ``total_rows``.

    About twice the sample size passes, so sampling sorts only those rows instead of a share of every task's rows.
    """
    return (F.xxhash64(key) / 2.0**64 + 0.5) * total_rows <= 2 * sample_size + 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` whose ``size`` column holds the row count for each join ``key``.

    Rows with hot keys are salted by a hash of ``salt_cols``, and their lookup row is replicated once per salt.
    Only the top ``_MAX_HOT_KEYS`` keys are broadcast. Any key beyond those has under ``1 / _MAX_HOT_KEYS`` of the rows.
    """
    n_salts = _num_salts()
    hot_keys = (
        lookup.filter(F.col("size") > _ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(_MAX_HOT_KEYS)
    )
    salted = df.join(
        F.broadcast(hot_keys.select(key, n_salts.alias("salt")).distinct()), key, "left"
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.coalesce("salt", F.lit(1))).cast("int")
    )
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def salted_join_by_counts(
    df: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Like ``salted_join``, for a wide ``lookup`` with no ``size`` column. Key counts are computed from ``df``."""
    hot_keys = df.groupBy(key).agg(group_size()).filter(F.col("size") > _ROWS_PER_SALT)
    hot_keys = (
        hot_keys.orderBy(F.desc("size"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, _num_salts().alias("salts"))
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), n_salts).cast("int")
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts").join(replicated.drop("salts"), [key, "salt"]).drop("salt")
    )


def _num_salts() -> Column:
    return F.least(F.ceil(F.col("size") / _ROWS_PER_SALT), F.lit(_MAX_SALTS)).cast(
        "int"
    )


def replicate_to_tiles(df: DataFrame, id_col: str, bucket_size: int) -> DataFrame:
    """Hash each group of ``size`` rows into buckets of about ``bucket_size``, and replicate each bucket to its tiles.

    A tile is a pair of buckets, ``low`` and ``high``. ``side`` is 1 for rows of the higher bucket and 0 otherwise.
    Any two rows in a group are paired exactly once: in their shared bucket's tile, or on opposite sides of a tile.
    """
    n_buckets = F.ceil(F.coalesce("size", F.lit(1)) / bucket_size).cast("int")
    idx = F.pmod(F.xxhash64(id_col), n_buckets).cast("int")
    replicated = df.withColumn("other", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    tile = {
        "low": F.least(idx, "other"),
        "high": F.greatest(idx, "other"),
        "side": (idx > F.col("other")).cast("int"),
    }
    return replicated.withColumns(tile).drop("other", "size")


def replicate_to_grid(
    df: DataFrame, key: str, id_col: str, bucket_size: int
) -> DataFrame:
    """Replicate rows to tiles so that, per ``key``, each query row (``asks``) pairs with each non-query row once.

    Both sides are hashed into buckets of about ``bucket_size``. A tile's ``row`` is a query bucket and its ``column``
    is a non-query bucket, so if one side fits in a single bucket, the other side is not replicated.
    """
    is_query = F.col("asks")
    height, width = (
        F.greatest(F.ceil(F.count_if(side) / bucket_size), F.lit(1))
        for side in (is_query, ~is_query)
    )
    grid_dims = df.groupBy(key).agg(
        height.alias("height"), width.alias("width"), group_size()
    )
    df = salted_join(
        df, materialize(grid_dims.filter("height * width > 1")), key, [id_col], "left"
    )
    height = F.coalesce("height", F.lit(1))
    width = F.coalesce("width", F.lit(1))
    idx = F.pmod(F.xxhash64(id_col), F.when(is_query, height).otherwise(width))
    replicated = df.withColumn(
        "other",
        F.explode(F.sequence(F.lit(0), F.when(is_query, width).otherwise(height) - 1)),
    )
    other_idx = F.col("other")
    tile = {
        "row": F.when(is_query, idx).otherwise(other_idx),
        "column": F.when(is_query, other_idx).otherwise(idx),
    }
    return replicated.withColumns(tile).drop("other", "height", "width", "size")
