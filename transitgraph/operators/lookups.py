"""Join lookup tables to event-scale DataFrames whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize

SHARD_ROWS = 500_000
STREAM_SHARDS = 32
_MAX_HOT_KEYS = 4096


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup``, avoiding skew regardless of session configuration or lookup size.

    A lookup within Spark's broadcast threshold needs no shuffle. Otherwise, rows are first counted per key. The hottest
    keys, including null, are salted with a hash of ``spread_by``, and their lookup rows are replicated to each shard.
    Streaming input cannot be counted in advance, so all of its keys are salted.
    """
    if df.isStreaming:
        salted, replicated, salt_cols = salt_join_sides(df, lookup, spread_by)
        return salted.join(replicated, [*keys, *salt_cols], "left").drop(*salt_cols)
    lookup = _checkpoint_for_size_stats(lookup)
    if _is_broadcast(lookup):
        return df.join(lookup, list(keys), "left")

    key_hash = F.xxhash64(*keys).alias("key_hash")
    shard_counts = (
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
        .filter("shards > 1")
    )
    hot_keys = F.broadcast(
        materialize(
            shard_counts.orderBy(F.desc("shards"), "key_hash").limit(_MAX_HOT_KEYS)
        )
    )
    df, lookup = (
        side.select("*", key_hash).join(hot_keys, "key_hash", "left")
        for side in (df, lookup)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    salted = df.withColumn("shard", F.pmod(F.xxhash64(spread_by), num_shards)).drop(
        "key_hash", "shards"
    )
    replicated = lookup.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    ).drop("key_hash", "shards")
    return salted.join(replicated, [*keys, "shard"], "left").drop("shard")


def salt_join_sides(
    df: DataFrame, lookup: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt a join whose hot keys are unknown, returning both sides and the salt columns to add to the join keys.

    Unless the lookup is broadcast, every key is salted across ``STREAM_SHARDS`` shards and the lookup is replicated.
    """
    lookup = _checkpoint_for_size_stats(lookup)
    if _is_broadcast(lookup):
        return df, lookup, []
    salted = df.withColumn("shard", F.pmod(F.xxhash64(spread_by), F.lit(STREAM_SHARDS)))
    return (
        salted,
        lookup.withColumn("shard", F.explode(F.lit(list(range(STREAM_SHARDS))))),
        ["shard"],
    )


def _checkpoint_for_size_stats(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup above the broadcast threshold to get its actual size, since Spark may overestimate it."""
    return lookup if _is_broadcast(lookup) else materialize(lookup)


def _is_broadcast(lookup: DataFrame) -> bool:
    """Whether the lookup's estimated size is within Spark's auto-broadcast threshold. Does not trigger a job."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
