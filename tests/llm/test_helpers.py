"""Test word hashing, salted joins, tiling, connected components and the Bloom filter."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests import brute_force
from tests.llm.support import prose, table
from tests.support import rows, session_setting
from transitgraph.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from transitgraph.llm.classes import find_connected_components
from transitgraph.llm.skew import (
    group_size,
    replicate_to_grid,
    replicate_to_tiles,
    salted_join_by_counts,
    salted_join,
)
from transitgraph.llm.words import (
    SEGMENT_CHARS,
    WordHasher,
    character_table,
    lower_case,
    split_words,
)
from transitgraph.sources.scratch import materialize


def test_word_hashes_are_position_independent():
    text = f"İstanbul, ΟΔΟΣ οδος 😀 {prose(Random(0), SEGMENT_CHARS)} istanbul\u00a0end"
    words = WordHasher(character_table(np.strings.isalnum))(text)
    matches = list(re.finditer(r"\w+", text))
    assert list(zip(words.starts, words.ends)) == [match.span() for match in matches]
    lowercase_words = [lower_case(match[0]) for match in matches]
    assert (
        len(set(lowercase_words))
        == len(set(words.hashes))
        == len(set(zip(lowercase_words, words.hashes)))
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 3) AS key"
    )
    lookup_df = materialize(
        skewed_df.groupBy("key").agg(group_size()).filter("key != 7")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            joined = rows(
                salted_join(skewed_df, lookup_df, "key", ["id"], "left").select(
                    "size", F.spark_partition_id()
                )
            )
    assert Counter(size for size, _ in joined) == {10_000: 10_000, 2: 19_998, None: 2}
    assert (
        max(Counter(partition_id for _, partition_id in joined).values()) < 30_000 / 5
    )


def test_tiles_cover_each_pair_in_group_exactly_once(spark):
    tiles = defaultdict(list)
    for member, low, high, side in rows(
        replicate_to_tiles(spark.range(50).withColumn("size", F.lit(50)), "id", 8)
    ):
        tiles[low, high].append((member, side))
    pairs = [
        (a, b)
        for (low, high), members in tiles.items()
        for a, b in combinations(members, 2)
        if low == high or a[1] != b[1]
    ]
    assert sorted((a[0], b[0]) for a, b in pairs) == list(combinations(range(50), 2))
    assert max(map(len, tiles.values())) < 30


def test_grid_covers_each_query_candidate_pair_exactly_once(spark):
    input_df = spark.range(70).selectExpr(
        "id DIV 66 AS key", "id", "id < 45 OR id = 66 AS asks"
    )
    tiles = defaultdict(lambda: {True: [], False: []})
    for *tile_key, member, is_query in rows(
        replicate_to_grid(input_df, "key", "id", 8).select(
            "key", "row", "column", "id", "asks"
        )
    ):
        tiles[tuple(tile_key)][is_query].append(member)
    pairs = sorted(
        pair for tile in tiles.values() for pair in product(tile[True], tile[False])
    )
    assert pairs == [*product(range(45), range(45, 66)), *product([66], range(67, 70))]
    assert (
        max(len(members) for tile in tiles.values() for members in tile.values()) < 16
    )


def test_connected_components_on_cliques_stars_and_long_chains(spark):
    shuffled_ids = Random(0).sample(range(1000, 1060), 60)
    star = [(500, leaf) for leaf in range(200, 499)]
    edges = [
        *combinations(range(30), 2),
        *star,
        *pairwise(range(100, 160)),
        *pairwise(shuffled_ids),
        (5, 5),
    ]
    expected = sorted(
        row[:2]
        for row in brute_force.components(brute_force.build_undirected_graph(edges))
    )
    assert (
        rows(find_connected_components(table(spark, edges, "src long, dst long")))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = broadcast_bloom_filter(
        hashes_df.filter("id < 1000"), "hash", 1000
    ).value
    hit_indices = probe_bloom_filter(
        bloom_filter, np.array([value for _, value in rows(hashes_df)]).view(np.uint64)
    )
    assert list(hit_indices[:1000]) == list(range(1000)) and len(hit_indices) < 1020


def test_salted_join_by_counts_distributes_hot_vector_across_partitions(spark):
    neighbours_df = spark.range(4000).selectExpr(
        "id AS pivot", "explode(array(0L, id)) AS id"
    )
    vectors_df = spark.range(4000).selectExpr("id", "array(id) AS vector")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = rows(
            salted_join_by_counts(neighbours_df, vectors_df, "id", ["pivot"]).select(
                "id", "vector", F.spark_partition_id()
            )
        )
    assert len(joined) == 8000 and all(vector == [key] for key, vector, _ in joined)
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in joined if key == 0
            ).values()
        )
        < 1500
    )


def test_unspaced_scripts_are_tokenized_per_character():
    text = "".join(Random(0).choices("ab 山水かก한😀\n", k=500))
    words = WordHasher(~character_table(np.strings.isspace))(text)
    expected = re.findall("[山水かก]|[ab한😀]+", text)
    assert (
        [text[start:end] for start, end in zip(words.starts, words.ends)]
        == split_words(text)
        == expected
    )
