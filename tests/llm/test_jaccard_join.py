"""Tests for the Jaccard similarity join against brute force, and for Bayesian pruning against its definition."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.llm.support import (
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from transitgraph.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from transitgraph.llm.minhash import (
    VALUE_TYPE,
    BayesianPruner,
    JaccardSettings,
    MinHashSketcher,
    min_required_matches,
)


def brute_force_duplicate_clusters(records):
    shingles = {}
    for doc_id, text in records:
        words = (text or "").lower().split()
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    graph = brute_force.build_undirected_graph(edges, nodes=shingles)
    return sorted(
        (node, min_id, len(graph[node]), node == min_id)
        for node, min_id, _ in brute_force.components(graph)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) records covering several kinds of overlap.

    Includes variants on both sides of the similarity threshold, exact duplicates, a chain of successive edits,
    documents with a shared passage, and long near-duplicates.
    """
    rng = Random(0)
    base = prose(rng, 150)
    passage = prose(rng, 60)
    long_text = prose(rng, 9000)
    variants = [replace_random_words(rng, base, rng.randrange(4)) for _ in range(70)]
    chain = [prose(rng, 200)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 3))
    overlapping = [f"{prose(rng, 25)} {passage}" for _ in range(40)]
    long_variants = [
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text[:20_000] + prose(rng, 5000),
    ]
    texts = [*variants, *variants[:5] * 2, *chain, *overlapping, *long_variants]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_clusters_match_brute_force_for_any_block_size(spark, corpus, block_rows):
    assert sorted(
        rows(cluster_near_duplicates(table(spark, corpus), block_rows=block_rows))
    ) == brute_force_duplicate_clusters(corpus)


def test_edge_case_rows(spark):
    def number_sequence(stop):
        return " ".join(map(str, range(stop)))

    texts = [None, None, "", " \n", "a b", "A\N{NO-BREAK SPACE} b\n", "a b c"]
    texts += [
        number_sequence(104),
        number_sequence(84),
        number_sequence(67),
        "x " * 9,
        "x " * 50,
    ]
    records = list(enumerate(texts))
    df = with_conflicting_columns(
        table(spark, [*records, records[4], (None, "a b")]),
        "id",
        "size",
        "kept",
        "row",
        "turn",
    )
    expected = brute_force_duplicate_clusters(records)
    assert [row[0] for row in expected if not row[3]] == [5, 8, 11]
    assert rows(cluster_near_duplicates(df)) == expected
    assert rows(drop_near_duplicates(df)) == [
        (*records[row[0]], *["extra"] * 5) for row in expected if row[3]
    ]


def test_empty_input(spark):
    assert rows(cluster_near_duplicates(table(spark, []))) == []


def test_min_required_matches_is_where_posterior_reaches_tolerance():
    similarities = np.linspace(0, 1, 200_001)

    def posterior(matches, num_compared):
        likelihood = similarities**matches * (1 - similarities) ** (
            num_compared - matches
        )
        return likelihood[similarities >= 0.8].sum() / likelihood.sum()

    for num_compared in (32, 160):
        min_matches = min_required_matches(num_compared, 0.8, 1e-6)
        assert (
            posterior(min_matches - 1, num_compared)
            < 1e-6
            <= posterior(min_matches, num_compared)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    settings, rng = JaccardSettings(), Random(1)
    sketcher = MinHashSketcher(settings)
    texts = [prose(rng, 104).split() for _ in range(300)]
    signatures = [
        sketcher(" ".join(text[:stop]))[2] for stop in (104, 84, 44) for text in texts
    ]
    matrix = np.frombuffer(b"".join(signatures), VALUE_TYPE).reshape(900, -1)
    original_idx = np.arange(300)
    match_rates = (matrix[original_idx] == matrix[original_idx + 300]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / settings.values) ** 0.5, rel=0.15
    )
    _, candidates = BayesianPruner(settings).survivors(
        matrix, np.tile(original_idx, 2), np.arange(300, 900)
    )
    assert list(candidates) == list(range(300, 600))


def test_clusters_unspaced_texts_and_uses_one_text_per_duplicate_id(spark):
    # The texts are synthetic.
    rng = Random(7)
    first, second = (
        "".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=1800))) for _ in range(2)
    )
    documents = table(
        spark,
        [
            (1, first),
            (1, second),
            (2, f"{first[:900]}山{first[901:]}"),
            (3, f"{second}。"),
        ],
    )
    selected_text = (
        documents.filter("doc_id = 1")
        .selectExpr("min_by(text, xxhash64(text))")
        .first()[0]
    )
    expected = (
        [(1, 1), (2, 1), (3, 3)] if selected_text == first else [(1, 1), (2, 2), (3, 1)]
    )
    assert (
        rows(cluster_near_duplicates(documents).select("doc_id", "class_id"))
        == expected
    )
