"""Test benchmark decontamination against a reference Smith-Waterman alignment of every document-item pair."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from transitgraph.llm import decontamination
from transitgraph.llm.alignment import align
from transitgraph.llm.decontamination import find_benchmark_copies

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_similarity(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score / (2 * len(item))


def tokens(text):
    return re.findall(r"\w+", text.lower())


@pytest.mark.parametrize("seed", range(5))
def test_alignment_matches_smith_waterman(seed):
    random = np.random.default_rng(seed)
    for _ in range(40):
        item = random.integers(4, size=random.integers(1, 12))
        passage = random.integers(4, size=40)
        alignment = align(item, passage, 1e-9)
        assert alignment.similarity == reference_similarity(item, passage)
        assert alignment.similarity == reference_similarity(
            item, passage[alignment.first : alignment.last + 1]
        )


def test_detects_edited_copies_and_ignores_common_phrases(spark):
    random = Random(0)
    phrase = "which of the following is"
    items = [f"{phrase} {prose(random, length)}" for length in (15, 30, 55)]
    copies = [
        *items,
        items[1].upper().replace(" ", ",\n"),
        *[
            replace_random_words(random, items[2], num_edits)
            for num_edits in (3, 10, 16, 35)
        ],
        " ".join(
            word if i % 7 else f"{word} well then"
            for i, word in enumerate(items[1].split())
        ),
        " ".join(word for i, word in enumerate(items[2].split()) if i % 6),
        " ".join(items[2].split()[:20]),
        " ".join(random.sample(items[1].split(), 35)),
        f"{items[0]} {prose(random, 700)} {items[2]}",
        *[phrase] * 20,
    ]
    texts = [
        f"İ😀 {prose(random, random.randrange(500))} {copy} {prose(random, 20)}"
        for copy in copies
    ]
    pairs = product(enumerate(map(tokens, texts)), enumerate(map(tokens, items)))
    scores = {
        (doc_id, item_id): reference_similarity(item, text)
        for (doc_id, text), (item_id, item) in pairs
    }

    result = rows(
        find_benchmark_copies(
            table(spark, enumerate(texts)),
            table(spark, enumerate(items), BENCHMARK_SCHEMA),
        )
    )
    assert [row[:3] for row in result] == [
        (*pair, score) for pair, score in scores.items() if score >= 0.5
    ]
    assert {row[0] for row in result} == {0, 1, 2, 3, 4, 5, 6, 8, 9, 12}
    for doc_id, item_id, similarity, start, end in result:
        assert (
            reference_similarity(
                tokens(items[item_id]), tokens(texts[doc_id][start:end])
            )
            == similarity
        )


def reference_min_similarities(texts, items, threshold, chance):
    word_counts = Counter(word for text in texts for word in tokens(text))
    bigram_counts = Counter(pair for text in texts for pair in pairwise(tokens(text)))
    for item in map(tokens, items):
        log_probs = sorted(
            (
                math.log((word_counts[word] + 1) / (word_counts.total() + 10_000))
                for word in item
            ),
            reverse=True,
        )
        is_common_phrase = sum(log_probs) > math.log(max(chance, 1e-5)) and all(
            bigram_counts[pair] > 10 for pair in pairwise(item)
        )
        min_matched_words = 1 + sum(
            joint_log_prob > math.log(chance)
            for joint_log_prob in accumulate(log_probs)
        )
        yield (
            math.inf
            if is_common_phrase
            else max(threshold, min(1, min_matched_words / len(item)))
        )


def assert_equals_brute_force(spark, texts, items, threshold=0.5, chance=1e-18):
    pairs = product(enumerate(map(tokens, texts)), enumerate(map(tokens, items)))
    scores = [
        (doc_id, item_id, reference_similarity(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]
    input_dfs = table(spark, enumerate(texts)), table(
        spark, enumerate(items), BENCHMARK_SCHEMA
    )
    matches = [
        row[:3] for row in rows(find_benchmark_copies(*input_dfs, threshold, chance))
    ]
    min_similarities = list(reference_min_similarities(texts, items, threshold, chance))
    assert matches == [row for row in scores if row[2] >= min_similarities[row[1]]]
    return matches


def test_detects_copies_with_few_or_no_shared_trigrams_at_any_offset(spark):
    # The item and its corrupted copies are synthetic test data.
    item = [f"w{i}" for i in range(30)]
    copies = [
        " ".join("x" if i > 5 and i % 3 == 0 else word for i, word in enumerate(item)),
        " ".join("x" if i % 3 == 2 else word for i, word in enumerate(item)),
        " ".join(word for i, word in enumerate(item) if i % 3 != 2),
        " x ".join(item),
    ]
    texts = [
        f"{'y ' * offset}{copy} z"
        for copy in copies
        for offset in (0, *range(178, 302, 3))
    ]
    assert len(assert_equals_brute_force(spark, texts, [" ".join(item)])) == len(texts)


@pytest.mark.filterwarnings("ignore:.*common phrases")
@pytest.mark.parametrize(
    ("threshold", "chance"), [(0.1, 1), (0.5, 1), (0.7, 1), (1, 1), (0.1, 1e-4)]
)
def test_no_false_negatives_when_all_words_are_frequent(spark, threshold, chance):
    random = Random(3)
    items = [
        " ".join(random.choices("abcdefgh", k=length))
        for length in (3, 4, 5, 7, 10, 15, 20)
    ] + ["a a a a a a"]
    texts = [
        " ".join(random.choices("abcdefgh", k=random.randrange(300))) for _ in range(40)
    ]
    texts += [
        replace_random_words(random, item, num_edits)
        for item in items
        for num_edits in range(4)
    ]
    assert assert_equals_brute_force(spark, texts, items, threshold, chance)


def test_short_items_require_exact_match_and_common_phrases_never_match(spark):
    # The items are synthetic test data.
    random = Random(4)
    chinese = "".join(map(chr, range(0x4E00, 0x4E34)))
    items = [
        "Lord of the Flies",
        "What is photosynthesis?",
        "quantum zebra",
        "xylophone",
        chinese,
        "of the",
    ]
    texts = [
        "we read LORD of the flies.",
        "a Quantum\nzebra",
        "xylophone!",
        f"山水{chinese}火",
    ]
    texts += [
        f"{chinese[:20]}山{chinese[22:]}",
        "the lord of the rings",
        "nobody knows what is next",
        "quantum zoo",
    ]
    texts += [f"{prose(random, 30)} of the {prose(random, 30)}" for _ in range(200)]
    with pytest.warns(UserWarning, match="first 5, are common phrases"):
        result = rows(
            find_benchmark_copies(
                table(spark, enumerate(texts)),
                table(spark, enumerate(items), BENCHMARK_SCHEMA),
            )
        )
    assert [row[:2] for row in result] == [(0, 0), (1, 2), (2, 3), (3, 4), (4, 4)]
    assert result[3][2:] == (1, 2, 54)


def test_candidate_count_is_bounded_for_many_short_items(spark, monkeypatch):
    random, ranks = Random(5), range(1, 5000)
    cum_weights = list(accumulate(1 / rank for rank in ranks))

    def generate_zipf_text(count):
        return " ".join(
            f"w{rank}"
            for rank in random.choices(ranks, cum_weights=cum_weights, k=count)
        )

    items = [generate_zipf_text(12) for _ in range(1000)]
    texts = [
        f"{generate_zipf_text(150)} {items[n] if n < 50 else ''} {generate_zipf_text(150)}"
        for n in range(1000)
    ]
    candidate_dfs = []
    align_pairs = decontamination._align_pairs
    monkeypatch.setattr(
        decontamination,
        "_align_pairs",
        lambda pairs: candidate_dfs.append(pairs) or align_pairs(pairs),
    )
    result = rows(
        find_benchmark_copies(
            table(spark, enumerate(texts)),
            table(spark, enumerate(items), BENCHMARK_SCHEMA),
        )
    )
    assert [row[:2] for row in result] == [(n, n) for n in range(50)] and candidate_dfs[
        0
    ].count() < 150


def test_retains_seeds_for_frequently_leaked_item(spark):
    random = Random(1)
    item = prose(random, 30)
    leaked_text = replace_random_words(random, item, 5)
    docs_df = table(
        spark, [(n, f"{prose(random, 10)} {leaked_text}") for n in range(600)]
    )
    assert [
        row[0]
        for row in rows(
            find_benchmark_copies(docs_df, table(spark, [(1, item)], BENCHMARK_SCHEMA))
        )
    ] == [*range(600)]


def test_handles_edge_case_rows(spark):
    random = Random(2)
    item = prose(random, 20)
    long_text = prose(random, 100_000)
    fragments = [" ".join(item.split()[start : start + 7]) for start in (0, 7, 14)]
    documents = [
        (1, None),
        (2, ""),
        (None, item),
        (3, item),
        (3, item),
        (4, f"{long_text} {item} {item}"),
    ]
    documents += [
        *enumerate(fragments, 5),
        (3, replace_random_words(random, item, 2)),
        (3, "other"),
    ]
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    conflicting_cols = ("item", "seed", "size", "words", "similarity")
    result_df = find_benchmark_copies(
        with_conflicting_columns(
            table(spark, documents).coalesce(1), "item_id", *conflicting_cols
        ),
        with_conflicting_columns(
            table(spark, items, BENCHMARK_SCHEMA), "doc_id", *conflicting_cols
        ),
    )
    start_offsets = {3: 0, 4: len(long_text) + 1}
    assert rows(result_df) == [
        (d, i, 1, start, start + len(item))
        for d, start in start_offsets.items()
        for i in (1, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            find_benchmark_copies(
                table(spark, []), table(spark, [(1, "a b c d")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert (
        rows(
            find_benchmark_copies(
                table(spark, [(1, "a b c d")]), table(spark, [], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
