"""Tests for language identification with error-correcting output codes, using synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest

from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {
    "aa": "abcdefgh",
    "bb": "abcdefgh",
    "cc": "efghijkl",
    "dd": "äöüßmnop",
    "el": "αβγδεζηθ",
    "ff": "qrstuvab",
    "zh": "山水火木金土日月",
}


def generate_text(language, rng, num_words):
    language_rng = Random(language)
    return prose(
        rng,
        num_words,
        ["".join(language_rng.choices(ALPHABETS[language], k=2)) for _ in range(14)],
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    return [
        (n, generate_text(lang, rng, rng.randint(8, 60)), lang)
        for n, lang in enumerate([*ALPHABETS] * 60)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    invalid_rows = [
        (900, "abc", None),
        (901, None, "xx"),
        (902, "123", "yy"),
        (None, "abc", "zz"),
    ]
    return train_language_model(
        with_conflicting_columns(
            table(spark, corpus[:280] + invalid_rows, SCHEMA), "label", "turn"
        )
    )


def test_held_out_accuracy(spark, corpus, model):
    assert model.languages == tuple(ALPHABETS)
    predictions = identify_languages(table(spark, corpus[280:], SCHEMA), model)
    result = rows(predictions.select("lang", "lang_pred", "ambiguous"))
    assert (
        np.mean(
            [
                lang == predicted and not ambiguous
                for lang, predicted, ambiguous in result
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20, 64])
def test_codewords_differ_in_most_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) > 0.5
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_downweights_unreliable_bits_and_flags_ties():
    codewords = build_codewords(5)
    uniform = LanguageModel(
        tuple("abcde"), codewords, np.empty(0), np.full(codewords.shape, 1 / 15)
    )
    three_bit_errors = 4 * codewords[2] * np.repeat([-1, 1], [3, 12])
    assert uniform.nearest(three_bit_errors, 0.1)[::2] == ("c", False)
    assert uniform.nearest(4 * (codewords[1] + codewords[3]), 0.1)[::2] == ("b", True)

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:5]
    noisy_margins = 4 * codewords[0]
    trust = np.ones(codewords.shape)
    noisy_margins[flipped_bits] *= -1
    trust[0, flipped_bits] = 0.1
    weighted = LanguageModel(
        uniform.languages,
        codewords,
        uniform.weights,
        trust / trust.sum(axis=1, keepdims=True),
    )
    assert (
        uniform.nearest(noisy_margins, 0.1)[0],
        weighted.nearest(noisy_margins, 0.1)[0],
    ) == ("b", "a")


def test_edge_case_rows(spark, model):
    rng = Random(1)
    mostly_greek = (
        f"{generate_text('aa', rng, 8000)} {generate_text('el', rng, 100_000)}"
    )
    records = [
        (1, None, "aa"),
        (2, "", None),
        (3, "12 + ½ = _?", "aa"),
        (4, mostly_greek, "aa"),
    ]
    records += [(None, "山水", None)] * 2
    predictions = identify_languages(
        with_conflicting_columns(table(spark, records, SCHEMA), "score"), model
    )
    result = rows(predictions.select("doc_id", "lang_pred", "score", "ambiguous"))
    assert result[:3] == [(n, "und", 0, True) for n in (1, 2, 3)]
    assert [row[1] for row in result[3:]] == ["el", "zh", "zh"] and all(
        0 < row[2] <= 1 for row in result[3:]
    )


def test_empty_and_single_language_models(spark):
    empty_df = table(spark, [], SCHEMA)
    single_df = table(spark, [(1, "abc", "aa")], SCHEMA)
    assert rows(identify_languages(empty_df, train_language_model(single_df))) == []
    assert rows(identify_languages(single_df, train_language_model(empty_df)))[0][
        3:
    ] == ("und", 0, True)
    assert rows(identify_languages(single_df, train_language_model(single_df)))[0][
        3:
    ] == ("aa", 1, False)


def reference_prediction(text, model):
    runs = groupby(f" {text.lower()} ", str.isalpha)
    symbols = [
        ord(char) for is_letter, run in runs for char in (run if is_letter else " ")
    ]
    ngrams = [
        symbols[i : i + size]
        for size in (1, 2, 3, 4)
        for i in range(len(symbols) - size + 1)
    ]
    counts = Counter(
        reduce(lambda acc, code: (acc ^ code) * 0x9E3779B1 % 2**32, ngram, 0) >> 18
        for ngram in ngrams
    )
    margins = sum(
        math.sqrt(count / len(ngrams)) * model.weights[feature]
        for feature, count in counts.items()
    )
    odds = {
        language: math.exp(
            -2
            * sum(
                t * math.log1p(math.exp(-bit * m))
                for t, bit, m in zip(trust, bits, margins)
            )
        )
        for language, trust, bits in zip(model.languages, model.trust, model.code)
    }
    return max(odds, key=odds.get), pytest.approx(
        max(odds.values()) / sum(odds.values()), rel=1e-3
    )


def test_predictions_match_reference_implementation(spark, model):
    rng = Random(9)
    texts = [
        ", 7 ".join(generate_text(lang, rng, 2) for lang in rng.sample([*ALPHABETS], 3))
        for _ in range(60)
    ]
    result = rows(
        identify_languages(table(spark, enumerate(texts)), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert result == [
        (n, *reference_prediction(text, model)) for n, text in enumerate(texts)
    ]
