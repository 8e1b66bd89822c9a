"""Tests for suffix trees against sorted suffixes, and for periodic runs against a brute-force search of all periods."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby, permutations
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from tests.llm.support import get_query_plan, prose, table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm.periodic_runs import collapse_periodic_runs, find_runs
from transitgraph.llm.queries import summarise_runs
from transitgraph.llm.suffix_trees import TERMINATOR, SparseTable, SuffixForest


def brute_force_runs(words, min_length=6, min_repeats=4):
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            positions = list(positions)
            if is_match and len(positions) + period >= max(
                min_length, min_repeats * period
            ):
                runs.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(words: list[bytes]):
    runs = brute_force_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: -run[1], default=None)
    serialized_runs = b"".join(b"%d,%d,%d\n" % run for run in runs)
    collapsed = b" ".join(word for pos, word in enumerate(words) if pos not in dropped)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed).hexdigest(),
    )


def fibonacci_word(steps):
    previous, word = [1], [0]
    for _ in range(steps):
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize("alphabet", [1, 2, 3, 20])
def test_suffix_order_and_common_prefix_lengths_match_brute_force(alphabet):
    rng = Random(alphabet)
    sequences = [
        [rng.randint(1, alphabet) for _ in range(length)] + [TERMINATOR]
        for length in (40, 0, 1, 25)
    ]
    suffixes = [
        (seq_id, sequence[i:])
        for seq_id, sequence in enumerate(sequences)
        for i in range(len(sequence))
    ]
    forest = SuffixForest(np.concatenate(sequences))
    assert [suffixes[pos] for pos in forest.ranks.argsort()] == sorted(suffixes)
    expected = [
        len(commonprefix([a, b])) * (id_a == id_b)
        for (id_a, a), (id_b, b) in permutations(suffixes, 2)
    ]
    assert (
        forest.common_extensions(
            *np.array([*permutations(range(len(suffixes)), 2)]).T
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9, 64])
def test_next_smaller_values(length):
    values = Random(length).sample(range(length), length)
    expected = [
        next((j for j in range(i, length) if values[j] < values[i]), length)
        for i in range(length)
    ]
    assert SparseTable(np.array(values)).next_smaller().tolist() == expected


@pytest.mark.parametrize(("min_length", "min_repeats"), [(2, 2), (5, 3), (6, 4)])
def test_find_runs_matches_brute_force(min_length, min_repeats):
    rng = Random(min_repeats)
    sequences = [fibonacci_word(11), [], [0] * 9, [0] * 9, ([0] * 6 + [1]) * 5]
    for _ in range(300):
        segments = [
            rng.choices(range(3), k=rng.randint(1, 5)) * rng.randint(1, 5)
            for _ in range(4)
        ]
        sequences.append([symbol for segment in segments for symbol in segment])
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = find_runs(
        np.concatenate(sequences).astype(int), offsets, min_length, min_repeats
    )
    assert actual.tolist() == [
        [offset + start, length, period]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in brute_force_runs(sequence, min_length, min_repeats)
    ]


def test_collapse_keeps_one_period_and_surrounding_whitespace(spark):
    cases = {
        " Title\n\nso it goes so it goes\nso it goes so it goes so\tend\n": " Title\n\nso it goes\tend\n",
        "no no no no no way": "no no no no no way",
        "é é é é é É é": "é é é é é É é",
        "😀 😀 😀\x0b😀\x0c😀\r😀": "😀",
        "a\xa0a a\xa0a a\xa0a": "a\xa0a a\xa0a a\xa0a",
    }
    assert (
        dict(
            rows(
                collapse_periodic_runs(table(spark, enumerate(cases))).select(
                    "text", "collapsed"
                )
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("unit", "pattern"), [("characters", r"(?s)()(.)"), ("lines", r"(\n*)([^\n]+)")]
)
def test_character_and_line_runs_match_brute_force(spark, unit, pattern):
    rng, alphabet = Random(7), [*"哈好é😀a \n\n"]
    texts = [
        "",
        "\n" * 9,
        "他说" + "很好，" * 5 + "再见",
        "Title\n" + "a b\nc\n\n" * 4 + "end\n",
    ]
    for _ in range(150):
        segments = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(4)
        ]
        texts.append("".join(segment * rng.randint(1, 8) for segment in segments))

    def brute_force_collapse(text):
        units = list(re.finditer(pattern, text))
        runs = brute_force_runs([match[2] for match in units])
        dropped = {
            units[i].start()
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        return runs, re.sub(
            pattern, lambda match: "" if match.start() in dropped else match[0], text
        )

    result = rows(
        collapse_periodic_runs(table(spark, enumerate([*texts, None])), unit=unit)
    )
    actual = [
        ([tuple(run.values()) for run in runs], collapsed)
        for *_, runs, collapsed in result
    ]
    assert actual == [*map(brute_force_collapse, texts), ([], None)]
    assert actual[2][1] == ("他说很好，再见" if unit == "characters" else texts[2])
    assert sum(bool(runs) for runs, _ in actual) > 50


def test_summaries_match_brute_force(spark):
    rng = Random(5)
    texts = [None, " \n", "a a a a a a b b b b b b"]
    for _ in range(100):
        separators = rng.choices([" ", "\n", " \t "], k=5)
        segments = [
            prose(rng, rng.randint(1, 6), ["a", "ü"]) + separator
            for separator in separators
        ]
        texts.append("".join(segment * rng.randint(1, 7) for segment in segments))
    expected = [
        (n, *brute_force_summary((text or "").encode().split()))
        for n, text in enumerate(texts)
    ]
    assert rows(summarise_runs(table(spark, enumerate(texts)))) == expected


def test_edge_case_rows(spark, capsys):
    period = " ".join(map(str, range(20_000)))
    records = zip(
        [1, 2, 3, 3, 4, 5, None],
        [None, "", "x " * 6, "x " * 6, f"{period} " * 4, "z " * 100_000, "y"],
    )
    result = collapse_periodic_runs(
        with_conflicting_columns(table(spark, records), "runs", "start", "collapsed")
    )
    plan = get_query_plan(result, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    expected_runs = [
        [],
        [],
        [(0, 6, 1)],
        [(0, 6, 1)],
        [(0, 80_000, 20_000)],
        [(0, 100_000, 1)],
        [],
    ]
    expected_texts = [None, "", "x ", "x ", f"{period} ", "z ", "y"]
    actual = [
        ([tuple(run.values()) for run in row[2]], *row[3:]) for row in rows(result)
    ]
    assert actual == [
        (runs, "extra", text) for runs, text in zip(expected_runs, expected_texts)
    ]
    assert rows(collapse_periodic_runs(table(spark, []))) == []
