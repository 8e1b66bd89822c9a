"""Tests for the rule ledger: metrics against a Python reference, and ablations against direct policy evaluation."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    junk,
    get_query_plan,
    prose,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from transitgraph.llm.queries import (
    quality_rule_ablations,
    quality_rule_overlaps,
    quality_rule_verdicts,
    read_table,
)
from transitgraph.llm.rule_ledger import BASE, RULES, STANDARD, STRICT, Ledger, Policy
from transitgraph.llm.text_measures import MEASURES


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trimmed = [line.strip(" \t\v\f\r") for line in lines]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", word)) for word in words),
        *[
            len(re.findall(pattern, text))
            for pattern in ("[A-Z]", "[0-9]", "!", r"[\x00-\x08\x0e-\x1f\x7f�]")
        ],
        len(lines),
        sum(line.startswith(("- ", "* ", "•")) for line in trimmed),
        sum(line.endswith(("...", "…")) for line in trimmed),
    )


def passes_policy(policy, failed):
    return (
        not set(failed) & set(policy.required)
        and len(set(failed) & set(policy.advisory)) <= policy.tolerance
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Build a ledger from clean text, junk, and synthetic lists that fail one or more advisory rules."""
    rng = Random(0)
    texts = [(prose if n % 3 else junk)(rng, rng.randrange(60)) for n in range(150)]
    texts += [f"- {prose(rng, 20)}{rng.choice(['', '...'])}" for _ in range(20)]
    texts += [
        f"{prose(rng, 30)} {' '.join(map(str, range(1000, 1000 + n)))}"
        for n in range(30)
    ]
    records = [(n, text, f"site {n % 2}") for n, text in enumerate(texts)]
    documents_df = table(spark, records, "doc_id long, text string, source string")
    return Ledger.of(documents_df, keep=["source"]).write(
        str(tmp_path_factory.mktemp("ledger"))
    )


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        *"aaab    \n\n",
        *"Z7é😀#|!•…\t\r\x0b\x0c\x00\x1c\x85\xa0�",
        "- ",
        "...",
        "a b c d e ",
        "a b\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += ["a b c", "d e a b c d e", "x x x x x", "x x x x x x", "a\n a\na \na\r\na"]
    metrics_df = Ledger.of(table(spark, enumerate(texts))).entries.select(
        "doc_id", *MEASURES
    )
    assert rows(metrics_df) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_failure_bitmask_and_verdicts_match_rule_results(ledger):
    rule_results = rows(
        ledger.entries.selectExpr("doc_id", "failures", *RULES.values())
    )
    assert all(
        mask == sum(failed << bit for bit, failed in enumerate(flags))
        for _, mask, *flags in rule_results
    )
    failed_rules = [
        [name for name, failed in zip(RULES, row[2:]) if failed] for row in rule_results
    ]
    kept_counts = []
    for policy in (BASE, STANDARD, STRICT):
        verdicts = rows(
            ledger.verdicts(policy).select("doc_id", "policy", "failed_rules", "kept")
        )
        assert verdicts == [
            (n, policy.version, names, passes_policy(policy, names))
            for n, names in enumerate(failed_rules)
        ]
        kept_counts.append(sum(row[-1] for row in verdicts))
    assert kept_counts[0] > kept_counts[1] > kept_counts[2] > 0


def test_ablations_match_policy_with_each_rule_removed(ledger, capsys):
    verdicts = rows(
        ledger.verdicts().select("source", "n_words", "failed_rules", "kept")
    )
    expected = []
    for source in ("site 0", "site 1"):
        entries = [row[1:] for row in verdicts if row[0] == source]
        for rule in STANDARD.rules:
            failing = [
                (n_words, set(names) - {rule}, kept)
                for n_words, names, kept in entries
                if rule in names
            ]
            recovered = [
                n_words
                for n_words, others, kept in failing
                if not kept and passes_policy(STANDARD, others)
            ]
            implied_mask = (
                ledger.mask(set.intersection(*[row[1] for row in failing]))
                if failing
                else None
            )
            expected.append(
                (
                    source,
                    rule,
                    len(failing),
                    len(recovered),
                    sum(recovered),
                    implied_mask,
                )
            )
    ablations_df = ledger.ablations(STANDARD, by=["source"])
    assert "Python" not in get_query_plan(ablations_df, capsys)
    assert (
        rows(ablations_df) == sorted(expected)
        and sum(row[3] > 0 for row in expected) >= 8
    )


def test_pair_ablations_match_policy_with_each_pair_removed(ledger):
    counts_by_pair = {}
    for source, n_words, failed_rules in rows(
        ledger.verdicts().select("source", "n_words", "failed_rules")
    ):
        for pair in combinations(
            [rule for rule in STANDARD.rules if rule in failed_rules], 2
        ):
            passes_without_one = any(
                passes_policy(STANDARD, set(failed_rules) - {rule}) for rule in pair
            )
            is_recovered = (
                passes_policy(STANDARD, set(failed_rules) - set(pair))
                and not passes_without_one
            )
            counts_by_pair.setdefault((source, *pair), []).append(
                (1, is_recovered, n_words * is_recovered)
            )
    expected = sorted(
        (*key, *map(sum, zip(*counts))) for key, counts in counts_by_pair.items()
    )
    assert rows(ledger.pair_ablations(STANDARD, by=["source"])) == expected and any(
        row[4] for row in expected
    )
    assert rows(ledger.pair_ablations(Policy("single-1", ("too_short",)))) == []


def test_union_aligns_ledgers_with_different_rules_and_bit_positions(spark):
    rng = Random(2)
    records = [
        (n, (prose if n % 3 else junk)(rng, rng.randrange(40))) for n in range(80)
    ]
    rule_items = list(RULES.items())
    left = Ledger.of(table(spark, records[:50]), dict(rule_items[:5]))
    right = Ledger.of(
        with_conflicting_columns(table(spark, records[40:]), "note"),
        dict(rule_items[:1:-1]),
        keep=["note"],
    )
    combined = left.union(right)
    assert combined.rules == RULES and list(combined.rules)[:5] == list(left.rules)
    expected = Ledger.of(table(spark, records + records[40:50]), combined.rules)
    assert rows(combined.entries.drop("note")) == rows(expected.entries)
    with pytest.raises(ValueError, match="differently"):
        left.union(Ledger.of(table(spark, []), {"too_short": "n_words < 5"}))


def test_counts_verdict_changes_between_policy_versions(ledger):
    new_policy = replace(
        STANDARD, version="standard-2", required=STANDARD.required[1:], tolerance=0
    )
    failed_rules = [
        names for (names,) in rows(ledger.verdicts().select("failed_rules"))
    ]
    expected = Counter(
        (passes_policy(STANDARD, names), passes_policy(new_policy, names))
        for names in failed_rules
    )
    assert {
        row[:2]: row[2] for row in rows(ledger.changes(STANDARD, new_policy))
    } == expected and len(expected) == 4


def test_adding_rule_needs_no_text_and_preserves_existing_bits(spark, ledger, tmp_path):
    ledger.with_rules({"under_30_words": "n_words < 30"}).write(str(tmp_path))
    extended = Ledger.read(spark, str(tmp_path))
    assert list(extended.rules) == [*RULES, "under_30_words"]
    assert rows(extended.verdicts().select("doc_id", "kept")) == rows(
        ledger.verdicts().select("doc_id", "kept")
    )
    length_policy = Policy("long-1", ("under_30_words",))
    assert all(
        kept == (n_words >= 30)
        for n_words, kept in rows(
            extended.verdicts(length_policy).select("n_words", "kept")
        )
    )
    with pytest.raises(ValueError, match="lacks"):
        ledger.verdicts(length_policy)
    with pytest.raises(ValueError, match="already"):
        ledger.with_rules({"too_short": "n_words < 5"})
    with pytest.raises(FileNotFoundError):
        Ledger.read(spark, str(tmp_path / "entries"))


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, capsys):
    ten_words = "one two three four five six seven eight nine ten"
    long_text = " ".join(f"w{n:x}word" for n in range(200_000))
    records = [
        (1, None),
        (2, ""),
        (3, ten_words),
        (3, ten_words),
        (4, long_text),
        (None, ten_words[4:]),
    ]
    documents_df = with_conflicting_columns(
        table(spark, records), "failures", "n_words", "kept", "note"
    )
    ledger = Ledger.of(documents_df, keep=["failures", "n_words", "kept", "note"])
    assert "Exchange" not in get_query_plan(ledger.verdicts(), capsys)
    assert rows(ledger.verdicts().select("doc_id", "n_words", "kept", "note")) == [
        (doc_id, n_words, n_words >= 10, "extra")
        for (doc_id, _), n_words in zip(records, (0, 0, 10, 10, 200_000, 9))
    ]
    empty = Ledger.of(table(spark, [])).write(str(tmp_path))
    assert (
        rows(empty.verdicts())
        == rows(empty.ablations())
        == rows(empty.pair_ablations())
        == []
    )


def test_sample_verdicts_match_reference_sql_and_labels(spark, data_dir):
    verdicts_df = quality_rule_verdicts(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        [row[:7] for row in rows(verdicts_df)],
        run_reference_sql(data_dir / "sf0.01", "base_quality_measures"),
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, str(data_dir / "sf0.01"), "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.98
    assert not verdicts_df.filter("base_failed AND kept").count()
    too_short_df = quality_rule_ablations(spark, str(data_dir / "sf0.01")).filter(
        "rule = 'too_short'"
    )
    assert (
        sum(failing for (failing,) in rows(too_short_df.select("failing")))
        == verdicts_df.filter("n_words < 10").count()
    )


def test_sample_rule_overlaps_match_verdicts(spark, data_dir):
    failed_rules = rows(
        quality_rule_verdicts(spark, str(data_dir / "sf0.01")).select("failed_rules")
    )
    expected = Counter(
        pair for (names,) in failed_rules for pair in combinations(names.split(","), 2)
    )
    assert (
        {
            row[:2]: row[2]
            for row in rows(quality_rule_overlaps(spark, str(data_dir / "sf0.01")))
        }
        == expected
        != {}
    )
