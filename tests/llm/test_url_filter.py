"""Tests for URL rules and the n-gram model. All URLs are synthetic."""

from __future__ import annotations

import math
import re
import struct
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    get_query_plan,
    run_reference_sql,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, rows
from transitgraph.llm.queries import url_verdicts
from transitgraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from transitgraph.llm.url_labels import labelled_urls

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "a.net", "/en/"),
    UrlRule(BLOCK, "b.a.net", "/e"),
]
CASES = {
    "https://WWW.A.Net/en/Page?x=/y#z": ("www.a.net", "/en/Page", "a.net/en/", ALLOW),
    "http://a.net/en": ("a.net", "/en", "net/", BLOCK),
    "http://a.net/EN/": ("a.net", "/EN/", "net/", BLOCK),
    "http://ba.net/en/": ("ba.net", "/en/", "net/", BLOCK),
    "http://b.a.net/en/": ("b.a.net", "/en/", "a.net/en/", ALLOW),
    "http://a.net?to=/en/": ("a.net", "", None, ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "http://internet/": ("internet", "/", None, ALLOW),
    "x://ÄB.net/a\nb://c.org/": ("Äb.net", "/a\nb://c.org/", "net/", BLOCK),
    "a.net/en/": ("", "", None, ALLOW),
    "://": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@pytest.fixture(scope="module")
def labelled():
    rng = Random(0)
    templates = [
        "{}-casino.test/{}",
        "{}.test/warez/{}",
        "{}.test/casino/{}",
        "{}.test/{}",
        "www.{}.test/news/{}",
    ]
    return [
        ("https://" + templates[n % 5].format(*random_words(rng, 2)), n % 5 < 2)
        for n in range(700)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_url_model(
        table(
            spark, [*labelled[:500], (None, True), ("https://a.test/", None)], LABELLED
        )
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    classified_df = classify_urls(
        table(spark, enumerate(CASES), PAGES), UrlModel((0.0,), -1), RULES
    )
    assert [
        row[1:]
        for row in rows(
            classified_df.select("page_id", "host", "path", "rule", "verdict")
        )
    ] == [*CASES.values()]


def test_held_out_accuracy_when_keyword_is_blocked_only_in_host(spark, labelled, model):
    result = rows(
        classify_urls(table(spark, labelled[500:], LABELLED), model).select(
            "blocked", "verdict"
        )
    )
    assert (
        np.mean([blocked == (verdict == BLOCK) for blocked, verdict in result]) >= 0.98
    )


def test_handles_edge_case_rows_and_rule_overrides_model(spark, model, capsys):
    long_url = "http://x.test/" + "é" * 50_000
    records = [
        (1, "http://x-casino.a.net/en/"),
        *[(2, "http://x-casino.test/")] * 2,
        (None, long_url),
    ]
    pages_df = with_conflicting_columns(
        table(spark, records, PAGES), "host", "rule", "score", "verdict", "label"
    )
    classified_df = classify_urls(pages_df, model, RULES)
    assert rows(classified_df.select("page_id", "verdict"))[:3] == [
        (1, ALLOW),
        (2, BLOCK),
        (2, BLOCK),
    ]
    assert sorted(classified_df.columns) == sorted([*pages_df.columns, "path"])
    plan = get_query_plan(classified_df, capsys)
    assert not any(node in plan for node in ("Python", "Exchange", "Join"))


def test_empty_tables(spark):
    model = train_url_model(table(spark, [], LABELLED))
    assert rows(classify_urls(table(spark, [], PAGES), model, RULES)) == []
    classified_df = classify_urls(table(spark, [(1, "http://a.test")], PAGES), model)
    assert rows(classified_df.select("score", "verdict")) == [(0.5, ALLOW)]


def murmur3(value):
    """Compute the MurmurHash3 of a 64-bit value using Spark's seed."""

    def rotate_left(bits, shift):
        return (bits % 2**32 << shift | bits % 2**32 >> 32 - shift) % 2**32

    state = 42
    for word in struct.unpack("<II", struct.pack("<Q", value)):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        ) % 2**32
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def test_scores_match_python_reference(spark, model):
    rng = Random(1)
    urls = [
        "x://" + "".join(rng.choices([*"aB-_./é", "casino"], k=rng.randrange(20)))
        for _ in range(100)
    ]
    classified_df = classify_urls(table(spark, enumerate(urls), PAGES), model)
    for host, path, score in rows(classified_df.select("host", "path", "score")):
        parts = {
            "host": f".{host.replace('-', '.').replace('_', '.')}.",
            "path": path.lower(),
        }
        parts["any"] = re.sub("[-_/]", ".", "".join(parts.values()) + ".")
        buckets = {
            murmur3(
                xxhash.xxh64_intdigest(
                    text[i : i + size].encode(),
                    xxhash.xxh64_intdigest(part.encode(), 42),
                )
            )
            % len(model.weights)
            for part, text in parts.items()
            for size in (3, 4, 5)
            for i in range(len(text) - size + 1)
        }
        margin = model.intercept + sum(
            model.weights[bucket] for bucket in buckets
        ) / math.sqrt(len(buckets) or 1)
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_model_trained_on_built_in_labels_generalizes_to_held_out_hosts(spark):
    labelled_df = labelled_urls(spark)
    is_held_out = F.crc32(F.split("url", "/")[2]) % 4 == 0
    classified_df = classify_urls(
        labelled_df.filter(is_held_out),
        train_url_model(labelled_df.filter(~is_held_out)),
    )
    result = rows(classified_df.select("blocked", "verdict"))
    assert (
        len(result) > 40
        and np.mean([blocked == (verdict == BLOCK) for blocked, verdict in result])
        >= 0.8
    )


def test_model_trained_on_built_in_labels_uses_host_and_path(spark):
    expected = {
        "https://news.example.com/casino/porn/xxx-viagra": BLOCK,
        "https://roulette.test/": BLOCK,
        "https://news.example.com/world/harvest": ALLOW,
        "https://wessex-walks.test/": ALLOW,
    }
    classified_df = classify_urls(
        table(spark, enumerate(expected), PAGES), train_url_model(labelled_urls(spark))
    )
    assert dict(rows(classified_df.select("url", "verdict"))) == expected


def test_sample_rule_verdicts_match_reference_sql(spark, data_dir):
    verdicts_df = url_verdicts(spark, str(data_dir / "sf0.1"))
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rows(rule_verdicts_df),
        run_reference_sql(data_dir / "sf0.1", "url_rule_verdicts"),
    )
