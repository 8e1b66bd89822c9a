"""Tests for BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import prose, run_reference_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, rows
from transitgraph.llm.lexical_search import (
    SearchSettings,
    _build_impact_vectors,
    search,
)
from transitgraph.llm.norm_buckets import TopKProducts, Bucket, SparseVectors
from transitgraph.llm.queries import best_documents_for_items

QUERY_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(documents, items, top_k=20, k1=12, b=25):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    for item_id, text in items:
        scores = []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in terms(text)
                if t in tf
            )
            scores += [(-score, doc_id)] if score else []
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:top_k], 1)
        )


def to_sparse_vectors(matrix):
    row_idx, col_idx = np.nonzero(matrix)
    return SparseVectors(
        row_idx.searchsorted(np.arange(len(matrix) + 1)),
        col_idx,
        matrix[row_idx, col_idx],
    )


@pytest.mark.parametrize(("greatest", "spread"), [(2, 1), (4, 3), (1000, 30)])
def test_both_bounds_prune_without_changing_top_k(greatest, spread):
    rng = np.random.default_rng(spread)
    queries, documents = (
        rng.integers(greatest, size=(n, 60)) * (rng.random((n, 60)) < 0.2)
        for n in (40, 3000)
    )
    documents *= rng.integers(1, spread + 1, size=(3000, 1)) ** 2
    top_k = TopKProducts(to_sparse_vectors(queries), np.ones(40, np.int64), 5)
    for ids in np.array_split(np.argsort(-to_sparse_vectors(documents).norms), 30):
        top_k.offer(Bucket(ids, to_sparse_vectors(documents[ids]), 60))

    products = queries @ documents.T
    expected = [
        [n, d, row[d]]
        for n, row in enumerate(products)
        for d in np.argsort(-row, kind="stable")[:5]
        if row[d]
    ]
    assert top_k.best.tolist() == expected
    assert top_k.pairs["scored"] < 0.2 * top_k.pairs["looked_at"]
    assert (
        top_k.pairs["looked_at"] < (0.5 if spread > 3 else 1) * top_k.pairs["offered"]
    )


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(
            top=3, k1_tenths=20, b_percent=100, bucket_rows=7, block_bytes=2000
        ),
    ],
)
def test_ranking_matches_brute_force(spark, settings):
    rng = Random(0)
    texts = [
        f"The {prose(rng, rng.randrange(120), ['a', 'B', 'é', 'É', '_', '7'])}"
        for _ in range(400)
    ]
    documents = list(zip(rng.sample(range(-500, 500), 500), texts + texts[:1] * 100))
    items = [
        *enumerate(
            prose(rng, rng.randrange(12), ["A", "b", "é", "-"]) for _ in range(30)
        ),
        (30, texts[0]),
    ]
    result = search(
        table(spark, documents), table(spark, items, QUERY_SCHEMA), settings
    )
    assert rows(result) == list(
        brute_force_bm25(
            documents, items, settings.top, settings.k1_tenths, settings.b_percent
        )
    )


def test_impacts_do_not_overflow_for_long_document_in_large_corpus(spark):
    num_docs = 40_000_000_001
    total_terms = 17_000_000_000_003
    length = 30_000_000
    counts = [1, 2_000_000]
    assert 25 * length * num_docs > 2**63
    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    vectors = _build_impact_vectors(
        table(spark, [(1, length, [0, 1], counts)], schema),
        num_docs,
        total_terms,
        SearchSettings(),
    )
    length_norm = 75 + 25 * length * num_docs // total_terms
    assert rows(vectors.select("impacts")) == [
        ([10**9 * tf // (1000 * tf + 12 * length_norm) for tf in counts],)
    ]


def test_edge_case_rows(spark):
    long_text = f"{prose(Random(1), 200_000)} needle"
    documents = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "a needle"),
        (4, "a needle"),
        (5, long_text),
        (6, "hay"),
    ]
    items = [
        (1, "Needle, needle"),
        (2, None),
        (3, ""),
        (4, "..."),
        (5, "absent"),
        (6, long_text),
    ]
    extra_cols = ("score", "rank", "terms", "length", "query", "bytes")
    result = search(
        with_conflicting_columns(
            table(spark, [*documents, (None, "needle")]), "item_id", *extra_cols
        ),
        with_conflicting_columns(
            table(spark, [*items, items[0], (1, "hay"), (None, "hay")], QUERY_SCHEMA),
            "doc_id",
            *extra_cols,
        ),
    )
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(result) == list(brute_force_bm25(documents, items))


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "?")])],
)
def test_empty_corpus_or_queries_return_no_results(spark, documents, items):
    assert (
        rows(search(table(spark, documents), table(spark, items, QUERY_SCHEMA))) == []
    )


def test_matches_reference_sql_on_sample_tables(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_rows(
        rows(best_documents_for_items(spark, str(sample_dir))),
        run_reference_sql(sample_dir, "best_documents_for_items"),
    )
