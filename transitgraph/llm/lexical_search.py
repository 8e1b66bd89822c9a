"""Rank all documents for each query by BM25 (Robertson and Zaragoza, 2009), using integer scores so ties are exact.

A score is the inner product of a query's term weights and a document's *impacts*, which lets ``norm_buckets`` prune
most pairs. Queries are broadcast in blocks of bounded size. For each block, a single corpus scan stages each document's
term frequencies for the block's vocabulary. Only per-term counts and each task's top hits are shuffled, never texts or
postings, so a term that occurs in every document does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.llm.batches import map_text_batches, to_utf8_bytes
from transitgraph.llm.norm_buckets import TopKProducts, Bucket, SparseVectors
from transitgraph.llm.word_ids import NOT_ASCII_PUNCTUATION, EncodedWords, number_words
from transitgraph.operators.ordered import Ordering, with_running_sum
from transitgraph.sources.scratch import materialize, materialize_and_measure, stage

_HIT_SCHEMA = "query long, doc_id long, score long"
_RANK_SCHEMA = "item_id long, rank int, doc_id long, score long"
_TERM_COUNT_SCHEMA = "length long, terms array<int>, counts array<int>"
_BYTES_AT_ONCE = 1 << 21
_BYTES_PER_HIT = 24
# The highest-norm vectors are searched first across all partitions, giving every task score thresholds for the rest.
_LEADING_SHARE = 0.1
_TASKS_PER_MERGE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Settings for retrieving the ``top`` documents per query by BM25, with k1 in tenths and b in hundredths.

    ``bucket_rows`` is the number of documents per bucket. ``block_bytes`` is the approximate size limit for a block's
    query texts and per-task hits, excluding its last query. Neither affects the result.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    bucket_rows: int = 1024
    block_bytes: int = 1 << 23

    def __post_init__(self) -> None:
        if min(self.top, self.bucket_rows, self.block_bytes) < 1:
            raise ValueError("top, bucket_rows and block_bytes must be positive")
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )


def search(
    documents: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top documents with a positive ``score`` for each query ``item_id``, with ``rank`` starting at 1.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N documents with at
    least one term, a term with document frequency df has weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. The score is
    the sum of weight times impact over the query's terms, including repeats. The impact is one million times
    ``tf / (tf + k1 m)``, rounded down, where m is ``1 - b + b length / mean length``, rounded down to hundredths. Ties
    are broken by ascending ``doc_id``.

    Texts are never truncated. Null and empty texts have no terms and never match, and empty input returns no rows. Rows
    with a null id are ignored. All other document rows, including duplicates, are counted and ranked independently.
    Queries are deduplicated by id, keeping the text that sorts first. No other columns are returned.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    results = [
        _search_block(texts, block, settings)
        for block in _iter_query_blocks(queries, settings)
    ]
    return reduce(
        DataFrame.union,
        results,
        documents.sparkSession.read.schema(_RANK_SCHEMA).parquet(),
    )


def _iter_query_blocks(
    queries: DataFrame, settings: SearchSettings
) -> Iterator[pa.Table]:
    items = queries.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    items = (
        items.filter("item_id IS NOT NULL AND length(text) > 0")
        .groupBy("item_id")
        .agg(F.min("text").alias("text"))
    )
    items = items.withColumn("bytes", F.length("text") + settings.top * _BYTES_PER_HIT)
    items, num_queries, total_bytes = materialize_and_measure(
        items, "count(*)", "coalesce(sum(bytes), 0)"
    )
    with_offsets = with_running_sum(
        items, Ordering((), ["item_id"], num_queries), F.col("bytes"), "until"
    )
    for block_index in range(math.ceil(total_bytes / settings.block_bytes)):
        if block := with_offsets.filter(
            f"(until - bytes) DIV {settings.block_bytes} = {block_index}"
        ).toArrow():
            yield block


def _search_block(
    texts: DataFrame, block: pa.Table, settings: SearchSettings
) -> DataFrame:
    query_terms = _tokenize(block["text"].to_pylist())
    term_counts = stage(
        texts.select(
            "doc_id", F.inline(F.array(_count_terms(texts, query_terms.vocabulary)))
        )
    )
    num_docs, total_length = term_counts.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    query_tf = _build_count_vectors(
        query_terms.owners, query_terms.ids, len(block), len(query_terms.vocabulary)
    )
    idf = _weights(term_counts, num_docs, len(query_terms.vocabulary))
    queries = SparseVectors(
        query_tf.bounds,
        query_tf.coordinates,
        query_tf.values * idf[query_tf.coordinates],
    )

    vectors = stage(
        _build_impact_vectors(term_counts, num_docs, total_length or 1, settings)
    )
    norm_cutoff = vectors.agg(F.percentile_approx("norm", 1 - _LEADING_SHARE)).first()[
        0
    ]
    min_scores = np.ones(len(queries), np.int64)
    high_norm_hits = _top_hits_per_partition(
        vectors.filter(F.col("norm") >= norm_cutoff), queries, min_scores, settings
    )
    high_norm_hits = materialize(_merge_top_hits(high_norm_hits, settings.top))
    kth_hits = high_norm_hits.filter(F.col("rank") == settings.top).toArrow()
    min_scores[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    low_norm_hits = _top_hits_per_partition(
        vectors.filter(F.col("norm") < norm_cutoff), queries, min_scores, settings
    )

    id_lookup = texts.sparkSession.createDataFrame(
        pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
    )
    ranked = _merge_top_hits(
        low_norm_hits.union(high_norm_hits.drop("rank")), settings.top
    ).join(F.broadcast(id_lookup), "query")
    return materialize(ranked.select("item_id", "rank", "doc_id", "score"))


def _tokenize(texts: list[bytes]) -> EncodedWords:
    return number_words([text.lower() for text in texts], NOT_ASCII_PUNCTUATION)


def _build_count_vectors(
    row_ids: np.ndarray, term_ids: np.ndarray, num_rows: int, vocab_size: int
) -> SparseVectors:
    """Build a sparse term-frequency vector for each of the ``num_rows`` rows."""
    flat_indices, counts = np.unique(
        row_ids * vocab_size + term_ids, return_counts=True
    )
    return SparseVectors(
        flat_indices.searchsorted(np.arange(num_rows + 1) * vocab_size),
        flat_indices % max(vocab_size, 1),
        counts,
    )


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> Column:
    """Return a struct column with each text's ``length`` in tokens, in-vocabulary ``terms`` and their ``counts``."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_terms(batch: list[bytes]) -> pa.StructArray:
        tokens = _tokenize(batch)
        term_ids = (
            pc.index_in(tokens.vocabulary, broadcast_vocab.value)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        tf = _build_count_vectors(
            tokens.owners[term_ids >= 0],
            term_ids[term_ids >= 0],
            len(batch),
            len(broadcast_vocab.value),
        )
        list_arrays = [
            pa.ListArray.from_arrays(tf.bounds, np.int32(values))
            for values in (tf.coordinates, tf.values)
        ]
        return pa.StructArray.from_arrays(
            [tokens.counts, *list_arrays], ["length", "terms", "counts"]
        )

    return map_text_batches(
        "text", count_batch_terms, _TERM_COUNT_SCHEMA, _BYTES_AT_ONCE
    )


def _weights(term_counts: DataFrame, num_docs: int, vocab_size: int) -> np.ndarray:
    """Return the IDF weight of each term in a block, or 0 for terms that occur in no document."""
    idf = F.expr(
        f"floor(1000 * ln({2 * num_docs + 2}D / (2 * count(*) + 1))) AS weight"
    )
    idf_table = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _build_impact_vectors(
    term_counts: DataFrame, num_docs: int, total_length: int, settings: SearchSettings
) -> DataFrame:
    b, k1 = settings.b_percent, settings.k1_tenths
    # Use decimals: a very long text among tens of billions overflows a 64-bit product, although the quotient is small.
    length_norm = f"{k1} * (100 - {b} + (cast({b} * length AS decimal(19)) * {num_docs}BD) DIV {total_length}L)"
    impacts = "transform(counts, tf -> int((1000000000L * tf) DIV (1000L * tf + damping))) AS impacts"
    # Exploding a single-element array evaluates the length normalisation once per document instead of once per term.
    with_length_norm = term_counts.filter("size(terms) > 0").selectExpr(
        "*", f"explode(array({length_norm})) AS damping"
    )
    vectors = with_length_norm.selectExpr("doc_id", "terms", impacts)
    return vectors.selectExpr(
        "*",
        "sqrt(aggregate(impacts, 0D, (sum, value) -> sum + double(value) * value)) AS norm",
    )


def _top_hits_per_partition(
    vectors: DataFrame,
    queries: SparseVectors,
    min_scores: np.ndarray,
    settings: SearchSettings,
) -> DataFrame:
    """Return each partition's top hits per query, keeping only those that meet the query's minimum score."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        (queries.bounds, queries.coordinates, queries.values, min_scores)
    )
    vocab_size = queries.coordinates.max(initial=0) + 1

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *query_arrays, score_thresholds = broadcast_queries.value
        top_hits = TopKProducts(
            SparseVectors(*query_arrays), score_thresholds, settings.top
        )
        for batch in batches:
            for start in range(0, len(batch), settings.bucket_rows):
                rows = batch.slice(start, settings.bucket_rows)
                offsets = np.r_[0, rows["terms"].value_lengths().to_numpy().cumsum()]
                terms, impacts = (
                    rows[name].flatten().to_numpy().astype(np.int64)
                    for name in ("terms", "impacts")
                )
                top_hits.offer(
                    Bucket(
                        rows["doc_id"].to_numpy(),
                        SparseVectors(offsets, terms, impacts),
                        vocab_size,
                    )
                )
        yield pa.record_batch(list(top_hits.best.T), names=["query", "doc_id", "score"])

    return vectors.sortWithinPartitions(F.desc("norm")).mapInArrow(
        search_buckets, _HIT_SCHEMA
    )


def _merge_top_hits(hits: DataFrame, top_k: int) -> DataFrame:
    """Return the top hits per query. Merge task groups first so no task receives a query's hits from all tasks."""
    hits = hits.withColumn(
        "merge", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    for partition_keys in (["query", "merge"], ["query"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(F.desc("score"), "doc_id")
        )
        hits = hits.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return hits.drop("merge")
