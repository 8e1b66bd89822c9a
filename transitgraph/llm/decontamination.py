"""Find exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

An alignment scores 2 for its first matching word. Each later match adds 2 if it is adjacent to the previous one in both
texts, 1 if the gap is at most one word in each, and nothing otherwise. All but 2 points of a copy's score therefore
come from *word pairs*: two words with at most one word between them. The item positions whose pairs are most frequent
in the corpus are skipped, provided they cannot reach that score on their own. The pairs at the remaining positions are
the item's seeds. Seeds are rare, but every copy must contain some. Longer n-grams give no such guarantee, because an
edited copy may preserve none of them.

The corpus is scanned three times. The first pass counts words and word pairs. The second emits seed hits, and a join
finds the passages with enough seeds from one item. The third extracts those passages for Smith-Waterman alignment. Only
the text of candidate documents is shuffled, and there is no limit on benchmark size.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitgraph.llm.alignment import MATCH, align
from transitgraph.llm.batches import decode, iter_bytes, slices_by_bytes, to_utf8_bytes
from transitgraph.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from transitgraph.llm.skew import group_size, salted_join
from transitgraph.llm.words import WordHasher, character_table, pair_hashes
from transitgraph.sources.scratch import materialize, materialize_and_measure

# Smoothing term added to the corpus word count, so that words in a tiny corpus do not appear frequent.
UNSEEN_WORDS = 10_000
# An item is a common phrase if both its joint word probability and its occurrence count exceed these limits.
PHRASE_CHANCE, PHRASE_COPIES = 1e-5, 10

_SCAN_BATCH_BYTES = 1 << 18
_COUNT_BATCH_BYTES = 1 << 22
# Skip fewer positions than allowed so that seeds can be required to reach this score, which random matches rarely do.
_SEED_SCORE_THRESHOLD = 6
# Passage stride, as a multiple of the maximum span of a copy. Consecutive passages overlap by one such span.
_STRIDE = 4
_PASSAGE_KEYS = ["document", "first", "last"]
_HASH_LIST_TYPE = pa.list_(pa.int64())
_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "ngrams": pa.list_(_HASH_LIST_TYPE)})
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["document", "position", "apart", "seed"], pa.int64())
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys([*_PASSAGE_KEYS, "doc_id", "offset"], pa.int64())
    | {"passage": pa.string()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_benchmark_copies(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    chance: float = 1e-18,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with ``similarity``, ``start`` and ``end``.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, each character is a word. An
    alignment scores +2 per matching word and -1 per substitution, insertion or deletion. ``similarity`` is that score
    divided by the score of an exact copy, and must be at least ``threshold``. ``start`` and ``end`` are the code point
    offsets of the best match, with ties going to the earliest.

    The score must also be statistically significant: at least that of n matching words, where n is how many of the
    item's most frequent words are needed for a joint probability of at most ``chance`` in this corpus. Very short items
    therefore only match exactly. Items that are common phrases, such as "of the", are skipped with a warning.
    ``chance=1`` disables both rules. Every copy that satisfies them is found, regardless of document or item length.

    Null texts and texts without words never match, and empty input gives an empty result. Rows with a null id are
    dropped. Rows that share an id are treated as one document or item, and their best match is reported. Other input
    columns are not returned.
    """
    if not (0 < threshold <= 1 and 0 < chance <= 1):
        raise ValueError("threshold and chance must lie in (0, 1]")
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).where("doc_id IS NOT NULL")
    items, ngram_count = materialize_and_measure(
        _hash_benchmark_items(benchmark), "coalesce(sum(3 * length), 0)"
    )
    ngrams = items.selectExpr(
        "item", "length", "posexplode(ngrams) AS (distance, hashes)"
    )
    ngrams = ngrams.selectExpr(
        "item", "length", "distance", "posexplode(hashes) AS (place, seed)"
    )
    counts = _count_ngrams(texts, broadcast_bloom_filter(ngrams, "seed", ngram_count))
    counts, corpus_word_count = materialize_and_measure(
        counts, "coalesce(sum(if(seed IS NULL, size, 0)), 0)"
    )
    ngrams = ngrams.join(counts, "seed", "left").fillna(0, "size")
    items = _drop_common_phrases(
        items.join(
            _compute_min_scores(ngrams, corpus_word_count, threshold, chance), "item"
        )
    )
    seeds = materialize(
        _select_seeds(ngrams.join(items.select("item", "least_score"), "item"))
    )

    texts = texts.withColumn("document", F.xxhash64("doc_id", "text"))
    hits = _find_seed_hits(texts, broadcast_bloom_filter(seeds, "seed", ngram_count))
    pairs = _find_candidate_passages(
        salted_join(hits, seeds, "seed", ["document", "position"])
    )
    pairs, pair_count = materialize_and_measure(pairs, "count(*)")
    passages = _extract_passages(
        texts, pairs, broadcast_bloom_filter(pairs, "document", pair_count)
    )
    item_words = items.selectExpr(
        "item", "item_id", "least_score", "ngrams[0] AS words"
    )
    item_words = materialize(
        item_words.join(pairs.groupBy("item").agg(group_size()), "item")
    )
    matches = _align_pairs(
        salted_join(pairs, item_words, "item", _PASSAGE_KEYS).join(
            passages, _PASSAGE_KEYS
        )
    )

    best_match = F.min(
        F.struct((-F.col("similarity")).alias("rank"), "start", "end", "similarity")
    ).alias("best")
    matches = matches.groupBy("doc_id", "item_id").agg(best_match)
    return matches.select(
        "doc_id", "item_id", "best.similarity", "best.start", "best.end"
    )


def _make_word_hasher() -> WordHasher:
    return WordHasher(character_table(np.strings.isalnum))


def _hash_ngrams(words: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of single words, word pairs at distance 1 and word pairs at distance 2."""
    return [words, pair_hashes(words, 1), pair_hashes(words, 2)]


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct items that contain words, keyed by ``item``, with ``item_id``, ``length`` and ``ngrams``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _make_word_hasher()
        for batch in batches:
            word_hashes = (
                hasher(decode(text)).hashes for text in iter_bytes(batch["text"])
            )
            ngrams = [
                [hashes.view(np.int64) for hashes in _hash_ngrams(words)]
                for words in word_hashes
            ]
            yield pa.record_batch([batch["item_id"], ngrams], schema=_ITEM_SCHEMA)

    texts = benchmark.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).where("item_id IS NOT NULL")
    items = texts.mapInArrow(hash_items, from_arrow_schema(_ITEM_SCHEMA)).distinct()
    items = items.selectExpr(
        "*", "xxhash64(item_id, ngrams[0]) AS item", "size(ngrams[0]) AS length"
    )
    return items.where("length > 0")


def _compute_min_scores(
    ngrams: DataFrame, corpus_word_count: int, threshold: float, chance: float
) -> DataFrame:
    """Compute the minimum match score (``least_score``) and common-phrase flag (``is_phrase``) for each ``item``."""
    surprisal = F.when(
        F.col("distance") == 0,
        F.log((corpus_word_count + UNSEEN_WORDS) / (F.col("size") + 1)),
    )
    running_total = F.sum(surprisal).over(
        Window.partitionBy("item").orderBy("distance", F.desc("size"), "place")
    )
    min_words = F.least(
        F.count_if((F.col("distance") == 0) & (F.col("so_far") < -math.log(chance)))
        + 1,
        "length",
    )
    # The epsilon prevents floating-point error from rounding the score up by one.
    min_score = F.greatest(
        F.ceil(F.col("length") * MATCH * threshold - 1e-6), MATCH * min_words
    )
    is_phrase = (F.sum(surprisal) < -math.log(max(PHRASE_CHANCE, chance))) & (
        F.min("size") > PHRASE_COPIES
    )
    by_item = (
        ngrams.where("distance < 2")
        .withColumn("so_far", running_total)
        .groupBy("item", "length")
    )
    return by_item.agg(
        min_score.alias("least_score"), is_phrase.alias("is_phrase")
    ).drop("length")


def _drop_common_phrases(items: DataFrame) -> DataFrame:
    items, count, first_id = materialize_and_measure(
        items, "count_if(is_phrase)", "min(if(is_phrase, item_id, NULL))"
    )
    if count:
        warnings.warn(
            f"{count} item(s), first {first_id}, are common phrases and mark no document",
            stacklevel=3,
        )
    return items.where("NOT is_phrase")


def _select_seeds(ngrams: DataFrame) -> DataFrame:
    """Select the seeds for each ``item``. A copy spans at most ``reach`` words and its seeds score at least ``needed``.

    If one matching word is enough to count as a copy, single words are used as seeds.
    """
    skip_count = (
        f"greatest((least_score - {MATCH + _SEED_SCORE_THRESHOLD}) DIV {MATCH}, 0)"
    )
    eligible = ngrams.where(f"size > 0 AND (distance > 0) = (least_score > {MATCH})")
    eligible = eligible.withColumn(
        "cost", F.sum("size").over(Window.partitionBy("item", "place"))
    )
    ranked = eligible.withColumn(
        "rank",
        F.dense_rank().over(
            Window.partitionBy("item").orderBy(F.desc("cost"), "place")
        ),
    )
    return ranked.where(f"rank > {skip_count}").selectExpr(
        "seed",
        "size",
        "item",
        "place",
        "distance",
        f"least_score - {MATCH} * (1 + {skip_count}) AS needed",
        f"shiftleft(1L, int(ceil(log2(({MATCH} + 1) * length - least_score)))) AS reach",
    )


class _ScanResult(NamedTuple):
    """The ``ngrams`` that passed a Bloom filter, with their batch ``rows``, word ``positions`` and ``distances``."""

    rows: np.ndarray
    positions: np.ndarray
    distances: np.ndarray
    ngrams: np.ndarray
    words_read: int


def _scan_ngrams(
    batch: pa.RecordBatch, hasher: WordHasher, bloom_filter: np.ndarray
) -> Iterator[_ScanResult]:
    for chunk in slices_by_bytes(batch["text"], _SCAN_BATCH_BYTES):
        texts = [decode(text) for text in iter_bytes(batch["text"][chunk])]
        words = hasher("\n".join(texts))
        row_offsets = words.starts.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        row_idx = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
        results = []
        for distance, ngrams in enumerate(_hash_ngrams(words.hashes)):
            hits = probe_bloom_filter(bloom_filter, ngrams)
            hits = hits[row_idx[hits] == row_idx[hits + distance]]
            results.append(
                (hits, np.full(len(hits), distance), ngrams[hits].view(np.int64))
            )
        hits, distances, ngrams = map(np.concatenate, zip(*results))
        yield _ScanResult(
            chunk.start + row_idx[hits],
            hits - row_offsets[row_idx[hits]],
            distances,
            ngrams,
            len(row_idx),
        )


def _count_ngrams(texts: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Count n-grams that pass the Bloom filter, as ``seed`` and ``size``. The null seed holds the total word count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _make_word_hasher()
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
                ngrams, word_counts = zip(
                    *[
                        scan[-2:]
                        for scan in _scan_ngrams(
                            batch[chunk], hasher, bloom_filter.value
                        )
                    ]
                )
                for columns in np.unique_counts(np.concatenate(ngrams)), (
                    pa.nulls(1, pa.int64()),
                    [sum(word_counts)],
                ):
                    yield pa.record_batch(list(columns), names=["seed", "size"])

    return (
        texts.mapInArrow(count_batches, "seed long, size long")
        .groupBy("seed")
        .agg(F.sum("size").alias("size"))
    )


def _find_seed_hits(texts: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Return each possible ``seed`` occurrence with its ``document``, ``position`` and word distance (``apart``)."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _make_word_hasher()
        for batch in batches:
            for scan in _scan_ngrams(batch, hasher, bloom_filter.value):
                documents = batch["document"].take(scan.rows)
                yield pa.record_batch(
                    [documents, scan.positions, scan.distances, scan.ngrams],
                    schema=_HIT_SCHEMA,
                )

    return texts.mapInArrow(scan_batches, from_arrow_schema(_HIT_SCHEMA))


def _find_candidate_passages(hits: DataFrame) -> DataFrame:
    """Pair each ``item`` with the passages (words ``first`` to ``last``) where its seeds reach the required score."""
    stride = f"({_STRIDE} * reach)"
    passage_starts = f"sequence(greatest(position - reach, 0) DIV {stride} * {stride}, position, {stride})"
    hits = hits.withColumn("first", F.explode(F.expr(passage_starts)))
    hits = hits.withColumn("last", F.expr(f"first + {stride} + reach - 1"))
    gain = F.max(MATCH + 1 - F.greatest("distance", "apart")).alias("gain")
    position_scores = hits.groupBy(*_PASSAGE_KEYS, "item", "needed", "place").agg(gain)
    passage_scores = position_scores.groupBy(*_PASSAGE_KEYS, "item", "needed").agg(
        F.sum("gain").alias("met")
    )
    return passage_scores.where("met >= needed").select(*_PASSAGE_KEYS, "item")


def _extract_passages(
    texts: DataFrame, pairs: DataFrame, bloom_filter: Broadcast
) -> DataFrame:
    """Extract the text of each ``passage`` in ``pairs``. Only documents that pass the Bloom filter are shuffled."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                probe_bloom_filter(
                    bloom_filter.value, batch["document"].to_numpy().view(np.uint64)
                )
            )

    def iter_passages(row: dict, hasher: WordHasher) -> Iterator[dict]:
        text = decode(row["text"])
        words = hasher(text)
        for span in row["spans"]:
            start = words.starts[span["first"]]
            end = words.ends[: span["last"] + 1][-1]
            yield row | span | {"offset": start, "passage": text[start:end]}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _make_word_hasher()
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _SCAN_BATCH_BYTES):
                passages = [
                    passage
                    for row in batch[chunk].to_pylist()
                    for passage in iter_passages(row, hasher)
                ]
                yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

    spans = pairs.groupBy("document").agg(
        F.collect_set(F.struct("first", "last")).alias("spans")
    )
    candidate_docs = texts.mapInArrow(prefilter, texts.schema).dropDuplicates(
        ["document"]
    )
    return candidate_docs.join(spans, "document").mapInArrow(
        extract, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    def iter_matches(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[dict]:
        rows = batch.select(["doc_id", "item_id", "offset", "least_score"]).to_pylist()
        for row, passage, item_words in zip(rows, batch["passage"], batch["words"]):
            words = hasher(passage.as_py())
            threshold = row["least_score"] / (MATCH * len(item_words))
            if alignment := align(
                item_words.values.to_numpy(), words.hashes.view(np.int64), threshold
            ):
                start = row["offset"] + words.starts[alignment.first]
                end = row["offset"] + words.ends[alignment.last]
                yield row | {
                    "similarity": alignment.similarity,
                    "start": start,
                    "end": end,
                }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _make_word_hasher()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(iter_matches(batch, hasher)), _MATCH_SCHEMA
            )

    return pairs.mapInArrow(align_batches, from_arrow_schema(_MATCH_SCHEMA))
