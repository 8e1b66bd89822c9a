"""Join documents on the Jaccard similarity of their word shingles, with Bayesian pruning of the candidates.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Documents with identical shingles are deduplicated, and those that share a MinHash band become candidates.
2. Candidates are pruned using only their signatures.
3. Only documents in a surviving candidate pair are shuffled with their text for exact verification.

Pairs are never materialized as rows. Pruning and verification both run on tiles of bounded size and emit one row per
document. Pruning emits the blocks that contain its remaining candidates; verification emits its link count and the
smallest document id connected to it within the tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitgraph.llm.batches import decode, iter_bytes, map_groups, to_utf8_bytes
from transitgraph.llm.classes import assign_duplicate_clusters
from transitgraph.llm.minhash import (
    VALUE_TYPE,
    BayesianPruner,
    JaccardSettings,
    MinHashSketcher,
    word_shingles,
)
from transitgraph.llm.skew import group_size, replicate_to_tiles, salted_join
from transitgraph.llm.words import ngram_hashes
from transitgraph.sources.scratch import materialize, stage

_SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.int64(),
        "signature": pa.binary(),
    }
)
_PAIR_BATCH_SIZE = 1 << 16
_COLUMN_BATCH_SIZE = 2048
# When sizing blocks, a document with more shingles than this counts as proportionally more than one row.
_SHINGLES_PER_PLACE = 1024


def cluster_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id`` with ``n_links``, ``class_id`` and ``kept``.

    ``n_links`` counts the other documents whose similarity meets the threshold. ``class_id`` is the smallest id in the
    connected component, and ``kept`` is true for that document. A task compares two blocks of about ``block_rows``
    documents each.

    Text is split into words on whitespace; in scripts without spaces, each character is a word. Texts are never
    truncated. Null texts and texts without words have no links. Rows with a null id are dropped. Rows that share an id
    are treated as one document, using the text with the smallest hash. Empty input gives an empty result. Other input
    columns are not returned.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), to_utf8_bytes("text").alias("text")
    )
    texts = texts.where("id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    sketches = (
        _compute_sketches(texts, settings)
        .groupBy("id")
        .agg(F.min(F.struct(*_SKETCH_SCHEMA.names[1:])).alias("one"))
    )
    sketches = stage(sketches.select("id", "one.*"))
    representative = F.min(F.struct("id", "text_hash", "shingles", "signature")).alias(
        "first"
    )
    unique_docs = (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(representative, group_size())
    )
    unique_docs = stage(unique_docs.select("digest", "size", "first.*"))

    candidates = _assign_blocks(_find_lsh_candidates(unique_docs, settings), block_rows)
    to_verify = candidates.select("id", "text_hash", "copies", "block")
    to_verify = to_verify.join(
        _prune_candidates(candidates, settings, block_rows), "id"
    )
    verified = stage(
        _verify_candidates(
            texts.join(stage(to_verify).hint("shuffle_hash"), ["id", "text_hash"]),
            settings,
        )
    )

    degrees = verified.groupBy("id").agg(F.sum("linked").alias("linked"))
    links = verified.where("id != root").selectExpr("id AS src", "root AS dst")
    clusters = assign_duplicate_clusters(
        sketches.select("id", "digest"), unique_docs, degrees, links
    )
    return clusters.selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one row per cluster found by ``cluster_near_duplicates``, preserving all input columns.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Null and empty texts form
    singleton clusters and are retained. Rows with a null id are dropped. Empty input gives an empty result.
    """
    canonical_ids = stage(
        cluster_near_duplicates(documents, settings).where("kept").select("doc_id")
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).where("doc_id IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(to_utf8_bytes("row.text")))
    )
    rows = rows.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).withColumn("turn", row_number)
    return rows.where("turn = 1").select("row.*")


def _compute_sketches(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = MinHashSketcher(settings)
        for batch in batches:
            columns = zip(
                *(sketcher(decode(text)) for text in iter_bytes(batch["text"]))
            )
            yield pa.record_batch(
                [batch["id"], batch["text_hash"], *columns], schema=_SKETCH_SCHEMA
            )

    return texts.mapInArrow(sketch_batches, from_arrow_schema(_SKETCH_SCHEMA))


def _find_lsh_candidates(
    unique_docs: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return documents that collide with another in an LSH band, with the shared ``buckets`` (at most one per band)."""
    band_bytes = settings.band_values * VALUE_TYPE.itemsize
    bands = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    ]
    bucket_keys = [F.xxhash64(F.lit(band), values) for band, values in enumerate(bands)]
    banded = unique_docs.select(
        "id", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = stage(banded.groupBy("bucket").agg(group_size()).where("size > 1"))
    buckets = F.collect_list(F.struct("size", "bucket", "band")).alias("buckets")
    doc_buckets = (
        salted_join(banded, shared_buckets, "bucket", ["id"]).groupBy("id").agg(buckets)
    )
    return stage(
        unique_docs.drop("digest")
        .withColumnRenamed("size", "copies")
        .join(doc_buckets, "id")
    )


def _assign_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Assign each document to a bounded-size ``block`` by its largest bucket, which its matches tend to share."""
    bucketed = candidates.withColumn("home", F.array_max("buckets").bucket)
    weight = F.sum(F.greatest(F.col("shingles") / _SHINGLES_PER_PLACE, F.lit(1)))
    large_buckets = (
        bucketed.groupBy("home")
        .agg(group_size(), F.ceil(weight / block_rows).alias("blocks"))
        .where("blocks > 1")
    )
    bucketed = salted_join(bucketed, materialize(large_buckets), "home", ["id"], "left")
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))))
    return bucketed.withColumn("block", block).drop("home", "size", "blocks")


def _prune_candidates(
    candidates: DataFrame, settings: JaccardSettings, block_rows: int
) -> DataFrame:
    """Prune candidate pairs and return each remaining ``id`` with the blocks of its candidates (``partner_blocks``)."""
    pruner = BayesianPruner(settings)

    def prune_tiles(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        signatures = np.frombuffer(
            b"".join(tiles["signature"].to_pylist()), VALUE_TYPE
        ).reshape(len(tiles), -1)
        band_keys = ngram_hashes(
            signatures.ravel().astype(np.uint64), settings.band_values
        )[:: settings.band_values]
        band_keys = band_keys.reshape(len(tiles), -1).T.copy()
        bands = tiles["band"].to_numpy()
        blocks, block_idx = np.unique(tiles["block"].to_numpy(), return_inverse=True)
        row_block_keys = [np.empty(0, np.int64)]
        for left, right in _iter_tile_pairs(tiles, bounds):
            left, right = pruner.survivors(
                signatures, *_deduplicate_band_pairs(band_keys, bands, left, right)
            )
            row_block_keys.append(
                np.unique(
                    np.r_[left, right] * len(blocks) + block_idx[np.r_[right, left]]
                )
            )
        rows, partner_idx = np.divmod(
            np.unique(np.concatenate(row_block_keys)), len(blocks)
        )
        rows, offsets = np.unique(rows, return_index=True)
        block_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(partner_idx)).astype(np.int32), blocks[partner_idx]
        )
        yield pa.record_batch({"id": tiles["id"].take(rows), "blocks": block_lists})

    tiles = replicate_to_tiles(
        candidates.select("id", "block", "signature", F.inline("buckets")),
        "id",
        block_rows,
    )
    partials = map_groups(
        tiles,
        ["bucket", "low", "high"],
        prune_tiles,
        "id long, blocks array<long>",
        order=["side"],
    )
    return partials.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partner_blocks")
    )


def _iter_tile_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in each tile, in batches of bounded size."""
    side = tiles["side"].to_numpy()
    sizes = np.diff(bounds)
    rows = np.arange(len(tiles))
    tile_ends = np.repeat(bounds[1:], sizes)
    cross_counts = np.repeat(np.add.reduceat(side, bounds[:-1]), sizes) * (1 - side)
    # Each row pairs with a suffix of its tile: all later rows in a diagonal tile, otherwise all rows on the other side.
    pair_counts = np.where(
        tiles["low"].to_numpy() == tiles["high"].to_numpy(),
        tile_ends - rows - 1,
        cross_counts,
    )
    for chunk in np.split(
        rows, np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
    ):
        counts = pair_counts[chunk]
        yield np.repeat(chunk, counts), np.repeat(
            tile_ends[chunk] - counts.cumsum(), counts
        ) + np.arange(counts.sum())


def _deduplicate_band_pairs(
    band_keys: np.ndarray, bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in an earlier band, since they are processed there."""
    for earlier_band, keys in enumerate(band_keys[: bands[left].max(initial=0)]):
        is_new = (keys[left] != keys[right]) | (bands[left] <= earlier_band)
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_candidates(candidates: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the exact link count (``linked``) and smallest connected id (``root``) per block pair and ``id``."""

    def verify_tiles(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, copies, blocks = (
            tiles[name].to_numpy() for name in ("id", "copies", "block")
        )
        is_diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
        link_counts = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for start, stop in pairwise(bounds):
            tile = slice(start, stop)
            links = _build_exact_link_matrix(
                map(decode, iter_bytes(tiles["text"][tile])), settings
            )
            if not is_diagonal[start]:
                links &= blocks[tile, None] != blocks[tile]
            link_counts[tile] = [copies[tile][row].sum() for row in links]
            roots[tile] = ids[tile][_find_component_roots(links)]
        yield pa.record_batch({"id": ids, "linked": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    tiles = candidates.select(
        "id", "copies", "block", "text", F.explode("partner_blocks").alias("other")
    )
    tiles = tiles.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return map_groups(
        tiles,
        ["low", "high"],
        verify_tiles,
        "id long, linked long, root long",
        order=["id"],
    )


def _build_exact_link_matrix(
    texts: Iterable[str], settings: JaccardSettings
) -> np.ndarray:
    """Build the adjacency matrix of texts that meet the Jaccard threshold, using exact shingles rather than hashes."""
    vocab = defaultdict(count().__next__)
    shingle_sets = [
        np.fromiter(
            map(vocab.__getitem__, word_shingles(text, settings.shingle_words)),
            np.int32,
        )
        for text in texts
    ]
    vocab.clear()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets)
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    chunks, columns = np.divmod(
        (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]],
        _COLUMN_BATCH_SIZE,
    )

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return np.array(
        [
            row / (size + sizes - row) >= settings.threshold
            for size, row in zip(sizes, intersections)
        ]
    )


def _find_component_roots(links: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(links), -1)
    for row in range(len(links)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(links[frontier].any(axis=0) & (roots < 0))
    return roots
