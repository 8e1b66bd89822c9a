"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours found so far. The lists are initialised from the leaves of random
projection trees, and each iteration compares a vector with the neighbours of some of its neighbours. A match is a
pair whose cosine similarity meets the threshold; a list that contains only matches doubles in capacity. When an
iteration finds almost no new matches, recall is estimated against a brute-force sample. If it is below the target,
more trees are built and the search continues.

Every ``nodes`` DataFrame has ``id``, ``vector`` and ``scope`` columns. Only nodes in the same scope can match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.graph.iteration import to_bidirectional_arcs
from transitgraph.llm.batches import map_groups
from transitgraph.llm.skew import (
    replicate_to_grid,
    hash_sample_prefilter,
    salted_join_by_counts,
)
from transitgraph.sources.scratch import materialize_and_measure

_EDGE_SCHEMA = "src long, dst long, cosine double"
_TREE_DEPTH = 64
_EDGE_BATCH_SIZE = 1 << 18
_AUDIT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NNDescentSettings:
    """Tuning parameters for NN-descent.

    A neighbour list starts with capacity ``neighbours`` and may grow to ``longest_list``; matches beyond that are
    counted exactly instead of listed. Each iteration expands ``fan_out`` entries per list. Each forest has ``trees``
    trees with ``leaf_rows`` vectors per leaf. A task compares about ``tile_rows`` by ``tile_rows`` vectors. The search
    has converged when new matches make up at most ``settled_share`` of the total. Recall is estimated by brute force
    on ``audit_rows`` sampled vectors; a warning is issued if it is still below ``target_recall`` after ``max_rounds``.
    """

    threshold: float = 0.98
    neighbours: int = 6
    longest_list: int = 48
    fan_out: int = 3
    trees: int = 8
    leaf_rows: int = 128
    tile_rows: int = 512
    settled_share: float = 1e-4
    audit_rows: int = 2048
    target_recall: float = 0.99
    max_rounds: int = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.neighbours <= self.longest_list:
            raise ValueError("neighbours must be positive and at most longest_list")


def run_nn_descent(
    nodes: DataFrame, exact_degrees: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Run NN-descent and return the matches as ``src``, ``dst`` and whether the list of ``src`` is ``full``.

    A full neighbour list is at maximum capacity and contains only matches, so its vector may have unlisted matches.
    """
    is_match = F.col("cosine") >= settings.threshold
    capped_degrees = exact_degrees.withColumn(
        "degree", F.least("degree", F.lit(settings.longest_list))
    )
    knn, num_matches = _select_top_neighbours(
        leaf_neighbours(nodes, settings, 0), settings
    )
    for iteration in range(1, settings.max_rounds + 1):
        candidates = to_bidirectional_arcs(
            _neighbours_of_neighbours(knn, nodes, settings, iteration - 1)
        )
        prev_matches, (knn, num_matches) = num_matches, _select_top_neighbours(
            candidates.unionByName(knn.select(*candidates.columns)), settings
        )
        if num_matches - prev_matches <= settings.settled_share * num_matches:
            sample_recall = recall(
                knn.filter(is_match).selectExpr("src AS id", "1 AS found"),
                capped_degrees,
            )
            if sample_recall is not None and sample_recall >= settings.target_recall:
                break
            candidates = leaf_neighbours(nodes, settings, iteration)
            prev_matches, (knn, num_matches) = num_matches, _select_top_neighbours(
                candidates.unionByName(knn.select(*candidates.columns)), settings
            )
            # If the sample has no matches, those added by independent trees are the only evidence of missed matches.
            if (
                sample_recall is None
                and prev_matches >= settings.target_recall * num_matches
            ):
                break
    return knn.filter(is_match).select("src", "dst", "full")


def _select_top_neighbours(
    candidates: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, int]:
    """Return each vector's top candidates, with list index ``place`` and list ``length``, and the total match count."""
    match_condition = f"cosine >= {settings.threshold!r}D"
    rank_window = Window.partitionBy("src").orderBy(F.desc("cosine"), "dst")
    edges = candidates.groupBy("src", "dst").agg(F.max("cosine").alias("cosine"))
    # Spark also applies this limit before the shuffle, so a vector paired with every other one causes no task skew.
    edges = edges.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= settings.longest_list
    )

    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_matches = F.count_if(F.expr(match_condition)).over(unbounded_window)
    doublings = F.greatest(
        F.ceil(F.log2((num_matches + 1) / settings.neighbours)), F.lit(0)
    )
    length = F.least(
        (settings.neighbours * F.pow(2, doublings)).cast("long"),
        F.count("*").over(unbounded_window),
    )
    knn = edges.withColumns(
        {
            "place": F.col("rank") - 1,
            "length": length,
            "full": num_matches == settings.longest_list,
        }
    )
    return materialize_and_measure(
        knn.filter("place < length").drop("rank"), f"count_if({match_condition})"
    )


def leaf_neighbours(
    nodes: DataFrame, settings: NNDescentSettings, forest_id: int
) -> DataFrame:
    """Find neighbours within the leaves of random projection trees, as ``src``, ``dst`` and ``cosine``.

    Sorting by the signs of successive projections puts the nodes in tree order. Leaves are equal-sized slices of that
    order, so they stay small even in dense regions. Nodes with the same id are never paired.
    """

    def add_tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit_vectors(batch)
            for tree in range(settings.trees):
                rng = np.random.default_rng([settings.seed, forest_id, tree])
                signs = np.packbits(
                    vectors @ rng.normal(size=(vectors.shape[1], _TREE_DEPTH)) > 0,
                    axis=1,
                )
                tree_batch = batch.append_column(
                    "tree", pa.array(np.full(len(batch), tree))
                )
                yield tree_batch.append_column(
                    "path", pa.array(signs.view(">i8").ravel().astype(np.int64))
                )

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.array_split(
                np.arange(len(batch)), -(-len(batch) // settings.leaf_rows)
            )
            yield from _nearest_neighbour_edges(
                batch, ((leaf, leaf) for leaf in leaves), settings
            )

    sort_keys = ["tree", "scope", "path", "lot"]
    paths = nodes.mapInArrow(
        add_tree_paths, f"{nodes.schema.toDDL()}, tree long, path long"
    )
    paths = paths.withColumn("lot", F.xxhash64("vector", "tree", F.lit(forest_id)))
    return (
        paths.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(search_leaves, _EDGE_SCHEMA)
    )


def _neighbours_of_neighbours(
    knn: DataFrame, nodes: DataFrame, settings: NNDescentSettings, iteration: int
) -> DataFrame:
    """Compare each vector with the neighbours of ``fan_out`` of its neighbours, selected round-robin.

    Vectors are grouped by the shared neighbour (``pivot``), so each is shuffled once per list, not once per comparison.
    """
    selected = knn.filter(
        F.pmod(F.col("place") - iteration * settings.fan_out, "length")
        < settings.fan_out
    )
    members = selected.selectExpr("dst AS pivot", "src AS id", "true AS asks")
    members = members.unionByName(
        knn.selectExpr("src AS pivot", "dst AS id", "false AS asks")
    )
    tile_keys = ["pivot", "row", "column"]
    return map_groups(
        salted_join_by_counts(
            replicate_to_grid(members, "pivot", "id", settings.tile_rows),
            nodes,
            "id",
            tile_keys,
        ),
        tile_keys,
        lambda tiles, bounds: _nearest_neighbour_edges(
            tiles, iter_tile_indices(tiles, bounds), settings
        ),
        _EDGE_SCHEMA,
    )


def iter_tile_indices(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query row indices and candidate row indices of each grid tile."""
    is_query = tiles["asks"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(bounds):
        indices = np.arange(start, stop)
        yield indices[is_query[indices]], indices[~is_query[indices]]


def _nearest_neighbour_edges(
    batch: pa.RecordBatch,
    index_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    settings: NNDescentSettings,
) -> Iterator[pa.RecordBatch]:
    """For each group, yield edges from each query to its nearest candidates and to its matches, up to the list cap."""
    ids = batch["id"].to_numpy()
    scopes = batch["scope"].to_numpy()
    vectors = unit_vectors(batch)
    buffer, num_buffered = [], 0
    for query_idx, candidate_idx in index_groups:
        mask = (scopes[query_idx, None] == scopes[candidate_idx]) & (
            ids[query_idx, None] != ids[candidate_idx]
        )
        cosines = np.where(mask, vectors[query_idx] @ vectors[candidate_idx].T, -np.inf)
        if len(candidate_idx) > settings.neighbours:
            top_cosines = np.sort(cosines, axis=1)[:, -settings.longest_list :]
            mask &= cosines >= np.clip(
                settings.threshold,
                top_cosines[:, :1],
                top_cosines[:, [-settings.neighbours]],
            )
        sources, targets = np.nonzero(mask)
        buffer.append(
            (ids[query_idx[sources]], ids[candidate_idx[targets]], cosines[mask])
        )
        num_buffered += len(sources)
        if num_buffered >= _EDGE_BATCH_SIZE:
            yield _edge_batch(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _edge_batch(buffer)


def _edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*parts)],
        names=["src", "dst", "cosine"],
    )


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``vector`` column L2-normalised and zero-padded to the largest dimension in the batch."""
    lengths = batch["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(batch), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    # Rescale first to avoid overflow and underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_exact_degrees(nodes: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Compute by brute force the ``degree`` of each ``id`` in the recall sample that has at least one match."""
    prefiltered = nodes.filter(
        hash_sample_prefilter("id", settings.audit_rows, F.lit(nodes.count()))
    )
    sample = prefiltered.orderBy(F.xxhash64("id")).limit(settings.audit_rows).toArrow()
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        sample.combine_chunks().to_batches()
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries in broadcast_sample.value:
                query_vectors = unit_vectors(queries)
                degrees = np.zeros(len(queries), np.int64)
                for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                    block = batch.slice(start, _AUDIT_BATCH_SIZE)
                    vectors = unit_vectors(block)[:, : query_vectors.shape[1]]
                    is_match = (
                        query_vectors[:, : vectors.shape[1]] @ vectors.T
                        >= settings.threshold
                    )
                    is_match &= (
                        queries["scope"].to_numpy()[:, None]
                        == block["scope"].to_numpy()
                    )
                    degrees += (
                        is_match
                        & (queries["id"].to_numpy()[:, None] != block["id"].to_numpy())
                    ).sum(axis=1)
                yield pa.record_batch({"id": queries["id"], "degree": degrees}).filter(
                    degrees > 0
                )

    return (
        nodes.mapInArrow(count_matches, "id long, degree long")
        .groupBy("id")
        .agg(F.sum("degree").alias("degree"))
    )


def recall(match_counts: DataFrame, exact_degrees: DataFrame) -> float | None:
    """Return recall macro-averaged over the sampled ids, so large clusters cannot mask missed pairs.

    Returns None if no sampled vector has a match.
    """
    recall_sum = (
        match_counts.join(F.broadcast(exact_degrees), "id")
        .agg(F.sum(F.col("found") / F.col("degree")))
        .first()[0]
    )
    sample_size = exact_degrees.count()
    return min(round((recall_sum or 0) / sample_size, 9), 1.0) if sample_size else None
