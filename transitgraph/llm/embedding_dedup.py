"""Find near-duplicate embeddings from the edges of an NN-descent graph that meet a similarity threshold.

The number of links in a group of near-duplicates grows quadratically, so large groups overflow their neighbour lists.
These full lists identify a *dense cluster* (the ``crowd`` column). Each vector with a full list is then compared with
its entire cluster, in tiles that emit one count per vector. This counts all of those links without materializing the
pairs as rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.llm.batches import map_groups
from transitgraph.llm.classes import (
    assign_duplicate_clusters,
    find_connected_components,
)
from transitgraph.llm.neighbour_lists import (
    NNDescentSettings,
    run_nn_descent,
    iter_tile_indices,
    recall,
    compute_exact_degrees,
    unit_vectors,
)
from transitgraph.llm.skew import (
    group_size,
    replicate_to_grid,
    salted_join_by_counts,
    salted_join,
)
from transitgraph.sources.scratch import materialize, materialize_and_measure, stage

# Tolerance in radians, well above the floating-point error of an angle computed from a cosine.
_ANGLE_MARGIN = 1e-5


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (double precision) meets the threshold.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component),
    ``kept`` (whether the row has that id) and the overall ``audit_recall``. Recall is measured on the ``audited``
    vectors (those in the audit sample with at least one link) and is null if there are none. Identical vectors are
    deduplicated before the search.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Rows with a null id are dropped, and for duplicate ids the
    valid row with the smallest digest is used. Empty input gives an empty result. Other input columns are not returned.
    """
    records = (
        _prepare_vectors(embeddings)
        .groupBy("id")
        .agg(F.min("content").alias("content"))
    )
    records = stage(records.select("id", "content.*"))
    representative = F.min(F.struct("id", "scope", "vector")).alias("first")
    nodes = (
        records.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(representative, group_size())
    )
    nodes = stage(nodes.select("digest", "size", "first.*"))

    vectors = nodes.select("id", "scope", "vector")
    exact_degrees, audit_count = materialize_and_measure(
        compute_exact_degrees(vectors, settings), "count(*)"
    )
    degrees, links = _count_links(
        run_nn_descent(vectors, exact_degrees, settings), nodes, settings
    )
    audit_recall = recall(degrees, exact_degrees)
    if audit_count and audit_recall < settings.target_recall:
        warnings.warn(
            f"recall is only {audit_recall:.3f}; allow more trees or rounds",
            stacklevel=2,
        )
    clusters = assign_duplicate_clusters(
        records.select("id", "digest"), nodes, degrees, links
    )
    result = clusters.selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )
    return result.withColumns(
        {
            "audit_recall": F.lit(audit_recall).cast("double"),
            "audited": F.lit(audit_count).cast("long"),
        }
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ``id`` with a ``content`` struct of digest, blocking key (``scope``) and vector; null if invalid."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    scope = F.xxhash64("label", F.size(vector))
    digest = F.struct(
        F.xxhash64(scope, vector).alias("high"), F.xxhash64(vector, scope).alias("low")
    )
    content = F.when(
        is_valid,
        F.struct(digest.alias("digest"), scope.alias("scope"), vector.alias("vector")),
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"), content.alias("content")
    ).filter("id IS NOT NULL")


def _count_links(
    edges: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the degrees of each ``id`` and enough links to preserve the connected components.

    ``found`` counts distinct neighbouring vectors, and ``linked`` also includes their exact duplicates.
    """
    endpoints = edges.selectExpr("stack(2, src, full, dst, false) AS (id, full)")
    endpoints = endpoints.groupBy("id").agg(
        F.bool_or("full").alias("full"), group_size()
    )
    endpoints = endpoints.join(nodes.selectExpr("id", "size AS copies"), "id")
    endpoints, full_list_count = materialize_and_measure(endpoints, "count_if(full)")
    edges = salted_join(
        edges,
        endpoints.withColumnsRenamed({"id": "dst", "full": "dst_full"}),
        "dst",
        ["src"],
    )

    sparse_edges = edges.filter("NOT (full OR dst_full)")
    counts = sparse_edges.selectExpr("src AS id", "1L AS found", "copies AS linked")
    links = sparse_edges.filter("src < dst").select("src", "dst")
    if full_list_count:
        dense_clusters = _assign_dense_clusters(
            edges.filter("full OR dst_full"), nodes, settings
        )
        dense_clusters = materialize(dense_clusters.join(endpoints.drop("size"), "id"))
        counts = counts.unionByName(
            _count_intra_cluster_links(dense_clusters, nodes, settings)
        )
        links = links.unionByName(
            dense_clusters.filter("id != crowd").selectExpr("crowd AS src", "id AS dst")
        )
    degrees = counts.groupBy("id").agg(
        F.sum("found").alias("found"), F.sum("linked").alias("linked")
    )
    return materialize(degrees), links


def _assign_dense_clusters(
    dense_edges: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Assign each endpoint ``id`` of ``dense_edges`` to a dense cluster (``crowd``).

    Links between two tight groups can be missed when each fills its neighbour lists with its own members. Groups that
    are close enough to be linked are therefore compared pairwise, and a single link merges them into one cluster.
    """
    groups = materialize(
        find_connected_components(dense_edges).withColumnRenamed("node", "id")
    )
    members = stage(
        groups.join(nodes, "id").select("id", "component", "scope", "vector")
    )
    group_pairs, pair_count = materialize_and_measure(
        _find_candidate_group_pairs(
            _compute_bounding_balls(members, settings), settings
        ),
        "count(*)",
    )
    if not pair_count:
        return groups.withColumnRenamed("component", "crowd")
    links = groups.selectExpr("id AS src", "component AS dst").unionByName(
        _find_linked_groups(members, group_pairs, settings)
    )
    return find_connected_components(links).selectExpr(
        "node AS id", "component AS crowd"
    )


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _compute_bounding_balls(
    members: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the centre (the member with the smallest id), ``size`` and angular ``radius`` of each ``component``."""

    def compute_extents(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        vectors = unit_vectors(tiles)
        tile_indices = list(iter_tile_indices(tiles, bounds))
        radii = [
            _pairwise_angles(vectors[centre], vectors[targets]).max(initial=0)
            for centre, targets in tile_indices
        ]
        sizes = [len(targets) for _, targets in tile_indices]
        yield pa.record_batch(
            {
                "component": tiles["component"].take(bounds[:-1]),
                "radius": radii,
                "size": sizes,
            }
        )

    centres = members.filter("id = component")
    tile_input = centres.withColumn("asks", F.lit(True)).unionByName(
        members.withColumn("asks", F.lit(False))
    )
    tiles = replicate_to_grid(tile_input, "component", "id", settings.tile_rows)
    partials = map_groups(
        tiles,
        ["component", "row", "column"],
        compute_extents,
        "component long, radius double, size long",
    )
    extents = partials.groupBy("component").agg(
        F.max("radius").alias("radius"), F.sum("size").alias("size")
    )
    return materialize(centres.join(extents, "component"))


def _find_candidate_group_pairs(
    balls: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the group pairs for which the triangle inequality does not rule out a link.

    Each row has a ``component``, its ``size`` and a ``host`` component with a smaller id.
    """
    max_angle = np.arccos(np.clip(settings.threshold, -1, 1)) + _ANGLE_MARGIN

    def compare_balls(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, radii, sizes = (
            tiles[name].to_numpy() for name in ("id", "radius", "members")
        )
        centres = unit_vectors(tiles)
        for queries, targets in iter_tile_indices(tiles, bounds):
            gaps = (
                _pairwise_angles(centres[queries], centres[targets])
                - radii[queries, None]
                - radii[targets]
            )
            left, right = np.nonzero(
                (gaps <= max_angle) & (ids[queries, None] > ids[targets])
            )
            left, right = queries[left], targets[right]
            yield pa.record_batch(
                {"component": ids[left], "size": sizes[left], "host": ids[right]}
            )

    tile_input = balls.withColumnRenamed("size", "members").withColumn(
        "asks", F.expr("explode(array(false, true))")
    )
    tiles = replicate_to_grid(tile_input, "scope", "id", settings.tile_rows)
    return map_groups(
        tiles,
        ["scope", "row", "column"],
        compare_balls,
        "component long, size long, host long",
    )


def _find_linked_groups(
    members: DataFrame, group_pairs: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the ``group_pairs`` connected by at least one link, as ``src`` and ``dst``."""

    def compare_members(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        groups = tiles["component"].to_numpy()
        target_groups = tiles["host"].to_numpy()
        vectors = unit_vectors(tiles)
        for queries, targets in iter_tile_indices(tiles, bounds):
            linked = queries[
                (vectors[queries] @ vectors[targets].T >= settings.threshold).any(
                    axis=1
                )
            ]
            sources, first_idx = np.unique(groups[linked], return_index=True)
            yield pa.record_batch(
                {"src": sources, "dst": target_groups[linked[first_idx]]}
            )

    member_ids = members.select("id", "component")
    query_rows = salted_join(member_ids, group_pairs, "component", ["id"]).selectExpr(
        "host", "id", "true AS asks"
    )
    target_rows = member_ids.selectExpr(
        "component AS host", "id", "false AS asks"
    ).join(group_pairs, "host", "left_semi")
    tiles = replicate_to_grid(
        materialize(query_rows.unionByName(target_rows)),
        "host",
        "id",
        settings.tile_rows,
    )
    tile_keys = ["host", "row", "column"]
    return map_groups(
        salted_join_by_counts(tiles, members, "id", tile_keys),
        tile_keys,
        compare_members,
        "src long, dst long",
    ).distinct()


def _count_intra_cluster_links(
    dense_clusters: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Compare each vector whose neighbour list is full with its whole cluster, counting each link once per endpoint."""

    def count_tile_links(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, copies, is_full = (
            tiles[name].to_numpy(zero_copy_only=False)
            for name in ("id", "copies", "full")
        )
        vectors = unit_vectors(tiles)
        weights = np.column_stack([np.ones(len(ids)), copies])
        counts = np.zeros(weights.shape, np.int64)
        for queries, targets in iter_tile_indices(tiles, bounds):
            links = (vectors[queries] @ vectors[targets].T >= settings.threshold) & (
                ids[queries, None] != ids[targets]
            )
            counts[queries] = links @ weights[targets]
            is_target_only = ~is_full[targets]
            counts[targets[is_target_only]] = links.T[is_target_only] @ weights[queries]
        yield pa.record_batch(
            {"id": ids, "found": counts[:, 0], "linked": counts[:, 1]}
        ).filter(counts[:, 0] > 0)

    tile_input = dense_clusters.withColumn(
        "asks", F.expr("explode(if(full, array(false, true), array(false)))")
    )
    tiles = replicate_to_grid(tile_input, "crowd", "id", settings.tile_rows).join(
        nodes.select("id", "vector"), "id"
    )
    return map_groups(
        tiles,
        ["crowd", "row", "column"],
        count_tile_links,
        "id long, found long, linked long",
    )
