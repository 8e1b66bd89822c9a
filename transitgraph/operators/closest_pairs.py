"""Find the shortest links connecting groups of points on the globe, without a search radius or a cross join.

Space is recursively partitioned into cubic cells with 64 children each, and cell pairs are refined level by level. Two
cells are *well separated* once the gap between them exceeds the extent of either (Callahan and Kosaraju, 1995). Only
the shortest link between such cells can be in a minimum spanning forest, and none can if the cells share a group. Their
descendant pairs therefore share a ``contest`` key, within which a pair is pruned once its distance lower bound exceeds
another pair's upper bound. Pairs within a single group are dropped immediately, so the cost of a large connected
network comes mostly from the areas where it is close to another group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.geodesy import (
    to_ecef_km,
    geodesic_upper_bound_km,
    with_geodesic_km,
)
from transitgraph.functions.numbers import round_exact
from transitgraph.graph.components import minimum_spanning_forest
from transitgraph.sources.scratch import materialize, materialize_and_measure

# Cells are refined until no cell pair contains more than this many position pairs.
MAX_ENUMERATED_PAIRS = 256

_SPACE_KM = 16_384
_LEVELS = 13


def minimum_spanning_links(points: DataFrame, decimals: int) -> DataFrame:
    """Return the links (``node1`` < ``node2``) that connect all groups with the minimum total geodesic ``km``.

    Each point has a ``node``, a ``group`` and a valid ``latitude`` and ``longitude``. Links are ranked by length,
    rounded to ``decimals`` places, with ties broken by node so that the result is deterministic.
    """
    points = materialize(points)
    positions = materialize(_distinct_positions(points))
    links = _candidate_pairs(positions, slack=2 * 10.0**-decimals)
    for end in "12":
        endpoints = positions.selectExpr(
            *[f"{name} AS {name}{end}" for name in ("node", "latitude", "longitude")]
        )
        links = links.join(endpoints, f"node{end}")
    links = materialize(
        with_geodesic_km(links).select(
            round_exact(F.col("km"), decimals).alias("km"), "node1", "node2"
        )
    )
    links = links.unionByName(_colocated_point_links(points, positions, links))
    for end, side in (("node1", "src"), ("node2", "dst")):
        links = links.join(points.selectExpr(f"node AS {end}", f"group AS {side}"), end)
    return minimum_spanning_forest(
        links.selectExpr("src", "dst", "(km, node1, node2) AS link")
    ).select("link.*")


def _distinct_positions(points: DataFrame) -> DataFrame:
    """Return each distinct position with its smallest ``node``, group range and cell ``path`` (a character per level)."""
    positions = points.groupBy("latitude", "longitude").agg(
        F.min("node").alias("node"),
        F.min("group").alias("low"),
        F.max("group").alias("high"),
    )
    positions = positions.withColumns(
        dict(zip("xyz", to_ecef_km(F.col("latitude"), F.col("longitude"))))
    )
    x, y, z = (
        f"floor(({axis} / {_SPACE_KM} + 0.5) * pow(4, level)) % 4" for axis in "xyz"
    )
    path_chars = f"transform(sequence(1, {_LEVELS}), level -> chr(48 + {x} * 16 + {y} * 4 + {z}))"
    return positions.withColumn("path", F.array_join(F.expr(path_chars), ""))


def _candidate_pairs(positions: DataFrame, slack: float) -> DataFrame:
    """Return a superset of the position pairs in the spanning forest. Lengths within ``slack`` count as possible ties."""
    pairs = positions.sparkSession.sql(
        "SELECT '' AS cube1, '' AS cube2, cast(NULL AS string) AS contest"
    )
    level, needs_refinement = 0, True
    while needs_refinement and level < _LEVELS:
        pairs, needs_refinement = _refine_cell_pairs(
            pairs, _octree_cells(positions, level, f"left(path, {level + 1})"), slack
        )
        level += 1
    node_ids = "bigint(cube1), bigint(cube2)"
    pairs, _ = _refine_cell_pairs(
        pairs, _octree_cells(positions, level, "string(node)"), slack
    )
    return pairs.filter("cube1 != cube2").selectExpr(
        f"least({node_ids}) AS node1", f"greatest({node_ids}) AS node2"
    )


def _octree_cells(positions: DataFrame, level: int, cell_expr: str) -> DataFrame:
    """Return the children of the cells at ``level``, each with its ``parent`` and its positions' bounding ``box``."""
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xyz"
        for agg in ("min", "max")
    ]
    box = F.struct(
        *bounds,
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.count("*").alias("spots"),
    )
    return positions.groupBy(
        F.expr(f"left(path, {level}) AS parent"), F.expr(f"{cell_expr} AS cube")
    ).agg(box.alias("box"))


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, slack: float
) -> tuple[DataFrame, int]:
    """Expand cell pairs into the child pairs that may contain a spanning forest link, and count the oversized pairs."""

    def norm_sql(axis_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in 'xyz')})"

    min_distance = F.expr(
        norm_sql("greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0D)")
    )
    max_distance = F.expr(
        norm_sql("greatest(a.max_{0} - b.min_{0}, b.max_{0} - a.min_{0})")
    )
    extent = F.greatest(
        *[F.expr(norm_sql(f"{box}.max_{{0}} - {box}.min_{{0}}")) for box in "ab"]
    )

    children = pairs.join(cells.toDF("cube1", "part1", "a"), "cube1").join(
        cells.toDF("cube2", "part2", "b"), "cube2"
    )
    children = children.filter(
        "(cube1 != cube2 OR part1 <= part2) AND least(a.low, b.low) < greatest(a.high, b.high)"
    )
    children = children.withColumns(
        {"gap": min_distance, "far_side": max_distance, "extent": extent}
    )
    is_well_separated = F.col("gap") > geodesic_upper_bound_km(F.col("extent")) + slack
    pruning_key = F.when(is_well_separated, F.concat_ws(" ", "cube1", "part1", "part2"))
    children = children.withColumn("contest", F.coalesce("contest", pruning_key))
    children = children.filter(
        "contest IS NULL OR NOT arrays_overlap(array(a.low, a.high), array(b.low, b.high))"
    )
    children = children.selectExpr(
        "part1",
        "part2",
        "contest",
        "gap",
        "far_side",
        "double(a.spots) * b.spots AS pairs",
    )
    children, num_oversized = materialize_and_measure(
        children, f"count_if(pairs > {MAX_ENUMERATED_PAIRS})"
    )

    upper_bounds = children.groupBy("contest").agg(
        (geodesic_upper_bound_km(F.min("far_side")) + slack).alias("to_beat")
    )
    within_bound = (
        children.join(upper_bounds, "contest").filter("gap <= to_beat").drop("to_beat")
    )
    candidates = within_bound.unionByName(children.filter("contest IS NULL"))
    return (
        candidates.selectExpr("part1 AS cube1", "part2 AS cube2", "contest"),
        num_oversized,
    )


def _colocated_point_links(
    points: DataFrame, positions: DataFrame, links: DataFrame
) -> DataFrame:
    """Link each additional point at a position to the smallest node at zero distance, its only candidate link."""
    zero_km_neighbours = (
        links.filter("km = 0")
        .groupBy("node2")
        .agg(F.min("node1").alias("touching"))
        .toDF("node", "touching")
    )
    representatives = positions.join(zero_km_neighbours, "node", "left").selectExpr(
        "latitude", "longitude", "node AS first", "touching"
    )
    duplicates = points.join(representatives, ["latitude", "longitude"]).filter(
        "node != first"
    )
    return duplicates.selectExpr(
        "0D AS km", "least(first, touching) AS node1", "node AS node2"
    )
