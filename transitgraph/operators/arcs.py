"""Spatial join between great-circle arcs and nearby points, for arcs of any length anywhere on the globe.

Each arc is split into segments, which are joined to points on the 3D grid cell containing the segment's midpoint. This
runs at three grid resolutions, and only segments that match a point are subdivided further. Long arcs are therefore
cheap in empty regions, and no arc is compared with points more than a few kilometres away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.tiling import tiled_join
from transitgraph.sources.scratch import materialize

SPHERE_RADIUS_KM = 6371

_NUM_GRIDS = 3
_PARTS_PER_PIECE = 16
# Smaller angles are treated as rounding error. This is a few micrometres on the ground.
_ANGLE_EPSILON = 1e-12

Vector = Sequence[Column]


def find_points_near_arcs(
    arcs: DataFrame, points: DataFrame, buffer_km: float
) -> DataFrame:
    """Join each arc to the points that project strictly inside it with an ``offset_km`` of at most ``buffer_km``.

    Arcs follow the shorter path from (``latitude1``, ``longitude1``) to (``latitude2``, ``longitude2``) and match
    nothing if their endpoints are identical or antipodal. Points have a ``latitude`` and a ``longitude``. All
    coordinates must be valid, and neither input may contain duplicate rows.
    """
    point_vectors = materialize(points.withColumn("point", F.array(*_unit_vector(""))))
    segments = materialize(_with_frames(arcs)).withColumn("piece", F.lit(0))
    num_parts = None
    for level in reversed(range(_NUM_GRIDS)):
        segment_angle = 4 * buffer_km * _PARTS_PER_PIECE**level / SPHERE_RADIUS_KM
        point_cells = _explode_to_nearby_cubes(
            point_vectors,
            segment_angle / 2 + buffer_km / SPHERE_RADIUS_KM,
            2 * segment_angle,
        )
        segments = _subdivide_arcs(segments, segment_angle, num_parts).join(
            point_cells.select("cube").distinct(), "cube", "left_semi"
        )
        num_parts = _PARTS_PER_PIECE

    point = _vector("point")
    along_angle = F.atan2(_dot(point, _vector("onward")), _dot(point, _vector("start")))
    offset = SPHERE_RADIUS_KM * F.abs(F.asin(_dot(point, _vector("normal"))))
    candidates = tiled_join(materialize(segments), point_cells, ["cube"]).withColumns(
        {"along": along_angle, "offset_km": offset}
    )
    # Match each point only to the segment containing its projection, to avoid duplicates.
    in_segment = F.floor(F.col("along") / segment_angle) == F.col("piece")
    in_arc = F.col("along").between(_ANGLE_EPSILON, F.col("angle") - _ANGLE_EPSILON)
    matches = candidates.filter(in_segment & in_arc & (F.col("offset_km") <= buffer_km))
    return matches.select(*arcs.columns, *points.columns, "offset_km")


def _unit_vector(suffix: str) -> Vector:
    lat = F.radians(f"latitude{suffix}")
    lon = F.radians(f"longitude{suffix}")
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _vector(name: str) -> Vector:
    return [F.col(name)[axis] for axis in range(3)]


def _dot(left: Vector, right: Vector) -> Column:
    return left[0] * right[0] + left[1] * right[1] + left[2] * right[2]


def _cross(left: Vector, right: Vector) -> Vector:
    return [
        left[axis - 2] * right[axis - 1] - left[axis - 1] * right[axis - 2]
        for axis in range(3)
    ]


def _with_frames(arcs: DataFrame) -> DataFrame:
    """Add each arc's ``angle`` and orthonormal frame: ``start``, the tangent ``onward`` and the plane's ``normal``."""
    start, end, normal = map(_vector, ("start", "end", "normal"))
    # Generators stop the filter from re-evaluating the trigonometry. Using end - start keeps short arcs precise.
    endpoints = F.struct(
        F.array(*_unit_vector("1")).alias("start"),
        F.array(*_unit_vector("2")).alias("end"),
    )
    cross_product = F.array(*_cross(start, [e - s for s, e in zip(start, end)]))
    arcs = arcs.select("*", F.inline(F.array(endpoints))).withColumn(
        "normal", F.explode(F.array(cross_product))
    )
    arcs = arcs.withColumn("sine", F.sqrt(_dot(normal, normal))).filter(
        F.col("sine") > _ANGLE_EPSILON
    )
    arcs = arcs.withColumn(
        "normal", F.array(*[coord / F.col("sine") for coord in normal])
    )
    frame = {
        "angle": F.atan2("sine", _dot(start, end)),
        "onward": F.array(*_cross(normal, start)),
    }
    return arcs.withColumns(frame).drop("end", "sine")


def _subdivide_arcs(
    segments: DataFrame, segment_angle: float, num_parts: int | None
) -> DataFrame:
    """Split each segment into up to ``num_parts`` parts of ``segment_angle`` and add their grid cells.

    If ``num_parts`` is None, split whole arcs into as many segments as needed.
    """
    first = F.col("piece") * (num_parts or 0)
    last = F.floor(F.col("angle") / segment_angle)
    last = (
        F.greatest(first, F.least(last, first + num_parts - 1)) if num_parts else last
    )
    mid_angle = (F.col("piece") + 0.5) * segment_angle
    midpoint = [
        s * F.cos(mid_angle) + t * F.sin(mid_angle)
        for s, t in zip(_vector("start"), _vector("onward"))
    ]
    cell = F.array(*[F.floor(coord / (2 * segment_angle)) for coord in midpoint])
    return segments.withColumn("piece", F.explode(F.sequence(first, last))).withColumn(
        "cube", cell
    )


def _explode_to_nearby_cubes(
    points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Explode each point to one row per grid cell (``cube``) within ``radius`` along every axis."""
    for axis, coord in zip("xyz", _vector("point")):
        cell_indices = F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        points = points.withColumn(f"cube_{axis}", F.explode(cell_indices))
    return points.withColumn("cube", F.array("cube_x", "cube_y", "cube_z")).drop(
        "cube_x", "cube_y", "cube_z"
    )
