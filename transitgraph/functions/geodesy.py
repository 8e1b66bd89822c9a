"""Geodesic distances on the WGS-84 ellipsoid, as Spark SQL expressions.

Distances follow Vincenty (1975), "Direct and inverse solutions of geodesics on the ellipsoid", and are accurate to
0.1 mm. Vincenty's iteration does not converge for nearly antipodal points, so those are solved by bisecting the
initial azimuth as described in Karney (2013), "Algorithms for geodesics". Both solvers return an *arc* on the
auxiliary sphere: its length ``sigma``, the sine of its azimuth at the equator and the cosine of twice its midpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_ITERATIONS = 12
_BISECTIONS = 100
_NEAR_ANTIPODAL_COSINE = -0.99


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are non-null and within their valid ranges in degrees."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def to_ecef_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian ECEF coordinates. Euclidean distance is a lower bound on geodesic distance."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    normal_radius = EQUATORIAL_RADIUS_KM / F.sqrt(
        1 - _ECCENTRICITY_SQUARED * F.sin(lat_rad) ** 2
    )
    axis_distance = normal_radius * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        normal_radius * (1 - _ECCENTRICITY_SQUARED) * F.sin(lat_rad),
    )


def geodesic_upper_bound_km(chord_km: Column) -> Column:
    """Return an upper bound on the geodesic distance between two positions, given their chord length.

    Geodesics curve at most as much as a meridian at the equator, and are never longer than half the equator.
    """
    diameter = 2 * EQUATORIAL_RADIUS_KM * (1 - _ECCENTRICITY_SQUARED)
    arc_km = F.when(chord_km < 0.99 * diameter, diameter * F.asin(chord_km / diameter))
    return arc_km.otherwise(math.pi * EQUATORIAL_RADIUS_KM)


def with_geodesic_km(pairs: DataFrame, output_col: str = "km") -> DataFrame:
    """Add the distance from (``latitude1``, ``longitude1``) to (``latitude2``, ``longitude2``).

    The distance is null if either position is invalid.
    """
    is_valid = is_valid_position(
        F.col("latitude1"), F.col("longitude1")
    ) & is_valid_position(F.col("latitude2"), F.col("longitude2"))
    # Distance is invariant under reflection and swapping, so make the first point southern and farther from the equator.
    equator_offset = F.when(F.col("longitude1") != F.col("longitude2"), 1e-10)
    farther_lat = F.greatest(F.abs("latitude1"), F.abs("latitude2"), equator_offset)
    nearer_lat = (
        F.least(F.abs("latitude1"), F.abs("latitude2"))
        * F.signum("latitude1")
        * F.signum("latitude2")
    )
    reduced_lat1 = _reduced_latitude(-farther_lat)
    reduced_lat2 = _reduced_latitude(-nearer_lat)
    lon_diff = F.abs(F.col("longitude1") - F.col("longitude2"))
    terms = {
        "sin1": F.sin(reduced_lat1),
        "cos1": F.cos(reduced_lat1),
        "sin2": F.sin(reduced_lat2),
        "cos2": F.cos(reduced_lat2),
        "span": F.radians(F.least(lon_diff, 360 - lon_diff)),
    }
    not_antipodal = (
        F.expr("sin1 * sin2 + cos1 * cos2 * cos(span)") > _NEAR_ANTIPODAL_COSINE
    )
    arc = F.when(is_valid & not_antipodal, F.expr(_arc_by_iteration())).when(
        is_valid, F.expr(_arc_by_bisection())
    )
    # explode blocks predicate pushdown, so downstream filters on the distance do not recompute the arc.
    pairs_with_arc = pairs.withColumns(terms).select(
        *pairs.columns, F.explode(F.array(arc)).alias("arc")
    )
    return pairs_with_arc.withColumn(output_col, _arc_length_km(F.col("arc"))).drop(
        "arc"
    )


def _reduced_latitude(degrees: Column) -> Column:
    return F.atan((1 - FLATTENING) * F.tan(F.radians(degrees)))


def _bind_sql_variable(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _arc_struct_sql(sigma: str, sin_azimuth: str, cos_middle: str) -> str:
    return f"named_struct('sigma', {sigma}, 'sin_azimuth', {sin_azimuth}, 'cos_middle', {cos_middle})"


def _longitude_correction_sql() -> str:
    """Build SQL for the longitude span of ``arc`` on the auxiliary sphere minus its span on the ellipsoid."""
    cos_squared = "(1 - pow(arc.sin_azimuth, 2))"
    c = f"({FLATTENING}D / 16 * {cos_squared} * (4 + {FLATTENING}D * (4 - 3 * {cos_squared})))"
    series = f"arc.cos_middle + {c} * cos(arc.sigma) * (2 * pow(arc.cos_middle, 2) - 1)"
    return f"((1 - {c}) * {FLATTENING}D * arc.sin_azimuth * (arc.sigma + {c} * sin(arc.sigma) * ({series})))"


def _arc_by_iteration() -> str:
    sin_sigma = "hypot(cos2 * sin(omega), cos1 * sin2 - sin1 * cos2 * cos(omega))"
    cos_sigma = "(sin1 * sin2 + cos1 * cos2 * cos(omega))"
    sin_azimuth = f"(cos1 * cos2 * sin(omega) / greatest({sin_sigma}, 1e-300))"
    cos_middle = (
        f"{cos_sigma} - 2 * sin1 * sin2 / greatest(1 - pow({sin_azimuth}, 2), 1e-16)"
    )
    arc = _arc_struct_sql(f"atan2({sin_sigma}, {cos_sigma})", sin_azimuth, cos_middle)
    step = _bind_sql_variable("omega", f"span + {_longitude_correction_sql()}", arc)
    return f"aggregate(sequence(1, {_ITERATIONS}), {_arc_struct_sql('0D', '0D', '0D')}, (arc, n) -> {step})"


def _arc_by_bisection() -> str:
    """Build SQL that bisects on ``turn``, the initial azimuth minus 90 degrees. Longitude span increases with it."""
    sin_azimuth = "(cos(turn) * cos1)"
    north1 = "(-sin(turn) * cos1)"
    north2 = f"sqrt(pow({north1}, 2) + greatest((sin1 - sin2) * (sin1 + sin2), 0D))"
    sigma1 = f"atan2(sin1, {north1})"
    sigma2 = f"atan2(sin2, {north2})"
    omega = (
        f"atan2({sin_azimuth} * sin2, {north2}) - atan2({sin_azimuth} * sin1, {north1})"
    )
    arc = _arc_struct_sql(
        f"{sigma2} - {sigma1}", sin_azimuth, f"cos({sigma1} + {sigma2})"
    )
    step = _bind_sql_variable(
        "arc",
        arc,
        f"turn - signum({omega} - {_longitude_correction_sql()} - span) * pi() / pow(2, n + 1)",
    )
    return (
        f"aggregate(sequence(1, {_BISECTIONS}), 0D, (turn, n) -> {step}, turn -> {arc})"
    )


def _arc_length_km(arc: Column) -> Column:
    sigma = arc["sigma"]
    cos_middle = arc["cos_middle"]
    u_sq = (1 - arc["sin_azimuth"] ** 2) * (
        _ECCENTRICITY_SQUARED / (1 - _ECCENTRICITY_SQUARED)
    )
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    third_order = (
        b / 6 * cos_middle * (4 * F.sin(sigma) ** 2 - 3) * (4 * cos_middle**2 - 3)
    )
    delta_sigma = (
        b
        * F.sin(sigma)
        * (cos_middle + b / 4 * (F.cos(sigma) * (2 * cos_middle**2 - 1) - third_order))
    )
    return _POLAR_RADIUS_KM * a * (sigma - delta_sigma)
