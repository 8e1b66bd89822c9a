"""Rounding and validation for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 2.0**27 + 1
_MAX_PLACES = 7


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def round_exact(value: Column, places: int) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they round 2.675, which is stored as
    2.67499..., to 2.68. This function computes the exact error of scaling by a power of ten (Dekker 1971) and uses
    it to resolve apparent ties. ``value`` is evaluated many times, so pass a plain column reference.
    """
    if not 0 <= places <= _MAX_PLACES:
        raise ValueError(f"places must lie between 0 and {_MAX_PLACES}, got {places}")
    scale = 10.0**places
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < 2.0**53, F.rint(scaled + tie_correction) / scale
    ).otherwise(value)
