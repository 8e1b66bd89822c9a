"""Exact quantiles from value counts.

Minutes and seconds have low cardinality, so pre-aggregating them leaves few rows to sort, even for a hub station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each value's inclusive cumulative count (``up_to``) and the group's ``total``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum(count_col).over(window),
            "total": F.sum(count_col).over(full_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate cumulative counts to the smallest value whose cumulative share is at least ``percent`` percent."""
    return F.expr(f"min(if(100BD * up_to >= {percent}BD * total, {value_col}, NULL))")


def median(value_col: str) -> Column:
    """Aggregate cumulative counts to the median, averaging the two middle values if the total is even."""
    return (
        percentile(value_col, 50)
        + F.expr(f"min(if(up_to > total - up_to, {value_col}, NULL))")
    ) / 2
