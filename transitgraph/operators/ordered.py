"""Skew-tolerant window operations.

A plain window processes each group in a single task. These operations count the groups first and range-partition those
larger than ``GROUP_ROWS`` by their sort order. The window runs within each range, and a summary table with one row per
range propagates results across range boundaries. If no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize, materialize_and_measure

GROUP_ROWS = 50_000
MAX_RANGES = 50_000


@dataclass(frozen=True)
class Ordering:
    """Partition keys and sort order for a window operation.

    ``keys`` must be non-null columns; if there are none, all rows form one group. ``order`` sorts ascending with nulls
    last and must have no ties within a group. If the size of the largest group is known, pass it as ``largest`` to
    avoid an unnecessary count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    largest: int | None = None

    def sort_columns(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]

    def groups(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys)

    def rows(self, *extra_keys: str) -> WindowSpec:
        return self.groups(*extra_keys).orderBy(*self.sort_columns())


def with_lead(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, str]
) -> DataFrame:
    """Add the next row's ``columns``, given as ``{output name: source column}``; they are null in a group's last row."""
    regular, ranges = _split_oversized_groups(df, ordering)
    window = ordering.rows()
    result = regular.withColumns(
        {name: F.lead(column).over(window) for name, column in columns.items()}
    )
    if ranges is None:
        return result

    window = ordering.rows("range_no")
    ranges = ranges.withColumn(
        "own",
        F.struct(*[F.col(column).alias(name) for name, column in columns.items()]),
    )
    sort_key = F.struct(
        *[field for name in ordering.order for field in (F.isnull(name), F.col(name))]
    )
    first_rows = ranges.groupBy(*ordering.keys, "range_no").agg(
        F.min_by("own", sort_key).alias("first")
    )
    boundaries = first_rows.withColumn(
        "beyond", F.lead("first").over(ordering.groups().orderBy("range_no"))
    ).drop("first")
    joined = ranges.withColumn("within", F.lead("own").over(window)).join(
        boundaries, [*ordering.keys, "range_no"]
    )
    next_row = F.coalesce("within", "beyond")
    return result.unionByName(
        joined.select(*df.columns, *[next_row[name].alias(name) for name in columns])
    )


def with_running_sum(
    df: DataFrame,
    ordering: Ordering,
    value: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of a non-null ``value`` and, if ``total_col`` is given, the group total."""

    def add_sums(subset: DataFrame, running_sum: Column, total: Column) -> DataFrame:
        return subset.select(
            *df.columns,
            running_sum.alias(output_col),
            *([total.alias(total_col)] if total_col else []),
        )

    def sum_over(
        window: WindowSpec, summand: Column, frame_end: int = Window.currentRow
    ) -> Column:
        return F.sum(summand).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    regular, ranges = _split_oversized_groups(df, ordering)
    window = ordering.rows()
    result = add_sums(
        regular,
        sum_over(window, value),
        sum_over(window, value, Window.unboundedFollowing),
    )
    if ranges is None:
        return result

    range_sum = F.col("range_sum")
    range_sums = ranges.groupBy(*ordering.keys, "range_no").agg(
        F.sum(value).alias("range_sum")
    )
    range_offsets = range_sums.withColumns(
        {
            "sum_before": sum_over(ordering.groups().orderBy("range_no"), range_sum)
            - range_sum,
            "group_sum": F.sum(range_sum).over(ordering.groups()),
        }
    )
    joined = ranges.join(range_offsets, [*ordering.keys, "range_no"])
    running_sum = F.col("sum_before") + sum_over(ordering.rows("range_no"), value)
    return result.unionByName(add_sums(joined, running_sum, F.col("group_sum")))


def with_position(
    df: DataFrame, ordering: Ordering, output_col: str, size: str | None = None
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group's row count in the column named by ``size``."""
    return with_running_sum(df, ordering, F.lit(1), output_col, size)


def _split_oversized_groups(
    df: DataFrame, ordering: Ordering
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and oversized groups (None if absent), giving the latter a ``range_no`` in sort order."""
    if ordering.largest is not None and ordering.largest <= GROUP_ROWS:
        return df, None
    keys = list(ordering.keys)
    sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    hot_keys, num_hot_rows = materialize_and_measure(
        sizes.filter(F.col("group_rows") > GROUP_ROWS), "sum(group_rows)"
    )
    if not num_hot_rows:
        return df, None

    regular = df.join(hot_keys, keys, "left_anti") if keys else df.limit(0)
    oversized = df.join(hot_keys, keys, "left_semi") if keys else df
    num_ranges = min(math.ceil(num_hot_rows / GROUP_ROWS), MAX_RANGES)
    ranges = oversized.repartitionByRange(num_ranges, *keys, *ordering.sort_columns())
    # Range boundaries are non-deterministic across evaluations, so materialize them before anything depends on them.
    return regular.select(*df.columns), materialize(
        ranges.withColumn("range_no", F.spark_partition_id())
    )
