"""Isotonic regression (non-decreasing least-squares fit) of integer sequences, with linear interpolation of gaps.

The fitted values are the slopes of the lower convex hull of the running sum (Barlow et al., 1972). Short sequences are
fitted as arrays with the pool adjacent violators algorithm (PAVA). Long sequences stay distributed across rows and are
split where the running sum is furthest below its chord. That point is a hull vertex, so both parts can be fitted
independently. As in Quickhull, integer input leaves only short or constant-fit segments after a logarithmic number of
passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.graph.iteration import iterate_until_converged
from transitgraph.operators.lookups import join_lookup
from transitgraph.operators.ordered import Ordering, with_running_sum
from transitgraph.sources.scratch import materialize

PIECE_VALUES = 512


def isotonic_fit_array(values: Column) -> Column:
    """Return the isotonic fit of an array of longs, as doubles. Leading and trailing nulls are preserved."""

    def fill_gaps(fitted: Column) -> Column:
        positions, fit = fitted["places"], fitted["fit"]

        def interpolate_to_next(position: Column, index: Column) -> Column:
            gap = F.coalesce(F.get(positions, index + 1) - position, F.lit(1))
            delta = F.coalesce(F.get(fit, index + 1) - fit[index], F.lit(0.0))
            return F.transform(
                F.sequence(F.lit(0), gap - 1),
                lambda step: fit[index] + delta * step / gap,
            )

        num_leading = positions[0]
        num_trailing = F.size(values) - 1 - F.element_at(positions, -1)
        left_pad, right_pad = (
            F.array_repeat(F.lit(None).cast("double"), n)
            for n in (num_leading, num_trailing)
        )
        return F.concat(
            left_pad, F.flatten(F.transform(positions, interpolate_to_next)), right_pad
        )

    non_null = F.array_compact(values)
    has_gap = F.exists(
        F.slice(values, 2, F.greatest(F.size(values) - 2, F.lit(0))), F.isnull
    )
    can_skip_fit = (non_null == F.sort_array(non_null)) & (
        ~has_gap | (F.size(non_null) < 2)
    )
    positions = F.array_compact(
        F.transform(values, lambda value, position: F.when(value.isNotNull(), position))
    )
    # Wrap the fit in a single-element array so it is evaluated once rather than at every reference.
    fitted = F.array(
        F.struct(
            positions.alias("places"), _pool_adjacent_violators(non_null).alias("fit")
        )
    )
    return F.when(can_skip_fit, values.cast("array<double>")).otherwise(
        F.transform(fitted, fill_gaps)[0]
    )


def _pool_adjacent_violators(values: Column) -> Column:
    """Fit a null-free array with PAVA. Each pool stores its ``mean`` and the cumulative count and sum at its end."""

    def make_pool(end: Column, total: Column, mean: Column) -> Column:
        return F.struct(
            end.alias("until"), total.cast("long").alias("total"), mean.alias("mean")
        )

    def merge_value(pools: Column, value: Column) -> Column:
        end = F.element_at(pools, -1).until + 1
        total = F.element_at(pools, -1).total + value

        def mean_after(pool: Column) -> Column:
            return (total - pool.total) / (end - pool.until)

        unmerged_pools = F.filter(pools, lambda pool: pool.mean < mean_after(pool))
        return F.concat(
            unmerged_pools,
            F.array(make_pool(end, total, F.array_max(F.transform(pools, mean_after)))),
        )

    def expand_pools(pools: Column) -> Column:
        data_pools = F.slice(pools, 2, F.size(pools))
        return F.flatten(
            F.transform(
                data_pools,
                lambda pool, i: F.array_repeat(pool.mean, pool.until - pools[i].until),
            )
        )

    return F.aggregate(
        values,
        F.array(make_pool(F.lit(0), F.lit(0), F.lit(float("-inf")))),
        merge_value,
        expand_pools,
    )


def with_isotonic_fit(
    df: DataFrame, ordering: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the isotonic fit of ``value_col`` to each row. Matches ``isotonic_fit_array``, for groups of any size."""
    keys, indexed = list(ordering.keys), df
    sums = {
        "slot": "1",
        "rank": f"int({value_col} IS NOT NULL)",
        "total": f"coalesce({value_col}, 0)",
    }
    for sum_col, summand in sums.items():
        indexed = materialize(
            with_running_sum(
                indexed, ordering, F.expr(summand), sum_col, f"last_{sum_col}"
            )
        )
    points = indexed.dropna(subset=value_col).selectExpr(
        *keys,
        *sums,
        f"{value_col} AS value",
        "(0L AS rank, 0L AS total) AS low",
        "(last_rank AS rank, last_total AS total) AS high",
        "false AS level",
    )
    fit = materialize(_fit_pieces(_split_into_pieces(points, keys), keys))
    next_fit = fit.selectExpr(*keys, "rank - 1 AS rank", "known AS next")
    intervals = materialize(fit.join(next_fit, [*keys, "rank"], "left"))
    interpolation_sql = "known.fit + (next.fit - known.fit) * (slot - known.slot) / (next.slot - known.slot)"
    joined = join_lookup(indexed, intervals, [*keys, "rank"], spread_by="slot")
    return joined.selectExpr(
        *df.columns,
        f"if(slot = known.slot, known.fit, {interpolation_sql}) AS {output_col}",
    )


def _split_into_pieces(points: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow each point's hull vertices ``low`` and ``high`` until its segment is short or linear (``level``)."""
    needs_split = f"NOT level AND high.rank - low.rank > {PIECE_VALUES}"
    chord_deviation = """cast(total - low.total AS decimal(38)) * (high.rank - low.rank)
        - cast(high.total - low.total AS decimal(38)) * (rank - low.rank)"""
    split_point = F.expr(f"min(({chord_deviation} AS sag, (rank, total) AS at))")

    def split_segments(points: DataFrame) -> DataFrame:
        splits = (
            points.filter(needs_split)
            .groupBy(*keys, "low")
            .agg(split_point.alias("cut"))
        )
        new_bounds = {
            "low": F.expr("if(cut.sag < 0 AND rank > cut.at.rank, cut.at, low)"),
            "high": F.expr("if(cut.sag < 0 AND rank <= cut.at.rank, cut.at, high)"),
            "level": F.expr("level OR cut.sag <=> 0"),
        }
        return (
            join_lookup(points, splits, [*keys, "low"], spread_by="rank")
            .withColumns(new_bounds)
            .drop("cut")
        )

    return iterate_until_converged(points, split_segments, needs_split)


def _fit_pieces(points: DataFrame, keys: list[str]) -> DataFrame:
    """Fit each segment and return one row per ``rank``, with its ``slot`` and ``fit`` in the ``known`` struct."""
    mean = "(high.total - low.total) / (high.rank - low.rank)"
    constant_fit = points.filter("level").selectExpr(
        *keys, "rank", f"(slot, {mean} AS fit) AS known"
    )
    sorted_points = F.sort_array(F.collect_list(F.struct("rank", "slot", "value")))
    segments = (
        points.filter("NOT level")
        .groupBy(*keys, "low")
        .agg(sorted_points.alias("point"))
    )
    pava_fit = segments.withColumn(
        "fit", _pool_adjacent_violators(F.col("point.value"))
    ).selectExpr(*keys, "inline(arrays_zip(point, fit))")
    return constant_fit.unionByName(
        pava_fit.selectExpr(*keys, "point.rank", "(point.slot, fit) AS known")
    )
