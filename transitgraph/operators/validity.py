"""Slowly changing (SCD Type 2) lookup tables and as-of joins against them.

A *version* is a row that is valid from ``valid_from`` to ``valid_to``, both inclusive. A null bound is open-ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.operators.lookups import salt_join_sides, join_lookup
from transitgraph.sources.scratch import materialize, materialize_and_measure

PERIOD = ("valid_from", "valid_to")


class InvalidPeriodError(ValueError):
    """Raised when a key has overlapping validity periods, or a period that ends before it begins."""


@dataclass(frozen=True)
class History:
    """A versioned table with at most one valid version per ``key`` on any date."""

    versions: DataFrame
    key: str

    @classmethod
    def of(cls, versions: DataFrame, key: str) -> History:
        """Validate the periods and build a history. Versions with a null key are dropped."""
        window = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
        ends_before_next = F.coalesce(
            F.col("valid_to") < F.lead("valid_from").over(window), F.lit(False)
        )
        overlaps = F.lead(key).over(window).isNotNull() & ~ends_before_next
        flagged = versions.dropna(subset=key).withColumn(
            "invalid", overlaps | F.expr("valid_to < valid_from")
        )
        checked, invalid_key = materialize_and_measure(
            flagged, f"min(if(invalid, {key}, NULL))"
        )
        if invalid_key is not None:
            raise InvalidPeriodError(
                f"{key} {invalid_key} has periods that overlap, or one that ends before it begins"
            )
        return cls(checked.drop("invalid"), key)

    def select(self, *columns: str) -> History:
        """Select the key, the validity period and the given columns."""
        return History(self.versions.select(self.key, *PERIOD, *columns), self.key)

    def merged(self) -> History:
        """Merge versions whose periods are contiguous and whose other columns are identical."""
        value_cols = self.versions.drop(*PERIOD).columns
        window = Window.partitionBy(self.key).orderBy(F.asc_nulls_first("valid_from"))
        contiguous = F.date_diff(
            "valid_from", F.lag("valid_to").over(window)
        ).eqNullSafe(1)
        unchanged = (
            F.lag(F.struct(*value_cols)).over(window).eqNullSafe(F.struct(*value_cols))
        )
        flagged = self.versions.withColumns(
            {"fresh": ~(contiguous & unchanged), "place": F.row_number().over(window)}
        )
        islands = flagged.withColumn(
            "stretch", F.count_if("fresh").over(window)
        ).groupBy(*value_cols, "stretch")
        return History(
            materialize(islands.agg(*_whole_period("place")).drop("stretch")), self.key
        )

    def follow_renames(self, df: DataFrame, name_col: str, *columns: str) -> DataFrame:
        """Update ``columns`` of ``df``, which reference keys by ``name_col``, to the name valid in each period.

        A name resolves to a key only if no other key has ever used it. Each row is emitted once per period in which
        none of its keys changes version, clipped to the row's own period if it has one. Unresolved names are unchanged.
        """
        unique_key = F.expr(
            f"if(min({self.key}) = max({self.key}), min({self.key}), NULL) AS {self.key}"
        )
        name_keys = self.versions.groupBy(F.col(name_col).alias("written")).agg(
            unique_key
        )
        names = name_keys.join(self.versions, self.key).select(
            "written", F.struct(name_col, *PERIOD).alias("spelling")
        )
        df = with_period(df)
        for column in columns:
            # greatest and least ignore nulls, so open-ended bounds need no special handling.
            updates = {
                "valid_from": F.greatest("valid_from", "spelling.valid_from"),
                "valid_to": F.least("valid_to", "spelling.valid_to"),
                column: F.coalesce(f"spelling.{name_col}", column),
            }
            joined = df.join(
                names.withColumnRenamed("written", column), column, "left"
            ).withColumns(updates)
            df = joined.filter("(valid_to < valid_from) IS NOT TRUE").select(
                *df.columns
            )
        return df

    def as_of(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return the valid version, if any, for each distinct date and key in ``df``.

        Lookup dates are unioned with version start dates and forward-filled in one window per key, which avoids joining
        each date to every version. The window size is bounded by the number of dates, however many rows a key has.
        """
        lookup_dates = (
            df.select(date_col, self.key)
            .dropna()
            .distinct()
            .withColumn("moment", F.col(date_col))
        )
        starts = self.versions.select(
            self.key,
            F.col("valid_from").alias("moment"),
            F.struct("*").alias("version"),
        )
        window = Window.partitionBy(self.key).orderBy(
            F.asc_nulls_first("moment"), F.asc_nulls_first(date_col)
        )
        timeline = lookup_dates.unionByName(starts, allowMissingColumns=True)
        timeline = timeline.withColumn(
            "version", F.last("version", ignorenulls=True).over(window)
        )
        matched = timeline.dropna(subset=[date_col, "version"]).filter(
            f"(version.valid_to < {date_col}) IS NOT TRUE"
        )
        return materialize(matched.select(date_col, "version.*").drop(*PERIOD))

    def attach(self, df: DataFrame, date_col: str, spread_by: str) -> DataFrame:
        """Left join an event-scale ``df`` to the version valid on ``date_col``; unmatched rows get nulls.

        A stream's dates are not known in advance, so each streaming row is compared with all versions of its key.
        """
        if not df.isStreaming:
            return join_lookup(
                df, self.as_of(df, date_col), [date_col, self.key], spread_by
            )
        salted, versions, salt_cols = salt_join_sides(df, self.versions, spread_by)
        keys = {name: f"version_{name}" for name in (self.key, *salt_cols)}
        cond = F.expr(
            " AND ".join(
                [
                    *(f"{name} = {alias}" for name, alias in keys.items()),
                    valid_on_sql(date_col),
                ]
            )
        )
        return salted.join(versions.withColumnsRenamed(keys), cond, "left").drop(
            *salt_cols, *keys.values(), *PERIOD
        )


def valid_on_sql(date_col: str) -> str:
    """Return a SQL predicate that checks whether a version is valid on the date in ``date_col``."""
    return (
        f"{date_col} BETWEEN nvl(valid_from, {date_col}) AND nvl(valid_to, {date_col})"
    )


def with_period(df: DataFrame) -> DataFrame:
    """Cast the validity period columns to dates, adding any missing one as null (open-ended)."""
    return df.withColumns(
        {
            bound: (F.col(bound) if bound in df.columns else F.lit(None)).cast("date")
            for bound in PERIOD
        }
    )


def versions_from_snapshots(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Convert full table snapshots, identified by ``date_col``, into versions.

    A row is valid from the first snapshot that contains it until the day before the next one that does not. Rows in
    the earliest snapshot have an open-ended ``valid_from``, and rows in the latest an open-ended ``valid_to``.
    """
    value_cols = snapshots.drop(date_col).columns
    date_window = Window.orderBy(date_col)
    dates = (
        snapshots.select(date_col)
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(date_window),
                "valid_from": F.when(
                    F.lag(date_col).over(date_window).isNotNull(), F.col(date_col)
                ),
                "valid_to": F.date_sub(F.lead(date_col).over(date_window), 1),
            }
        )
    )
    # Gaps and islands: the snapshot number minus the row's rank is constant across consecutive snapshots.
    island_id = F.col("snapshot_no") - F.dense_rank().over(
        Window.partitionBy(*value_cols).orderBy("snapshot_no")
    )
    islands = (
        snapshots.join(dates, date_col)
        .withColumn("stretch", island_id)
        .groupBy(*value_cols, "stretch")
    )
    return islands.agg(*_whole_period("snapshot_no")).drop("stretch")


def _whole_period(order_col: str) -> tuple[Column, Column]:
    return F.min_by("valid_from", order_col).alias("valid_from"), F.max_by(
        "valid_to", order_col
    ).alias("valid_to")
