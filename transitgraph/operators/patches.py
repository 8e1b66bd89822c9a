"""Apply manual corrections from patch tables.

Edge patches reference stations by registry name, so edges need ``name1`` and ``name2`` columns. Patches can go stale
as timetables change: a patch that matches nothing has no effect and is reported as a *finding*, a row with ``kind``,
``subject`` and ``other``. If ``by`` is given, edges and patches are matched within each group of those columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.operators.edges import PAIR, orient_by_name
from transitgraph.operators.stations import (
    attach_names,
    edge_endpoints,
    filter_endpoint_stations,
    uniquely_named,
)

ADD = "add"


@dataclass(frozen=True)
class Removal:
    """A patch kind that removes edges, defined by SQL expressions for the join keys and the ``scope`` filter."""

    kind: str
    patch_key: str
    edge_key: str
    scope: str = "true"

    def apply(
        self, edges: DataFrame, patches: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Remove the edges that match a patch of this kind."""
        return (
            self.mark(edges, patches, "patched", by)
            .filter("NOT patched")
            .drop("patched")
        )

    def apply_unnamed(
        self,
        edges: DataFrame,
        registry: DataFrame,
        patches: DataFrame,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``apply``, for edges without station names. Out-of-scope edges skip the name lookup and its shuffle."""
        retained_edges = self.apply(
            attach_names(edges.filter(self.scope), registry, by), patches, by
        )
        return edges.filter(f"NOT ({self.scope})").union(
            retained_edges.select(*edges.columns)
        )

    def mark(
        self,
        edges: DataFrame,
        patches: DataFrame,
        flag_col: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Add a boolean column indicating whether the edge matches a patch of this kind."""
        patch_keys = (
            self._patches(patches)
            .selectExpr(*by, "match", "true AS matched")
            .distinct()
        )
        joined = edges.withColumn("match", F.expr(self.edge_key)).join(
            patch_keys, [*by, "match"], "left"
        )
        return joined.select(
            *edges.columns,
            F.expr(f"matched IS NOT NULL AND {self.scope}").alias(flag_col),
        )

    def stale(
        self, edges: DataFrame, patches: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return findings for patches of this kind that match no edge."""
        edge_keys = edges.filter(self.scope).selectExpr(
            *by, f"{self.edge_key} AS match"
        )
        return _findings(
            self._patches(patches).join(edge_keys, [*by, "match"], "left_anti"),
            f"stale_{self.kind}",
            by,
        )

    def _patches(self, patches: DataFrame) -> DataFrame:
        return patches.filter(F.col("patch_kind") == self.kind).withColumn(
            "match", F.expr(self.patch_key)
        )


# EXCLUDE matches a directed next-stop edge, LOOP a direct-ride self-loop, and REMOVE an undirected track link.
EXCLUDE = Removal("exclude", "array(name1, name2)", "array(name1, name2)")
LOOP = Removal(
    "loop", "array(name1, name1)", "array(name1, name2)", scope="bpuic1 = bpuic2"
)
REMOVE = Removal(
    "remove", "sort_array(array(name1, name2))", "sort_array(array(name1, name2))"
)


def added_links(
    patches: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one link per ``add`` patch whose names each resolve to exactly one node. Duplicates are preserved."""
    return orient_by_name(
        _resolve_additions(patches, nodes, by).dropna(subset=PAIR)
    ).select(*by, *PAIR)


def skipped_additions(
    patches: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return findings for ``add`` patches with an unknown or ambiguous station name."""
    unresolved = _resolve_additions(patches, nodes, by).filter(
        "bpuic1 IS NULL OR bpuic2 IS NULL"
    )
    return _findings(unresolved, "skipped_add", by)


def _resolve_additions(
    patches: DataFrame, nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    station_ids = uniquely_named(nodes, by)
    additions = patches.filter(F.col("patch_kind") == ADD)
    for suffix in "12":
        lookup = station_ids.selectExpr(
            *by, f"station_name AS name{suffix}", f"bpuic AS bpuic{suffix}"
        )
        additions = additions.join(lookup, [*by, f"name{suffix}"], "left")
    return additions


def unknown_patches(patches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return findings for patches with an unknown ``patch_kind``."""
    is_known_kind = F.col("patch_kind").isin(EXCLUDE.kind, LOOP.kind, REMOVE.kind, ADD)
    return _findings(patches.filter(~is_known_kind), "unknown_patch", by)


def unknown_stations(
    edges: DataFrame, registry: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return findings for edge endpoints that are missing from the registry."""
    unmatched = edge_endpoints(edges, by).join(registry, [*by, "bpuic"], "left_anti")
    return _findings(
        unmatched, "unknown_station", by, subject="string(bpuic)", other="''"
    )


def ambiguous_names(
    edges: DataFrame, registry: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return findings for endpoint names that are shared by multiple registry entries."""
    duplicate_names = registry.groupBy(*by, "station_name").count().filter("count > 1")
    ambiguous = filter_endpoint_stations(registry, edges, by).join(
        duplicate_names, [*by, "station_name"], "left_semi"
    )
    return _findings(
        ambiguous, "ambiguous_name", by, subject="station_name", other="''"
    )


def _findings(
    df: DataFrame,
    kind: str,
    by: Sequence[str] = (),
    subject: str = "name1",
    other: str = "name2",
) -> DataFrame:
    return df.selectExpr(
        *by, f"'{kind}' AS kind", f"{subject} AS subject", f"{other} AS other"
    ).distinct()


def apply_overrides(df: DataFrame, overrides: DataFrame, column: str) -> DataFrame:
    """Overwrite ``column`` from ``overrides``, even if non-null. The other override columns are the join keys."""
    join_keys = [name for name in overrides.columns if name != column]
    replacements = overrides.groupBy(*join_keys).agg(F.min(column).alias("replacement"))
    updated = df.join(replacements, join_keys, "left").withColumn(
        column, F.coalesce("replacement", column)
    )
    return updated.select(*df.columns)
