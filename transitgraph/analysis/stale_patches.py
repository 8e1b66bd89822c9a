"""Repair edge patches that no longer apply because of misspelt or outdated station names.

Fuzzy matching alone often yields several candidate stations. A patch that removes an edge must refer to two stations
connected by that edge, so checking the candidates against the graphs resolves most ambiguities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.analysis.feed_quality import suggest_stations
from transitgraph.operators.patches import ADD, EXCLUDE, LOOP, REMOVE
from transitgraph.operators.stations import uniquely_named
from transitgraph.operators.tiling import tiled_join
from transitgraph.railway import Railway, Source
from transitgraph.sources.delimited import write_delimited
from transitgraph.sources.scratch import materialize, output_folder

DRAFT_TABLE = "respelt_edge_patches"

_ORIGINAL_PATCH_COLUMNS = ["patch_kind", "written1", "written2"]


def respelt_patches(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Correct unregistered station names in edge patches when a unique best match makes the patch apply.

    Candidate names come from ``stale_name_suggestions``. An exclusion, loop or removal uses the candidate pair with the
    fewest ``edits`` that matches an edge. An addition resolves each name to the closest one that identifies a single
    served station, and must connect two different stations. The graphs are built with the original patches.

    Returns every patch, including duplicates, with its original names as ``written1`` and ``written2`` and a
    ``status``: ``respelt``, ``ambiguous`` if different candidates tie, ``unmatched`` if there is no candidate, and
    otherwise ``unchanged``. Only ``respelt`` patches get new names. All patches are also written to
    ``respelt_edge_patches``, a drop-in replacement for ``edge_patches``.
    """
    railway = Railway.open(spark, source)
    patches = railway.patches.toDF(*_ORIGINAL_PATCH_COLUMNS)
    # Loop patches match on the first name only.
    unpivot_expr = f"stack(2, 1, written1, 2, if(patch_kind = '{LOOP.kind}', written1, written2)) AS (side, name)"
    endpoints = patches.filter(
        F.col("patch_kind").isin(EXCLUDE.kind, LOOP.kind, REMOVE.kind, ADD)
    ).selectExpr("*", unpivot_expr)
    known_names = railway.registry.selectExpr("station_name AS name")
    stale = materialize(
        endpoints.join(known_names, "name", "left_anti")
        .select(*_ORIGINAL_PATCH_COLUMNS)
        .distinct()
    )
    endpoints = endpoints.join(stale, _ORIGINAL_PATCH_COLUMNS)

    candidate_columns = (
        *_ORIGINAL_PATCH_COLUMNS,
        "side",
        "station_name",
        "distance AS edits",
    )
    exact_matches = endpoints.join(known_names, "name", "left_semi").selectExpr(
        *_ORIGINAL_PATCH_COLUMNS, "side", "name", "0L"
    )
    candidates = materialize(
        suggest_stations(endpoints, railway.registry)
        .selectExpr(*candidate_columns)
        .union(exact_matches)
        .distinct()
    )
    best_matches = _find_removal_candidates(candidates, railway).unionByName(
        _find_addition_candidates(candidates, railway)
    )
    status_expr = "CASE WHEN tied THEN 'ambiguous' WHEN NOT tied THEN 'respelt' ELSE 'unmatched' END AS status"
    result = patches.join(
        stale.join(best_matches, _ORIGINAL_PATCH_COLUMNS, "left").selectExpr(
            "*", status_expr
        ),
        _ORIGINAL_PATCH_COLUMNS,
        "left",
    ).selectExpr(
        "patch_kind",
        *[
            f"if(status = 'respelt', name{side}, written{side}) AS name{side}"
            for side in "12"
        ],
        "written1",
        "written2",
        "nvl(status, 'unchanged') AS status",
        "edits",
    )
    result = materialize(result)
    write_delimited(
        result.select(*railway.patches.columns),
        output_folder(spark, output, "drafts"),
        DRAFT_TABLE,
    )
    return result


def _find_removal_candidates(candidates: DataFrame, railway: Railway) -> DataFrame:
    """Find the best matching edge per patch, joining through the edges to avoid a cross join of candidate names."""
    both_directions = "stack(2, name1, name2, name2, name1) AS (name1, name2)"
    edges = (
        railway.leg_totals.selectExpr(
            f"'{EXCLUDE.kind}' AS patch_kind", "name1", "name2"
        )
        .union(railway.ride_loops.selectExpr(f"'{LOOP.kind}'", "name1", "name2"))
        .union(railway.observed_links.selectExpr(f"'{REMOVE.kind}'", both_directions))
    )
    matches = tiled_join(
        _select_side(candidates, 1, "edits"), edges, ["patch_kind", "name1"]
    )
    matches = matches.join(
        _select_side(candidates, 2, "edits"), [*_ORIGINAL_PATCH_COLUMNS, "name2"]
    ).selectExpr(
        *_ORIGINAL_PATCH_COLUMNS,
        "edits1 + edits2 AS edits",
        f"if(patch_kind = '{REMOVE.kind}', {REMOVE.patch_key}, {EXCLUDE.patch_key}) AS edge",
        "name1",
        "name2",
    )
    return _select_best_match(
        matches, _ORIGINAL_PATCH_COLUMNS, "edge", "name1", "name2"
    ).drop("edge")


def _find_addition_candidates(candidates: DataFrame, railway: Railway) -> DataFrame:
    eligible = candidates.filter(F.col("patch_kind") == ADD).join(
        uniquely_named(railway.served), "station_name"
    )
    best_matches = _select_best_match(
        eligible, [*_ORIGINAL_PATCH_COLUMNS, "side"], "station_name"
    )
    links = _select_side(best_matches, 1, "edits", "tied").join(
        _select_side(best_matches, 2, "edits", "tied"), _ORIGINAL_PATCH_COLUMNS
    )
    links = links.selectExpr(
        *_ORIGINAL_PATCH_COLUMNS,
        "name1",
        "name2",
        "edits1 + edits2 AS edits",
        "tied1 OR tied2 AS tied",
    )
    return links.filter("tied OR name1 != name2")


def _select_side(candidates: DataFrame, side: int, *columns: str) -> DataFrame:
    suffixed_columns = [
        f"station_name AS name{side}",
        *[f"{name} AS {name}{side}" for name in columns],
    ]
    return candidates.filter(F.col("side") == side).selectExpr(
        *_ORIGINAL_PATCH_COLUMNS, *suffixed_columns
    )


def _select_best_match(
    candidates: DataFrame, keys: Sequence[str], match_col: str, *columns: str
) -> DataFrame:
    """Return the candidate with the fewest ``edits`` per key, flagged ``tied`` if another ``match_col`` value ties."""
    first = F.min(F.struct("edits", match_col, *columns))
    last = F.max(F.struct(-F.col("edits"), match_col))
    best = candidates.groupBy(*keys).agg(
        first.alias("best"), (first[match_col] != last[match_col]).alias("tied")
    )
    return best.select(*keys, "best.*", "tied")
