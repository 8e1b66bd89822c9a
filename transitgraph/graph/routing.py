"""Exact shortest paths for many origin-target pairs, and the resulting load on each link.

The search from each origin stops once no target distance can improve, and never expands past a hub. One search runs
from each hub, and its results complete any path that reaches that hub. The cost per pair therefore depends on its
local neighbourhood rather than on the size of the graph.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.graph.iteration import spread
from transitgraph.graph.junctions import UNBOUNDED, JunctionGraph, search
from transitgraph.operators.ordered import Ordering, with_running_sum
from transitgraph.session import run_concurrently
from transitgraph.sources.scratch import materialize

_SEARCH_KEYS = ["from_hub", "search"]
_CORRIDOR_RANGE_COLUMNS = ("corridor", "low", "high")
_FLOW_TYPE = "decimal(38, 16)"


class Routes:
    """The shortest paths between distinct ``pairs`` of ``origin`` and ``target``."""

    def __init__(self, graph: JunctionGraph, pairs: DataFrame):
        self.graph = graph
        self.pairs = pairs

    def shortest(self) -> DataFrame:
        """Return the minimum ``length`` of each connected pair and the fewest ``hops`` at that length."""
        best = F.expr("min((length, hops)) AS best")
        return (
            self._bundles.groupBy("origin", "target")
            .agg(best)
            .select("origin", "target", "best.*")
        )

    def loads(self) -> DataFrame:
        """Compute each link's ``load``, splitting each pair's ``amount`` equally among its shortest paths."""
        pair_window = Window.partitionBy("origin", "target")
        shortest = self._bundles.withColumn(
            "least", F.min("length").over(pair_window)
        ).filter("length = least")
        flows = materialize(
            shortest.withColumn(
                "amount",
                F.col("amount") * F.col("paths") / F.sum("paths").over(pair_window),
            )
        )

        terminal_flows = flows.selectExpr(
            "stack(2, false, origin, met, true, hub, junction) AS (from_hub, search, node)",
            "amount",
        ).dropna(subset=["search", "node"])
        predecessors = materialize(self._steps_back())
        node_flows = spread(
            terminal_flows,
            predecessors.dropna(subset=["dst"]).drop(*_CORRIDOR_RANGE_COLUMNS),
            _SEARCH_KEYS,
        )
        segment_flows = node_flows.withColumnRenamed("node", "src").join(
            predecessors, [*_SEARCH_KEYS, "src"]
        )
        return self._on_links(
            flows.select(*_CORRIDOR_RANGE_COLUMNS, "amount").union(
                segment_flows.selectExpr(*_CORRIDOR_RANGE_COLUMNS, "amount * share")
            )
        )

    @cached_property
    def _connected(self) -> DataFrame:
        """The connected pairs. If both nodes are interior to one corridor, ``direct`` is their distance along it."""
        locations = self.graph.places.join(self.graph.components, "node").selectExpr(
            "node", "struct(*) AS site"
        )
        located_pairs = self.pairs.join(locations.toDF("origin", "a"), "origin").join(
            locations.toDF("target", "b"), "target"
        )
        in_same_corridor = (
            "a.corridor = b.corridor AND NOT a.is_junction AND NOT b.is_junction"
        )
        return materialize(
            located_pairs.filter(
                "a.component = b.component AND origin != target"
            ).selectExpr(
                *self.pairs.columns,
                f"if({in_same_corridor}, abs(a.offset - b.offset), NULL) AS direct",
                "a.corridor",
                "least(a.position, b.position) AS low",
                "greatest(a.position, b.position) AS high",
            )
        )

    @cached_property
    def _hub_labels(self) -> DataFrame:
        seeds = self.graph.hubs.selectExpr(
            "node AS search", "node", "0L AS length", "0L AS hops"
        )
        return search(seeds.withColumn("bound", F.expr(UNBOUNDED)), self.graph.arcs)

    @cached_property
    def _last_stretches(self) -> DataFrame:
        """The one or two final segments of each pair, from a ``junction`` to the target."""
        target_segments = self.graph.exits.withColumnRenamed("node", "target")
        return materialize(
            self._connected.drop(*_CORRIDOR_RANGE_COLUMNS).join(
                target_segments, "target"
            )
        )

    def _finish(self, labels: DataFrame) -> DataFrame:
        """Extend paths from each reached junction (``met``) to the target, with ``length``, ``hops`` and ``paths``.

        If ``met`` is a ``hub``, the hub's labels extend the path to the ``junction`` where the final segment begins;
        otherwise ``met`` is that junction. Each pair is thus joined only with the hubs that its own search reached.
        """
        reached = labels.selectExpr(
            "search AS origin", "node AS met", "(length, hops, paths) AS label"
        )
        hubs = self.graph.hubs.toDF("met")
        reached_non_hubs = reached.join(hubs, "met", "left_anti").selectExpr(
            "*",
            "met AS junction",
            "NULL AS hub",
            "(0L AS length, 0L AS hops, 1D AS paths) AS relay",
        )
        hub_paths = self._hub_labels.selectExpr(
            "search AS met",
            "node AS junction",
            "search AS hub",
            "(length, hops, paths) AS relay",
        )
        reached_hubs = reached.join(hubs, "met", "left_semi")
        paths_via_hubs = reached_hubs.join(self._last_stretches, "origin").join(
            hub_paths, ["met", "junction"]
        )
        complete_paths = reached_non_hubs.join(
            self._last_stretches, ["origin", "junction"]
        ).unionByName(paths_via_hubs)
        return complete_paths.withColumns(
            {
                "length": F.expr("label.length + relay.length + length"),
                "hops": F.expr("label.hops + relay.hops + hops"),
                "paths": F.expr("label.paths * relay.paths"),
            }
        )

    @cached_property
    def _labels(self) -> DataFrame:
        arcs = self.graph.arcs_short_of_hubs
        run_concurrently(
            arcs.sparkSession, lambda: self._hub_labels, lambda: self._last_stretches
        )
        best_lengths = self._connected.selectExpr(
            "origin AS search", "target", f"coalesce(direct, {UNBOUNDED}) AS length"
        )

        def update_search_bounds(new_labels: DataFrame, _: DataFrame) -> DataFrame:
            """Bound each search by its farthest target. Searches without new labels cannot improve and are dropped."""
            nonlocal best_lengths
            candidates = best_lengths.join(new_labels, "search", "left_semi").union(
                self._finish(new_labels).select("origin", "target", "length")
            )
            best_lengths = materialize(
                candidates.groupBy("search", "target").agg(
                    F.min("length").alias("length")
                )
            )
            return best_lengths.groupBy("search").agg(F.max("length").alias("enough"))

        first_segments = self.graph.exits.withColumnRenamed("node", "origin").join(
            self._connected, "origin", "left_semi"
        )
        seeds = first_segments.selectExpr(
            "origin AS search",
            "junction AS node",
            "length",
            "hops",
            f"{UNBOUNDED} AS bound",
        )
        return search(materialize(seeds), arcs, update_search_bounds)

    @cached_property
    def _bundles(self) -> DataFrame:
        """Disjoint sets of equal-length candidate paths for each pair, covering all of its shortest paths."""
        direct_paths = self._connected.filter("direct IS NOT NULL")
        direct_paths = direct_paths.selectExpr(
            "*", "direct AS length", "high - low AS hops", "1D AS paths"
        )
        return self._finish(self._labels).unionByName(
            direct_paths, allowMissingColumns=True
        )

    def _steps_back(self) -> DataFrame:
        """Return the incoming segments of each label at ``src``, with their ``share`` of its shortest paths.

        ``dst`` is the predecessor junction, or null for the first segment of a path.
        """

        def expand_labels(labels: DataFrame, arcs: DataFrame) -> DataFrame:
            return labels.join(
                arcs.withColumnRenamed("src", "node"), "node"
            ).selectExpr(
                *_SEARCH_KEYS,
                "dst AS src",
                "node AS dst",
                "length + arc_length AS length",
                "paths AS arriving",
                "corridor",
                "0L AS low",
                "arc_hops AS high",
            )

        origin_labels = self._labels.withColumn("from_hub", F.lit(False))
        hub_labels = self._hub_labels.withColumn("from_hub", F.lit(True))
        first_segments = self.graph.exits.selectExpr(
            "false AS from_hub",
            "node AS search",
            "junction AS src",
            "length",
            "1D AS arriving",
            *_CORRIDOR_RANGE_COLUMNS,
        )
        candidates = expand_labels(origin_labels, self.graph.arcs_short_of_hubs).union(
            expand_labels(hub_labels, self.graph.arcs)
        )
        settled_labels = origin_labels.union(hub_labels).withColumnRenamed(
            "node", "src"
        )
        tight_arcs = candidates.unionByName(
            first_segments, allowMissingColumns=True
        ).join(settled_labels, [*_SEARCH_KEYS, "src", "length"])
        return tight_arcs.selectExpr(
            *_SEARCH_KEYS,
            "src",
            "dst",
            "arriving / paths AS share",
            *_CORRIDOR_RANGE_COLUMNS,
        )

    def _on_links(self, segments: DataFrame) -> DataFrame:
        """Compute link loads as a running sum of deltas at segment boundaries. Decimals make deltas cancel exactly."""
        link_keys = ["corridor", "position"]
        deltas = segments.filter("low < high").selectExpr(
            "corridor",
            "stack(2, low + 1, amount, high + 1, -amount) AS (position, change)",
        )
        deltas = deltas.groupBy(*link_keys).agg(
            F.expr(f"sum(cast(change AS {_FLOW_TYPE})) AS change")
        )
        links = self.graph.links.select("src", "dst", *link_keys).join(
            deltas, link_keys, "left"
        )
        corridor_order = Ordering(
            ("corridor",), ("position",), self.graph.longest_corridor
        )
        link_loads = with_running_sum(
            links,
            corridor_order,
            F.expr(f"coalesce(change, cast(0 AS {_FLOW_TYPE}))"),
            "load",
        )
        return link_loads.selectExpr("src", "dst", "double(load)")
