"""Suffix trees for constant-time longest common extension (LCE) queries.

The trees are built online (Ukkonen, 1995). The LCE of two suffixes is the string depth of their leaves' lowest common
ancestor, which is the shallowest node between them on an Euler tour (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

TERMINATOR = 0


class SparseTable:
    """Range minimum query table over all windows of ``2 ** level`` values. Out-of-bounds entries hold -1."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.full((len(values).bit_length(), len(values) + 1), -1, np.int32)
        self._table[:1, :-1] = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, stops - (1 << levels)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of the next smaller value for each position, or the array length if there is none."""
        values = self._table[0, :-1]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._table))):
            indices += (self._table[level].take(indices) >= values) << level
        return indices


class SuffixForest:
    """One suffix tree per sequence, for concatenated sequences of positive symbols each followed by ``TERMINATOR``.

    A suffix is identified by its index in ``symbols``. ``ranks`` orders suffixes by sequence, then lexicographically.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        trees = _TreeArrays(symbols.tolist())
        for start, stop in pairwise(
            [0, *(np.flatnonzero(symbols == TERMINATOR) + 1).tolist()]
        ):
            trees.grow(start, stop)
        # Leaves are numbered after internal nodes. Roots have no edge label, so they are ordered by sequence.
        depths = np.fromiter(trees.depths, int)
        parents = np.fromiter(trees.parents + trees.leaf_parents, int)
        suffixes = np.concatenate(
            [np.fromiter(trees.suffixes, int), np.arange(len(symbols))]
        )
        labels = np.where(parents == 0, suffixes, symbols[suffixes + depths[parents]])
        entry_times, exit_times = _euler_tour(parents, labels)

        tour = np.empty(2 * len(parents), int)
        tour[entry_times], tour[exit_times] = np.arange(len(parents)), parents
        leaf_steps = np.flatnonzero(tour >= len(depths))
        self.ranks = np.empty(len(symbols), int)
        self.ranks[tour[leaf_steps] - len(depths)] = np.arange(len(symbols))
        # Queries only involve leaves, so store just the minimum depth between consecutive leaves of the tour.
        tour_depths = np.append(depths, len(symbols)).take(tour, mode="clip")
        self._ancestors = SparseTable(np.minimum.reduceat(tour_depths, leaf_steps))

    def common_extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct suffixes; 0 if their sequences differ."""
        first = self.ranks[first]
        second = self.ranks[second]
        return self._ancestors.least(
            np.minimum(first, second), np.maximum(first, second)
        )


class _TreeArrays:
    """Array-backed trees storing each leaf's parent, and each internal node's parent, depth and one descendant suffix.

    Node 0 is a virtual parent of all roots.
    """

    def __init__(self, symbols: list[int]) -> None:
        self.symbols, self.leaf_parents = symbols, []
        self.parents = [0]
        self.depths = [0]
        self.suffixes = [0]

    def grow(self, start: int, stop: int) -> None:
        """Build the suffix tree for one sequence. In a node's children, the leaf of suffix ``s`` is stored as ``~s``."""
        symbols = self.symbols
        leaf_parents = self.leaf_parents
        parents = self.parents
        depths = self.depths
        suffixes = self.suffixes
        node = root = len(depths)
        parents.append(0)
        depths.append(0)
        suffixes.append(start)
        leaf_parents += [root] * (stop - start)
        root_edges = {}
        children = {root: root_edges}
        suffix_links = {root: root}
        suffix = start

        for end, symbol in enumerate(symbols[start:stop], start):
            # ``symbols[suffix:end]`` is an implicit suffix: it ends at or below ``node`` but has no leaf yet.
            unlinked = None
            while suffix < end:
                edges = children[node]
                label = symbols[suffix + depths[node]]
                if label in edges:
                    child, match_length = edges[label], end - suffix
                    if child > 0 and depths[child] <= match_length:
                        node = child
                        continue
                    next_symbol = symbols[
                        (suffixes[child] if child > 0 else ~child) + match_length
                    ]
                    if next_symbol == symbol:
                        suffix_links[unlinked] = node
                        break
                    edges[label] = leaf_parents[suffix] = suffix_links[unlinked] = (
                        split
                    ) = len(depths)
                    if child > 0:
                        parents[child] = split
                    else:
                        leaf_parents[~child] = split
                    parents.append(node)
                    depths.append(match_length)
                    suffixes.append(suffix)
                    children[split], suffix_links[split], unlinked = (
                        {next_symbol: child, symbol: ~suffix},
                        root,
                        split,
                    )
                else:
                    edges[label] = ~suffix
                    leaf_parents[suffix] = suffix_links[unlinked] = node
                    unlinked = None
                suffix += 1
                node = suffix_links[node]
            if symbol not in root_edges:
                root_edges[symbol] = ~end
                suffix += 1


def _euler_tour(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit times in an Euler tour from node 0, visiting children in label order.

    The steps form a linked list that is ranked by pointer jumping, regardless of tree depth.
    """
    n_nodes = len(parents)
    nodes = 1 + np.argsort(parents[1:] * (labels.max() + 1) + labels[1:])
    is_first_child = np.diff(parents[nodes], prepend=-1) != 0
    # Step ``n`` enters node ``n`` and step ``n_nodes + n`` exits it.
    successors = np.r_[np.arange(n_nodes), parents] + n_nodes
    successors[parents[nodes[is_first_child]]] = nodes[is_first_child]
    successors[n_nodes + nodes[:-1][~is_first_child[1:]]] = nodes[~is_first_child]

    remaining = np.ones(2 * n_nodes, np.int32)
    remaining[n_nodes] = 0
    while successors[0] != n_nodes:
        remaining += remaining.take(successors)
        successors = successors.take(successors)
    steps = remaining[0] - remaining
    return steps[:n_nodes], steps[n_nodes:]
