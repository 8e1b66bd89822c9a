"""Top-k inner product search over sparse, non-negative integer vectors, based on LEMP (Teflioudi et al., 2015).

Documents are bucketed by norm and processed in descending norm order. Each query tracks the score threshold that a
document must meet to enter its top k. Each bucket goes through three stages of increasing cost:

1. Bucket pruning: by Cauchy-Schwarz, a query skips the bucket if its norm times the maximum norm is below threshold.
2. Candidate pruning: a query reads only its *focus* coordinates, those with the largest possible contribution. The
   rest are bounded by the bucket's per-coordinate maximum, and by Cauchy-Schwarz on the residuals of both vectors.
3. Verification: the remaining candidates are scored exactly, using integer arithmetic.

The bounds are computed in floating point with a safety margin and allow ties, so pruning never changes the result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MARGIN = 1 + 1e-6
# Maximum fraction of the score threshold that a query's non-focus coordinates may contribute in total.
_UNFOCUSED_SHARE = 0.25
_PRODUCT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR format: vector ``i`` is slice ``bounds[i] : bounds[i + 1]`` of ``coordinates`` and ``values``."""

    bounds: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.owners, self.values.astype(float) ** 2, len(self))
        )

    def take(self, indices: np.ndarray) -> SparseVectors:
        starts = self.bounds[indices]
        stops = self.bounds[indices + 1]
        bounds = np.r_[0, np.cumsum(stops - starts)]
        entries = np.arange(bounds[-1]) + np.repeat(
            starts - bounds[:-1], stops - starts
        )
        return SparseVectors(bounds, self.coordinates[entries], self.values[entries])


class Bucket:
    """Document vectors with a lazily built inverted index by coordinate."""

    def __init__(
        self, ids: np.ndarray, vectors: SparseVectors, dimensions: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self._dimensions = dimensions

    @cached_property
    def lists(self) -> SparseVectors:
        """The inverted index: for each coordinate, a sorted posting list of documents and their values."""
        order = np.argsort(
            self.vectors.coordinates * len(self.ids) + self.vectors.owners
        )
        sizes = np.bincount(self.vectors.coordinates, minlength=self._dimensions)
        return SparseVectors(
            np.r_[0, sizes.cumsum()],
            self.vectors.owners[order],
            self.vectors.values[order],
        )

    @cached_property
    def greatest(self) -> np.ndarray:
        """The maximum value of each coordinate."""
        max_values = np.zeros(self._dimensions, np.int64)
        np.maximum.at(max_values, self.vectors.coordinates, self.vectors.values)
        return max_values

    @cached_property
    def _cells(self) -> np.ndarray:
        return self.lists.owners * len(self.ids) + self.lists.coordinates

    def products(self, queries: SparseVectors, doc_idx: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each query ``i`` and document ``doc_idx[i]``. No query may be empty."""
        lookup_keys = queries.coordinates * len(self.ids) + doc_idx[queries.owners]
        positions = self._cells.searchsorted(lookup_keys).clip(max=len(self._cells) - 1)
        values = np.where(
            self._cells[positions] == lookup_keys, self.lists.values[positions], 0
        )
        return np.add.reduceat(queries.values * values, queries.bounds[:-1])

    def survivors(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, document) index pairs whose inner product may meet the query's positive threshold."""

        def sum_per_query(values: np.ndarray) -> np.ndarray:
            return np.bincount(queries.owners, values, len(queries))

        upper_bounds = queries.values * self.greatest[queries.coordinates]
        order = np.lexsort((upper_bounds, queries.owners))
        prefix_sums = np.r_[0, upper_bounds[order].cumsum()]
        in_focus = np.empty(len(order), bool)
        query_prefix_sums = (
            prefix_sums[1:] - prefix_sums[queries.bounds[queries.owners]]
        )
        in_focus[order] = (
            query_prefix_sums >= _UNFOCUSED_SHARE * thresholds[queries.owners]
        )
        unfocused_bound = sum_per_query(upper_bounds * ~in_focus)
        unfocused_norm = np.sqrt(
            sum_per_query(
                queries.values.astype(float) ** 2 * (~in_focus & (upper_bounds > 0))
            )
        )

        # A document with no focus coordinate cannot meet the threshold, so only the focus posting lists are read.
        postings = self.lists.take(queries.coordinates[in_focus])
        pair_keys = (
            queries.owners[in_focus][postings.owners] * len(self.ids)
            + postings.coordinates
        )
        focus_scores = np.bincount(
            pair_keys, queries.values[in_focus][postings.owners] * postings.values
        )
        pairs = np.flatnonzero(focus_scores)
        query_idx, doc_idx = np.divmod(pairs, len(self.ids))
        doc_residual_sq = (
            _MARGIN * self.vectors.norms[doc_idx] ** 2
            - np.bincount(pair_keys, postings.values.astype(float) ** 2)[pairs]
        )
        residual_bound = np.minimum(
            unfocused_bound[query_idx],
            unfocused_norm[query_idx] * np.sqrt(doc_residual_sq),
        )
        is_candidate = (
            _MARGIN * (focus_scores[pairs] + residual_bound) >= thresholds[query_idx]
        )
        return query_idx[is_candidate], doc_idx[is_candidate]


class TopKProducts:
    """Track the top ``count`` documents per query by inner product, breaking ties by the smaller id.

    Products below a query's positive ``min_scores`` entry are dropped. ``best`` holds (query index, document id,
    product) rows. ``pairs`` counts all pairs (``offered``), those left after bucket pruning (``looked_at``) and those
    computed exactly (``scored``).
    """

    def __init__(
        self, queries: SparseVectors, min_scores: np.ndarray, count: int
    ) -> None:
        self._queries = queries
        self._to_reach = min_scores.copy()
        self._count = count
        self.best = np.empty((0, 3), np.int64)
        self.pairs = Counter()

    def offer(self, bucket: Bucket) -> None:
        active_idx = np.flatnonzero(
            _MARGIN * self._queries.norms * bucket.vectors.norms.max() >= self._to_reach
        )
        self.pairs.update(
            offered=len(self._queries) * len(bucket.ids),
            looked_at=len(active_idx) * len(bucket.ids),
        )
        if not len(active_idx):
            return
        batch_ids = (
            np.diff(self._queries.bounds)[active_idx].cumsum()
            * len(bucket.ids)
            // _PRODUCT_BATCH_SIZE
        )
        hits = [
            self._search(bucket, batch)
            for batch in np.split(active_idx, np.flatnonzero(np.diff(batch_ids)) + 1)
        ]
        self._keep_best(np.concatenate([self.best, *hits]))

    def _search(self, bucket: Bucket, query_batch: np.ndarray) -> np.ndarray:
        query_idx, doc_idx = bucket.survivors(
            self._queries.take(query_batch), self._to_reach[query_batch]
        )
        query_idx = query_batch[query_idx]
        products = bucket.products(self._queries.take(query_idx), doc_idx)
        self.pairs.update(scored=len(products))
        return np.column_stack([query_idx, bucket.ids[doc_idx], products])[
            products >= self._to_reach[query_idx]
        ]

    def _keep_best(self, rows: np.ndarray) -> None:
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        ranks = np.arange(1, len(rows) + 1) - rows[:, 0].searchsorted(rows[:, 0])
        kth_rows = rows[ranks == self._count]
        self.best, self._to_reach[kth_rows[:, 0]] = (
            rows[ranks <= self._count],
            kth_rows[:, 2],
        )
