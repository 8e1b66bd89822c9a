"""MinHash signatures of word shingles, with a Bayesian test for early pruning of candidate pairs."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from transitgraph.llm.words import (
    WordHasher,
    character_table,
    lower_case,
    ngram_hashes,
    split_words,
)

VALUE_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024
_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class JaccardSettings:
    """Jaccard similarity threshold, LSH banding and pruning settings.

    Two texts form a candidate pair if all ``band_values`` match in at least one of the ``bands``. A pair is pruned
    once its probability of reaching ``threshold`` falls below ``tolerance``. With the defaults, the false negative rate
    is about 1 in 100,000 exactly at the threshold, and below 1 in a million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def values(self) -> int:
        return self.bands * self.band_values


def word_shingles(text: str, shingle_size: int) -> set[tuple[str, ...]]:
    """Return the set of lowercased shingles of ``shingle_size`` words. A shorter text forms a single shingle."""
    words = split_words(lower_case(text))
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


class MinHashSketcher:
    """Computes the 128-bit digest, cardinality and MinHash signature of a text's shingle set."""

    def __init__(self, settings: JaccardSettings) -> None:
        self._width = settings.shingle_words
        self._words = WordHasher(~character_table(np.strings.isspace))
        rng = np.random.default_rng(settings.seed)
        self._factors = (
            rng.integers(1 << 32, size=(settings.values, 1), dtype=np.uint32) | 1
        )

    def __call__(self, text: str) -> tuple[bytes | None, int, bytes | None]:
        word_hashes = self._words(text).hashes
        if not len(word_hashes):
            return None, 0, None
        hashes = np.sort(ngram_hashes(word_hashes, min(self._width, len(word_hashes))))
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        odd_hashes = hashes.astype(np.uint32) | 1
        batch_starts = range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        min_hashes = np.min(
            [
                (self._factors * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                )
                for start in batch_starts
            ],
            axis=0,
        )
        # The low bits of a minimum hash are still random. Truncating to them can add false matches but never drops one.
        return (
            hashlib.sha256(hashes).digest()[:16],
            len(hashes),
            (min_hashes >> 1).astype(VALUE_TYPE).tobytes(),
        )


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matches out of ``num_compared`` for which P(similarity >= threshold) is at least ``tolerance``.

    Under a uniform prior the posterior is a beta distribution, whose upper tail equals a binomial CDF.
    """
    trials = num_compared + 1
    log_probs = (
        math.log(math.comb(trials, k))
        + k * math.log(threshold)
        + (trials - k) * math.log1p(-threshold)
        for k in range(trials)
    )
    posteriors = accumulate(map(math.exp, log_probs))
    return next(
        (
            matches
            for matches, posterior in enumerate(posteriors)
            if posterior >= tolerance
        ),
        num_compared,
    )


class BayesianPruner:
    """Compares signatures in chunks, pruning each pair as soon as it is unlikely to reach the threshold."""

    def __init__(self, settings: JaccardSettings) -> None:
        starts = range(0, settings.values, _VALUES_PER_STEP)
        self._steps = [
            slice(start, min(start + _VALUES_PER_STEP, settings.values))
            for start in starts
        ]
        self._needed = [
            min_required_matches(step.stop, settings.threshold, settings.tolerance)
            for step in self._steps
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs ``(left[i], right[i])`` that may still reach the similarity threshold."""
        matches = np.zeros(len(left), np.int32)
        for step, min_matches in zip(self._steps, self._needed):
            matches += (signatures[left, step] == signatures[right, step]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right
