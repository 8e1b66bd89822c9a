"""Shared training utilities for the small NumPy classifiers: bounded sampling, mini-batching and an optimizer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    features: Column,
    max_rows: int,
    *priority_cols: str,
) -> pa.Table:
    """Collect ``label`` and ``features`` for at most ``max_rows`` labelled documents, independent of partitioning.

    Labels are selected in order of ``priority_cols``, then by a hash of ``doc_id``. Document text is never shuffled.
    """
    sort_keys = [*priority_cols, F.xxhash64("doc_id"), "label"]
    sampled_labels = F.broadcast(labels.orderBy(*sort_keys).limit(max_rows))
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.select(
        *priority_cols, "doc_id", "label", features.alias("features")
    )
    # Limit again, because duplicate ids can fan out in the join.
    return (
        examples.orderBy(*sort_keys, "features")
        .limit(max_rows)
        .select("label", "features")
        .toArrow()
    )


def mini_batches(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of example indices, reshuffling the examples for each epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(steps):
        if len(pending) < batch_size:
            pending = np.r_[pending, rng.permutation(num_examples)]
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name][...] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
