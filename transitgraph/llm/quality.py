"""Score document quality with a byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over the byte embeddings
of each chunk and max-pooled, then passed through a hidden layer. The output layer maps the mean activation over all
chunks and the text length to a single probability.

The filters are too narrow to detect repeated words, so byte n-grams that already occurred in the same chunk are marked
with a dedicated symbol, whose effect is learned from the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.llm.batches import map_text, to_utf8_bytes
from transitgraph.llm.training import Adam, collect_examples, mini_batches, sigmoid

CHUNK_BYTES = 128
_STRIDE = 120
_FILTER_BYTES = 5
_EMBEDDING_SIZE = 4
_FILTERS = 32
_HIDDEN_UNITS = 24
_REPEAT_NGRAM_BYTES = 5
# Sentinel bytes that never occur in valid UTF-8.
_PADDING = b"\xff"
REPEAT_MARKER = 0xFE
_CHUNK_BATCH_SIZE = 64
_BATCH_DOCUMENTS = 16
_LEARNING_RATE = 0.02


def chunk_text(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks, one per row. The last is end-aligned; text shorter than a chunk is padded."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    max_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        np.minimum(np.arange(0, max_start + _STRIDE, _STRIDE), max_start)
    ]


def mark_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Return a copy with ``REPEAT_MARKER`` as the first byte of each 5-gram seen earlier in the same chunk."""
    num_ngrams = CHUNK_BYTES - _REPEAT_NGRAM_BYTES + 1
    keys = np.zeros((len(chunks), num_ngrams), np.int64)
    for offset in range(_REPEAT_NGRAM_BYTES):
        keys |= chunks[:, offset : offset + num_ngrams]
        keys <<= 8
    # Store the position in the lowest byte so that each n-gram sorts directly after its previous occurrence.
    keys = np.sort(keys | np.arange(num_ngrams), axis=1)
    rows, prev_idx = np.nonzero(np.diff(keys >> 8, axis=1) == 0)
    marked = chunks.copy()
    marked[rows, keys[rows, prev_idx + 1] & 255] = REPEAT_MARKER
    return marked


@dataclass(frozen=True)
class QualityModel:
    """Network parameters. ``output`` holds the hidden unit weights, then the inverse length weight and the bias."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> QualityModel:
        """Create a randomly initialised model whose output layer predicts ``prior`` for every text."""

        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = _FILTER_BYTES * _EMBEDDING_SIZE
        hidden = init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5)
        return cls(
            embedding=init_weights(256, _EMBEDDING_SIZE, 0.5),
            filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
            hidden=hidden - hidden.mean(axis=0),
            hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
            output=np.r_[np.zeros(_HIDDEN_UNITS + 1), np.log(prior / (1 - prior))],
        )

    def score(self, text: bytes) -> float:
        """Return the probability that the full text is high quality."""
        chunks = chunk_text(text)
        hidden_sum = np.zeros(_HIDDEN_UNITS)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            feature_maps = self._convolve(
                mark_repeated_ngrams(chunks[start : start + _CHUNK_BATCH_SIZE])
            )
            hidden_sum += self._judge(feature_maps.max(axis=0)).sum(axis=0)
        return float(
            sigmoid(
                np.append(
                    hidden_sum / len(chunks), (_inverse_length_feature(len(text)), 1)
                )
                @ self.output
            )
        )

    def gradients(
        self, chunked_texts: list[np.ndarray], lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss, given each text's chunks, length and label."""
        chunks = np.concatenate(chunked_texts)
        counts = np.array([len(text) for text in chunked_texts])
        batches = [
            slice(start, start + _CHUNK_BATCH_SIZE)
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        ]
        pooled, argmax_bytes = map(
            np.concatenate,
            zip(
                *[self._peaks(mark_repeated_ngrams(chunks[batch])) for batch in batches]
            ),
        )
        activations = self._judge(pooled)
        means = np.add.reduceat(activations, counts.cumsum() - counts) / counts[:, None]
        features = np.column_stack(
            [means, _inverse_length_feature(lengths), np.ones(len(chunked_texts))]
        )

        d_logits = (sigmoid(features @ self.output) - labels) / len(chunked_texts)
        d_hidden = np.outer(
            np.repeat(d_logits / counts, counts), self.output[:_HIDDEN_UNITS]
        ) * (1 - activations**2)
        d_pooled = (d_hidden @ self.hidden.T).astype(pooled.dtype)
        # Max pooling backpropagates only to the argmax window. Accumulate in one bin per (filter, offset, byte value).
        bins = (
            np.arange(_FILTERS * _FILTER_BYTES).reshape(_FILTERS, _FILTER_BYTES) * 256
        )
        d_bins = sum(
            np.bincount(
                (bins + argmax_bytes[batch]).ravel(),
                d_pooled[batch].repeat(_FILTER_BYTES),
                bins.size * 256,
            )
            for batch in batches
        ).reshape(_FILTERS, _FILTER_BYTES, 256)
        return {
            "embedding": d_bins.reshape(-1, 256).T
            @ self.filters.T.reshape(-1, _EMBEDDING_SIZE),
            "filters": (d_bins @ self.embedding).reshape(_FILTERS, -1).T,
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ features,
        }

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool each filter over each chunk, returning the pooled values and the bytes of each argmax window."""
        feature_maps = self._convolve(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        return (
            pooled,
            sliding_window_view(chunks, _FILTER_BYTES, axis=1)[rows, max_positions],
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by (position, chunk, filter)."""
        fan_in = len(self.filters)
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = (
            sliding_window_view(embedded, fan_in, axis=1)[:, ::_EMBEDDING_SIZE]
            .transpose(1, 0, 2)
            .copy()
        )
        return (windows.reshape(-1, fan_in) @ self.filters).reshape(
            -1, len(chunks), _FILTERS
        )

    def _judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _inverse_length_feature(length: int | np.ndarray) -> float | np.ndarray:
    return CHUNK_BYTES / (CHUNK_BYTES + length)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the network on ``labels`` (``doc_id``, ``quality`` 0 or 1), using at most ``max_rows`` full texts.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Unless both classes are present, the
    model predicts the Laplace-smoothed positive rate for every text, which is 0.5 when there are no labels.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = collect_examples(documents, valid_labels, to_utf8_bytes("text"), max_rows)
    targets = sample["label"].to_numpy()
    texts = sample["features"].to_pylist()
    chunked_texts = [chunk_text(text) for text in texts]
    lengths = np.array([len(text) for text in texts])

    rng = np.random.default_rng(seed)
    model = QualityModel.untrained((targets.sum() + 1) / (len(targets) + 2), rng)
    if len(set(targets)) == 2:
        optimiser = Adam(vars(model), _LEARNING_RATE, steps)
        for batch in mini_batches(len(chunked_texts), _BATCH_DOCUMENTS, steps, rng):
            optimiser.step(
                model.gradients(
                    [chunked_texts[row] for row in batch],
                    lengths[batch],
                    targets[batch],
                )
            )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` between 0 and 1 for each row's full ``text``, without a shuffle.

    A null text is scored as an empty string. Duplicate rows are kept and get the same score.
    """
    return documents.withColumn("score", map_text("text", model.score, "double"))
