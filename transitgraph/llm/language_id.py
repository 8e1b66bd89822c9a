"""Identify languages with error-correcting output codes.

Each language is assigned a codeword of +1 and -1 values. One logistic classifier per bit is trained on hashed character
n-grams to separate the +1 languages from the -1 languages. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010)
selects the codeword with the lowest loss, weighting each bit by its training accuracy on that language.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitgraph.llm.batches import decode, map_text
from transitgraph.llm.skew import group_size, hash_sample_prefilter
from transitgraph.llm.training import Adam, collect_examples, mini_batches, sigmoid
from transitgraph.llm.words import (
    SEGMENT_CHARS,
    character_table,
    code_points,
    lower_case,
)

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPARSE_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
_EXCERPT_CHARS = (12, 60)
_BATCH_SIZE = 64
_MIN_STEPS = 200
_EPOCHS = 4
_LEARNING_RATE = 0.15


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix with one row per language. Any two rows differ in more than half of their bits.

    Uses an exhaustive code (every binary split) for up to six languages, and Hadamard matrix rows otherwise.
    """
    if num_languages <= 6:
        rows = (1 << np.arange(num_languages)) >> 1
        columns = np.arange(1, 1 << max(num_languages - 1, 0))
    else:
        rows = np.arange(num_languages)
        columns = np.arange(1, 1 << math.ceil(math.log2(num_languages)))
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, -1, 1).astype(
        np.float32
    )


def extract_ngram_features(text: str, letter_table: np.ndarray) -> np.ndarray | None:
    """Return the L2-normalised square roots of the hashed n-gram counts, or None if the text has no letters.

    Consecutive non-letter characters are collapsed into a single space.
    """
    counts = np.zeros(_NUM_FEATURES, np.float32)
    for start in range(0, len(text), SEGMENT_CHARS):
        char_codes = code_points(f" {lower_case(text[start : start + SEGMENT_CHARS])} ")
        is_letter = letter_table.take(char_codes)
        symbols = np.where(is_letter, char_codes, 32)[
            np.append(True, is_letter[1:] | is_letter[:-1])
        ]
        if len(symbols) > 1:
            hashes = [symbols * 0x9E3779B1]
            for shift in range(1, _MAX_NGRAM_LENGTH):
                hashes.append((hashes[-1][:-1] ^ symbols[shift:]) * 0x9E3779B1)
            counts += np.bincount(
                np.concatenate(hashes) >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
            ).astype("f4")
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` has one column per bit. ``code`` (codewords) and ``trust`` (decoding weights) have one row per language.
    Each row of ``trust`` sums to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def nearest(
        self, margins: np.ndarray, min_score_gap: float
    ) -> tuple[str, float, bool]:
        """Decode the bit classifiers' ``margins`` into the nearest language, its score and an ambiguity flag."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins.astype(float))).sum(
            axis=1
        )
        # Codewords differ in about half their bits, so twice the loss difference approximates a typical bit's log odds.
        likelihoods = np.exp(2 * (losses.min() - losses))
        best_score, second_score = np.sort(
            np.append(likelihoods / likelihoods.sum(), 0)
        )[:-3:-1]
        return (
            self.languages[losses.argmin()],
            float(best_score),
            bool(best_score - second_score < min_score_gap),
        )


def train_language_model(
    documents: DataFrame,
    rows_per_language: int = 500,
    max_rows: int = 8000,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``rows_per_language`` rows per language and ``max_rows`` in total.

    Each document contributes its full text and two short excerpts, so the model also handles short texts. Rows with a
    null ``doc_id``, a null language or no letters are ignored.
    """
    letter_table = character_table(np.strings.isalpha)

    def extract_training_features(data: bytes) -> list[bytes]:
        text = decode(data)
        start = zlib.crc32(data) % max(len(text) - max(_EXCERPT_CHARS), 1)
        parts = [text, *(text[start : start + length] for length in _EXCERPT_CHARS)]
        return [
            _encode_sparse(vector)
            for part in parts
            if (vector := extract_ngram_features(part, letter_table)) is not None
        ]

    labels = documents.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    ).dropna()
    label_counts = (
        labels.groupBy("label")
        .agg(group_size())
        .orderBy(F.desc("size"), "label")
        .limit(max_rows)
    )
    labels = labels.join(F.broadcast(label_counts), "label").filter(
        hash_sample_prefilter("doc_id", rows_per_language, F.col("size"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    )
    labels = labels.withColumn("turn", sample_rank).filter(
        F.col("turn") <= rows_per_language
    )
    sample = collect_examples(
        documents,
        labels,
        map_text("text", extract_training_features, "array<binary>"),
        max_rows,
        "turn",
    )
    return _fit_model(
        [
            (row["label"], encoded)
            for row in sample.to_pylist()
            for encoded in row["features"]
        ],
        seed,
    )


def _fit_model(examples: list[tuple[str, bytes]], seed: int) -> LanguageModel:
    languages, class_ids = np.unique(
        [language for language, _ in examples], return_inverse=True
    )
    codewords = build_codewords(len(languages))
    weights = np.zeros((_NUM_FEATURES, codewords.shape[1]), np.float32)
    correct_counts = np.ones(codewords.shape)
    if len(languages) > 1:
        steps = max(_MIN_STEPS, _EPOCHS * len(examples) // _BATCH_SIZE)
        optimiser = Adam({"weights": weights}, _LEARNING_RATE, steps)
        for batch in mini_batches(
            len(examples), _BATCH_SIZE, steps, np.random.default_rng(seed)
        ):
            features = _decode_to_dense([examples[index][1] for index in batch])
            errors = sigmoid(features @ weights) - (codewords[class_ids[batch]] > 0)
            optimiser.step({"weights": features.T @ errors / len(batch)})
        for start in range(0, len(examples), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            margins = (
                _decode_to_dense([encoded for _, encoded in examples[batch]]) @ weights
            )
            np.add.at(
                correct_counts,
                class_ids[batch],
                margins * codewords[class_ids[batch]] > 0,
            )
    return LanguageModel(
        tuple(languages.tolist()),
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def _encode_sparse(vector: np.ndarray) -> bytes:
    indices = np.flatnonzero(vector)
    return np.rec.fromarrays([indices, vector[indices]], dtype=_SPARSE_DTYPE).tobytes()


def _decode_to_dense(vectors: list[bytes]) -> np.ndarray:
    matrix = np.zeros((len(vectors), _NUM_FEATURES), np.float32)
    for row, vector in zip(matrix, vectors):
        entries = np.frombuffer(vector, _SPARSE_DTYPE)
        row[entries["feature"]] = entries["value"]
    return matrix


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.3
) -> DataFrame:
    """Classify each row's full ``text``, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the language that
    sorts first. If the text is null or has no letters, or the model has no languages, the result is ``und`` with score
    0 and is flagged as ambiguous. Duplicate rows are preserved. Does not trigger a shuffle.
    """
    letter_table = character_table(np.strings.isalpha)

    def predict_language(data: bytes) -> tuple[str, float, bool]:
        features = extract_ngram_features(decode(data), letter_table)
        if features is None or not model.languages:
            return UNDETERMINED, 0.0, True
        return model.nearest(features @ model.weights, min_score_gap)

    prediction = map_text(
        "text", predict_language, "lang_pred string, score double, ambiguous boolean"
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )
