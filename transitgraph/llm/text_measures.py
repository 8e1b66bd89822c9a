"""Compute the metrics used by the quality rules in a single pass over each document's full text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from transitgraph.llm.batches import map_text_batches
from transitgraph.llm.word_ids import (
    NOT_BLANK,
    EncodedWords,
    coverage_mask,
    number_words,
)

REPEAT_WINDOW = 5
MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text holds twice or more, the first time included",
    "n_doubled_words": "words that equal the word before",
    "n_letter_words": "words with a letter; any character beyond ASCII counts as one",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_garbled": "control characters other than white space, and replacement characters",
    "n_lines": "lines with a word, between line feeds",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

_BYTES_AT_ONCE = 1 << 18
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦", "▪"))
_ELLIPSES = (b"...", "…".encode())
_REPLACEMENT = "�".encode()
_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "controls": bytes(byte for byte in [*range(32), 127] if NOT_BLANK[byte]),
    # Whitespace and UTF-8 continuation bytes.
    "no_word_char": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_OTHER_BYTES = {
    name: bytes(range(256)).translate(None, counted)
    for name, counted in _COUNTED_BYTES.items()
}
_LETTERS = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])


def measure_text(column: str) -> Column:
    """Return a struct of all ``MEASURES`` for a text column. Every metric is 0 for null text."""
    return map_text_batches(
        column,
        _measure_batch,
        ", ".join(f"{name} long" for name in MEASURES),
        _BYTES_AT_ONCE,
    )


def _measure_batch(texts: Sequence[bytes]) -> pa.StructArray:
    metrics = (
        _count_words(number_words(texts))
        | _count_characters(texts)
        | _count_lines(texts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], pa.int64()) for name in MEASURES], list(MEASURES)
    )


def _count_characters(texts: Sequence[bytes]) -> dict[str, list[int]]:
    counts = {
        name: [len(text.translate(None, excluded)) for text in texts]
        for name, excluded in _OTHER_BYTES.items()
    }
    return counts | {
        "word_chars": [
            len(text) - count for text, count in zip(texts, counts["no_word_char"])
        ],
        "n_garbled": [
            text.count(_REPLACEMENT) + count
            for text, count in zip(texts, counts["controls"])
        ],
    }


def _count_lines(texts: Sequence[bytes]) -> dict[str, list[int]]:
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_bullet_lines": [
            sum(line.strip().startswith(_BULLETS) for line in lines)
            for lines in lines_per_doc
        ],
        "n_ellipsis_lines": [
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
            for lines in lines_per_doc
        ],
    }


def _count_words(words: EncodedWords) -> dict[str, np.ndarray]:
    doc_indices = words.owners
    masks = {
        "n_repeat_words": _in_repeated_window(words),
        "n_doubled_words": (np.diff(words.ids, prepend=-1) == 0)
        & (np.diff(doc_indices, prepend=-1) == 0),
        "n_letter_words": np.logical_or.reduceat(
            _LETTERS.take(words.data), words.starts
        ),
    }
    counts = {
        name: np.bincount(doc_indices[mask], minlength=len(words.counts))
        for name, mask in masks.items()
    }
    return counts | {"n_words": words.counts}


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Flag words in repeated n-grams. Extends n-grams word by word and prunes unique ones, avoiding hash collisions."""
    doc_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + REPEAT_WINDOW <= words.bounds[doc_indices + 1]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        ngram_ids = (
            pa.array(extended_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return coverage_mask(len(doc_indices), starts, starts + REPEAT_WINDOW)
