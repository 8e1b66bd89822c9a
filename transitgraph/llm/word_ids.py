"""Split a batch of UTF-8 texts into words and dictionary-encode them, giving each distinct word a unique id."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An alphabet is a boolean lookup table of the bytes that belong to words. It must exclude line feeds.
NOT_BLANK = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_LINE_FEED = np.arange(256) != ord("\n")
NOT_ASCII_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored in ``data`` at ``offsets`` with a line feed after each text.

    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``. Word ``w`` spans the bytes from ``starts[w]``
    to ``ends[w]`` and has index ``ids[w]`` in ``vocabulary``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def number_words(
    texts: Sequence[bytes], alphabet: np.ndarray = NOT_BLANK
) -> EncodedWords:
    """Dictionary-encode the words of each text, where a word is a maximal run of ``alphabet`` bytes."""
    data, offsets = _concat_texts(texts)
    return _dictionary_encode(
        data, offsets, np.flatnonzero(np.diff(alphabet.take(data), prepend=False))
    )


def number_characters(texts: Sequence[bytes]) -> EncodedWords:
    """Dictionary-encode each text, treating every code point as a separate word, including whitespace."""
    data, offsets = _concat_texts(texts)
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    spans = np.column_stack([char_starts[:-1], char_starts[1:]])
    return _dictionary_encode(
        data, offsets, spans[~np.isin(char_starts[:-1], offsets - 1)].ravel()
    )


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def _dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> EncodedWords:
    starts, ends = boundaries[::2], boundaries[1::2]
    # Using the boundaries as Arrow offsets gives a zero-copy array of alternating separators and words.
    buffers = [None, pa.py_buffer(np.r_[0, boundaries]), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries), buffers)
    encoded = segments.take(np.arange(1, len(boundaries), 2)).dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return EncodedWords(
        data,
        offsets,
        starts.searchsorted(offsets),
        starts,
        ends,
        ids,
        encoded.dictionary,
    )


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions covered by any span from ``starts`` to ``ends``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return deltas.cumsum()[:length] > 0
