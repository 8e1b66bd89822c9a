"""Vectorized 64-bit hashing of words and word n-grams, with no per-word Python loop."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SEGMENT_CHARS = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han character blocks.
_UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_UNSPACED_BOUNDS = (np.array(_UNSPACED_RANGES) + [0, 1]).ravel()
_UNSPACED = re.compile(
    f"[{''.join(f'{chr(first)}-{chr(last)}' for first, last in _UNSPACED_RANGES)}]"
)


class Words(NamedTuple):
    """The word hashes of a text, with each word's start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def character_table(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lookup table of a NumPy string predicate, such as ``np.strings.isalpha``, over all code points."""
    return predicate(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def lower_case(text: str) -> str:
    """Lowercase ``text`` with a length-preserving, context-independent mapping."""
    return text.replace("İ", "i").lower().replace("ς", "σ")


def split_words(text: str) -> list[str]:
    """Split on whitespace. In scripts written without spaces, each character is a separate word."""
    return _UNSPACED.sub(r" \g<0> ", text).split()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams]
    for shift in range(1, ngram_size):
        combined = combined * _HASH_BASE + hashes[shift : shift + num_ngrams]
    return mix64(combined)


def pair_hashes(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Return one hash for each pair of words ``distance`` positions apart. The distance is not part of the hash."""
    return mix64(hashes[:-distance] * _HASH_BASE + hashes[distance:])


class WordHasher:
    """Finds and hashes runs of ``alphabet`` characters in lowercased text, one bounded-size segment at a time.

    In scripts written without spaces, each ``alphabet`` character is a separate word.
    """

    def __init__(self, alphabet: np.ndarray) -> None:
        self._alphabet = alphabet
        self._powers = np.cumprod(np.full(SEGMENT_CHARS, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(SEGMENT_CHARS, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, text: str) -> Words:
        segments, offset = [], 0
        while True:
            words = self._segment(text[offset : offset + SEGMENT_CHARS], offset)
            end = offset + SEGMENT_CHARS
            if end >= len(text):
                return (
                    Words(*map(np.concatenate, zip(*segments, words)))
                    if segments
                    else words
                )
            # Defer a possibly truncated last word to the next segment, unless it fills this entire segment.
            if len(words.ends) and words.ends[-1] == end and words.starts[-1] > offset:
                end, words = int(words.starts[-1]), Words(
                    *(column[:-1] for column in words)
                )
            segments.append(words)
            offset = end

    def _segment(self, text: str, offset: int) -> Words:
        """Compute each word's polynomial hash as a difference of prefix sums, rescaled to the word's start."""
        char_codes = code_points(lower_case(text))
        in_word = np.zeros(len(char_codes) + 2, bool)
        self._alphabet.take(char_codes, out=in_word[1:-1], mode="clip")
        is_boundary = in_word[1:] != in_word[:-1]
        if char_codes.max(initial=0) >= _UNSPACED_BOUNDS[0]:
            is_unspaced = (
                _UNSPACED_BOUNDS.searchsorted(char_codes, side="right") % 2 == 1
            )
            is_boundary[1:] |= is_unspaced
            is_boundary[:-1] |= is_unspaced
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[in_word[1:][boundaries]]
        ends = boundaries[in_word[boundaries]]
        prefix_sums = np.zeros(len(char_codes) + 1, np.uint64)
        np.cumsum(
            (char_codes + 1) * self._powers[: len(char_codes)], out=prefix_sums[1:]
        )
        hashes = mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
        return Words(hashes, starts + offset, ends + offset)
