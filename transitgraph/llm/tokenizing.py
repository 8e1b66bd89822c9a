"""Tokenize full texts with a ``tokenizers`` file, returning token ids as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from transitgraph.llm.batches import decode, iter_bytes, release_memory, slices_by_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ID_BYTES = 4
_MEMORY_BYTES = 40 << 20
_BYTES_AT_ONCE = 4 << 20
# Upper code point bound for Latin, Greek and Cyrillic letters. None of them composes with a preceding letter.
_ALPHABETS_END = 0x530
_PUNCTUATION = ".,;:!?"

# Pipeline config of a tokenizer that lowercases, drops whitespace and splits letters from other characters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 texts without adding special tokens.

    If the tokenizer's pipeline guarantees that no token depends on context across whitespace, each distinct word is
    encoded once and cached, and plain words are passed directly to the tokenizer's model. This produces the same ids
    several times faster.
    """

    def __init__(self, definition: str) -> None:
        # Import lazily so that the other operators work without this package.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_per_word_encoding(json.loads(definition))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())
        if self._word_by_word:
            self._tokenize = self._tokenizer.model.tokenize
            self._spellings = _pre_tokenized_letter_map(self._tokenizer)
            self._ordinary = re.compile(
                f"([{''.join(map(chr, self._spellings))}]+)([{_PUNCTUATION}]*)"
            )

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in slices_by_bytes(texts, _BYTES_AT_ONCE):
            release_memory()
            if self._word_by_word:
                yield from self._through_words(texts[chunk])
            else:
                yield from (
                    self._encode(decode(text)) for text in iter_bytes(texts[chunk])
                )

    def _through_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        _, offsets, data = ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)[
            word_lists.offsets.to_numpy()
        ]
        return [
            data[start:stop].to_pybytes()
            for start, stop in pairwise(text_offsets.tolist())
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache never evicts, since frequent words appear early."""
        positions = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        new_ids = pa.array(
            [self._encode_word(decode(word)) for word in new_words.to_numpy(False)],
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_word(self, word: str) -> bytes:
        if not (match := self._ordinary.fullmatch(word)):
            return self._encode(word)
        letters, punctuation = match.groups()
        tokens = self._tokenize(letters.translate(self._spellings))
        return pack_ids(
            [
                token.id
                for token in (
                    tokens + self._tokenize(punctuation) if punctuation else tokens
                )
            ]
        )

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pre_tokenized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that is still alphabetic after normalization to its pre-tokenized form, keyed by code point."""
    letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
    normalized = {
        ord(letter): tokenizer.normalizer.normalize_str(letter) for letter in letters
    }
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        code_point: pre_tokenize(text)[0][0]
        for code_point, text in normalized.items()
        if text.isalpha()
    }


def _supports_per_word_encoding(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Return a function that gets the worker process's encoder. Only the driver needs access to the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
