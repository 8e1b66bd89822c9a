"""Detect secrets in text using three base regex patterns, and by decoding and parsing base64 or hex data.

A decoded candidate is reported only if it is a well-formed private key or signed token, so checksums, images and
other encoded data produce no findings beyond base-pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from transitgraph.llm.batches import decode, map_text
from transitgraph.llm.key_formats import (
    max_key_length,
    decode_base64,
    is_signed_jwt,
    detect_private_key,
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}

# Encoded data is a long run of base64 characters that may span line breaks, including escaped ones in JSON strings.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_BASE64_CHARS = re.compile(r"(?<!\\)[A-Za-z0-9+/_-]+")
_ENCODED = re.compile(
    rf"(?<!\\)[A-Za-z0-9+/_-]{{32,}}+(?:{_LINE_BREAK}(?!-----)[A-Za-z0-9+/_-]++)*+={{0,2}}"
)
_HEX = re.compile("(?:0[xX])?((?:[0-9a-fA-F]{2}){16,}+)")
_JWT = re.compile(r"(?a)(?<![\w-])(?=((e[wy][\w-]{10,}+)\.([\w-]++)\.([\w-]{32,}+)))")
# Maps every base64 character to "x", so that a plain substring search finds long runs of them.
_BASE64_MASK_TABLE = bytes(
    ord("x" if _BASE64_CHARS.fullmatch(chr(byte)) else " ") for byte in range(256)
)
# Base64 and hex prefixes of DER sequences and OpenSSH keys.
_KEY_PREFIXES = ("M", "b3Bl", "30", "6f70", "6F70", "0x", "0X")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(text: str) -> list[Span]:
    """Return all findings sorted by start offset. On ties, base kinds come first, in ``BASE_PATTERNS`` order."""
    base_spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*base_spans, *_find_validated_secrets(text)], key=lambda span: span.start
    )


def _find_validated_secrets(text: str) -> Iterator[Span]:
    """Yield signed tokens and private keys, recursing into nested base64. Each level shrinks the input by a quarter."""
    if b"x" * 32 not in text.encode().translate(_BASE64_MASK_TABLE):
        return
    for match in _JWT.finditer(text):
        if is_signed_jwt(*match.group(2, 3, 4)):
            yield Span("signed_token", *match.span(1))
    for match in _ENCODED.finditer(text):
        lines = list(_BASE64_CHARS.finditer(text, *match.span()))
        encoded = "".join(line[0] for line in lines)
        key_spans = list(_find_encoded_keys(lines, encoded, match.end()))
        yield from key_spans
        if not key_spans and any(
            _find_validated_secrets(decode(_decode_base64_prefix(encoded)))
        ):
            yield Span("wrapped_secret", *match.span())


def _find_encoded_keys(
    lines: list[re.Match], encoded: str, padded_end: int
) -> Iterator[Span]:
    """Yield the keys in an encoded block. A key starts at a line boundary, and its length fields determine its end."""
    offset = key_end = 0
    for idx, line in enumerate(lines):
        if (
            offset >= key_end
            and line[0].startswith(_KEY_PREFIXES)
            and (key := _parse_leading_key(encoded, offset))
        ):
            kind, length = key
            key_end = offset + length
            yield Span(
                kind,
                line.start(),
                (
                    padded_end
                    if key_end == len(encoded)
                    else _end_offset(lines, idx, length)
                ),
            )
        offset += len(line[0])


def _parse_leading_key(encoded: str, start: int) -> tuple[str, int] | None:
    """Return the kind and encoded length of the key at ``start``, or None if there is no key."""
    hex_match = _HEX.match(encoded, start, start + 34)
    header = (
        bytes.fromhex(hex_match[1])
        if hex_match
        else _decode_base64_prefix(encoded[start : start + 32])
    )
    # Bound decoding by the length declared in the header to keep the per-line cost low for large blobs.
    stop = start + 2 * max_key_length(header) + 2
    if hex_match and (match := _HEX.match(encoded, start, stop)):
        key = detect_private_key(bytes.fromhex(match[1]))
        return key and (key[0], match.start(1) - start + 2 * key[1])
    key = detect_private_key(_decode_base64_prefix(encoded[start:stop]))
    return key and (key[0], -(-4 * key[1] // 3))


def _decode_base64_prefix(encoded: str) -> bytes:
    """Decode base64 that may be truncated at any position."""
    return decode_base64(encoded[:-1] if len(encoded) % 4 == 1 else encoded)


def _end_offset(lines: list[re.Match], line_idx: int, length: int) -> int:
    """Return the text offset after ``length`` encoded characters, counting from the start of line ``line_idx``."""
    while length > len(lines[line_idx][0]):
        length -= len(lines[line_idx][0])
        line_idx += 1
    return lines[line_idx].start() + length


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Scan ``text`` and add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points and the end is exclusive. A base finding spans the full regex match, and findings of
    different kinds may overlap. Null or empty text has no findings. Duplicate rows are preserved, and empty input
    yields empty output. Text is never truncated. No shuffle is required.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"
    return documents.withColumn(
        "secrets", map_text("text", lambda data: find_secrets(decode(data)), schema)
    )
