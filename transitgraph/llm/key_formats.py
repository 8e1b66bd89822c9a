"""Detect private keys and signed tokens by their structure. Public keys and certificates are not treated as secrets."""

from __future__ import annotations

import base64
import binascii
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Several times the size of the largest key OpenSSH generates (16,384-bit RSA).
_OPENSSH_MAX_BYTES = 1 << 16
# Valid signature lengths in bytes for each JWT header algorithm (RFC 7518, RFC 8037 and RFC 8812).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}
_RSA_SIGNATURE_BYTES = range(128, 2049, 64)


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def max_key_length(prefix: bytes) -> int:
    """Return the maximum byte length of a key given its first 16 bytes, or 0 if they cannot start a key."""
    if prefix.startswith(_OPENSSH_MAGIC):
        return _OPENSSH_MAX_BYTES
    if len(prefix) < 8 or prefix[0] != _SEQUENCE or prefix[1] > 0x83:
        return 0
    header_len = 2 + max(prefix[1] - 0x80, 0)
    return (
        header_len + (int.from_bytes(prefix[2:header_len]) or prefix[1])
        if prefix[header_len] in (_INTEGER, _SEQUENCE)
        else 0
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None if there is none."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_key_length(data)
        tag, content, end = _parse_der_element(data, 0)
        key_type = (
            _classify_der_key(_parse_der_children(content))
            if tag == _SEQUENCE
            else None
        )
        return (key_type, end) if key_type else None
    except ValueError:
        return None


def is_signed_jwt(header: str, claims: str, signature: str) -> bool:
    """Return whether the segments form a JWT whose signature length matches the algorithm in its header."""
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    if not isinstance(algorithm, str) or not decode_base64(claims):
        return False
    is_rsa = re.fullmatch("[RP]S(256|384|512)", algorithm)
    return len(decode_base64(signature)) in (
        _RSA_SIGNATURE_BYTES if is_rsa else _SIGNATURE_BYTES.get(algorithm, ())
    )


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("a length reaches beyond what encloses it")
    return data[offset : offset + length], offset + length


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length & 0x80:
        length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
        length = int.from_bytes(length_bytes)
        if length < 0x80 or not length_bytes[0]:
            raise ValueError("a length is not in its shortest form")
    return tag, *_read_bytes(data, offset, length)


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Return the tag and content of each child element. Raise ValueError if lengths are inconsistent at any depth."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested more deeply than any key")
    children, offset = [], 0
    while offset < len(content):
        tag, child_content, offset = _parse_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_children(child_content, depth + 1)
        children.append((tag, child_content))
    return children


def _classify_der_key(fields: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, first_prime, second_prime = map(
            int.from_bytes, values[:6]
        )
        prime_product = first_prime * second_prime
        return (
            "rsa_key"
            if version <= 1 and prime_product > 1 and modulus % prime_product == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        version, prime, order = map(int.from_bytes, values[:3])
        return (
            "dsa_key"
            if version == 0 and order.bit_length() >= 160 and prime % order == 1
            else None
        )
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec_key" if values[0] == b"\1" and 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key"
            if values[0] in (b"\0", b"\1")
            and _read_oid(values[1])
            and len(values[2]) >= 16
            else None
        )
    if tags[:2] == [_INTEGER, _SEQUENCE]:
        return "pkcs12_store" if values[0] == b"\3" and _read_oid(values[1]) else None
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _read_oid(values[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    return None


def _read_oid(content: bytes) -> bytes:
    """Return the OID at the start of a sequence, or empty bytes if the first element is not an OID."""
    tag, value, _ = _parse_der_element(content, 0)
    return value if tag == _OID else b""


def _openssh_key_length(data: bytes) -> int:
    """Return the key's byte length by parsing its fields: cipher, KDF, KDF options, public key and private section."""

    def read_length_prefixed(buffer: bytes, start: int) -> tuple[bytes, int]:
        length_bytes, start = _read_bytes(buffer, start, 4)
        return _read_bytes(buffer, start, int.from_bytes(length_bytes))

    cipher, offset = read_length_prefixed(data, len(_OPENSSH_MAGIC))
    for _ in range(2):
        _, offset = read_length_prefixed(data, offset)
    key_count, offset = _read_bytes(data, offset, 4)
    public, offset = read_length_prefixed(data, offset)
    private, offset = read_length_prefixed(data, offset)
    key_type, _ = read_length_prefixed(public, 0)
    # An unencrypted private section starts with two identical check integers, followed by the key type.
    is_consistent = cipher != b"none" or (
        private[:4] == private[4:8] and read_length_prefixed(private, 8)[0] == key_type
    )
    if (
        int.from_bytes(key_count) != 1
        or not key_type
        or not private
        or len(private) % 8
        or not is_consistent
    ):
        raise ValueError("the parts of the key do not agree")
    return offset
