"""Detect private keys and signed JWTs by validating their structure."""

import base64
import json
import re
from typing import NamedTuple

# DER tags and the one-letter type codes used for them in the structure patterns below.
_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_DER_TAG_CODES = {_INTEGER: "i", _OCTETS: "o", _OID: "d", _SEQUENCE: "s"}
_CONSTRUCTED, _CONTEXT = 0x20, 0x80
_MAX_DER_DEPTH = 8

# Fields of each key's outer sequence: v = version, a = algorithm, c = optional field.
_KEY_STRUCTURE_PATTERNS = {
    "rsa_key": "v[iv]{8}s?",  # RFC 8017
    "dsa_key": "v[iv]{5}",
    "ec_key": "voc{0,2}",  # RFC 5915
    "pkcs8_key": "vaoc{0,2}",  # RFC 5958
    "encrypted_key": "eo",  # RFC 5958
}
# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 arcs.
_ENCRYPTION_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for the algorithms in RFC 7518 and RFC 8037.
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{f"{padding}S{bits}": _RSA_SIZES for padding in "RP" for bits in (256, 384, 512)},
}


class PrivateKeyInfo(NamedTuple):
    """The ``kind`` of a private key and its ``size`` in bytes."""

    kind: str
    size: int


class _Element(NamedTuple):
    tag: int
    content: bytes
    children: list["_Element"]
    end: int


def detect_private_key(data: bytes) -> PrivateKeyInfo | None:
    """Return the kind and size of the private key at the start of ``data``, or None.

    Public keys and certificates are not secrets, so they are not reported.
    """
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except ValueError:
        return None


def is_signed_jwt(header: str, payload: str, signature: str) -> bool:
    """Check that three base64url parts form a JWT whose signature size matches its algorithm."""
    try:
        header_fields = json.loads(decode_base64(header))
        decode_base64(payload)
        return len(decode_base64(signature)) in _SIGNATURE_SIZES[header_fields["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded base64 in the standard or URL-safe alphabet."""
    return base64.urlsafe_b64decode(encoded + "=" * (-len(encoded) % 4))


def _parse_der_key(data: bytes) -> PrivateKeyInfo | None:
    root = _parse_der_element(data, 0, 0)
    type_codes = (
        "".join(map(_get_type_code, root.children)) if root.tag == _SEQUENCE else ""
    )
    kinds = (
        kind
        for kind, pattern in _KEY_STRUCTURE_PATTERNS.items()
        if re.fullmatch(pattern, type_codes)
    )
    return next((PrivateKeyInfo(kind, root.end) for kind in kinds), None)


def _parse_der_element(data: bytes, start: int, depth: int) -> _Element:
    """Parse the DER element at ``start``. Any children must exactly fill its declared length."""
    tag, length = _read_bytes(data, start, 2)
    start += 2
    if length == 0x80 or depth > _MAX_DER_DEPTH:
        raise ValueError("not DER")
    if length > 0x80:
        length_bytes = _read_bytes(data, start, length - 0x80)
        start = start + len(length_bytes)
        length = int.from_bytes(length_bytes)
    content = _read_bytes(data, start, length)
    children = []
    offset = 0
    while tag & _CONSTRUCTED and offset < length:
        children.append(_parse_der_element(content, offset, depth + 1))
        offset = children[-1].end
    return _Element(tag, content, children, start + length)


def _get_type_code(element: _Element) -> str:
    if element.tag == _INTEGER and element.content in (b"\0", b"\1"):
        return "v"
    if (
        element.tag == _SEQUENCE
        and element.children
        and element.children[0].tag == _OID
    ):
        return (
            "e"
            if element.children[0].content.startswith(_ENCRYPTION_OID_PREFIXES)
            else "a"
        )
    return "c" if element.tag & _CONTEXT else _DER_TAG_CODES.get(element.tag, "?")


def _parse_openssh_key(data: bytes) -> PrivateKeyInfo | None:
    offset = len(OPENSSH_MAGIC)

    def read_uint32() -> int:
        nonlocal offset
        offset += 4
        return int.from_bytes(_read_bytes(data, offset - 4, 4))

    def read_field() -> bytes:
        nonlocal offset
        size = read_uint32()
        offset += size
        return _read_bytes(data, offset - size, size)

    cipher, _kdf_name, _kdf_options = read_field(), read_field(), read_field()
    public_keys = [read_field() for _ in range(read_uint32())]
    private_section = read_field()
    # An unencrypted private section starts with two identical check integers.
    check_passed = cipher != b"none" or private_section[:4] == private_section[4:8]
    is_aligned = private_section and len(private_section) % 8 == 0
    return (
        PrivateKeyInfo("openssh_key", offset)
        if public_keys and is_aligned and check_passed
        else None
    )


def _read_bytes(data: bytes, start: int, size: int) -> bytes:
    if start + size > len(data):
        raise ValueError("a length runs past the end")
    return data[start : start + size]
