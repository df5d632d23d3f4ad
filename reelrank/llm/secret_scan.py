"""Secrets in texts: pattern matches, and encoded keys confirmed by their structure.

Three patterns (assigned passwords and tokens, cloud access ids, long hex
strings) are reported as found. Anything base64 or hex encoded is a candidate
only: it is decoded and reported when what comes out is built like a secret,
that is, a DER private key whose nested lengths add up, an OpenSSH key
container, a text with such a key in PEM armour, or a signed token whose header
names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGN, MIN_ACCESS = 12, 18

SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
# Line breaks in PEM armour may be escaped, as they are in JSON strings. Header lines may precede the key.
ARMOUR = re.compile(
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:\s|\\+[nrt])*+(?:[A-Z][A-Za-z-]*:[^\r\n\\]*+(?:[\r\n]|\\+[nrt])++)*+)"
    r"([A-Za-z0-9+/=\s\\]+)-----END \1-----"
)
# The header of a key encrypted as a whole: its cipher and initial vector.
CIPHER = re.compile(r"DEK-Info: *[A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})(?![0-9A-Fa-f])")
# What the names of password-based encryption schemes start with, as DER object identifiers.
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
BREAKS = re.compile(r"\\+[nrt]|\\+|\s+")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{60,}={0,2}(?![A-Za-z0-9+/=])")
HEX_ANY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){44,}(?![0-9A-Fa-f])")

# Order of kinds that start at the same place.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "private_key")

# One linear-time pass tells which texts can hold any of the above.
ANY = (
    r"(?i:passw(?:or)?d|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]|[0-9a-f]{16}|eyJ[A-Za-z0-9_-]+\."
    r"|-----BEGIN |[A-Za-z0-9+/]{60}|[0-9A-Fa-f]{88}"
)


def _der(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag and content range of the DER value at ``at``, if its length fits."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at : at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= end else None


def is_private_key(data: bytes) -> bool:
    """DER private keys (PKCS#1, PKCS#8, SEC1, DSA) and OpenSSH key containers.

    A DER key is one sequence that fills the data and holds a small version
    number and then values whose lengths add up exactly: an algorithm and an
    octet string, an octet string, or the integers of an RSA or DSA key (nine
    and six with the version). An encrypted PKCS#8 key has no version, but an
    algorithm that encrypts with a password, and an octet string.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    top = _der(data, 0, len(data))
    if top is None or top[0] != 0x30 or top[2] != len(data):
        return False
    if _is_encrypted_key(data, top):
        return True
    tags, at = [], top[1]
    while at < top[2]:
        value = _der(data, at, top[2])
        if value is None:
            return False
        if not tags and (value[0] != 0x02 or value[2] - value[1] != 1 or data[value[1]] > 1):
            return False
        tags.append(value[0])
        at = value[2]
    return tags[1:3] == [0x30, 0x04] or tags[1:2] == [0x04] or tags in ([0x02] * 9, [0x02] * 6)


def _is_encrypted_key(data: bytes, top: tuple[int, int, int]) -> bool:
    scheme = _der(data, top[1], top[2])
    if scheme is None or scheme[0] != 0x30:
        return False
    name = _der(data, scheme[1], scheme[2])
    if name is None or name[0] != 0x06 or not data[name[1] : name[2]].startswith(PASSWORD_SCHEMES):
        return False
    sealed = _der(data, scheme[2], top[2])
    return sealed is not None and sealed[0] == 0x04 and sealed[2] == top[2]


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts are base64url JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _decoded(candidate: str) -> bytes:
    try:
        return base64.b64decode(BREAKS.sub("", candidate), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _is_sealed(headers: str, body: bytes) -> bool:
    """Whether the headers name a cipher, and the key is whole blocks of it."""
    cipher = CIPHER.search(headers)
    return cipher is not None and len(body) > 0 and len(body) % (len(cipher[1]) // 2) == 0


def _armoured(text: str) -> list[tuple[int, int]]:
    found = ((m, _decoded(m[3])) for m in ARMOUR.finditer(text))
    return [m.span() for m, body in found if is_private_key(body) or _is_sealed(m[2], body)]


def _holds_key(data: bytes) -> bool:
    """Whether decoded data is a private key, or a text that has one in PEM armour."""
    return is_private_key(data) or (b"-----BEGIN " in data and bool(_armoured(data.decode("latin-1"))))


def find(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in code points, by start and then kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    armoured = _armoured(text)
    spans += [("private_key", *s) for s in armoured]
    bare = [m.span() for m in ENCODED.finditer(text) if _holds_key(_decoded(m[0]))]
    bare += [m.span() for m in HEX_ANY.finditer(text) if _holds_key(bytes.fromhex(m[0]))]
    spans += [("private_key", a, b) for a, b in bare if not any(c <= a and b <= d for c, d in armoured)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: (key, spans), an array of (kind, start, end) in code points.

    A null text counts as an empty one and has no spans. Spans of different
    kinds may overlap.
    """

    def run(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            maybe = pc.fill_null(pc.match_substring_regex(batch.column(1), ANY), False)
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py())] if m.as_py() else []
                for t, m in zip(batch.column(1), maybe)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    id_type = documents.schema[key].dataType.simpleString()
    return (
        documents.select(F.col(key), F.col(text))
        .mapInArrow(run, f"id {id_type}, spans array<struct<kind:string,start:long,end:long>>")
        .withColumnRenamed("id", key)
    )


def mask(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``[kind]``.

    Overlapping spans become one, named after the first. A null text stays null.
    """

    def hide(value: str) -> str:
        parts, at = [], 0
        for kind, start, end in find(value):
            if start >= at:
                parts += [value[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    place = documents.columns.index(text)

    def run(batches):
        for batch in batches:
            column = batch.column(place)
            maybe = pc.fill_null(pc.match_substring_regex(column, ANY), False)
            clean = pa.array([hide(t.as_py()) if m.as_py() else t.as_py() for t, m in zip(column, maybe)], column.type)
            yield pa.RecordBatch.from_arrays(
                [clean if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema
            )

    return documents.mapInArrow(run, documents.schema)

