"""Secrets in texts: known shapes by pattern, and encoded keys and tokens by their structure.

Assignments to secret-sounding names, cloud access ids and long hexadecimal strings are
reported by shape alone. Long base64 or hexadecimal runs are only candidates: they are
decoded, and reported when they parse as a private key encoding (nested lengths that add
up, or a key file's own header) or as a signed token whose header names an algorithm.
Armoured keys are read across line breaks, also where a JSON or source string escapes them;
one whose header lines say that it is encrypted has no structure to parse and counts as it is.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "signed_token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_MIN_VALUE, _MIN_ACCESS, _MIN_HEX, _MIN_ENCODED = 8, 16, 32, 40

_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_ANY = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){32,}(?![0-9A-Za-z])")
#: What may stand between the characters of an armoured key: white space, line breaks and padding
#: written as escapes, escaped slashes' backslashes, and the seam of two joined string literals.
_SEAM = r"""\s|\\+(?:[nrt]|u000[aAdD]|u003[dD]|(?=/))|["'`]\s*+(?:[+.,\\]\s*+)?["'`]"""
_ARMOUR = re.compile(rf"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
                     rf"((?:(?:{_SEAM})++[A-Za-z][A-Za-z0-9-]*+:(?:[^\r\n\\-]|-(?!----))*+)*+)"
                     rf"((?:[A-Za-z0-9+/=]|{_SEAM})++)-----END \1-----")
_ENCRYPTED = re.compile(r"Proc-Type:\s*4,\s*ENCRYPTED")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")


def _marks(members: str) -> bytes:
    """A byte table that turns members of a class into ``x`` and all else into a space."""
    inside = frozenset(members.encode())
    return bytes(120 if b in inside else 32 for b in range(256))


_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_MARKS = _marks("0123456789abcdef")
_ENCODED_MARKS = _marks("0123456789+/_-" + _LETTERS)
_HEX_RUN, _ENCODED_RUN = b"x" * _MIN_HEX, b"x" * _MIN_ENCODED


def _values(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values, or None unless lengths fill ``data`` exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: RSA, EC, PKCS#8, encrypted PKCS#8 or an OpenSSH key file."""
    if data.startswith(b"openssh-key-v1\0"):
        return len(data) > 40
    outer = _values(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = _values(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [t for t, _ in parts]
    if tags == [_SEQUENCE, _OCTETS]:
        inner = _values(parts[0][1])
        return bool(inner) and inner[0][0] == 0x06 and len(parts[1][1]) >= 32
    if tags[0] != _INTEGER or len(parts[0][1]) != 1:
        return False
    if len(tags) >= 9 and set(tags[:9]) == {_INTEGER}:
        return True
    if tags[1] == _OCTETS:
        return len(parts[1][1]) >= 16
    return tags[1:3] == [_SEQUENCE, _OCTETS] and bool(_values(parts[1][1])) and bool(_values(parts[2][1]))


def _decoded(run: str) -> bytes:
    plain = re.sub(r"\s|=", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_header(run: str) -> bool:
    """Whether a base64 run decodes to a JSON object that names a signing algorithm."""
    data = _decoded(run)
    if not data.startswith(b"{"):
        return False
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _is_armoured_key(headers: str, body: str) -> bool:
    """Whether the body parses as a private key, or the headers say that it is an encrypted one."""
    data = _decoded(re.sub(_SEAM, "", body))
    return is_private_key(data) or len(data) >= 16 and bool(_ENCRYPTED.search(headers))


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    keys = [m.span() for m in _ARMOUR.finditer(text) if _is_armoured_key(m[2], m[3])]
    yield from ((a, b, "key") for a, b in keys)
    inside = lambda m: any(a <= m.start() and m.end() <= b for a, b in keys)
    for m in _SIGNED.finditer(text):
        if is_signed_header(m[1]):
            yield *m.span(), "signed_token"
    for m in _ENCODED.finditer(text):
        if is_private_key(_decoded(m[0])) and not inside(m):
            yield *m.span(), "key"
    for m in _HEX_ANY.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            yield *m.span(), "key"


def find_secrets(data: bytes | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in a UTF-8 text, in characters, in listing order.

    Cheap byte searches decide which patterns have to run at all.
    """
    if not data:
        return []
    lower = data.lower()
    named = any(n in lower for n in _NAMES)
    access = b"AKIA" in data
    hexes = _HEX_RUN in data.translate(_HEX_MARKS)
    encoded = _ENCODED_RUN in data.translate(_ENCODED_MARKS) or b"PRIVATE KEY-----" in data or b"eyJ" in data
    if not (named or access or hexes or encoded):
        return []
    text, found = data.decode(), []
    if named:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_VALUE]
    if access:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= _MIN_ACCESS]
    if hexes:
        found += [(*m.span(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= _MIN_HEX]
    if encoded:
        found += set(_confirmed(text))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                      T.StructField("kind", T.StringType())])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: start, end (exclusive) and kind of each secret, in characters.

    A null or empty text has an empty list. Repeated rows get a list each; an input column
    named like the result is replaced. One pass, no shuffle.
    """
    added = T.StructType([T.StructField("secrets", T.ArrayType(_SPAN))])

    def start():
        return lambda texts: ([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)] for t in texts],)

    return map_texts(docs, text, added, start)


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``[secret]``."""
    if not text or not spans:
        return text
    out, at, open_until = [], 0, -1
    for a, b, _ in sorted(spans):
        if a >= open_until:
            out += [text[at:a], "[secret]"]
        at = open_until = max(open_until, b)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its text column replaced by ``[secret]``; other columns stay.

    Null and empty texts, and texts without secrets, stay as they are.
    """
    added = T.StructType([T.StructField("_redacted_text", T.StringType())])

    def start():
        return lambda texts: ([t if t is None else redact(t.decode(), find_secrets(t)) for t in texts],)

    found = map_texts(docs, text, added, start)
    return found.select(*(F.col("_redacted_text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
