"""Secret scan: pattern matches, and encoded keys and tokens confirmed by their structure.

Plain kinds are found by pattern alone:

* ``assign``: a name such as ``password`` or ``api_key`` with an assigned value;
* ``access``: a cloud access key id;
* ``hex``: a long run of lower-case hexadecimal digits.

Structured kinds start from long base64 or hexadecimal candidates that are decoded and
parsed before they are reported. Keys may be wrapped over indented lines, with real line
breaks or written ones (``\\n``), and are reported from their first to their last character:

* ``der``: a private key in ASN.1 DER, whose nested lengths fill the decoded bytes exactly;
* ``ssh``: a private key in OpenSSH's own format, a chain of length-prefixed fields;
* ``jwt``: a signed token whose header is a JSON object that names its algorithm.

Certificates and public keys are built from the same parts in another order and are not reported.

Spans are code-point positions in the text, end exclusive. NULL or empty text has none.
Repeated rows are scanned one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import binascii
import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from nextbrand.llm.textbytes import map_texts

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Line breaks inside a key, real or written, with the blanks around them.
_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_DER_TAGS = (0x02, 0x03, 0x04, 0x06, 0x30, 0xA0, 0xA1)
_OPENSSH = b"openssh-key-v1\0"
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

Span = tuple[int, int, str]


@dataclass(frozen=True)
class Encoding:
    """How keys are written: where one may start, one line of it, and its decoder."""

    start: re.Pattern[str]
    line: re.Pattern[str]
    decode: Callable[[str], bytes]
    chars_per_byte: float
    least_chars: int


# Bytes of the longest private key; RSA keys of 16,384 bits have under 10,000.
LONGEST_KEY = 1 << 15

# Keys start with a DER sequence or "openssh".
ENCODINGS = (
    Encoding(
        re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/]))(?:M[A-P]|b3BlbnNzaC)[A-Za-z0-9+/]{12}"),
        re.compile(rf"([A-Za-z0-9+/]+={{0,2}})(?:{_BREAK}(?=[A-Za-z0-9+/]))?"),
        lambda raw: base64.b64decode(raw.rstrip("=") + "=" * (-len(raw.rstrip("=")) % 4)),
        4 / 3,
        40,
    ),
    Encoding(
        re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]737368)[0-9A-Fa-f]{12}"),
        re.compile(rf"([0-9A-Fa-f]+)(?:{_BREAK}(?=[0-9A-Fa-f]))?"),
        lambda raw: bytes.fromhex(raw[: len(raw) // 2 * 2]),
        2,
        24,
    ),
)


def _der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """(content start, content end) of the DER element at ``at``, None if it does not fit."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return (start, start + size) if start + size <= len(data) else None


def der_size(data: bytes) -> int | None:
    """Bytes of the DER sequence that ``data`` begins with, None if no private key starts like that.

    Private keys begin with version 0 or 1 and another element; encrypted ones with a sequence.
    """
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    at = 2 + width
    versioned = data[at : at + 3] in (b"\x02\x01\x00", b"\x02\x01\x01") and data[at + 3] in (0x02, 0x04, 0x30)
    if width > 4 or data[1] == 0x80 or not (versioned or data[at] == 0x30):
        return None
    return at + (int.from_bytes(data[2:at], "big") if width else data[1])


def is_private_key(data: bytes) -> bool:
    """True for a DER sequence that fills ``data``, whose elements fill it and are those of a private key.

    These are a version followed by numbers, a byte string or an algorithm with a byte string, or, if it is
    encrypted, an algorithm and a byte string alone. Public keys and certificates hold bit strings
    or no version instead.
    """
    whole = _der_length(data, 0)
    if data[:1] != b"\x30" or whole is None or whole[1] != len(data):
        return False
    at, tags = whole[0], []
    while at < len(data):
        inner = _der_length(data, at)
        if inner is None or data[at] not in _DER_TAGS:
            return False
        tags.append(data[at])
        at = inner[1]
    version = data[whole[0] : whole[0] + 3] in (b"\x02\x01\x00", b"\x02\x01\x01")
    numbers = len(tags) >= 4 and set(tags) == {0x02}
    return (version and (numbers or tags[1:2] == [0x04] or tags[1:3] == [0x30, 0x04])) or tags == [0x30, 0x04]


def _field_end(data: bytes, at: int) -> int:
    """End of the length-prefixed field at ``at``, or of its length if ``data`` ends within that."""
    return at + 4 + (int.from_bytes(data[at : at + 4], "big") if at + 4 <= len(data) else 0)


def ssh_key_size(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key that ``data`` begins with, None if it is none.

    A size above ``len(data)`` means that the fields cannot be followed without so many bytes.
    """
    if not data.startswith(_OPENSSH):
        return None
    # Cipher, key derivation and its options, then as many public keys as a number says and the private part.
    at, left = len(_OPENSSH), 3
    while left and at <= len(data):
        at, left = _field_end(data, at), left - 1
    if at + 4 > len(data):
        return at + 4
    at, left = at + 4, 1 + int.from_bytes(data[at : at + 4], "big")
    while left and at <= len(data):
        at, left = _field_end(data, at), left - 1
    return at


def is_signed_token(text: str) -> bool:
    """True if the part before the first dot decodes to a JSON object with an algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_at(text: str, start: int, encoding: Encoding) -> tuple[int, str] | None:
    """(end, kind) of the key that starts at ``start`` and ends with one of the lines from there."""
    lines, size, need, at = [], 0, encoding.least_chars, start
    while line := encoding.line.match(text, at):
        lines.append(line[1])
        size, end, at = size + len(line[1]), line.end(1), line.end()
        last = at == end or line[1].endswith("=")
        if size < need and not last:
            continue
        try:
            data = encoding.decode("".join(lines))
        except ValueError:
            return None
        if size < encoding.least_chars:
            return None
        kind, whole = ("der", der_size(data)) if data[:1] == b"\x30" else ("ssh", ssh_key_size(data))
        if whole is None:
            return None
        if whole <= len(data) or last:
            # The named private key format is reported even if its end was cut off.
            return (end, kind) if kind == "ssh" or (whole == len(data) and is_private_key(data)) else None
        need = math.ceil(whole * encoding.chars_per_byte)
        if kind == "der" and (whole > LONGEST_KEY or start + need > len(text) + 4):
            return None
    return None


def find_secrets(text: str | None) -> list[Span]:
    """All (start, end, kind) of a text, ordered by start, then plain kinds before structured ones."""
    if not text:
        return []
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for m in _HEX.finditer(text):
        spans.append((m.start(), m.end(), "hex"))
    for encoding in ENCODINGS:
        done = 0
        for m in encoding.start.finditer(text):
            if m.start() >= done and (key := _key_at(text, m.start(), encoding)):
                done = key[0]
                spans.append((m.start(), *key))
    if "eyJ" in text:
        spans += [(m.start(), m.end(), "jwt") for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    rank = {k: i for i, k in enumerate((*KINDS, "der", "ssh", "jwt"))}
    return sorted(spans, key=lambda s: (s[0], rank[s[2]], s[1]))


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``secrets``, an array of (start, end, kind) in text order."""

    def make():
        item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

        def scan(part: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t)] for t in part.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(item))], names=["id", "secrets"])

        return scan

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    out = map_texts(rows, make, f"id {kind}, secrets array<struct<start: long, end: long, kind: string>>")
    return out.withColumnRenamed("id", id_col)
