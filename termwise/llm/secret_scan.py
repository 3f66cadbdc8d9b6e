"""Secrets in texts: assignments, access ids and long hex strings, and keys and tokens confirmed by their structure.

An encoded candidate is decoded and parsed before it is reported: a private key must be a DER sequence whose nested
lengths fit exactly, or an OpenSSH container of length-prefixed fields; a signed token must have a JSON header that
names its algorithm and a JSON payload. A random string of the same alphabet does not pass.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: It begins where a run of its characters does, so a long run is read once.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)-----END [A-Z ]*PRIVATE KEY-----")
#: Between the lines of a key: white space, or line breaks and slashes as JSON and settings files escape them.
LINE_BREAKS = re.compile(r"\\+[nrt]|[\s\\]")
#: Base64 of a sequence, of an OpenSSH container, and hex of a sequence.
ENCODED_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC)[A-Za-z0-9+/]{30,}={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{46,}")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Password-based encryption of PKCS#5 and PKCS#12. Other algorithms before an octet string name a mere digest.
ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements, or None unless they fill the data exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size - 0x80
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a PKCS#1, PKCS#8 (plain or encrypted) or SEC1 private key, or an OpenSSH one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) >= 1
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = der_elements(outer[0][1])
    if inner and [t for t, _ in inner] == [SEQUENCE, OCTETS]:
        algorithm = der_elements(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and algorithm[0][1].startswith(ENCRYPTIONS)
    if not inner or len(inner) < 2 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [t for t, _ in inner]
    if tags[1] == SEQUENCE:
        algorithm = der_elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and len(tags) > 2 and tags[2] == OCTETS
    return tags[1] == OCTETS or len(tags) >= 9 and set(tags[:9]) == {INTEGER}


def _from_base64(text: str) -> bytes:
    clean = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(clean + "=" * (-len(clean) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(text: str) -> bool:
    """Whether dot-separated base64 parts are a JSON header with an algorithm, and a JSON payload."""
    try:
        header, payload = (json.loads(_from_base64(p)) for p in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def secret_spans(text: str, raw: bytes) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in characters, ordered by start and kind. ``raw`` is the text in UTF-8."""
    found = []
    low = raw.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = {m.span(1) for m in PEM.finditer(text) if is_private_key(_from_base64(LINE_BREAKS.sub("", m[1])))} if "-----BEGIN" in text else set()
    for m in ENCODED_KEY.finditer(text):
        if not any(a <= m.start() < b for a, b in keys) and is_private_key(_from_base64(m[0])):
            keys.add(m.span())
    keys |= {m.span() for m in HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))}
    found += [("private_key", *k) for k in keys]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters, end exclusive) of every document.

    Spans of one kind do not overlap; spans of different kinds may. Null and empty texts have none. Repeated rows and
    rows without an id each give a row; an empty table gives none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, text.encode())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, T.StructType.fromDDL("doc_id long, spans array<struct<kind:string,start:long,end:long>>"))
