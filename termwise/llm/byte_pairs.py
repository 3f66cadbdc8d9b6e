"""Byte-level BPE encoding and decoding with a public tokenizer's merge table.

A text is cut into pieces by the tokenizer's pattern. Each piece is encoded by keeping its part boundaries and the merge
rank of every adjacent pair in one array: the lowest rank is found by a scan, its boundary is deleted, and the ranks
beside it are refreshed. Long pieces use a heap of the same ranks, since scans would grow with the square of the length.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.texts import as_bytes

#: The piece pattern, with the character classes that the standard library's faster engine lacks left open.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"""
#: Pieces longer than this many bytes are merged with a heap.
SCAN_LIMIT = 64
#: A worker remembers the encoding of so many distinct pieces, and of as many before them.
REMEMBERED_PIECES = 150_000
NO_PAIR = 1 << 60


def character_ranges(kind: str, limit: int) -> str:
    """The characters below a limit that a one-character pattern matches, as ranges for a character class."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, limit)]))
    runs = (m.group() for m in regex.finditer(f"(?:{kind})+", every))
    return "".join(f"\\U{ord(r[0]):08x}-\\U{ord(r[-1]):08x}" for r in runs)


def piece_finder(limit: int) -> Callable[[str], list[str]]:
    """Cuts texts whose characters lie below a limit into pieces; small classes are matched several times faster."""
    classes = {"letters": r"\p{L}", "numbers": r"\p{N}", "spaces": r"\s"}
    return re.compile(PIECES.format(**{k: character_ranges(v, limit) for k, v in classes.items()})).findall


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes UTF-8 texts to token ids and back, from the content of a tokenizer file in JSON."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        to_byte = byte_alphabet()
        raw = lambda token: bytes(to_byte[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # Each merge makes a token of its own, so the merged bytes stand for the pair.
        self.ranks = {raw(a + b): rank for rank, (a, b) in enumerate(merges)}
        self.basic_pieces, self.all_pieces = piece_finder(0x10000), piece_finder(0x110000)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.added_pattern = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Parts of one piece once no adjacent pair can be merged; of equal ranks the leftmost merges first."""
        if len(piece) > SCAN_LIMIT:
            return self._merge_long(piece)
        rank = self.ranks.get
        cut = list(range(len(piece) + 1))
        ranks = [rank(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
        while ranks and (least := min(ranks)) < NO_PAIR:
            i = ranks.index(least)
            del cut[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(piece[cut[i] : cut[i + 2]], NO_PAIR)
            if i:
                ranks[i - 1] = rank(piece[cut[i - 1] : cut[i + 1]], NO_PAIR)
        return [piece[a:b] for a, b in zip(cut, cut[1:])]

    def _merge_long(self, piece: bytes) -> list[bytes]:
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = end[i]
            if j < n and (rank := self.ranks.get(piece[i : end[j]])) is not None:
                heapq.heappush(heap, (rank, i, j, end[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if end[i] != j or end[j] != k:
                continue  # one of the two parts has changed since
            end[i], end[j] = k, -1
            if k < n:
                before[k] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        parts, i = [], 0
        while i < n:
            parts.append(piece[i : end[i]])
            i = end[i]
        return parts

    def _piece(self, piece: str) -> bytes:
        ids = self.known_before.get(piece)
        if ids is None:
            parts = self.merge(piece.encode())
            ids = struct.pack(f"<{len(parts)}I", *map(self.ids.__getitem__, parts))
        if len(piece) <= SCAN_LIMIT:
            if len(self.known) >= REMEMBERED_PIECES:
                self.known, self.known_before = {}, self.known
            self.known[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        basic = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        pieces = self.basic_pieces(text) if basic else self.all_pieces(text)
        return b"".join([self.known.get(p) or self._piece(p) for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids as unsigned 32-bit integers. Added tokens written out in the text become their own id."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return np.frombuffer(self._plain(text), dtype="<u4")
        out, at = [], 0
        for m in self.added_pattern.finditer(text):
            out += [self._plain(text[at : m.start()]), np.array([self.added[m.group()]], dtype="<u4").tobytes()]
            at = m.end()
        return np.frombuffer(b"".join([*out, self._plain(text[at:])]), dtype="<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are not valid UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def _coder(tokenizer_file: str) -> BytePairCoder:
    with open(SparkFiles.get(tokenizer_file), encoding="utf-8") as f:
        return BytePairCoder(f.read())


def _shipped(docs: DataFrame, tokenizer_path: str) -> str:
    """Send the tokenizer file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, in whole; null and empty texts have no tokens."""
    name = _shipped(docs, tokenizer_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            ids = [coder.encode(t.decode("utf-8", errors="replace")) for t in as_bytes(batch.column(1))]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64))).astype(np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, dtype="<u4")
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["doc_id", "token_ids"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str, tokens_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the text of ``token_ids``, to each row; null ids give an empty text."""
    name = _shipped(encoded, tokenizer_path)

    @F.pandas_udf(T.StringType())
    def text_of(ids):
        coder = _coder(name)
        return ids.map(lambda x: "" if x is None else coder.decode(x.tolist()))

    return encoded.withColumn("decoded_text", text_of(F.col(tokens_col)))


@F.pandas_udf(T.StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers; null ids count as none."""
    return ids.map(lambda x: hashlib.sha256(b"" if x is None else x.astype("<u4").tobytes()).hexdigest(), na_action=None)
