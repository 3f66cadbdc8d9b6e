"""How the tokens of two tokenizers line up in the same texts, and how common each pairing is over the corpus.

Both token lists of a text cover the same bytes, so positions at which both end a token cut them into groups. Most groups
hold one token of each side with the same bytes. For those, a table of A id to the B id of the same bytes stands for the
pair, and documents are counted in one vector as long as the vocabulary. Only pairs of the other groups are shuffled,
counted once for each block of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.exact_sums import packed, sum_arrays
from termwise.llm.library_tokens import Encoder, open_encoder, ship_tokenizer, shipped_encoder
from termwise.session import work_path

#: Documents are aligned in blocks of about this many characters, or one document.
BLOCK_CHARS = 1 << 21
#: A pair is one number: A id times this, plus B id.
PAIR_BASE = 1 << 31

LINKS = """doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    same_ids binary, same_links binary, pairs binary, pair_links binary"""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def same_bytes(a: Encoder, b: Encoder) -> np.ndarray:
    """For each A id the B id with the same bytes, or -1; of several, the highest."""
    of_bytes = {token: i for i, token in sorted(b.token_bytes.items())}
    out = np.full(max(a.token_bytes) + 1, -1, dtype=np.int64)
    for i, token in a.token_bytes.items():
        out[i] = of_bytes.get(token, -1)
    return out


class Aligner:
    """Aligns blocks of texts. ``a`` reads a space and the text; ``b`` adds the space itself."""

    def __init__(self, a: Encoder, b: Encoder):
        self.a, self.b, self.same = a, b, same_bytes(a, b)
        self.bytes_of, self.lengths, self.written, self.sizes = [], [], [], []
        for side, closing in ((a, "|"), (b, ";")):
            size = max(side.token_bytes) + 1
            known = [side.token_bytes.get(i, b"") for i in range(size)]
            self.bytes_of.append(known)
            self.lengths.append(np.array([len(t) for t in known], dtype=np.int64))
            # Each id as text with what follows it: a comma, or the sign that closes its side of a group.
            self.written += [f"{i}," for i in range(size)] + [f"{i}{closing}" for i in range(size)]
            self.sizes.append(size)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both token lists, or nothing if their bytes are not those of the text."""
        if not text:
            return None
        whole = (" " + text).encode()
        found = self.a.ids(" " + text), self.b.ids(text)
        for ids, known in zip(found, self.bytes_of):
            if b"".join(map(known.__getitem__, ids.tolist())) != whole:
                return None
        return found

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """The columns of ``LINKS`` that depend on the texts alone."""
        found = [self.tokens(t) for t in texts]
        held = [f for f in found if f is not None]
        out = {"n_a": [], "n_b": [], "n_groups": [], "n_links": [], "groups_sha256": [], "same_ids": [], "same_links": [], "pairs": [], "pair_links": []}
        if held:
            aligned = self._align_held([f[0] for f in held], [f[1] for f in held])
        at = 0
        for f in found:
            row = (0, 0, 0, 0, "", b"", b"", b"", b"") if f is None else tuple(column[at] for column in aligned)
            at += f is not None
            for name, value in zip(out, row):
                out[name].append(value)
        return out

    def _align_held(self, a_lists: list[np.ndarray], b_lists: list[np.ndarray]) -> list[list]:
        # The texts are laid end to end; a text's end is an end of both lists, so no group spans two texts.
        n = len(a_lists)
        a_ids, b_ids = np.concatenate(a_lists).astype(np.int64), np.concatenate(b_lists).astype(np.int64)
        a_first = np.concatenate(([0], np.cumsum([len(x) for x in a_lists])))
        b_first = np.concatenate(([0], np.cumsum([len(x) for x in b_lists])))
        a_ends, b_ends = np.cumsum(self.lengths[0][a_ids]), np.cumsum(self.lengths[1][b_ids])
        ends_a = np.zeros(int(a_ends[-1]) + 1, dtype=bool)
        ends_b = ends_a.copy()
        ends_a[a_ends] = ends_b[b_ends] = True
        a_closes, b_closes = ends_b[a_ends], ends_a[b_ends]  # the token is the last one of its group on its side
        digests = self._digests(a_ids, b_ids, a_first, b_first, a_closes, b_closes)

        # Every end on either side closes one stretch of bytes covered by one token of each: one link.
        links = np.flatnonzero(ends_a | ends_b)
        a_of, b_of = (np.cumsum(e) - e for e in (ends_a, ends_b))
        a_index = a_of[links]
        a_link, b_link = a_ids[a_index], b_ids[b_of[links]]
        text = np.repeat(np.arange(n), np.diff(a_first))[a_index]
        is_same = self.same[a_link] == b_link
        same_rows, same_ids, same_links = _distinct(text[is_same], a_link[is_same], n)
        pair_rows, pairs, pair_links = _distinct(text[~is_same], a_link[~is_same] * PAIR_BASE + b_link[~is_same], n)
        groups = np.add.reduceat(a_closes.astype(np.int64), a_first[:-1])
        cut = lambda values, rows, kind: [values[i:j].astype(kind).tobytes() for i, j in zip(rows[:-1].tolist(), rows[1:].tolist())]
        return [
            np.diff(a_first).tolist(), np.diff(b_first).tolist(), groups.tolist(), np.bincount(text, minlength=n).tolist(), digests,
            cut(same_ids, same_rows, "<i4"), cut(same_links, same_rows, "<i4"), cut(pairs, pair_rows, "<i8"), cut(pair_links, pair_rows, "<i4"),
        ]

    def _digests(self, a_ids, b_ids, a_first, b_first, a_closes, b_closes) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        a_before = np.concatenate(([0], np.flatnonzero(a_closes) + 1))  # A tokens up to the end of each group
        b_before = np.concatenate(([0], np.flatnonzero(b_closes) + 1))
        a_size, b_size = self.sizes
        codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        codes[np.arange(len(a_ids)) + b_before[a_group]] = a_ids + a_size * a_closes
        codes[np.arange(len(b_ids)) + a_before[b_group + 1]] = b_ids + b_size * b_closes + 2 * a_size
        out = []
        for low, high in zip((a_first + b_first)[:-1].tolist(), (a_first + b_first)[1:].tolist()):
            line = "".join(map(self.written.__getitem__, codes[low:high].tolist()))
            out.append(hashlib.sha256(line[:-1].encode()).hexdigest())
        return out


def _distinct(text: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's entries begin (with one closing entry), its different values, and how often each occurs."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return np.searchsorted(text[first], np.arange(n + 1)), values[first], np.diff(np.append(first, len(values)))


def link_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, its digest, and its different links with their numbers, packed."""
    a_name, b_name = ship_tokenizer(docs.sparkSession, a_path), ship_tokenizer(docs.sparkSession, b_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shipped_encoder(a_name, specials=False), shipped_encoder(b_name))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            low, texts, size = 0, [], 0
            for high in range(1, batch.num_rows + 1):
                texts.append(batch.column(1)[high - 1].as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS or high == batch.num_rows:
                    found = aligner.align(texts)
                    columns = [batch.column(0).slice(low, high - low), pa.array([block] * (high - low), pa.int64()), *map(pa.array, found.values())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "block", *found])
                    low, texts, size, block = high, [], 0, block + 1

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, LINKS)


def _flat(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def documents_per_same_pair(links: DataFrame, size: int) -> np.ndarray:
    """For each A id, the number of documents that link it with the B id of the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0), "<i4"), minlength=size)
        yield packed(total)

    return sum_arrays(links.select("same_ids").mapInArrow(count, "total binary"), size)


def pairs_per_block(links: DataFrame) -> DataFrame:
    """``block``, ``pair`` and the number of its documents that hold the pair; a block may give a pair several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                held = batch.column(1).filter(pa.array(blocks == block))
                pair, documents = np.unique(_flat(held, "<i8"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), block)), pa.array(pair), pa.array(documents)], ["block", "pair", "documents"])

    return links.select("block", "pairs").mapInArrow(count, "block long, pair long, documents long")


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of tokenizer A (a byte-level JSON file) with tokenizer B (a ``.model`` file) in every document.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest runs of both that cover the same bytes, ``n_links`` the pairs
    of an A and a B token that share a byte. A pair of ids is as common as the number of documents that link it:
    ``count_sum`` adds that up over a document's links, and ``n_best`` counts links to a B id that is the most common one
    for its A id (ties included). ``groups_sha256`` is a digest of all groups.

    A text that is null or empty, or that a tokenizer cannot give back byte for byte, has no tokens: zeros and an empty
    digest. Every row counts as a document, also if it is repeated or has no id. An empty table gives an empty result.
    Other columns are not read.
    """
    spark = docs.sparkSession
    path = work_path(spark, "token-links")
    link_documents(docs, a_path, b_path, id_col, text_col).write.parquet(path)
    links = spark.read.parquet(path)

    size = len(same_bytes(open_encoder(a_path, specials=False), open_encoder(b_path)))
    same_count = documents_per_same_pair(links, size)
    counted = pairs_per_block(links)
    path = work_path(spark, "pair-counts")
    counted.groupBy("pair").agg(F.sum("documents").alias("total")).write.parquet(path)
    totals = spark.read.parquet(path)
    best = same_count.copy()  # at most one row per id of the vocabulary
    for r in totals.groupBy(F.expr(f"pair div {PAIR_BASE}").alias("a")).agg(F.max("total").alias("most")).collect():
        best[r["a"]] = max(best[r["a"]], r["most"])

    def judge(key: tuple, documents: pa.Table, known: pa.Table) -> pa.Table:
        pair, first = np.unique(known.column("pair").to_numpy(), return_index=True)
        total = known.column("total").to_numpy()[first]
        n_best, count_sum = [], []
        for same, same_links, pairs, pair_links in zip(*(documents.column(c).to_pylist() for c in ("same_ids", "same_links", "pairs", "pair_links"))):
            ids, times = np.frombuffer(same, "<i4"), np.frombuffer(same_links, "<i4").astype(np.int64)
            others, other_times = np.frombuffer(pairs, "<i8"), np.frombuffer(pair_links, "<i4").astype(np.int64)
            counts = total[np.searchsorted(pair, others)] if len(others) else np.empty(0, dtype=np.int64)
            count_sum.append(int(times @ same_count[ids] + other_times @ counts))
            n_best.append(int(times @ (same_count[ids] == best[ids]) + other_times @ (counts == best[others // PAIR_BASE])))
        plain = [documents.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        columns = [*plain, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), documents.column("groups_sha256")]
        return pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    known = counted.join(totals, "pair").select("block", "pair", "total")
    return links.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(judge, RESULT)
