"""Remove passages that an earlier document already has, found by Rabin-Karp hashes of fixed-length word windows.

Every window of every document is hashed. A task first settles the windows that repeat within its own rows and then
sends one entry per distinct hash to the task that owns the hash range, packed in arrays, because single rows would take
several times the size of the text. There the smallest document id of each hash is known, and every other document
gets the hashes of the windows it must give up. Each document then merges its marked windows into removal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.texts import as_bytes, text_blocks, window_hashes, window_starts

#: A task holds about this many windows before it sends them on.
WINDOWS_PER_CELL_SET = 1 << 20
#: Text bytes whose window hashes one range task compares, and text bytes from which one task cuts passages.
BYTES_PER_RANGE = 16 << 20
BYTES_PER_PART = 4 << 20

PACKED = T.StructType(
    [
        T.StructField("hash_range", T.LongType()),
        T.StructField("settled", T.BooleanType()),
        T.StructField("docs", T.BinaryType()),
        T.StructField("hashes", T.BinaryType()),
    ]
)
MARKED = T.StructType(
    [T.StructField("for_part", T.LongType()), T.StructField("docs", T.BinaryType()), T.StructField("hashes", T.BinaryType())]
)


def _pack(values: np.ndarray) -> bytes:
    """Store 64-bit values as all first bytes, then all second bytes, and so on: leading zeros compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending hashes as differences, whose leading bytes are zero."""
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _least_document(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by hash and document; mark the first row of each hash, and the rows of later documents."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    least = docs[first][np.cumsum(first) - 1]
    return hashes, docs, first, docs > least


def _cells(hashes: np.ndarray, docs: np.ndarray, ranges: int) -> Iterator[tuple]:
    """One entry per distinct hash, by hash range; repeats within these rows are settled here."""
    hashes, docs, first, later = _least_document(hashes, docs)
    if later.any():
        yield int(hashes[-1] % np.uint64(ranges)), True, _pack(docs[later]), _pack_sorted(hashes[later])
    hashes, docs = hashes[first], docs[first]
    width = (1 << 64) // ranges + 1
    cuts = np.searchsorted(hashes, np.array([width * i for i in range(1, ranges)], dtype=np.uint64))
    bounds = np.concatenate(([0], cuts, [len(hashes)]))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        yield i, False, _pack(docs[bounds[i] : bounds[i + 1]]), _pack_sorted(hashes[bounds[i] : bounds[i + 1]])


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = {T.LongType: pa.int64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary()}
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=kinds[type(f.dataType)]) for c, f in zip(columns, schema)], schema.names
    )


def _hash_windows(size: int, ranges: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                starts = window_starts(block.first_word, size)
                hashes.append(window_hashes(block.word_hashes(), size)[starts])
                docs.append(ids[block.low : block.high][block.word_text[starts]])
                held += len(starts)
                if held >= WINDOWS_PER_CELL_SET:
                    yield _batch(list(_cells(np.concatenate(hashes), np.concatenate(docs), ranges)), PACKED)
                    hashes, docs, held = [], [], 0
        if held:
            yield _batch(list(_cells(np.concatenate(hashes), np.concatenate(docs), ranges)), PACKED)

    return scan


#: Shifts of an id that are mixed into it, so that ids in even steps reach all parts.
SHIFTS = (6, 17, 31)


def _part_of_ids(ids: np.ndarray, parts: int) -> np.ndarray:
    mixed = ids.copy()
    for s in SHIFTS:
        mixed ^= ids >> s
    return mixed % parts


def _part_of_rows(parts: int) -> Column:
    """The same for the rows of a table. Rows without an id, for which nothing is marked, are spread by their text."""
    doc_id = F.col("doc_id").cast("long")
    mixed = doc_id
    for s in SHIFTS:
        mixed = mixed.bitwiseXOR(F.shiftright(doc_id, s))
    return F.pmod(F.coalesce(mixed, F.xxhash64("text")), F.lit(parts)).cast("long")


def _by_part(docs: np.ndarray, hashes: np.ndarray, parts: int) -> list[tuple]:
    """Entries packed by the part of the documents to which they go."""
    part = _part_of_ids(docs, parts)
    order = np.argsort(part, kind="stable")
    part, docs, hashes = part[order], docs[order], hashes[order]
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    return [(int(part[i]), _pack(docs[i:j]), _pack(hashes[i:j])) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _mark_later(parts: int):
    """All entries of one hash range: pass on what is settled, and mark each hash for all but its first document."""

    def mark(cell: pa.Table) -> pa.Table:
        rows = list(zip(*(cell.column(c).to_pylist() for c in ("settled", "docs", "hashes"))))
        docs = [_unpack(r[1], np.int64) for r in rows if r[0]]
        hashes = [_unpack_sorted(r[2]) for r in rows if r[0]]
        open_rows = [r for r in rows if not r[0]]
        if open_rows:
            h, d, _, later = _least_document(
                np.concatenate([_unpack_sorted(r[2]) for r in open_rows]),
                np.concatenate([_unpack(r[1], np.int64) for r in open_rows]),
            )
            docs.append(d[later])
            hashes.append(h[later])
        return pa.Table.from_batches([_batch(_by_part(np.concatenate(docs), np.concatenate(hashes), parts), MARKED)])

    return mark


def _marks_of(ids: pa.ChunkedArray, marks: pa.Table) -> list[np.ndarray | None]:
    """For each document the hashes of the windows that it must give up, or None."""
    if not marks.num_rows:
        return [None] * len(ids)
    docs = np.concatenate([_unpack(x, np.int64) for x in marks.column("docs").to_pylist()])
    hashes = np.concatenate([_unpack(x, np.uint64) for x in marks.column("hashes").to_pylist()])
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    known = ids.fill_null(0).to_numpy()
    low, high = np.searchsorted(docs, known), np.searchsorted(docs, known, side="right")
    found = zip(low.tolist(), high.tolist(), ids.is_valid().to_pylist())
    return [hashes[i:j] if valid and i < j else None for i, j, valid in found]


def _cut(column: pa.Array, marked: list[np.ndarray | None], size: int) -> tuple[list[int], list[list[dict]], pa.Array]:
    """Word counts, removal intervals and kept words of texts, given the hashes of the windows each must give up."""
    texts = as_bytes(column)
    n_words, spans, kept = [], [], []
    for block in text_blocks(column):
        hashes = block.word_hashes()
        for i in range(block.low, block.high):
            first, last = block.first_word[i - block.low], block.first_word[i - block.low + 1]
            n_words.append(int(last - first))
            words = texts[i].split()
            if marked[i] is None:
                spans.append([])
                kept.append(b" ".join(words))
                continue
            found = np.flatnonzero(np.isin(window_hashes(hashes[first:last], size), marked[i]))
            steps = np.zeros(last - first + 1, dtype=np.int64)
            steps[found] += 1
            steps[found + size] -= 1
            covered = np.cumsum(steps)[:-1] > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[0::2], edges[1::2])])
            kept.append(b" ".join([words[k] for k in np.flatnonzero(~covered)]))
    return n_words, spans, pa.array(kept, pa.binary()).cast(pa.string())


def _with_marks(docs: DataFrame, window_words: int, cut: Callable[[pa.Table, list], pa.Table], schema) -> DataFrame:
    """Apply ``cut`` to parts of the documents, together with the windows that each document must give up."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, parts = (max(1, math.ceil(size / n)) for n in (BYTES_PER_RANGE, BYTES_PER_PART))
    cells = text.filter("doc_id IS NOT NULL").mapInArrow(_hash_windows(window_words, ranges), PACKED)
    marks = cells.groupBy("hash_range").applyInArrow(_mark_later(parts), MARKED)

    def apply(rows: pa.Table, marked: pa.Table) -> pa.Table:
        return cut(rows, _marks_of(rows.column("doc_id").cast(pa.int64()), marked))

    return docs.groupBy(_part_of_rows(parts).alias("part")).cogroup(marks.groupBy("for_part")).applyInArrow(apply, schema)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``removed`` (word intervals, end exclusive) and ``kept_text``.

    A word is removed if it lies in a run of ``window_words`` consecutive words that also starts in a document with a
    smaller id. Windows are judged on the input. The kept words are joined by one space. Null, empty and short texts
    lose nothing; a null text becomes an empty one. Rows that repeat an id do not remove each other's passages, and a
    row without an id neither removes nor loses any. Hashes have 64 bits: among n distinct windows about n * n / 2**65
    pairs collide.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(rows: pa.Table, marked: list) -> pa.Table:
        n_words, spans, kept = _cut(rows.column("text").combine_chunks(), marked, window_words)
        columns = [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, span), kept]
        return pa.table(columns, ["doc_id", "n_words", "removed", "kept_text"])

    schema = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept_text string"
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_marks(docs, window_words, cut, schema)


def cut_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """The same rows and columns, without the passages that an earlier document has.

    Only texts that lose words change; in those the remaining words are joined by one space. ``n_chars``, if there is
    such a column, follows the text.
    """

    def cut(rows: pa.Table, marked: list) -> pa.Table:
        text = rows.column("text").combine_chunks()
        changed = pa.array([m is not None for m in marked])
        new = pc.if_else(changed, _cut(text, marked, window_words)[2], text)
        rows = rows.set_column(rows.column_names.index("text"), "text", new)
        if "n_chars" in rows.column_names:
            rows = rows.set_column(rows.column_names.index("n_chars"), "n_chars", pc.utf8_length(new).cast(pa.int64()))
        return rows

    kinds = {"n_chars": T.LongType()}
    schema = T.StructType([T.StructField(f.name, kinds.get(f.name, f.dataType)) for f in docs.schema])
    return _with_marks(docs, window_words, cut, schema)
