"""Near-duplicate texts by SimHash fingerprints: block joins find close pairs, Hamming distance confirms them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.components import connected_components, cut_lineage
from termwise.llm.texts import as_bytes

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text over its lower-cased word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("bits", T.LongType())])
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, schema)


def close_pairs(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits, as ids ``a`` > ``b``.

    ``values`` has one row per distinct fingerprint: ``bits`` and ``rep`` (its smallest document id). The bits are
    cut into ``max_bits + 4`` blocks. By the pigeonhole principle a close pair agrees on at least four blocks, so
    rows are joined on every choice of four blocks. Joining on about 42 equal bits rather than on one block keeps
    the buckets of a large group of near copies small.
    """
    blocks = max_bits + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), 4):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = values.select("rep", "bits", F.explode(keys).alias("key"))
    left, right = keyed.alias("l"), keyed.alias("r")
    near = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits
    return left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.rep") > F.col("r.rep")) & near).select(
        F.col("l.rep").alias("a"), F.col("r.rep").alias("b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest
    document id reachable over links, the document's own included. Documents with equal fingerprints enter the search
    as one row. Null and empty texts have fingerprint zero and are linked like any others; a document without an id
    keeps its fingerprint and has no component. An empty table gives no rows; other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    values = cut_lineage(marked.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("rep")))
    groups = connected_components(close_pairs(values, max_bits))
    labelled = values.join(groups, values.rep == groups.node, "left").select(
        F.col("bits").alias("of_bits"), F.coalesce("component", "rep").alias("component_id")
    )
    return marked.join(labelled, F.col("bits") == F.col("of_bits"), "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
