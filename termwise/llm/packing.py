"""Pack documents into training sequences of fixed length: best fit under conflicts of source and duplicate cluster.

Bins are ordered by the room they have left. A document goes to the tightest bin that holds neither a copy of it nor
its source's share already; if that bin conflicts, the search goes on to the next larger room.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm import simhash
from termwise.llm.components import cut_lineage

#: Documents packed together by one task.
DOCS_PER_SHARD = 20_000

PLACED = "doc_id long, bin_id string, offset long, start long, length long"


class OpenBins:
    """Bins by room left, with a bitmap of the sources and one of the duplicate clusters in each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin has room r
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.last: tuple = ()
        self.at = (0, 0)

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin and offset for an item; ``source`` and ``cluster`` are bit masks.

        Equal items come one after another. A bin that conflicted with the last one conflicts with this one too, so
        the search starts where that one ended.
        """
        item = (length, source, cluster)
        room, index = self.at if item == self.last else (length, 0)
        while room <= self.capacity and (wider := self.rooms >> room):
            skip = (wider & -wider).bit_length() - 1
            room, index = room + skip, index if skip == 0 else 0
            bins = self.by_room[room]
            while index < len(bins):
                b = bins[index]
                if not (self.sources[b] & source or self.clusters[b] & cluster):
                    del bins[index]
                    if not bins:
                        self.rooms ^= 1 << room
                    return self._fill(b, room, item, (room, index))
                index += 1
            room, index = room + 1, 0
        self.sources.append(0)
        self.clusters.append(0)
        return self._fill(len(self.sources) - 1, self.capacity, item, (room, index))

    def _fill(self, b: int, room: int, item: tuple[int, int, int], at: tuple[int, int]) -> tuple[int, int]:
        length, source, cluster = item
        self.sources[b] |= source
        self.clusters[b] |= cluster
        left = room - length
        self.by_room[left].append(b)
        self.rooms |= 1 << left
        self.last, self.at = item, at
        return b, self.capacity - room


def pack_items(items: list[tuple[int, int, int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``(id, length, source, cluster)``: longest first; returns ``(id, bin, offset, start, length)``.

    An item longer than the capacity fills bins of its own, and its rest is packed like any other item.
    """
    placed, rests, bins = [], [], 0
    for i, length, source, cluster in items:
        for start in range(0, length - capacity + 1, capacity):
            placed.append((i, bins, 0, start, capacity))
            bins += 1
        if length % capacity or not length:
            rests.append((length % capacity, cluster, source, i, length - length % capacity))
    shared = Counter(r[1] for r in rests)
    source_bit = {s: 1 << k for k, s in enumerate(sorted({r[2] for r in rests}))}
    cluster_bit = {c: 1 << k for k, c in enumerate(sorted(c for c, n in shared.items() if n > 1))}
    open_bins = OpenBins(capacity)
    for length, cluster, source, i, start in sorted(rests, key=lambda r: (-r[0], *r[1:])):
        b, offset = open_bins.place(length, source_bit[source], cluster_bit.get(cluster, 0))
        placed.append((i, bins + b, offset, start, length))
    return placed


def pack_documents(sized: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows of ``doc_id``, ``length``, ``source`` and ``cluster`` into bins of ``capacity``.

    Returns a row per piece: ``doc_id``, ``bin_id``, ``offset`` in the bin, and ``start`` and ``length`` in the
    document. Every unit of every document lies in exactly one piece; an empty document is one piece of length zero. A
    bin never holds two pieces of one cluster. It holds one document of a source; of a source so large that bins would
    stay empty under that rule, it holds that source's fair share. A null length counts as zero, a null source is a
    source, and a null cluster means the document has no copies. Documents are dealt by a hash of their id to tasks of
    about 20,000, so a large source or cluster is spread over all of them.
    """
    known = sized.select(
        "doc_id",
        F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.when(F.col("cluster").isNull(), F.xxhash64(F.lit(1), "doc_id")).otherwise(F.xxhash64(F.lit(2), "cluster")).alias("cluster"),
    )
    known = cut_lineage(known)  # three passes follow, and these rows are far smaller than the texts behind them
    total = known.agg(F.count("*").alias("docs"), F.sum(F.least("length", F.lit(capacity))).alias("units")).first()
    if not total.docs:
        return known.select("doc_id", F.lit("").alias("bin_id"), *(F.col("length").alias(n) for n in ("offset", "start", "length")))
    per_bin = min(capacity, max(1.0, capacity * total.docs / max(total.units, 1)))
    # Only a source with over one document in ``per_bin`` needs more than one slot, so this list has a bound.
    large = (
        known.groupBy("source").count().filter(F.col("count") * F.lit(per_bin) > total.docs).select(
            F.col("source").alias("large_source"),
            F.ceil(F.col("count") * F.lit(1.5 * per_bin / total.docs)).alias("slots"),
        )
    )
    shards = math.ceil(total.docs / DOCS_PER_SHARD)
    dealt = (
        known.join(F.broadcast(large), F.col("source") == F.col("large_source"), "left")
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.coalesce("slots", F.lit(1))))
        .select(
            F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(shards)).alias("shard"),
            "doc_id",
            "length",
            F.xxhash64("source", "slot").alias("source"),
            "cluster",
        )
    )

    def pack(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        columns = (rows.column(c).to_pylist() for c in ("doc_id", "length", "source", "cluster"))
        ids, bins, offsets, starts, lengths = zip(*pack_items(list(zip(*columns)), capacity))
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()), "bin_id": [f"{shard}-{b}" for b in bins],
                "offset": offsets, "start": starts, "length": lengths,
            }
        )

    return dealt.groupBy("shard").applyInArrow(pack, PLACED)


def word_lengths(docs: DataFrame) -> DataFrame:
    """Documents as rows to pack: their length in words, and exact and near copies of a text as one cluster.

    Copies are told by the text alone, so documents that repeat an id or have none are covered. A null text has no copies.
    """
    lower = F.lower("text")
    texts = docs.filter("text IS NOT NULL").select(F.xxhash64(lower).alias("text_id"), lower.alias("text"))
    groups = simhash.near_duplicates(texts, shingle_words=3, max_bits=2, id_col="text_id")
    clusters = cut_lineage(groups.select(F.col("doc_id").alias("of_text"), F.col("component_id").alias("cluster")).distinct())
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("length"),
        "source",
        F.when(F.col("text").isNotNull(), F.xxhash64(lower)).alias("text_id"),
    )
    return sized.join(clusters, F.col("text_id") == F.col("of_text"), "left").select("doc_id", "length", "source", "cluster")
