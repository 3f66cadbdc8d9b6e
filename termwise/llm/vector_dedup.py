"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Every vector is projected on many random directions. For a query vector, another one collides on a direction if its
projection lies in a window around the query's. Close vectors collide on most directions, so only pairs whose collisions
reach a count are compared exactly; the count is set from a stated chance of losing a pair at the similarity limit.

Windows are only opened among vectors that share a cell of a few coarse projections. Several sets of cells are used, and
their number too follows from the stated chance, so a pair is seldom separated in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.components import connected_components, cut_lineage

DIRECTIONS = 24
CELL_DIRECTIONS = 6
CELL_WIDTH = 1.7
#: Vectors of one cell compared at once against as many others.
BLOCK_ROWS = 4096
#: Small cells are handled together, about so many vectors at a time.
BUNDLE_ROWS = 256
MISS_CHANCE = 0.01

KEYED = "cell_set int, cell long, vec_id long, unit binary, cells array<long>"


def _normal_share(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def cell_sets(distance: float) -> int:
    """How many sets of cells keep the chance of separating a pair at ``distance`` in all of them to the limit."""
    r = CELL_WIDTH / distance
    together = 2 * _normal_share(r) - 1 - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - together**CELL_DIRECTIONS))


def needed_collisions(share: float) -> int:
    """The largest count that a pair colliding on each direction with chance ``share`` reaches but for the limit."""
    missed, count = 0.0, 0
    while True:
        missed += math.comb(DIRECTIONS, count) * share**count * (1 - share) ** (DIRECTIONS - count)
        if missed > MISS_CHANCE:
            return count
        count += 1


def _close(a: np.ndarray, b: np.ndarray, directions: np.ndarray, window: float, count: int, limit: float) -> tuple:
    """Index pairs of rows of ``a`` and ``b`` with enough collisions and a cosine of at least ``limit``."""
    pa_, pb = a @ directions, b @ directions
    rows, columns = [], []
    for low in range(0, len(a), 256):
        hits = np.zeros((min(256, len(a) - low), len(b)), dtype=np.uint8)
        for k in range(directions.shape[1]):
            hits += np.abs(pa_[low : low + 256, k, None] - pb[None, :, k]) <= window
        i, j = np.nonzero(hits >= count)
        near = np.einsum("ij,ij->i", a[i + low], b[j]) >= limit
        rows.append(i[near] + low)
        columns.append(j[near])
    return np.concatenate(rows), np.concatenate(columns)


def link_near_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if found and their cosine in double precision is at least ``min_cosine``; none below is. A
    pair exactly at the limit is missed with a chance of about two in a hundred, closer pairs far less often.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable, and ``kept`` marks
    the vector that has this id. Null and zero vectors, and those with null or non-finite numbers, link with nothing,
    as do vectors of different lengths with each other. Rows without an id are left out. A cell with very many vectors is cut into
    blocks, and each pair of blocks is a task of its own; tasks return one row per vector, never pairs.
    """
    size, total = vectors.select(F.max(F.size(vector_col)), F.count("*")).first()
    size, bundles = max(size or 1, 1), max(1, total // BUNDLE_ROWS)
    distance = math.sqrt(2 - 2 * min_cosine)
    window = 2.0 * distance
    count = needed_collisions(2 * _normal_share(2.0) - 1)
    sets = cell_sets(distance)
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((size, DIRECTIONS))
    coarse = rng.standard_normal((size, sets * CELL_DIRECTIONS))
    shift = rng.random(sets * CELL_DIRECTIONS) * CELL_WIDTH
    spread = rng.integers(1, 1 << 62, CELL_DIRECTIONS, dtype=np.int64) | 1
    of_length = rng.integers(1, 1 << 62, dtype=np.int64) | 1

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, tuple[list[int], list[np.ndarray]]] = {}
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.array([math.nan if c is None else c for c in v or [0.0]], dtype=np.float64)
                top = np.abs(x).max(initial=0.0)
                if np.isfinite(top) and top > 0:
                    ids, units = by_length.setdefault(len(x), ([], []))
                    ids.append(i)
                    units.append(x / top / np.linalg.norm(x / top))
            for length, (ids, units) in by_length.items():
                unit = np.array(units)
                steps = np.floor((unit @ coarse[:length] + shift) / CELL_WIDTH).astype(np.int64).reshape(len(ids), sets, -1)
                cells = (steps * spread).sum(axis=2) + np.array([length]) * of_length
                for s in range(sets):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(ids), s, dtype=np.int32)), pa.array(cells[:, s].copy()), pa.array(ids, pa.int64()),
                            pa.array([u.tobytes() for u in unit], pa.binary()), pa.array(list(cells), pa.list_(pa.int64())),
                        ],
                        ["cell_set", "cell", "vec_id", "unit", "cells"],
                    )

    def compare(rows: pa.Table) -> pa.Table:
        one, two = rows.column("first_block")[0].as_py(), rows.column("second_block")[0].as_py()
        s = rows.column("cell_set")[0].as_py()
        block = rows.column("block").to_numpy()
        ids = rows.column("vec_id").to_numpy()
        unit = np.frombuffer(b"".join(rows.column("unit").to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        cells = np.array(rows.column("cells").to_pylist(), dtype=np.int64)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        i, j = _close(unit[left], unit[right], directions[: unit.shape[1]], window, count, min_cosine)
        i, j = left[i], right[j]
        new = (i < j) if one == two else np.ones(len(i), dtype=bool)
        new &= cells[i, s] == cells[j, s]
        if s:  # a pair that shares a cell of an earlier set was linked there
            new &= ~(cells[i, :s] == cells[j, :s]).any(axis=1)
        i, j = i[new], j[new]
        links = np.bincount(np.concatenate((i, j)), minlength=len(ids))
        least = ids.copy()
        while len(i):  # spread the smallest id over the links
            before = least.copy()
            low = np.minimum(least[i], least[j])
            np.minimum.at(least, i, low)
            np.minimum.at(least, j, low)
            if (least == before).all():
                break
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "least": least[some]})

    chosen = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding")).filter("vec_id IS NOT NULL")
    keyed = chosen.mapInArrow(key, KEYED)
    blocks = keyed.groupBy("cell_set", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n"))
    crowded = blocks.filter("n > 1").select(F.col("cell_set").alias("s"), F.col("cell").alias("c"), "blocks", "n")
    dealt = keyed.join(crowded, (F.col("cell_set") == F.col("s")) & (F.col("cell") == F.col("c"))).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    )
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("partner")
    bundle = F.when(F.col("n") > BUNDLE_ROWS, F.col("cell")).otherwise(F.pmod(F.xxhash64("cell"), F.lit(bundles)))
    dealt = dealt.select("cell_set", bundle.alias("bundle"), F.length("unit").alias("size"), "vec_id", "unit", "cells", "block", partner).select(
        "*", F.least("block", "partner").alias("first_block"), F.greatest("block", "partner").alias("second_block")
    )
    found = dealt.groupBy("cell_set", "bundle", "size", "first_block", "second_block").applyInArrow(compare, "vec_id long, links long, least long")
    found = cut_lineage(found.groupBy("vec_id", "least").agg(F.sum("links").alias("links")))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("linked")).agg(F.sum("links").alias("n_links"))
    return (
        chosen.select("vec_id")
        .join(counts, F.col("vec_id") == F.col("linked"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
