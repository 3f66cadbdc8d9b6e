"""Explanations of the linear score card over whole tables.

For a linear model the Shapley value of an input, against a background equal to the
score card's centres, is its own term ``weight * (x - center) / scale`` (or the category
weight), in log-odds. Contributions are computed row-locally as one array column, so
explaining a table is a projection; only the per-input summaries aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise import spec
from termwise.functions.columns import sigmoid
from termwise.operators.scorecard import Scorecard

#: Numbers in the composite rows that a task holds at once.
COMPOSITE_CELLS = 1 << 21


def background_sample(
    train: DataFrame, n: int = 100, seed: int = spec.SEED, keys: tuple[str, ...] = ("student_id", "term_id"), columns: tuple[str, ...] = ()
) -> DataFrame:
    """min(n, rows) distinct training keys, the same for the same seed and input whatever the partitioning.

    Each row's rank is a seeded 64-bit hash of its key, so every row is equally likely and
    the choice is a distributed top-n (each partition keeps its own n best before merging). With ``columns`` these come
    along in the same pass; each key must then occur in one row only.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    rows = train.select(*keys, *columns) if columns else train.select(*keys).distinct()
    return rows.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def value_text(feature: str) -> Column:
    return F.col(feature).cast("string")


def linear_contributions(features: DataFrame, card: Scorecard, keys: tuple[str, ...] = ("student_id", "term_id")) -> DataFrame:
    """One row per input row and model input: its value as text, contribution and the base value."""
    items = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), value_text(f).alias("value"), c.alias("contribution"))
            for f, c in card.contributions()
        ]
    )
    return features.select(*keys, F.inline(items), F.lit(card.intercept).alias("base_value"))


def global_importance(rows: DataFrame, card: Scorecard) -> DataFrame:
    """Mean |contribution| per input over ``rows``, ranked (ties by record order); one aggregate pass."""
    contribs = card.contributions()
    wide = rows.agg(*[F.avg(F.abs(c)).alias(f) for f, c in contribs])
    names = [f for f, _ in contribs]
    pos = F.create_map(*[x for i, f in enumerate(names) for x in (F.lit(f), F.lit(i))])
    long = wide.unpivot([], names, "feature", "mean_abs_contribution").withColumn("_pos", pos[F.col("feature")])
    # 21 rows: a single-partition window over them is free.
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "_pos"))
    return long.select("feature", "mean_abs_contribution", rank.cast("int").alias("rank")).orderBy("rank")


def additivity_check(features: DataFrame, card: Scorecard, tolerance: float = 1e-6) -> DataFrame:
    """Does base + sum of contributions rebuild the margin (log-odds) or the raw probability?"""
    total = F.lit(card.intercept)
    for _, c in card.contributions():
        total = total + c
    margin = card.margin_direct()
    p_raw = sigmoid(margin)
    agg = features.agg(
        F.max(F.abs(total - margin)).alias("max_error_log_odds"),
        F.max(F.abs(total - p_raw)).alias("max_error_probability"),
    )
    scale = (
        F.when(F.col("max_error_log_odds") <= tolerance, "log_odds")
        .when(F.col("max_error_probability") <= tolerance, "probability")
        .otherwise("unknown")
    )
    return agg.select("max_error_log_odds", "max_error_probability", scale.alias("score_scale"))


def permutation_contributions(
    rows: DataFrame,
    background: list[dict],
    inputs: tuple[str, ...],
    encode: Callable[[str, Sequence], np.ndarray],
    score: Callable[[np.ndarray], np.ndarray],
    keys: tuple[str, ...] = ("student_id", "term_id"),
    seed: int = spec.SEED,
    additive: bool = False,
) -> DataFrame:
    """Model-agnostic Shapley values by antithetic permutation sampling (Strumbelj and Kononenko, 2014).

    For each row a seeded permutation of the inputs and its reverse are walked one input at a
    time; at step j the first j inputs of the walk come from the row and the rest from each
    background row, and the model's mean score over the background is v(j). The input added
    at step j receives v(j + 1) - v(j), averaged over the two walks, so the base value v(0)
    plus the contributions rebuilds the row's own score exactly.

    ``background`` is a small, fixed-size list of input rows (the background sample). ``encode`` turns the values of one
    input into floats, and ``score`` a matrix with a column per input into one score per row. Composite rows exist only
    as matrices inside a task, some rows at a time, and each row moves once.

    Many models score a sum with one part per input. For these set ``additive``: ``encode`` then gives an input's part of
    the sum, and ``score`` turns an array of sums into scores. The same composite rows are scored, but their sums are
    running sums along the walk, which takes a fraction of the time.
    """
    m = len(inputs)
    hashed = [F.struct(F.xxhash64(F.lit(seed), *keys, F.lit(i)).alias("h"), F.lit(i).alias("i")) for i in range(m)]
    order = F.transform(F.array_sort(F.array(*hashed)), lambda e: e["i"])
    known = np.stack([encode(f, [b.get(f) for b in background]) for f in inputs], axis=1)
    at_once = max(1, COMPOSITE_CELLS // ((m + 1) * (1 if additive else m) * len(background)))

    def walk_sums(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """``walk`` for parts of a sum: those taken from the row so far, and those still to come from the background."""
        order = np.argsort(at, axis=1)
        taken, left = np.zeros((len(x), m + 1, 1)), np.zeros((len(x), m + 1, len(known)))
        taken[:, 1:, 0] = np.cumsum(np.take_along_axis(x, order, axis=1), axis=1)
        left[:, :m] = np.cumsum(known.T[order[:, ::-1]], axis=1)[:, ::-1]
        return score(taken + left).mean(axis=2)

    def walk(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """v(0) to v(m) of each row, if input ``f`` is taken from the row after step ``at[f]``."""
        from_row = at[:, None, :] < np.arange(m + 1)[None, :, None]
        composite = np.where(from_row[:, :, None, :], x[:, None, None, :], known[None, None, :, :])
        return score(composite.reshape(-1, m)).reshape(len(x), m + 1, len(known)).mean(axis=2)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.stack([encode(f, batch.column(f).to_pylist()) for f in inputs], axis=1)
            places = np.argsort(batch.column("_order").flatten().to_numpy().reshape(-1, m), axis=1)
            for low in range(0, batch.num_rows, at_once):
                x, at = whole[low : low + at_once], places[low : low + at_once]
                gain, ends = 0.0, 0.0
                for place in (at, m - 1 - at):
                    v = (walk_sums if additive else walk)(x, place)
                    gain = gain + (np.take_along_axis(v, place + 1, 1) - np.take_along_axis(v, place, 1)) / 2
                    ends = ends + v[:, [0, m]] / 2
                part = batch.slice(low, len(x))
                columns = [*(part.column(k) for k in keys), pa.array(list(gain), pa.list_(pa.float64())), pa.array(ends[:, 0]), pa.array(ends[:, 1])]
                yield pa.RecordBatch.from_arrays(columns, [*keys, "_gain", "base_value", "score"])

    # A row costs thousands of evaluations, so few rows already deserve many tasks: the number is not left to their size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = [F.col(f) if f in spec.CATEGORICAL_FEATURES else F.col(f).cast("double").alias(f) for f in inputs]
    placed = rows.select(*keys, *numbers, order.alias("_order")).repartition(tasks, *keys)
    added = [T.StructField("_gain", T.ArrayType(T.DoubleType())), T.StructField("base_value", T.DoubleType()), T.StructField("score", T.DoubleType())]
    walked = placed.mapInArrow(explain, T.StructType([placed.schema[k] for k in keys] + added))
    each = F.arrays_zip(F.array(*map(F.lit, inputs)).alias("feature"), F.col("_gain").alias("contribution"))
    return walked.select(*keys, F.inline(each).alias("feature", "contribution"), "base_value", "score")
