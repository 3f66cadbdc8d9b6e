"""Logistic regressions over growing histories: for every period, the model of all rows before it.

The models differ only in where their history ends, so one pass over the rows serves all of them. Each pass of Newton's
method sums, per model, the slope and the curvature of its loss, a vector and a small matrix; a handful of passes reach the
optimum, however many rows and periods there are. Every model has means, scales and class weights of its own history.
A model's standardised inputs are a linear map of the shared ones, so the map is applied to the sums and not to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A step below this changes no weight that matters: the error after it is about its square.
SMALL_STEP = 1e-6
MOST_PASSES = 100
#: Inputs up to which the curvature, a matrix per model and task, is small.
MOST_COLUMNS = 100


@dataclass
class History:
    """The rows before one period: their number, label weights, and the map from shared to own standardised inputs."""

    period: int
    rows: int
    label_weight: tuple[float, float]
    own: np.ndarray


def histories(rows: DataFrame, numeric: int) -> list[History]:
    """One history for each period with rows before which both labels occur.

    ``rows`` holds ``period``, ``label`` and the array ``x``, whose first ``numeric`` entries get standardised.
    """
    y = F.col("label")
    each = [f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("mean", F.avg), ("spread", F.var_pop), ("low", F.min), ("high", F.max)) for i in range(numeric)]
    per_period = rows.groupBy("period").agg(F.count_if(y == 0).alias("zeros"), F.count_if(y == 1).alias("ones"), F.first(F.size("x")).alias("size"), *each)
    out, zeros, ones = [], 0, 0
    mean, squares = np.zeros(numeric), np.zeros(numeric)
    low, high = np.full(numeric, np.inf), np.full(numeric, -np.inf)
    for r in per_period.orderBy("period").collect():
        n = zeros + ones
        if zeros and ones:
            scale = np.sqrt(squares / n)
            scale[low == high] = 1.0  # the deviation of a constant may be off zero by a rounding error
            own = np.eye(r["size"] + 1)
            own[range(numeric), range(numeric)] = 1 / scale
            own[:numeric, -1] = -mean / scale
            out.append(History(r["period"], n, (n / (2 * zeros), n / (2 * ones)), own))
        more = r["zeros"] + r["ones"]
        means, spreads, lows, highs = (np.array([r[f"{name}{i}"] for i in range(numeric)]) for name in ("mean", "spread", "low", "high"))
        low, high, step = np.minimum(low, lows), np.maximum(high, highs), means - mean
        squares = squares + more * spreads + step**2 * n * more / (n + more)
        mean = mean + step * more / (n + more)
        zeros, ones = zeros + r["zeros"], ones + r["ones"]
    return out


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The inputs of a batch with a last column of ones, for the intercept."""
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.hstack([x, np.ones((len(x), 1))])


def _sums(rows: DataFrame, models: list[tuple[History, np.ndarray]]) -> dict[int, np.ndarray]:
    """Per model, by its period: loss, slope and curvature of its history at the given weights of the shared inputs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(models[0][1])
        total = np.zeros((len(models), 1 + size + size * size))
        for batch in batches:
            if not batch.num_rows:
                continue
            period = batch.column("period").to_numpy()
            order = np.argsort(period, kind="stable")
            period, x, y = period[order], _matrix(batch)[order], batch.column("label").to_numpy()[order]
            for k, (history, weights) in enumerate(models):
                n = np.searchsorted(period, history.period)  # the rows before the period come first
                if n:
                    margin, label = x[:n] @ weights, y[:n]
                    p, w = 1 / (1 + np.exp(-np.clip(margin, -700, 700))), np.where(label == 1, history.label_weight[1], history.label_weight[0])
                    total[k, 0] += w @ (np.logaddexp(0, margin) - label * margin)
                    total[k, 1 : 1 + size] += (w * (p - label)) @ x[:n]
                    total[k, 1 + size :] += (x[:n].T @ ((w * p * (1 - p))[:, None] * x[:n])).ravel()
        periods = pa.array([history.period for history, _ in models], pa.int32())
        yield pa.RecordBatch.from_arrays([periods, pa.array(list(total), pa.list_(pa.float64()))], ["period", "part"])

    parts = rows.mapInArrow(add, "period int, part array<double>").select("period", F.posexplode("part").alias("i", "v"))
    summed = parts.groupBy("period", "i").agg(F.sum("v").alias("v")).toArrow()
    period, i, v = (summed[c].to_numpy() for c in ("period", "i", "v"))
    out = {}
    for history, _ in models:
        own = period == history.period
        out[history.period] = v[own][np.argsort(i[own])]
    return out


def fit_histories(rows: DataFrame, found: list[History], C: float = 1.0) -> dict[int, np.ndarray]:
    """Weights of the shared inputs, the intercept last, that minimise 0.5 * |w|^2 + C * sum(weight * logloss) per history.

    The penalty is on the weights ``w`` of a history's own standardised inputs, without the intercept.
    """
    size = len(found[0].own) if found else 0
    penalty = np.append(np.ones(size - 1), 0.0) if found else None
    at = {h.period: np.zeros(size) for h in found}
    step, best, done = {h.period: np.zeros(size) for h in found}, {h.period: np.inf for h in found}, set()
    for _ in range(MOST_PASSES):
        open_models = [h for h in found if h.period not in done]
        if not open_models:
            return {h.period: h.own.T @ at[h.period] for h in found}
        sums = _sums(rows, [(h, h.own.T @ (at[h.period] + step[h.period])) for h in open_models])
        for h in open_models:
            t, s = h.period, sums[h.period]
            tried = at[t] + step[t]
            loss = C * s[0] + 0.5 * penalty @ tried**2
            if loss > best[t] * (1 + 1e-12):  # too far: go half the way
                step[t] = step[t] / 2
            else:
                slope = C * (h.own @ s[1 : 1 + size]) + penalty * tried
                curvature = C * (h.own @ s[1 + size :].reshape(size, size) @ h.own.T) + np.diag(penalty)
                at[t], best[t], step[t] = tried, loss, -np.linalg.solve(curvature, slope)
            if np.abs(step[t]).max() < SMALL_STEP:
                at[t] = at[t] + step[t]
                done.add(t)
    raise RuntimeError("a regression did not converge")


def score_next_period(rows: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    """``period``, ``label`` and ``p``, the probability of label 1, of the rows of each period by the model of those before it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, period = _matrix(batch), batch.column("period").to_numpy()
            margin = np.zeros(len(x))
            for t in np.unique(period):
                margin[period == t] = x[period == t] @ weights[t]
            p = pa.array(1 / (1 + np.exp(-np.clip(margin, -700, 700))))
            yield pa.RecordBatch.from_arrays([batch.column("period"), batch.column("label"), p], ["period", "label", "p"])

    return rows.where(F.col("period").isin(*weights)).mapInArrow(score, "period int, label double, p double")
