"""Intervals for the gap in ranking quality between a group and all others, by redrawing whole entities.

Every entity gets its number of copies in each draw from a hash of its id, so all its rows are drawn together, no table of
draws is joined and any partitioning gives the same result. Copies follow a Poisson distribution with mean 1, which is
drawing with replacement but for the total being free.

Rows are split into ranges of scores. A range is summed up by the pairs ranked right within it and the weight of each
label; two neighbouring ranges add to the sums of one, since every score of the upper is above every score of the lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.functions.hashed import STEP, uniform

#: Draws that are worked on at once, which bounds the memory of a task.
DRAWS_AT_ONCE = 100
#: Chance of at most 0, 1, 2 ... copies of an entity in a draw.
COPIES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def copies_drawn(entities: np.ndarray, draws: np.ndarray, seed: int) -> np.ndarray:
    """Copies of each entity (rows) in each draw (columns). Draw 0 is the data as it is."""
    with np.errstate(over="ignore"):
        x = entities.astype(np.uint64)[:, None] + (draws.astype(np.uint64) + np.uint64(seed) * np.uint64(1 << 32)) * STEP
    copies = np.searchsorted(COPIES, uniform(x), side="right").astype(np.float64)
    copies[:, draws == 0] = 1.0
    return copies


class RankedSums:
    """For groups a and b: weight of the pairs where a positive of a ranks above a negative of b, and of each label."""

    def __init__(self, right: np.ndarray, positives: np.ndarray, negatives: np.ndarray):
        self.right, self.positives, self.negatives = right, positives, negatives

    @classmethod
    def of_rows(cls, score: np.ndarray, positive: np.ndarray, group: np.ndarray, copies: np.ndarray, groups: int) -> RankedSums:
        """Sums of rows ordered by score; a tie counts half."""
        member = np.equal.outer(np.arange(groups), group).astype(np.float64)
        positives, negatives = member[:, positive] @ copies[positive], member[:, ~positive] @ copies[~positive]
        right = np.zeros((groups, groups, copies.shape[1]))
        for b in range(groups):
            against = ~positive & (group == b)
            below = np.vstack([np.zeros(copies.shape[1]), np.cumsum(copies[against], axis=0)])
            first, last = (np.searchsorted(score[against], score[positive], side) for side in ("left", "right"))
            right[:, b] = member[:, positive] @ (copies[positive] * (below[first] + below[last]) / 2)
        return cls(right, positives, negatives)

    def below(self, upper: RankedSums) -> RankedSums:
        across = upper.positives[:, None] * self.negatives[None, :]
        return RankedSums(self.right + upper.right + across, self.positives + upper.positives, self.negatives + upper.negatives)

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in (self.right, self.positives, self.negatives)])

    @classmethod
    def from_flat(cls, values: np.ndarray, groups: int) -> RankedSums:
        parts = np.asarray(values).reshape(groups * (groups + 2), -1)
        square = groups * groups
        return cls(parts[:square].reshape(groups, groups, -1), parts[square : square + groups], parts[square + groups :])

    def auc(self, member: np.ndarray) -> np.ndarray:
        """ROC-AUC among the groups marked in ``member``, for each draw; NaN where a label is missing."""
        pairs = self.positives[member].sum(axis=0) * self.negatives[member].sum(axis=0)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(pairs > 0, self.right[np.ix_(member, member)].sum(axis=(0, 1)) / pairs, np.nan)


def _whole_scores(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same ordered rows, cut only where the score changes."""
    held: list[pd.DataFrame] = []
    for part in parts:
        if part.empty:
            continue
        last = part["score"] == part["score"].iloc[-1]
        if held and (part["score"].iloc[0] != held[-1]["score"].iloc[-1] or not last.all()):
            yield pd.concat([*held, part[~last]])
            held = []
        elif not held and not last.all():
            yield part[~last]
        held.append(part[last])
    if held:
        yield pd.concat(held)


def gap_intervals(
    rows: DataFrame, attributes: Sequence[str], label: str, score: str, entity: str, draws: int = 2000, seed: int = 42
) -> DataFrame:
    """One row per attribute and value: its entities, ROC-AUC, gap to all other known values, and a 95 % interval.

    Values for which the group or the others lack a label are left out, and so are draws in which that happens.
    """
    texts = [F.col(a).cast("string").alias(a) for a in attributes]
    long = rows.select(F.col(entity).alias("entity"), *texts).distinct().unpivot(["entity"], list(attributes), "attribute", "value_label")
    sizes = long.where("value_label IS NOT NULL").groupBy("attribute", "value_label").agg(F.count_distinct("entity").alias("students"))
    values: dict[str, list[str]] = {}
    for r in sizes.orderBy("attribute", "value_label").collect():  # a row per value of an attribute
        values.setdefault(r["attribute"], []).append(r["value_label"])
    steps = [np.arange(first, min(first + DRAWS_AT_ONCE, draws + 1)) for first in range(0, draws + 1, DRAWS_AT_ONCE)]

    def sum_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], RankedSums] = {}
        lowest = None
        for part in _whole_scores(parts):
            lowest = part["score"].iloc[0] if lowest is None else lowest
            at, positive = part["score"].to_numpy(), part["label"].to_numpy() == 1
            groups = {a: pd.Categorical(part[a], categories=known).codes for a, known in values.items()}
            for step, numbers in enumerate(steps):
                copies = copies_drawn(part["entity"].to_numpy(), numbers, seed)
                for a, group in groups.items():
                    known = group >= 0
                    new = RankedSums.of_rows(at[known], positive[known], group[known], copies[known], len(values[a]))
                    sums[a, step] = sums[a, step].below(new) if (a, step) in sums else new
        for (a, step), total in sums.items():
            yield pd.DataFrame({"attribute": [a], "step": [step], "lowest": [lowest], "sums": [total.flat()]})

    def compare(key: tuple[str, int], parts: pd.DataFrame) -> pd.DataFrame:
        attribute, step = key
        known = values[attribute]
        total = None
        for flat in parts.sort_values("lowest")["sums"]:
            new = RankedSums.from_flat(flat, len(known))
            total = new if total is None else total.below(new)
        out = []
        for k, value in enumerate(known):
            inside = np.arange(len(known)) == k
            auc = total.auc(inside)
            out.append(pd.DataFrame({"attribute": attribute, "value_label": value, "draw": steps[step], "auc": auc, "gap": auc - total.auc(~inside)}))
        return pd.concat(out)

    chosen = rows.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(entity).alias("entity"), F.col(label).cast("int").alias("label"), F.col(score).cast("double").alias("score"), *texts
    )
    ranges = chosen.repartitionByRange("score").sortWithinPartitions("score")
    summed = ranges.mapInPandas(sum_up, "attribute string, step int, lowest double, sums array<double>")
    drawn = summed.groupBy("attribute", "step").applyInPandas(compare, "attribute string, value_label string, draw int, auc double, gap double")
    as_is, redrawn = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("gap"))
    gaps = drawn.groupBy("attribute", "value_label").agg(
        F.max(F.when(as_is, F.col("auc"))).alias("roc_auc"),
        F.max(F.when(as_is, F.col("gap"))).alias("gap"),
        F.percentile(redrawn, F.array(F.lit(0.025), F.lit(0.975))).alias("limits"),
    )
    return sizes.join(gaps.where("gap IS NOT NULL"), ["attribute", "value_label"]).select(
        "attribute", "value_label", "students", "roc_auc", "gap", F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high")
    )
