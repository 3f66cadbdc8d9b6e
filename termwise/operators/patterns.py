"""Combinations of signals over a student's last terms, and how often the student then fails to return.

The signals of a row are the bits of one number. Rows are first counted by that number, so what follows does not grow
with the data: with 21 signals there are at most 2^21 different rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise import spec

TERMS = 3


def signals(first_row: Column) -> dict[str, Column]:
    """What can go wrong in one term; a student's first row has no gap before it."""
    c = F.col
    return {
        "part_time": c("enrollment_intensity_numeric") == 0,
        "withdrew": c("courses_withdrawn") > 0,
        "repeated": c("courses_repeated") > 0,
        "unfinished": c("credits_completed") < c("credits_attempted"),
        "gpa_fell": c("gpa_change") < 0,
        "no_advising": c("advising_contact_flag") == 0,
        "gap": (c("prior_term_enrolled_flag") == 0) & ~first_row,
    }


def counts_of_supersets(held: np.ndarray, bits: int) -> np.ndarray:
    """For every set of bits, the sum of ``held`` over all sets that contain it."""
    total = held.copy()
    for bit in range(bits):
        pairs = total.reshape(-1, 2, 1 << bit)
        pairs[:, 0] += pairs[:, 1]
    return total


def risk_patterns(features: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every set of signals over three attended terms that at least ``min_share`` of the labeled rows hold.

    A row covers its own term (0) and the two attended before it (1, 2); rows without two earlier ones are left out. Gives
    ``pattern``, ``n``, ``attrition_rate`` and ``lift``, the rate compared with that of all rows.
    """
    by_student = Window.partitionBy("student_id").orderBy("term_order")
    names = list(signals(F.lit(False)))
    items = sorted(f"{back}:{name}" for back in range(TERMS) for name in names)
    position = F.row_number().over(by_student)
    own = F.array(*[F.coalesce(s, F.lit(False)) for s in signals(F.col("position") == 1).values()])
    rows = features.withColumn("position", position).withColumn("signals_0", own)
    for back in range(1, TERMS):
        rows = rows.withColumn(f"signals_{back}", F.lag("signals_0", back).over(by_student))

    def bit(k: int, item: str) -> Column:
        back, name = item.split(":")
        return F.when(F.col(f"signals_{back}")[names.index(name)], 1 << k).otherwise(0)

    covered = rows.where((F.col("position") >= TERMS) & F.col(spec.LABEL).isNotNull())
    held = covered.select(sum((bit(k, i) for k, i in enumerate(items)), F.lit(0)).alias("held"), (1 - F.col(spec.LABEL)).cast("long").alias("left"))
    counts = held.groupBy("held").agg(F.count("*").alias("n"), F.sum("left").alias("left"))

    def frequent(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, left = (np.zeros(1 << len(items), dtype=np.int64) for _ in range(2))
        for part in parts:
            n[part["held"]] += part["n"]
            left[part["held"]] += part["left"]
        n, left = counts_of_supersets(n, len(items)), counts_of_supersets(left, len(items))
        chosen = np.flatnonzero(n / max(n[0], 1) >= min_share) if n[0] else np.array([], dtype=np.int64)
        chosen = chosen[(chosen > 0) & (n[chosen] > 0)]
        yield pd.DataFrame({"held": chosen, "n": n[chosen], "left": left[chosen], "rows": n[0], "all_left": left[0]})

    found = counts.repartition(1).mapInPandas(frequent, "held long, n long, left long, rows long, all_left long")
    in_pattern = [F.when(F.col("held").bitwiseAND(1 << k) != 0, item) for k, item in enumerate(items)]
    rate = F.col("left") / F.col("n")
    return found.select(
        F.concat_ws(",", *in_pattern).alias("pattern"),
        "n",
        rate.alias("attrition_rate"),
        F.try_divide(rate, F.col("all_left") / F.col("rows")).alias("lift"),
    )
