"""Gap intervals against plain redrawing, and what the inputs reveal about protected attributes."""

import numpy as np

from termwise.operators import resampling
from termwise.plans import equity

SCHEMA = "student string, label int, p double, band string, flag int"


def made_up_rows(students=400):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(students):
        band = ["x", "y", "z", None][rng.integers(4)]
        for _ in range(rng.integers(1, 4)):
            label = int(rng.random() < 0.6)
            skill = 0.3 if band == "x" else 0.1
            rows.append((f"s{s}", label, round(float(rng.random() + skill * label), 2), band, 1))
    return rows


def auc(score, label, weight):
    up, down = label == 1, label == 0
    right = (score[up][:, None] > score[down]) + 0.5 * (score[up][:, None] == score[down])
    total = weight[up].sum() * weight[down].sum()
    return weight[up] @ right @ weight[down] / total if total else np.nan


def test_intervals_equal_plain_redrawing(spark):
    rows = made_up_rows()
    args = (("band", "flag"), "label", "p", "student")
    found = {r["value_label"]: r for r in resampling.gap_intervals(spark.createDataFrame(rows, SCHEMA).repartition(5), *args, draws=1500).collect()}
    assert set(found) == {"x", "y", "z"}  # everyone has the same flag, so there is nobody to compare with
    known = [r for r in rows if r[3]]
    students = np.array([int(r[0][1:]) for r in known])
    label, score, band = (np.array([r[k] for r in known]) for k in (1, 2, 3))
    rng = np.random.default_rng(1)
    draws = [np.ones(400)] + [np.bincount(rng.integers(0, 400, 400), minlength=400) for _ in range(1500)]
    for value, row in found.items():
        own = band == value
        gaps = [auc(score[own], label[own], d[students[own]]) - auc(score[~own], label[~own], d[students[~own]]) for d in draws]
        low, high = np.percentile(gaps[1:], [2.5, 97.5])
        assert row["students"] == len(set(students[own])) and abs(row["gap"] - gaps[0]) < 1e-12
        assert abs(row["roc_auc"] - auc(score[own], label[own], np.ones(own.sum()))) < 1e-12
        assert abs(row["low"] - low) < 0.15 * (high - low) and abs(row["high"] - high) < 0.15 * (high - low)
    again = resampling.gap_intervals(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), *args, draws=1500).collect()
    assert {r["value_label"]: r for r in again} == found


def test_scores_that_cross_batches_stay_together():
    import pandas as pd

    parts = [pd.DataFrame({"score": s}) for s in ([1, 1, 2], [2, 2], [2, 3], [], [4], [4, 5])]
    cut = [list(p["score"]) for p in resampling._whole_scores(iter(parts))]
    assert sum(cut, []) == [1, 1, 2, 2, 2, 2, 3, 4, 4, 5]
    assert all(a[-1] < b[0] for a, b in zip(cut, cut[1:]))


def test_leakage_lists_every_value_once(spark, small_dir):
    rows = equity.proxy_leakage(spark, small_dir).toPandas()
    assert not rows.duplicated(["attribute", "value_label"]).any() and (rows.train_rows > 0).all()
    flag = rows[rows.attribute == "first_gen_flag"]
    assert len(flag) == 2 and flag.roc_auc.nunique() == 1
    assert rows.roc_auc.dropna().between(0, 1).all()
