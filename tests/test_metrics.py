"""Binary metrics against hand-computed answers and a brute-force pair count."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from termwise.operators import metrics


def frame(spark, ys, ps, groups=None):
    rows = [(int(y), float(p), (groups[i] if groups else "g")) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "label int, p double, g string")


def test_tied_scores_worked_by_hand(spark):
    """Two rows share the score 0.7, one of each class: they count half in the ROC area and enter a step together."""
    df = frame(spark, [0, 1, 0, 1, 1, 0, 0], [0.95, 0.7, 0.7, 0.55, 0.2, 0.1, 0.45])
    r = metrics.binary_metrics(df, "label", "p").first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 2, 1, 2)
    assert (r["precision"], r["recall"]) == (pytest.approx(1 / 2), pytest.approx(2 / 3))
    assert r["positive_rate"] == pytest.approx(3 / 7)
    assert r["roc_auc"] == pytest.approx(5.5 / 12)
    assert r["average_precision"] == pytest.approx((1 / 3 + 1 / 2 + 1 / 2) / 3)
    assert r["brier_score"] == pytest.approx(2.5375 / 7)


def brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def brute_ap(ys, ps):
    P = sum(ys)
    out = 0.0
    for t in sorted(set(ps), reverse=True):
        tp = sum(1 for y, p in zip(ys, ps) if p >= t and y == 1)
        fp = sum(1 for y, p in zip(ys, ps) if p >= t and y == 0)
        gain = sum(1 for y, p in zip(ys, ps) if p == t and y == 1) / P
        out += gain * tp / (tp + fp)
    return out


@pytest.mark.parametrize("values_per_range", [1, 70, 50_000])
def test_grouped_with_ties_matches_brute_force(spark, values_per_range):
    rng = random.Random(7)
    ys, ps, gs = [], [], []
    for g in ("a", "b", "c"):
        for _ in range(60):
            ys.append(rng.random() < 0.4)
            ps.append(round(rng.random(), 1))  # coarse scores force many ties
            gs.append(g)
    df = frame(spark, ys, ps, gs)
    out = {r["g"]: r for r in metrics.ranking_metrics(df, "label", "p", ["g"], values_per_range=values_per_range).collect()}
    for g in ("a", "b", "c"):
        sel = [(int(y), p) for y, p, gg in zip(ys, ps, gs) if gg == g]
        y_, p_ = [s[0] for s in sel], [s[1] for s in sel]
        assert out[g]["roc_auc"] == pytest.approx(brute_auc(y_, p_), abs=1e-12)
        assert out[g]["average_precision"] == pytest.approx(brute_ap(y_, p_), abs=1e-12)


def test_one_class_gives_null_auc(spark):
    df = frame(spark, [1, 1, 1], [0.2, 0.5, 0.7])
    r = metrics.binary_metrics(df, "label", "p").first()
    assert r["roc_auc"] is None
    assert r["average_precision"] == pytest.approx(1.0)


def test_running_sums_of_several_columns(spark):
    rows = [("x", float(v), 1, 2) for v in (-5, -1, 0, 3, 10, 11)]
    df = spark.createDataFrame(rows, "g string, v double, a int, b int")
    out = metrics.running_sums(df, ["g"], "v", ["a", "b"], values_per_range=64).orderBy("v").collect()
    assert [r["cum_a"] for r in out] == [1, 2, 3, 4, 5, 6]
    assert [r["cum_b"] for r in out] == [2, 4, 6, 8, 10, 12]


def test_classification_report(spark):
    df = frame(spark, [1, 1, 1, 0, 0], [0.9, 0.8, 0.4, 0.3, 0.6])
    rows = {r["class_name"]: r for r in metrics.classification_report(df, "label", "p").collect()}
    assert rows["persisted"]["precision"] == pytest.approx(2 / 3)
    assert rows["did_not_persist"]["precision"] == pytest.approx(1 / 2)
    assert rows["did_not_persist"]["support"] == 2
    assert rows["accuracy"]["f1"] == pytest.approx(3 / 5)
    assert rows["macro_avg"]["recall"] == pytest.approx((2 / 3 + 1 / 2) / 2)
    assert rows["weighted_avg"]["recall"] == pytest.approx((2 / 3 * 3 + 1 / 2 * 2) / 5)


def test_confusion_by_threshold(spark):
    df = frame(spark, [1, 1, 1, 0, 0], [0.9, 0.8, 0.4, 0.3, 0.6])
    rows = {r["threshold"]: r for r in metrics.confusion_by_threshold(df, "label", "p", (0.5, 0.95)).collect()}
    assert (rows[0.5]["tp"], rows[0.5]["fp"]) == (2, 1)
    assert rows[0.95]["tp"] == 0 and rows[0.95]["precision"] == 0.0 and rows[0.95]["f1"] == 0.0


def test_calibration_curve_right_closed(spark):
    ys = [0, 1] * 10
    ps = [i / 20 for i in range(20)]
    out = metrics.calibration_curve(frame(spark, ys, ps), "label", "p").collect()
    assert sum(r["n"] for r in out) == 20
    assert all(0 <= r["bin"] <= 9 for r in out)
    assert math.isclose(sum(r["mean_predicted"] * r["n"] for r in out), sum(ps))


@pytest.mark.parametrize("outliers", [(0.0, 1.0), (1e3, 1e9), (-1e300, 1e3)])
def test_crowded_values_spread_over_ranges(spark, outliers):
    """Values that crowd in one place, with two far away: no range holds twice its share."""
    crowd = F.lit(0.5) + F.col("id") * 1e-9
    value = F.when(F.col("id") == 0, outliers[0]).when(F.col("id") == 1, outliers[1]).otherwise(crowd)
    df = spark.range(60_000).select(F.lit("x").alias("g"), value.alias("v"), "id")
    ranges = metrics.value_ranges(df, ["g"], "v", 2000).groupBy("_bucket").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranges = ranges.orderBy("_bucket").toPandas()
    assert ranges["n"].sum() == 60_000 and ranges["n"].max() <= 4000
    assert (ranges["high"][:-1].values < ranges["low"][1:].values).all()
    out = metrics.running_sums(df, ["g"], "v", ["id"], 2000).orderBy("v").toPandas()
    assert (out["cum_id"] == out["id"].cumsum()).all()
