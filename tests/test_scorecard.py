"""Score cards: margins, calibration, tiers and top factors against plain Python arithmetic."""

import math

import pytest
from pyspark.sql import functions as F

from termwise.operators.scorecard import Scorecard, active_scorecard, top_factors
from termwise.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS


def tables(spark):
    import datetime as dt

    versions = spark.createDataFrame(
        [
            ("v1", dt.datetime(2024, 1, 1), "logistic_regression", 10, 12, 0.5, 1.2, -0.1, 0.2, 0.5, True),
            ("v0", dt.datetime(2023, 1, 1), "logistic_regression", 8, 10, 0.1, 1.0, 0.0, 0.3, 0.6, False),
        ],
        MODEL_VERSIONS,
    )
    weights = spark.createDataFrame(
        [
            ("v1", "term_gpa", None, 3.0, 0.5, 0.8),
            ("v1", "credits_attempted", None, 12.0, 4.0, -0.2),
            ("v1", "gpa_change", None, 0.0, None, 0.3),  # missing scale: contributes 0
            ("v1", "program", "Biology", None, None, 0.25),
            ("v1", "program", "Psychology", None, None, -0.25),
            ("v0", "term_gpa", None, 2.0, 1.0, 1.0),
        ],
        MODEL_WEIGHTS,
    )
    return versions, weights


def test_scores_match_arithmetic(spark):
    versions, weights = tables(spark)
    card = active_scorecard(versions, weights)
    assert card.version == "v1"
    rows = [(3.5, 16.0, 1.0, "Biology"), (2.0, 8.0, -1.0, "Nursing Science"), (3.0, 12.0, 0.0, "Psychology")]
    df = spark.createDataFrame(rows, "term_gpa double, credits_attempted double, gpa_change double, program string")
    out = card.score(df).collect()
    for (gpa, att, _, prog), r in zip(rows, out):
        m = 0.5 + 0.8 * (gpa - 3.0) / 0.5 - 0.2 * (att - 12.0) / 4.0 + {"Biology": 0.25, "Psychology": -0.25}.get(prog, 0.0)
        p = 1 / (1 + math.exp(-(1.2 * m - 0.1)))
        assert r["margin"] == pytest.approx(m, abs=1e-12)
        assert r["persistence_probability"] == pytest.approx(p, abs=1e-12)
        risk = 1 - p
        assert r["risk_category"] == ("low" if risk < 0.2 else "medium" if risk < 0.5 else "high")


def test_tiers_tie_goes_up(spark):
    card = Scorecard("v", 0.0, 1.0, 0.0, 0.2, 0.5, 1, 2)
    df = spark.createDataFrame([(x,) for x in (0.1, 0.2, 0.35, 0.5, 0.9)], "risk double")
    assert [r[0] for r in df.select(card.tier(F.col("risk"))).collect()] == ["low", "medium", "medium", "high", "high"]


def test_top_factors_order_and_ties(spark):
    df = spark.createDataFrame(
        [([("a", 0.1, 0), ("b", -0.3, 1), ("c", 0.3, 2), ("d", 0.0, 3), ("e", 0.2, 4), ("f", -0.05, 5), ("g", 0.123456, 6)],)],
        "c array<struct<feature:string,contribution:double,position:int>>",
    )
    got = df.select(top_factors(F.col("c"))).first()[0]
    assert [g["feature"] for g in got] == ["b", "c", "e", "g", "a"]
    assert got[3]["contribution"] == 0.1235
    assert got[0]["direction"] == "increases_risk" and got[1]["direction"] == "increases_persistence_likelihood"


def test_additive_margin_forms_agree(spark):
    versions, weights = tables(spark)
    card = active_scorecard(versions, weights)
    df = spark.createDataFrame([(3.1, 14.0, 0.2, "Biology")], "term_gpa double, credits_attempted double, gpa_change double, program string")
    a, b = df.select(card.margin(), card.margin_direct()).first()
    assert a == pytest.approx(b, abs=1e-12)
