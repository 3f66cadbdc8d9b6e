"""Scoring jobs against plain arithmetic over the scored rows."""

import pytest
from pyspark.sql import functions as F

from termwise.operators.scorecard import load_scorecards
from termwise.plans import scoring
from termwise.sources.tables import read_table


def pairwise_auc(labels, scores):
    ones = [s for y, s in zip(labels, scores) if y == 1]
    zeros = [s for y, s in zip(labels, scores) if y == 0]
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_versions_are_compared_on_the_same_rows(spark, small_dir):
    cards = load_scorecards(read_table(spark, small_dir, "model_versions"), read_table(spark, small_dir, "model_weights"))
    active = next(c for c in cards.values() if c.active)
    found = {r["model_version"]: r for r in scoring.version_score_comparison(spark, small_dir).collect()}
    assert set(found) == set(cards) and found[active.version]["tier_agreement"] == 1.0
    rows = scoring.feature_rows(spark, small_dir).where(
        F.col("persisted_next_term").isNotNull() & (F.col("term_order") > active.validation_max_term_order)
    )
    base = active.score(rows, "active_").cache()
    for name, card in cards.items():
        r, got = card.score(base).toPandas(), found[name]
        p, y = r.persistence_probability, r.persisted_next_term
        assert got["n"] == len(r) and got["brier_score"] == pytest.approx(((p - y) ** 2).mean())
        assert got["roc_auc"] == pytest.approx(pairwise_auc(y, p))
        assert got["tier_agreement"] == pytest.approx((r.risk_category == r.active_risk_category).mean())
        for tier in ("low", "medium", "high"):
            assert got[f"share_{tier}"] == pytest.approx((r.risk_category == tier).mean())


def test_cut_points_are_quantiles_of_validation_risk(spark, small_dir):
    scored, _ = scoring.scored_features(spark, small_dir)
    risk = scored.where("split = 'validation'").select("risk_probability").toPandas().risk_probability
    low, medium = scoring.risk_thresholds(spark, small_dir).first()
    assert (low, medium) == pytest.approx((risk.quantile(0.6), risk.quantile(0.9)), abs=1e-12)
    near = scoring.risk_thresholds_approx(spark, small_dir).first()
    assert abs((risk <= near["low_max"]).mean() - 0.6) < 0.01 and abs((risk <= near["medium_max"]).mean() - 0.9) < 0.01
