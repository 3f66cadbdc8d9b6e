"""Cohort summaries and the intervention arithmetic (assumed rates, not causal estimates)."""

import pytest

from termwise.operators import cohorts
from termwise.sources.tables import INTERVENTION_SCENARIOS


def scored(spark):
    rows = [("high", 0)] * 60 + [("high", 1)] * 90 + [("low", 1)] * 10
    return spark.createDataFrame(rows, "risk_category string, persisted_next_term int")


def test_intervention_known_answer(spark):
    scen = spark.createDataFrame(
        [
            (1, "four in five reached", ["high"], 0.8, 0.3),
            (2, "repeated tiers", ["high", "high", "medium"], 0.5, 0.5),
            (3, "over one", ["high"], 1.5, 0.5),
            (4, "unknown tier", ["High"], 0.5, 0.5),
            (5, "empty", [], 0.5, 0.5),
            (6, "null rate", ["high"], None, 0.5),
            (7, "no effect", ["low", "high"], 1.0, 0.0),
            (8, "nobody in the tier", ["medium"], 0.4, 0.4),
        ],
        INTERVENTION_SCENARIOS,
    )
    out = {(r["scenario_id"], r["risk_category"]): r for r in cohorts.intervention_grid(scored(spark), scen).collect()}
    r = out[(1, "high")]
    assert (r["n"], r["baseline_attrition"], r["scenario_attrition"], r["students_retained"]) == (150, 60.0, 45.6, 14.4)
    assert out[(1, "all")]["students_retained"] == 14.4
    assert (2, "medium") not in out and out[(2, "all")]["n"] == 150
    assert {k[0] for k in out} == {1, 2, 7, 8}
    assert out[(7, "all")]["students_retained"] == 0.0 and out[(7, "all")]["baseline_attrition"] == 60.0
    empty = out[(8, "all")]
    assert (empty["n"], empty["baseline_attrition"], empty["students_retained"]) == (0, 0.0, 0.0) and (8, "medium") not in out
    rejected = {r["scenario_id"]: r["rejection_reason"] for r in cohorts.rejected_scenarios(scen).collect()}
    assert set(rejected) == {3, 4, 5, 6}


def test_risk_distribution_lists_all_tiers(spark):
    rows = {r["risk_category"]: r for r in cohorts.risk_distribution(scored(spark)).collect()}
    assert rows["medium"]["n"] == 0 and rows["medium"]["observed_attrition"] is None
    assert rows["high"]["observed_attrition"] == pytest.approx(0.4)


def test_student_outcomes_and_retention(spark):
    df = spark.createDataFrame(
        [("A", 1, 0, 0), ("A", 2, 0, 0), ("A", 5, 1, 0), ("B", 2, 0, 0), ("B", 3, 0, 1), ("C", 4, 0, 0)],
        "student_id string, term_order int, is_graduating_term int, censored_flag int",
    )
    out = {r["student_id"]: r for r in cohorts.student_outcomes(df).collect()}
    assert (out["A"]["outcome"], out["A"]["gaps"]) == ("graduated", 2)
    assert out["B"]["outcome"] == "still_enrolled" and out["C"]["outcome"] == "stopped_out"
    ret = {(r["entry_term_order"], r["k"]): r for r in cohorts.entry_cohort_retention(df, 5).collect()}
    assert ret[(1, 4)]["enrolled"] == 1 and ret[(1, 2)]["enrolled"] == 0 and ret[(2, 1)]["share"] == 1.0
    assert max(k for e, k in ret if e == 4) == 1
