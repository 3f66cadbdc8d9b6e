"""Explanations: exact for a linear score, additive for any score, reproducible samples."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwise.operators import explain
from termwise.operators.scorecard import Scorecard

INPUTS = ("term_gpa", "credits_attempted", "program")
BACKGROUND = [
    {"term_gpa": 2.0, "credits_attempted": 12.0, "program": "Biology"},
    {"term_gpa": 3.0, "credits_attempted": 15.0, "program": "Psychology"},
    {"term_gpa": 3.5, "credits_attempted": 9.0, "program": "Biology"},
    {"term_gpa": 1.5, "credits_attempted": 6.0, "program": "Undeclared"},
]


def rows(spark):
    data = [("S1", "T1", 3.9, 18.0, "Biology"), ("S2", "T1", 0.5, 3.0, "Nursing Science"), ("S3", "T2", 2.5, 12.0, "Psychology")]
    return spark.createDataFrame(data, "student_id string, term_id string, term_gpa double, credits_attempted double, program string")


def linear_model():
    """Functions made here travel to the workers by value."""

    def encode(feature, values):
        return np.array([0.3 * (v == "Biology") if feature == "program" else v for v in values], dtype=float)

    return encode, lambda x: 0.5 * x[:, 0] - 0.1 * x[:, 1] + x[:, 2]


encode, linear = linear_model()


def test_linear_score_gets_exact_values(spark):
    out = explain.permutation_contributions(rows(spark), BACKGROUND, INPUTS, encode, linear).collect()
    mean = {f: sum(b[f] for b in BACKGROUND) / 4 for f in ("term_gpa", "credits_attempted")}
    bio = sum(b["program"] == "Biology" for b in BACKGROUND) / 4
    source = {r["student_id"]: r for r in rows(spark).collect()}
    for r in out:
        x = source[r["student_id"]]
        want = {
            "term_gpa": 0.5 * (x["term_gpa"] - mean["term_gpa"]),
            "credits_attempted": -0.1 * (x["credits_attempted"] - mean["credits_attempted"]),
            "program": 0.3 * ((x["program"] == "Biology") - bio),
        }[r["feature"]]
        assert r["contribution"] == pytest.approx(want, abs=1e-12)


def test_nonlinear_score_is_additive(spark):
    score = lambda x: 1 / (1 + np.exp(1.0 - x[:, 0] * x[:, 1] - x[:, 2]))
    out = explain.permutation_contributions(rows(spark), BACKGROUND, INPUTS, encode, score)
    sums = out.groupBy("student_id").agg(F.sum("contribution").alias("s"), F.first("base_value").alias("b"), F.first("score").alias("f"))
    for r in sums.collect():
        assert r["b"] + r["s"] == pytest.approx(r["f"], abs=1e-12)


def test_values_are_those_of_some_order_and_its_reverse(spark, monkeypatch):
    """Each row's values, worked out one composite row at a time, fit one of the orders of the inputs."""
    monkeypatch.setattr(explain, "COMPOSITE_CELLS", 1)  # one row at a time
    score = lambda x: np.tanh(x[:, 0] * x[:, 1] / 10) + x[:, 2] * x[:, 0]
    found = {}
    for r in explain.permutation_contributions(rows(spark), BACKGROUND, INPUTS, encode, score).collect():
        found.setdefault(r["student_id"], {})[r["feature"]] = r["contribution"]
    encoded = lambda r: np.array([encode(f, [r[f]])[0] for f in INPUTS])
    for r in rows(spark).collect():
        worth = lambda taken: np.mean([score(np.where(taken, encoded(r), encoded(b))[None, :])[0] for b in BACKGROUND])
        fits = []
        for order in itertools.permutations(range(3)):
            gain = np.zeros(3)
            for walk in (order, order[::-1]):
                taken = np.zeros(3, dtype=bool)
                for i in walk:
                    before = worth(taken)
                    taken[i] = True
                    gain[i] += (worth(taken) - before) / 2
            fits.append(np.allclose(gain, [found[r["student_id"]][f] for f in INPUTS], atol=1e-12))
        assert any(fits)


def test_a_card_scores_matrices_as_it_scores_columns(spark):
    numeric, categories = {"term_gpa": (3.0, 0.5, 0.8), "credits_attempted": (None, None, 2.0)}, {"program": {"Biology": 0.25}}
    card = Scorecard("v", 0.5, 1.3, -0.2, 0.2, 0.5, 1, 2, numeric, categories, inputs=INPUTS)
    table = rows(spark).unionByName(rows(spark).limit(1).selectExpr("'S9' AS student_id", "term_id", "CAST(NULL AS double) AS term_gpa", "1.0 AS credits_attempted", "CAST(NULL AS string) AS program"))
    held = card.score(table).collect()
    matrix = np.stack([card.encoded(f, [r[f] for r in held]) for f in INPUTS], axis=1)
    assert card.probabilities(matrix).tolist() == pytest.approx([r["persistence_probability"] for r in held], abs=1e-14)


def test_running_sums_give_the_values_of_composite_rows(spark):
    numeric, categories = {"term_gpa": (3.0, 0.5, 0.8), "credits_attempted": (12.0, 4.0, -0.3)}, {"program": {"Biology": 0.25}}
    card = Scorecard("v", 0.5, 1.3, -0.2, 0.2, 0.5, 1, 2, numeric, categories, inputs=INPUTS)
    table = rows(spark).unionByName(rows(spark).limit(1).selectExpr("'S9' AS student_id", "term_id", "CAST(NULL AS double) AS term_gpa", "1.0 AS credits_attempted", "CAST(NULL AS string) AS program"))
    whole = explain.permutation_contributions(table, BACKGROUND, INPUTS, card.encoded, card.probabilities)
    summed = explain.permutation_contributions(table, BACKGROUND, INPUTS, card.parts, card.probability_of_sum, additive=True)
    values = lambda df: [x for r in df.orderBy("student_id", "feature").collect() for x in r[3:]]
    assert len(values(summed)) == 36 and values(summed) == pytest.approx(values(whole), abs=1e-14)


def test_background_sample_is_reproducible(spark):
    df = spark.range(500).select(F.format_string("S%04d", "id").alias("student_id"), F.lit("T1").alias("term_id"))
    a = explain.background_sample(df.repartition(1), 100).collect()
    b = explain.background_sample(df.repartition(13), 100).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    assert len(explain.background_sample(df.limit(30), 100).collect()) == 30
    with_values = explain.background_sample(df.withColumn("x", F.lit(1)), 100, columns=("x",)).collect()
    assert sorted(r[:2] for r in with_values) == sorted(tuple(r) for r in a) and {r["x"] for r in with_values} == {1}


def test_explaining_moves_each_row_once(spark):
    out = explain.permutation_contributions(rows(spark), BACKGROUND, INPUTS, encode, linear)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_linear_contributions_of_a_card(spark):
    numeric, categories = {"term_gpa": (3.0, 0.5, 0.8)}, {"program": {"Biology": 0.25}}
    card = Scorecard("v", 0.5, 1.0, 0.0, 0.2, 0.5, 1, 2, numeric, categories, inputs=INPUTS)
    found = {(r["student_id"], r["feature"]): r for r in explain.linear_contributions(rows(spark), card).collect()}
    assert len(found) == 9 and {r["base_value"] for r in found.values()} == {0.5}
    assert found["S1", "term_gpa"]["contribution"] == pytest.approx(0.8 * 0.9 / 0.5)
    assert found["S1", "program"]["contribution"] == 0.25 and found["S1", "program"]["value"] == "Biology"
    assert found["S2", "program"]["contribution"] == 0.0 and found["S2", "credits_attempted"]["contribution"] == 0.0
