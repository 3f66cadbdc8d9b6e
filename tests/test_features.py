"""Labels and point-in-time features: a hand-worked gap case and invariants on real tables."""

import os

import pytest
from pyspark.sql import functions as F

from panel_builders import enrollment, enrollments, student, students, terms
from termwise import spec
from termwise.operators import features
from termwise.sources.ingest import read_reviewed_panel


def test_gap_case(spark):
    t = terms(spark)
    s = students(spark, [student("S1")])
    e = enrollments(
        spark,
        [
            enrollment("S1", "T01", 1, gpa=3.0),
            enrollment("S1", "T02", 2, gpa=2.0, label=0.0),
            enrollment("S1", "T05", 3, gpa=4.0),
            enrollment("S1", "T06", 4, gpa=1.0),
            enrollment("S1", "T07", 5, gpa=3.0, cens=1, label=None),
        ],
    )
    out = features.build_feature_table(features.join_loaded(e, s, t)).orderBy("term_order").collect()
    assert [r["cumulative_gpa"] for r in out] == pytest.approx([3.0, 2.5, 3.0, 2.5, 2.6])
    assert [r["gpa_change"] for r in out] == pytest.approx([0, -1, 2, -3, 2])
    assert [r["academic_momentum"] for r in out] == pytest.approx([0, -1, 1.5, -2, 2 / 3])
    assert [r["prior_term_enrolled_flag"] for r in out] == [0, 1, 0, 1, 1]
    assert [r["persisted_next_term"] for r in out] == [1, 0, 1, 1, None]
    assert [r["cumulative_credits_attempted"] for r in out] == [12, 24, 36, 48, 60]
    assert out[0]["credit_completion_rate"] == 1.0


def test_zero_attempted_credits_give_zero_rates(spark):
    t = terms(spark)
    s = students(spark, [student("S1")])
    e = enrollments(spark, [enrollment("S1", "T01", 1, att=0, comp=0)])
    r = features.build_feature_table(features.join_loaded(e, s, t)).first()
    assert r["credit_completion_rate"] == 0.0 and r["cumulative_credit_completion_rate"] == 0.0


def test_labels_ignore_stored_values_and_follow_adjacency(spark):
    t = terms(spark)
    e = enrollments(
        spark,
        [
            enrollment("S1", "T01", 1, label=0.0),  # stored label is wrong on purpose
            enrollment("S1", "T02", 2, label=1.0),
            enrollment("S1", "T02", 2, label=1.0),  # an exact copy
            enrollment("S1", "T04", 3, grad=1, label=None),
            enrollment("S1", "T09", 4),  # a term the calendar lacks
        ],
    )
    got = {r["term_id"]: r["persisted_next_term"] for r in features.persistence_labels(e, t).collect()}
    assert got == {"T01": 1, "T02": 0, "T04": None}


@pytest.fixture(scope="module")
def small_features(spark, small_dir):
    panel = read_reviewed_panel(spark, small_dir)
    return panel, features.build_feature_table(panel.accepted_enrollments)


def test_no_feature_reads_a_later_term(spark, small_features):
    panel, full = small_features
    cut = 12
    truncated = features.build_feature_table(panel.accepted_enrollments.where(F.col("term_order") <= cut))
    cols = [c for c in spec.FEATURE_TABLE_COLUMNS if c != "persisted_next_term"]
    a = full.where(F.col("term_order") <= cut).select(*cols)
    b = truncated.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # The label looks one term ahead, so it may change only on the cut term itself.
    la = full.where(F.col("term_order") < cut).select("student_id", "term_id", spec.LABEL)
    lb = truncated.where(F.col("term_order") < cut).select("student_id", "term_id", spec.LABEL)
    assert la.exceptAll(lb).count() == 0


def test_partitioning_does_not_change_features(spark, small_features):
    panel, full = small_features
    rows = panel.accepted_enrollments
    one = features.build_feature_table(rows.repartition(1))
    many = features.build_feature_table(rows.repartition(7, "term_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert full.groupBy("student_id", "term_id").count().where("count > 1").count() == 0


def test_time_split_counts_lists_all_splits(spark):
    df = spark.createDataFrame([(1, 1), (12, 0), (13, None)], "term_order int, persisted_next_term int")
    rows = {r["split"]: r for r in features.time_split_counts(df, 12, 14).collect()}
    assert rows["train"]["rows"] == 2 and rows["train"]["persisted"] == 1
    assert rows["validation"]["labeled"] == 0 and rows["validation"]["positive_rate"] is None
    assert rows["test"]["rows"] == 0
