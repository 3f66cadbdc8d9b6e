"""Removal of copies by the loader."""

from pyspark.sql import functions as F

import panel_builders as build
from termwise.operators.features import build_feature_table
from termwise.sources import ingest
from termwise.sources.ingest import one_of_each


def test_copies_go_without_a_table_of_rows_in_memory(spark):
    nan = float("nan")
    rows = [("a", 1, nan), ("a", 1, nan), ("a", 1, None), ("a", 1, None), ("a", 2, 1.5), ("b", 1, 0.5), ("b", 1, 0.5), (None, 1, 0.5)]
    frame = spark.createDataFrame(rows, "student_id string, term_id int, gpa double")
    kept = one_of_each(frame.repartition("student_id"), ("student_id", "term_id"))
    text = lambda df: sorted(map(str, df.collect()))
    assert kept.columns == frame.columns and text(kept) == text(frame.distinct()) and kept.count() == 5

    # The window over a student's terms reuses the order in which copies were found, and nothing is hashed or moved again.
    windowed = kept.withColumn("n", F.expr("count(1) over (partition by student_id, term_id)"))
    plan = windowed._jdf.queryExecution().sparkPlan().toString() + windowed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and windowed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_tasks_of_the_feature_table_do_not_grow_with_the_panel(spark, monkeypatch):
    students = build.students(spark, [build.student(f"s{i}") for i in range(20)])
    rows = [build.enrollment(f"s{i}", f"T{t:02d}", t) for i in range(20) for t in range(1, 4)]
    panel = lambda: ingest.review_panel(build.terms(spark), students, build.enrollments(spark, rows))
    few = build_feature_table(panel().accepted_enrollments)
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 4)
    many = build_feature_table(panel().accepted_enrollments)
    assert many.rdd.getNumPartitions() == 15 > few.rdd.getNumPartitions()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) and many.count() == 60
