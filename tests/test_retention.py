"""Erasing students who left long ago. All students and records are made up for the test."""

from pyspark.sql import functions as F

import pytest

from termwise.plans import retention
from termwise.session import work_path

TERMS = [(f"t{k}", k) for k in range(1, 11)]


def test_only_students_with_an_old_last_known_term_expire(spark):
    terms = spark.createDataFrame(TERMS, "term_id string, term_order int")
    rows = [("old", "t1"), (" old ", "t2"), ("new", "t1"), ("new", "t4"), ("unknown", "t99"), ("edge", "t3"), ("edge", "t99")]
    enrollments = spark.createDataFrame(rows, "student_id string, term_id string")
    assert {r[0] for r in retention.expired_students(enrollments, terms, 7).collect()} == {"old", "edge"}


def test_rows_that_name_no_student_stay(spark):
    features = ['{"record_id": "old:t1", "a": 1}', '{"a": 1}', '{"record_id": "old:t1", "a', '{"record_id": " old", "a": 1}', '{"record_id": "older:t1"}', None]
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "id int, features string")
    expired = spark.createDataFrame([("old",)], "expired_id string")
    student = retention.student_in_features(F.col("features"))
    left = retention.erase_students(rows, student, expired, work_path(spark, "log"))
    assert {r["id"] for r in left.collect()} == {1, 2, 4, 5}
    again = retention.erase_students(left, student, expired, work_path(spark, "log"))
    assert sorted(again.collect()) == sorted(left.collect())


@pytest.mark.parametrize("record,student", [("s1:t1", "s1"), (" s1 ", "s1"), ("s1", "s1"), (":t1", ""), (None, None)])
def test_student_of_a_record(spark, record, student):
    row = spark.createDataFrame([(record,)], "record_id string").select(retention.student_in_record(F.col("record_id"))).first()
    assert row[0] == student


def test_counts_add_up_on_odd_tables(spark, odd_dir):
    out = work_path(spark, "retained")
    rows = {r["table_name"]: r for r in retention.erase_expired_students(spark, odd_dir, out_dir=out).collect()}
    assert set(rows) == set(retention.STUDENT_OF) and rows["enrollments"]["rows_erased"] > 0
    for name, r in rows.items():
        assert r["rows_before"] == r["rows_erased"] + r["rows_left"] and spark.read.parquet(f"{out}/{name}").count() == r["rows_left"]
    expired = spark.read.parquet(f"{out}/_expired")
    assert spark.read.parquet(f"{out}/features").join(expired, F.trim("student_id") == F.col("expired_id"), "left_semi").isEmpty()
