"""A refreshed feature table equals one built anew, and untouched terms keep their files."""

from pyspark.sql import functions as F

from termwise.operators.features import build_feature_table
from termwise.plans import panel, refresh
from termwise.session import work_path
from termwise.sources.numbered import latest_record


def content(rows):
    return sorted(map(repr, (r.asDict() for r in rows.select(*sorted(rows.columns)).collect())))


def test_refresh_equals_a_full_rebuild(spark, small_dir):
    new = panel.reviewed_panel(spark, small_dir).accepted_enrollments.where("term_order > 5").cache()
    late = (F.col("term_order") == 20) & F.col("student_id").endswith("7")
    old = panel.reviewed_panel(spark, small_dir).accepted_enrollments.where((F.col("term_order") < 24) & ~late & (F.col("term_order") != 7))
    table = work_path(spark, "features")
    refresh.publish_features(table, build_feature_table(old.where("term_order > 4")))  # term 5 goes, term 7 and 24 come
    before, whole = refresh.published_features(spark, table), build_feature_table(new)
    expected = content(refresh.differences(before, whole).drop("term_orders"))
    found = refresh.refresh_features(table, new)
    assert content(found) == expected and {r[0] for r in found.select("change").distinct().collect()} == {"added", "removed", "changed"}
    assert content(refresh.published_features(spark, table)) == content(whole)
    number, record = latest_record(spark, f"{table}/_versions")
    assert "5" not in record["terms"] and "24" in record["terms"]
    assert refresh.refresh_features(table, new.repartition(3)).count() == 0 and latest_record(spark, f"{table}/_versions") == (number, record)


def test_terms_without_changes_keep_their_files(spark, small_dir):
    new = panel.reviewed_panel(spark, small_dir).accepted_enrollments.cache()
    table = work_path(spark, "features")
    refresh.publish_features(table, build_feature_table(new.where("term_order < 24")))
    before = latest_record(spark, f"{table}/_versions")[1]["terms"]
    refresh.refresh_features(table, new)
    after = latest_record(spark, f"{table}/_versions")[1]["terms"]
    assert after.keys() - before.keys() == {"24"} and before["3"] == after["3"]


def test_nulls_and_values_that_move_are_seen(spark):
    rows = [("a", None, "x"), ("a", "x", None)]
    marked = spark.createDataFrame(rows, "student_id string, age_band string, gender string")
    assert refresh.changed_students(marked.limit(1), marked.orderBy(F.desc("age_band")).limit(1)).count() == 1
