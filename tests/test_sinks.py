"""Round trips: CSV export and re-ingest, catalog tables, model bundles and log appends."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from termwise.operators import features
from termwise.sources import sinks
from termwise.sources.ingest import read_reviewed_panel
from termwise.sources.tables import read_table


def test_csv_round_trip_loads_the_same_panel(spark, small_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    for name in ("terms", "students", "enrollments"):
        sinks.export(read_table(spark, small_dir, name).coalesce(1), f"{out}/{name}.csv", "csv")
    a = read_reviewed_panel(spark, small_dir).counts().collect()
    b = read_reviewed_panel(spark, out, fmt="csv").counts().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_missing_input_fails(spark):
    with pytest.raises(Exception):
        read_table(spark, tempfile.mkdtemp(), "enrollments").count()


def test_catalog_table_round_trip(spark, small_dir):
    df = read_table(spark, small_dir, "enrollments")
    name = "enrollments_" + os.path.basename(tempfile.mkdtemp()).replace("-", "_").lower()
    sinks.save_table(df, name, buckets=4)
    back = sinks.load_table(spark, name)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_log_append_ids_increase(spark):
    base = tempfile.mkdtemp(prefix="log-")
    rows = spark.createDataFrame(
        [("v", '{"term_gpa": 3.0}', 0.7, "low")] * 3, "model_version string, features string, persistence_probability double, risk_category string"
    )
    first = sinks.append_log(spark, base, rows, "1").collect()
    second = sinks.append_log(spark, base, rows, "2").collect()
    again = sinks.append_log(spark, base, rows, "2").collect()
    assert min(r["id"] for r in second) > max(r["id"] for r in first)
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in second)
    assert spark.read.parquet(base).count() == 6


def test_appends_without_a_name_keep_earlier_rows(spark):
    base = tempfile.mkdtemp(prefix="log-")
    rows = spark.createDataFrame(
        [("v", "{}", 0.7, "low")] * 2, "model_version string, features string, persistence_probability double, risk_category string"
    )
    first = sinks.append_log(spark, base, rows, above=500).collect()
    second = sinks.append_log(spark, base, rows, above=500).collect()
    assert min(r["id"] for r in first) > 500
    assert min(r["id"] for r in second) > max(r["id"] for r in first)
    assert spark.read.parquet(base).count() == 4


def test_appends_at_once_give_distinct_ids(spark):
    base = tempfile.mkdtemp(prefix="log-")
    rows = spark.createDataFrame(
        [("v", "{}", 0.7, "low")] * 50, "model_version string, features string, persistence_probability double, risk_category string"
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda _: sinks.append_log(spark, base, rows, above=10), range(6)))
    log = spark.read.parquet(base)
    assert log.count() == log.select("id").distinct().count() == 300
    assert log.agg(F.min("id")).first()[0] > 10
