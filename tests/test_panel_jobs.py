"""Jobs that check, publish and load the panel."""

import os
import tempfile

import pytest

from termwise.operators import quality
from termwise.operators.quality import ValidationFailed
from termwise.plans import panel
from termwise.sources import ingest


def test_blocking_check_stops_the_feature_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="features-")
    late = spark.createDataFrame([("S1",)], "student_id string")
    with pytest.raises(ValidationFailed, match="late_export=1"):
        panel.feature_table(spark, small_dir, out, ("late_export",), {"late_export": late})
    report = {r["check_name"]: r["passed"] for r in spark.read.json(f"{out}/validation").collect()}
    assert report["late_export"] is False and len(report) == 12
    assert not os.path.exists(f"{out}/features") and not os.path.exists(f"{out}/loaded")


def test_published_tables_read_back_unchanged(spark, small_dir):
    for _ in range(2):
        rows = panel.table_roundtrip(spark, small_dir).collect()
        assert [r["table_name"] for r in rows] == ["terms", "students", "enrollments", "features"]
        assert all(r["rows_written"] == r["rows_read"] > 0 and r["rows_different"] == 0 and r["schema_kept"] for r in rows)
    assert spark.table("features").count() == rows[2]["rows_read"]


def test_checks_read_partitions_sized_by_rows(spark, small_dir, monkeypatch):
    read, report = [], quality.validation_report

    def spied(enrollments, *others):
        read.append(enrollments.rdd.getNumPartitions())
        return report(enrollments, *others)

    monkeypatch.setattr(quality, "validation_report", spied)
    whole = panel.validation_report(spark, small_dir).collect()
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 50)
    assert panel.validation_report(spark, small_dir).collect() == whole
    assert read[1] > spark.sparkContext.defaultParallelism >= read[0]
