"""Panel jobs: load and check the raw panel, build labels and the feature table, summarise cohorts.

Each job takes the session and the folder holding the tables and returns a DataFrame.
Jobs that must leave something behind (loaded tables, the quarantine, the report,
the feature table) write it under the session's shared checkpoint folder.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.operators import cohorts, features, patterns, quality
from termwise.session import work_path
from termwise.sources.ingest import ReviewedPanel, partition_by_student, read_reviewed_panel, write_loaded_panel
from termwise.sources.tables import read_table


def reviewed_panel(spark: SparkSession, data_dir: str) -> ReviewedPanel:
    return read_reviewed_panel(spark, data_dir)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the accepted rows (no gate, nothing written)."""
    return features.build_feature_table(reviewed_panel(spark, data_dir).accepted_enrollments)


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labeled(feature_rows(spark, data_dir))


def last_term_order(spark: SparkSession, data_dir: str) -> int:
    """The last observed term of the calendar (a one-row aggregate of the terms table)."""
    return int(read_table(spark, data_dir, "terms").agg(F.max("term_order")).first()[0])


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "enrollments"),
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "terms"),
    )


# -- loading ------------------------------------------------------------------


def ingest_raw_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three raw tables, write accepted rows and the quarantine, and count rows per table."""
    panel = reviewed_panel(spark, data_dir)
    out = out_dir or work_path(spark, "loaded-panel")
    paths = write_loaded_panel(panel, out)
    quarantine = spark.read.parquet(paths["quarantine"])

    def one(name: str, raw: DataFrame) -> DataFrame:
        loaded = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)))
        rejected = quarantine.where(F.col("table_name") == name).agg(F.count(F.lit(1)))
        return raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            loaded.scalar().alias("rows_loaded"),
            rejected.scalar().alias("rows_rejected"),
        )

    return one("terms", panel.terms_raw).unionByName(one("students", panel.students_raw)).unionByName(
        one("enrollments", panel.enrollments_raw)
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewed_panel(spark, data_dir).rejected_rows()


# -- checks -------------------------------------------------------------------


def validation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    blocking: tuple[str, ...] = (),
    extra_checks: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run every panel check over the raw enrollments, write the report as JSON and return it.

    ``extra_checks`` adds checks by name, each a frame of failing rows. Once the report is written, the job raises
    ``ValidationFailed`` if a check named in ``blocking`` has failed.
    """
    e, s, t = _raw(spark, data_dir)
    e, s = partition_by_student(e, s)  # all checks across rows look at one student's rows
    out = out_dir or work_path(spark, "validation-report")
    quality.validation_report(e, s, t, extra_checks).coalesce(1).write.mode("overwrite").json(out)
    report = spark.read.schema("check_name string, failing_rows bigint, passed boolean, sample array<string>").json(out)
    if blocking:
        quality.require_passing(report, blocking)
    return report


def duplicate_enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_enrollment_rows(read_table(spark, data_dir, "enrollments"))


def duplicate_student_term_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_student_term_number(read_table(spark, data_dir, "enrollments"))


def orphaned_enrollment_student(spark: SparkSession, data_dir: str) -> DataFrame:
    e, s, _ = _raw(spark, data_dir)
    return quality.orphaned_enrollment_student(e, s)


def orphaned_enrollment_term(spark: SparkSession, data_dir: str) -> DataFrame:
    e, _, t = _raw(spark, data_dir)
    return quality.orphaned_enrollment_term(e, t)


def invalid_gpa_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_gpa_range(read_table(spark, data_dir, "enrollments"))


def credits_completed_exceeds_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.credits_completed_exceeds_attempted(read_table(spark, data_dir, "enrollments"))


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_values(read_table(spark, data_dir, "enrollments"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_required_fields(read_table(spark, data_dir, "enrollments"))


def graduating_or_censored_has_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.graduating_or_censored_has_label(read_table(spark, data_dir, "enrollments"))


def active_row_missing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.active_row_missing_label(read_table(spark, data_dir, "enrollments"))


def label_adjacency_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    e, _, t = _raw(spark, data_dir)
    return quality.label_adjacency_mismatch(e, t)


# -- labels and features --------------------------------------------------------


def persistence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    e, _, t = _raw(spark, data_dir)
    return features.persistence_labels(e, t)


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    blocking: tuple[str, ...] = (),
    extra_checks: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Check the raw panel, load it, build the 32-column feature table and write it by term_order.

    The report on the raw rows is written first. If a check named in ``blocking`` has failed, the job stops there and
    writes no features. Nothing blocks by default, since the loader sets aside the rows that the checks list.
    """
    out = out_dir or work_path(spark, "feature-table")
    validation_report(spark, data_dir, f"{out}/validation", blocking, extra_checks)
    paths = write_loaded_panel(reviewed_panel(spark, data_dir), f"{out}/loaded")
    terms = spark.read.parquet(paths["terms"])
    students = spark.read.parquet(paths["students"])
    enrollments = spark.read.parquet(paths["enrollments"])
    table = features.build_feature_table(features.join_loaded(*partition_by_student(enrollments, students), terms))
    table.write.mode("overwrite").partitionBy("term_order").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features").select(*spec.FEATURE_TABLE_COLUMNS)


def export_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the feature table as CSV or Parquet, partitioned by term_order, and return what was written."""
    from termwise.sources.sinks import export

    out = out_dir or work_path(spark, f"features-{fmt}")
    export(feature_rows(spark, data_dir), out, fmt, ("term_order",))
    reader = spark.read.option("header", True).schema(feature_rows(spark, data_dir).schema) if fmt == "csv" else spark.read
    written = reader.csv(out) if fmt == "csv" else reader.parquet(out)
    return written.select(*spec.FEATURE_TABLE_COLUMNS)


def time_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_split_counts(feature_rows(spark, data_dir))


# -- cohort summaries ---------------------------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.dataset_overview(feature_rows(spark, data_dir))


def distinct_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.distinct_students_approx(feature_rows(spark, data_dir))


def persistence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.persistence_trend(labeled_rows(spark, data_dir))


def bottleneck_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.bottleneck(labeled_rows(spark, data_dir), "term_number")


def bottleneck_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.bottleneck(labeled_rows(spark, data_dir), "program")


def persistence_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.persistence_by_subgroup(labeled_rows(spark, data_dir))


def entry_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.entry_cohort_retention(feature_rows(spark, data_dir), last_term_order(spark, data_dir))


def student_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.student_outcomes(feature_rows(spark, data_dir))


def risk_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Combinations of signals over three attended terms, and how often students then fail to return."""
    return patterns.risk_patterns(feature_rows(spark, data_dir), min_share)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded panel and its features as named tables, and compare each with what was written.

    The tables ``terms``, ``students``, ``enrollments`` and ``features`` of the current database are replaced. Their
    files go to a new folder, so a failed run leaves the old files whole.
    """
    out = work_path(spark, "published-tables")
    paths = write_loaded_panel(reviewed_panel(spark, data_dir), f"{out}/loaded")
    frames = {n: spark.read.parquet(paths[n]) for n in ("terms", "students", "enrollments")}
    frames["features"] = feature_table(spark, data_dir, f"{out}/built")
    results = []
    for name, before in frames.items():
        before.write.mode("overwrite").format("parquet").option("path", f"{out}/{name}").saveAsTable(name)
        after = spark.table(name)
        sides = before.withColumn("_side", F.lit(1)).union(after.withColumn("_side", F.lit(-1)))
        each = sides.groupBy(*before.columns).agg(
            F.count_if(F.col("_side") == 1).alias("_before"), F.count_if(F.col("_side") == -1).alias("_after")
        )
        same_schema = [(f.name, f.dataType) for f in before.schema] == [(f.name, f.dataType) for f in after.schema]
        results.append(
            each.agg(
                F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_written"),
                F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_read"),
                F.coalesce(F.sum(F.abs(F.col("_before") - F.col("_after"))), F.lit(0)).alias("rows_different"),
            ).select(F.lit(name).alias("table_name"), "*", F.lit(same_schema).alias("schema_kept"))
        )
    return functools.reduce(DataFrame.unionByName, results)
