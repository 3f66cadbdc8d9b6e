"""Retention limit: erase students who left long ago from every table that holds their records."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.plans.panel import feature_table
from termwise.session import work_path
from termwise.sources.tables import read_table


def expired_students(enrollments: DataFrame, terms: DataFrame, keep_terms: int) -> DataFrame:
    """``expired_id`` of students whose last term lies ``keep_terms`` or more terms before the last term there is.

    Rows of an unknown term prove nothing, so a student who has no other rows never expires.
    """
    last = terms.agg(F.max("term_order")).scalar()
    seen = enrollments.join(terms.select("term_id", "term_order"), "term_id").groupBy(F.trim("student_id").alias("expired_id"))
    return seen.agg(F.max("term_order").alias("left_at")).where(F.col("left_at") <= last - keep_terms).select("expired_id")


def student_in_record(record_id: Column) -> Column:
    """The student a record belongs to: what stands before the first colon."""
    return F.trim(F.substring_index(record_id, ":", 1))


def student_in_features(features: Column) -> Column:
    """The student named in a log row's JSON inputs; null if it cannot be read to its end."""
    whole = F.from_json(features, "record_id string, _unreadable string", {"columnNameOfCorruptRecord": "_unreadable"})
    return F.when(whole["_unreadable"].isNull(), student_in_record(whole["record_id"]))


#: Where each table names the student of a row.
STUDENT_OF = {
    "students": lambda: F.trim("student_id"),
    "enrollments": lambda: F.trim("student_id"),
    "scoring_requests": lambda: student_in_record(F.col("record_id")),
    "prediction_log": lambda: student_in_features(F.col("features")),
}


def erase_students(rows: DataFrame, student: Column, expired: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write the rows of all other students to ``path`` and read them back; fails if an expired one is still there."""
    rows.join(expired, student == F.col("expired_id"), "left_anti").write.partitionBy(*partition_by).parquet(path)
    left = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if not left.join(expired, student == F.col("expired_id"), "left_semi").isEmpty():
        raise RuntimeError(f"expired students are still found in {path}")
    return left


def erase_expired_students(
    spark: SparkSession, data_dir: str, keep_terms: int = 9, out_dir: str | None = None, features: DataFrame | None = None
) -> DataFrame:
    """Write all tables without the students who left ``keep_terms`` terms ago, and count the rows erased from each.

    The folder ``out_dir`` then holds the four tables and ``features``, the published feature table (built anew if not
    given). Rows that name no student stay.
    """
    out = out_dir or work_path(spark, "retained")
    gone = expired_students(read_table(spark, data_dir, "enrollments"), read_table(spark, data_dir, "terms"), keep_terms)
    gone.write.parquet(f"{out}/_expired")
    expired = spark.read.parquet(f"{out}/_expired")
    published = features if features is not None else feature_table(spark, data_dir, work_path(spark, "published"))
    erase_students(published, F.trim("student_id"), expired, f"{out}/features", ("term_order",))

    def count(name: str) -> DataFrame:
        rows = read_table(spark, data_dir, name)
        left = erase_students(rows, STUDENT_OF[name](), expired, f"{out}/{name}")
        before, after = (df.agg(F.count("*")).scalar() for df in (rows, left))
        counts = spark.range(1).select(F.lit(name).alias("table_name"), before.alias("rows_before"), after.alias("rows_left"))
        return counts.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")

    return functools.reduce(DataFrame.unionByName, map(count, STUDENT_OF))
