"""Sinks: export tables as Parquet or CSV, keep tables in the catalog, append to the prediction log.

Catalog tables are bucketed and sorted by ``student_id`` when asked, so later per-student
joins and windows over two such tables with the same bucket count read co-located data
without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.session import checkpoint_root
from termwise.sources.numbered import add_record


def export(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path`` as Parquet or headered CSV, replacing old contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def save_table(df: DataFrame, name: str, buckets: int | None = None, bucket_by: str = "student_id") -> str:
    """Replace catalog table ``name`` with ``df``; optionally bucketed and sorted by ``bucket_by``."""
    writer = df.write.mode("overwrite").format("parquet")
    if buckets:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return name


def load_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def append_log(
    spark: SparkSession, log_dir: str, rows: DataFrame, batch: str | None = None, above: int = 0
) -> DataFrame:
    """Append scored rows to a prediction log folder under ``batch=<batch>`` with fresh increasing ids.

    Before it writes, an append reserves a range of ids above those of all appends before it and above ``above``, so two
    appends at once never give the same id. Within the range a row's id needs no global sort or single task. Without a
    batch name every call appends. With one, a retry after a finished append adds nothing and returns the rows
    written then, so they keep their ids and newer batches stay the newest.
    """
    batch = batch or uuid.uuid4().hex
    target = f"{log_dir}/batch={batch}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")):
        return spark.read.parquet(target)
    checkpoint_root(spark)
    logged_at = [F.col("logged_at_utc")] if "logged_at_utc" in rows.columns else []
    held = rows.select(
        F.monotonically_increasing_id().alias("id"),
        F.coalesce(*logged_at, F.current_timestamp()).alias("logged_at_utc"),
        "model_version",
        "features",
        "persistence_probability",
        "risk_category",
    ).checkpoint()
    size = (held.agg(F.max("id")).first()[0] or 0) + 1

    def next_range(newest: dict | None) -> dict:
        start = max(above, newest["last"] if newest else _highest_id(spark, fs, log_dir)) + 1
        return {"first": start, "last": start + size - 1, "batch": batch}

    _, reserved = add_record(spark, f"{log_dir}/_id_ranges", next_range)
    held.withColumn("id", F.col("id") + F.lit(reserved["first"])).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _highest_id(spark: SparkSession, fs, log_dir: str) -> int:
    """The highest id of a log in which no range has been reserved yet."""
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log_dir}/batch=*/_SUCCESS"))
    batches = [s.getPath().getParent().toString() for s in found or []]
    return (spark.read.parquet(*batches).agg(F.max("id")).first()[0] or 0) if batches else 0
