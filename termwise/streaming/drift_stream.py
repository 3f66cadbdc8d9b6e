"""Stream drift monitoring: keep the drift report current over the newest N prediction-log rows.

A streaming DataFrame cannot sort and limit in append mode, so the window of newest rows is
kept as a small table: each micro-batch unions its rows with the previous window, keeps the
N highest ids (a distributed top-N), writes the new window to its own ``batch_id=N`` folder
and overwrites the current report. A re-run batch rebuilds the same window from the window
of the batch before it, so restarts neither lose nor double-count rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwise import spec
from termwise.operators import drift
from termwise.sources import prediction_log as plog
from termwise.sources.tables import stream_source_path, PREDICTION_LOG

REPORT_SCHEMA = "feature string, psi double, status string, overall_status string, current_rows bigint"


@dataclass(frozen=True)
class DriftStreamPaths:
    reference: str
    window: str
    report: str
    checkpoint: str


def write_reference(numeric_ref: DataFrame, categorical_ref: DataFrame, reference_dir: str) -> None:
    """Freeze the baseline as files the micro-batches read back."""
    numeric_ref.write.mode("overwrite").parquet(f"{reference_dir}/numeric")
    categorical_ref.write.mode("overwrite").parquet(f"{reference_dir}/categorical")


def _previous_window(spark: SparkSession, window_dir: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{window_dir}/batch_id={batch_id - 1}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"the window of batch {batch_id - 1} is missing: {path}")
    return spark.read.schema(PREDICTION_LOG).parquet(f"{window_dir}/batch_id={batch_id - 1}")


def start_drift_stream(
    spark: SparkSession,
    source: str,
    paths: DriftStreamPaths,
    window: int = spec.DRIFT_WINDOW_ROWS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(PREDICTION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(stream_source_path(spark, source))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        previous = _previous_window(spark_, paths.window, batch_id)
        rows = batch.select(*PREDICTION_LOG.fieldNames())
        if previous is not None:
            rows = previous.unionByName(rows)
        newest = plog.newest(rows, window)
        newest.write.mode("overwrite").parquet(f"{paths.window}/batch_id={batch_id}")
        current = plog.parse_features(spark_.read.schema(PREDICTION_LOG).parquet(f"{paths.window}/batch_id={batch_id}"))
        numeric_ref = spark_.read.parquet(f"{paths.reference}/numeric")
        categorical_ref = spark_.read.parquet(f"{paths.reference}/categorical")
        report = drift.drift_report(current, numeric_ref, categorical_ref)
        report.coalesce(1).write.mode("overwrite").parquet(paths.report)

    writer = log.writeStream.foreachBatch(update).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.parquet(report_dir).select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
