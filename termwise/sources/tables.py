"""Declared schemas and readers for the panel, the scoring traffic and the model tables.

Every reader takes the folder that holds the tables and reads with an explicit
schema, so a missing file fails the job and a changed file type is caught at
the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TERMS = _schema(("term_id", S), ("term_order", I), ("term_name", S))

STUDENTS = _schema(
    ("student_id", S),
    ("entry_type", S),
    ("program", S),
    ("entry_term_id", S),
    ("expected_program_terms", I),
    ("age_band", S),
    ("gender", S),
    ("first_gen_flag", I),
    ("distance_from_campus_band", S),
)

# The stored label is a double: 1.0, 0.0 or null (a CSV export writes 1.0 / 0.0 / empty).
ENROLLMENTS = _schema(
    ("student_id", S),
    ("term_id", S),
    ("term_number", I),
    ("enrollment_intensity", S),
    ("credits_attempted", I),
    ("credits_completed", I),
    ("term_gpa", D),
    ("courses_withdrawn", I),
    ("courses_repeated", I),
    ("advising_contact_flag", I),
    ("financial_aid_flag", I),
    ("is_graduating_term", I),
    ("censored_flag", I),
    ("persisted_next_term", D),
)

SCORING_REQUESTS = _schema(
    ("request_id", L),
    ("sent_at", TS),
    ("received_at", TS),
    ("client_id", S),
    ("record_id", S),
    ("term_number", L),
    ("enrollment_intensity", S),
    ("credits_attempted", L),
    ("credits_completed", L),
    ("credit_completion_rate", D),
    ("cumulative_credits_attempted", L),
    ("cumulative_credits_completed", L),
    ("cumulative_credit_completion_rate", D),
    ("term_gpa", D),
    ("cumulative_gpa", D),
    ("gpa_change", D),
    ("academic_momentum", D),
    ("courses_withdrawn", L),
    ("cumulative_withdrawals", L),
    ("courses_repeated", L),
    ("cumulative_repeats", L),
    ("advising_contact_flag", L),
    ("financial_aid_flag", L),
    ("prior_term_enrolled_flag", L),
    ("program", S),
    ("entry_type", S),
)

PREDICTION_LOG = _schema(
    ("id", L),
    ("logged_at_utc", TS),
    ("model_version", S),
    ("features", S),
    ("persistence_probability", D),
    ("risk_category", S),
)

MODEL_VERSIONS = _schema(
    ("model_version", S),
    ("trained_at", TS),
    ("model_type", S),
    ("train_max_term_order", I),
    ("validation_max_term_order", I),
    ("intercept", D),
    ("platt_a", D),
    ("platt_b", D),
    ("low_max", D),
    ("medium_max", D),
    ("active", B),
)

MODEL_WEIGHTS = _schema(
    ("model_version", S),
    ("feature", S),
    ("category", S),
    ("center", D),
    ("scale", D),
    ("weight", D),
)

INTERVENTION_SCENARIOS = _schema(
    ("scenario_id", L),
    ("scenario_name", S),
    ("target_tiers", T.ArrayType(S)),
    ("participation_rate", D),
    ("relative_risk_reduction", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "terms": TERMS,
    "students": STUDENTS,
    "enrollments": ENROLLMENTS,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "model_versions": MODEL_VERSIONS,
    "model_weights": MODEL_WEIGHTS,
    "intervention_scenarios": INTERVENTION_SCENARIOS,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table with its declared schema; a missing path raises.

    ``fmt`` is ``parquet`` or ``csv`` (headered, fail-fast on malformed rows).
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        if any(isinstance(f.dataType, T.ArrayType) for f in schema.fields):
            raise ValueError(f"{name} has a list column and cannot be read from CSV")
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a table folder as it is, a single file as a glob matching only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
