"""Data-quality checks over the raw panel and over scoring records.

Each panel check returns the offending rows; no row means the check passes.
Raw rows are taken as they are: keys compare exactly, repeated rows give
repeated output rows, and a NaN GPA counts as null.

``validation_report`` runs every check once and keeps the failing rows, from which
it takes counts and samples. Row rules share one scan (each row emits the names of
the rules it breaks), key rules are grouped counts with map-side combine, and
samples are a per-check top 5 that Spark limits before the shuffle, so no check's
failures are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import failing_names, in_closed_range, nan_to_null
from termwise.session import checkpoint_root

CHECK_NAMES = (
    "duplicate_enrollment_rows",
    "duplicate_student_term_number",
    "orphaned_enrollment_student",
    "orphaned_enrollment_term",
    "invalid_gpa_range",
    "credits_completed_exceeds_attempted",
    "negative_values",
    "missing_required_fields",
    "graduating_or_censored_has_label",
    "active_row_missing_label",
    "label_adjacency_mismatch",
)

def raw_rows(enrollments: DataFrame) -> DataFrame:
    """Raw enrollments with NaN GPA read as null and the label as an int."""
    return enrollments.withColumn("term_gpa", nan_to_null("term_gpa")).withColumn(
        "persisted_next_term", nan_to_null("persisted_next_term").cast("int")
    )


def duplicate_enrollment_rows(enrollments: DataFrame) -> DataFrame:
    return (
        enrollments.groupBy("student_id", "term_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def duplicate_student_term_number(enrollments: DataFrame) -> DataFrame:
    return (
        enrollments.groupBy("student_id", "term_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def orphaned_enrollment_student(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    keys = students.select("student_id").where(F.col("student_id").isNotNull())
    return enrollments.join(keys, "student_id", "left_anti").select("student_id", "term_id")


def orphaned_enrollment_term(enrollments: DataFrame, terms: DataFrame) -> DataFrame:
    keys = terms.select("term_id").where(F.col("term_id").isNotNull())
    return enrollments.join(keys, "term_id", "left_anti").select("student_id", "term_id")


def _row_rules() -> list[tuple[str, Column]]:
    """Row-local rules as plain comparisons, so a filter on one of them reaches the Parquet scan.

    A null comparison is not true, so null values fail no rule here except the missing-field rule.
    """
    e = F.col
    gpa = e("term_gpa")
    negative = (e("credits_attempted") < 0) | (e("credits_completed") < 0) | (e("courses_withdrawn") < 0) | (e("courses_repeated") < 0)
    label = e("persisted_next_term")
    has_label = label.isNotNull() & ~F.isnan(label)
    return [
        ("invalid_gpa_range", ((gpa < 0) | (gpa > 4)) & ~F.isnan(gpa)),
        ("credits_completed_exceeds_attempted", e("credits_completed") > e("credits_attempted")),
        ("negative_values", negative),
        (
            "missing_required_fields",
            gpa.isNull() | F.isnan(gpa) | e("credits_attempted").isNull() | e("credits_completed").isNull() | e("enrollment_intensity").isNull(),
        ),
        ("graduating_or_censored_has_label", ((e("is_graduating_term") == 1) | (e("censored_flag") == 1)) & has_label),
        ("active_row_missing_label", (e("is_graduating_term") == 0) & (e("censored_flag") == 0) & ~has_label),
    ]


ROW_RULE_COLUMNS = {
    "invalid_gpa_range": ["student_id", "term_id", "term_gpa"],
    "credits_completed_exceeds_attempted": ["student_id", "term_id", "credits_attempted", "credits_completed"],
    "negative_values": ["student_id", "term_id"],
    "missing_required_fields": ["student_id", "term_id"],
    "graduating_or_censored_has_label": [
        "student_id",
        "term_id",
        "is_graduating_term",
        "censored_flag",
        "persisted_next_term",
    ],
    "active_row_missing_label": ["student_id", "term_id"],
}


def row_rule(enrollments: DataFrame, name: str) -> DataFrame:
    """The rows breaking one row-local rule, with that rule's output columns."""
    cond = dict(_row_rules())[name]
    return raw_rows(enrollments.where(cond)).select(*ROW_RULE_COLUMNS[name])


def invalid_gpa_range(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "invalid_gpa_range")


def credits_completed_exceeds_attempted(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "credits_completed_exceeds_attempted")


def negative_values(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "negative_values")


def missing_required_fields(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "missing_required_fields")


def graduating_or_censored_has_label(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "graduating_or_censored_has_label")


def active_row_missing_label(enrollments: DataFrame) -> DataFrame:
    return row_rule(enrollments, "active_row_missing_label")


def label_adjacency_mismatch(enrollments: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows whose non-null label differs from whether the student has any row at term_order + 1.

    The terms of a student are made distinct before the join, which combines map-side, so an id that is repeated very
    often neither multiplies rows nor gathers in one task.
    """
    dated = raw_rows(enrollments).join(terms.select("term_id", "term_order"), "term_id", "inner")
    later = dated.select("student_id", (F.col("term_order") - 1).alias("term_order"), F.lit(1).alias("_later")).distinct()
    return (
        dated.where(F.col("persisted_next_term").isNotNull())
        .join(later, ["student_id", "term_order"], "left")
        .withColumn("has_next", F.coalesce("_later", F.lit(0)))
        .where(F.col("persisted_next_term") != F.col("has_next"))
        .select("student_id", "term_id", "term_order", "persisted_next_term", "has_next")
    )


def panel_checks(enrollments: DataFrame, students: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """Every panel check by name, each a DataFrame of its failing rows."""
    return {
        "duplicate_enrollment_rows": duplicate_enrollment_rows(enrollments),
        "duplicate_student_term_number": duplicate_student_term_number(enrollments),
        "orphaned_enrollment_student": orphaned_enrollment_student(enrollments, students),
        "orphaned_enrollment_term": orphaned_enrollment_term(enrollments, terms),
        "invalid_gpa_range": invalid_gpa_range(enrollments),
        "credits_completed_exceeds_attempted": credits_completed_exceeds_attempted(enrollments),
        "negative_values": negative_values(enrollments),
        "missing_required_fields": missing_required_fields(enrollments),
        "graduating_or_censored_has_label": graduating_or_censored_has_label(enrollments),
        "active_row_missing_label": active_row_missing_label(enrollments),
        "label_adjacency_mismatch": label_adjacency_mismatch(enrollments, terms),
    }


def _as_text(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*df.columns)).alias("row"))


def failing_rows_long(
    enrollments: DataFrame,
    students: DataFrame,
    terms: DataFrame,
    extra_checks: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """(check_name, row as JSON) for every failing row of every check; row rules share one scan."""
    rules = _row_rules()
    row_failures = (
        enrollments.select("*", failing_names(rules).alias("_failed"))
        .where(F.size("_failed") > 0)
        .select("*", F.explode("_failed").alias("check_name"))
    )
    raw = raw_rows(row_failures)
    per_rule = F.create_map(
        *[
            x
            for name, cols in ROW_RULE_COLUMNS.items()
            for x in (F.lit(name), F.to_json(F.struct(*[F.col(c) for c in cols])))
        ]
    )
    parts = [raw.select("check_name", per_rule[F.col("check_name")].alias("row"))]
    for name in (
        "duplicate_enrollment_rows",
        "duplicate_student_term_number",
        "orphaned_enrollment_student",
        "orphaned_enrollment_term",
        "label_adjacency_mismatch",
    ):
        fn: Callable[..., DataFrame] = globals()[name]
        if name == "orphaned_enrollment_student":
            df = fn(enrollments, students)
        elif name in ("orphaned_enrollment_term", "label_adjacency_mismatch"):
            df = fn(enrollments, terms)
        else:
            df = fn(enrollments)
        parts.append(_as_text(df, name))
    for name, df in (extra_checks or {}).items():
        parts.append(_as_text(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(
    enrollments: DataFrame,
    students: DataFrame,
    terms: DataFrame,
    extra_checks: Mapping[str, DataFrame] | None = None,
    sample_size: int = 5,
) -> DataFrame:
    """One row per check: failing_rows, passed, and up to ``sample_size`` failing rows as text."""
    spark = enrollments.sparkSession
    names = list(CHECK_NAMES) + list((extra_checks or {}).keys())
    checkpoint_root(spark)
    failures = failing_rows_long(enrollments, students, terms, extra_checks).checkpoint()
    counts = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("failing_rows"))
    ranked = failures.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("check_name").orderBy("row"))
    ).where(F.col("_rank") <= sample_size)
    samples = ranked.groupBy("check_name").agg(F.sort_array(F.collect_list("row")).alias("sample"))
    all_checks = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "check_name string, _pos int")
    return (
        all_checks.join(counts, "check_name", "left")
        .join(samples, "check_name", "left")
        .select(
            "check_name",
            F.coalesce("failing_rows", F.lit(0).cast("long")).alias("failing_rows"),
            (F.coalesce("failing_rows", F.lit(0)) == 0).alias("passed"),
            F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def failure_counts(
    enrollments: DataFrame,
    students: DataFrame,
    terms: DataFrame,
    checks: tuple[str, ...] = CHECK_NAMES,
) -> dict[str, int]:
    """Failing-row count per check from one aggregation (no samples); checks with no failure count 0."""
    failures = failing_rows_long(enrollments, students, terms).where(F.col("check_name").isin(*checks))
    found = {r["check_name"]: r["n"] for r in failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: int(found.get(c, 0)) for c in checks}


class ValidationFailed(RuntimeError):
    """Raised by the gate when a check fails; downstream jobs must not run."""


def gate(enrollments: DataFrame, students: DataFrame, terms: DataFrame, checks: tuple[str, ...] = CHECK_NAMES) -> dict[str, int]:
    """Raise ValidationFailed when any of ``checks`` finds a failing row; return the counts otherwise."""
    counts = failure_counts(enrollments, students, terms, checks)
    failed = {k: v for k, v in counts.items() if v}
    if failed:
        raise ValidationFailed("validation failed: " + ", ".join(f"{k}={v}" for k, v in failed.items()))
    return counts


def require_passing(report: DataFrame, checks: tuple[str, ...] | None = None) -> list:
    """Collect the (one row per check) report and raise if any selected check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"] and (checks is None or r["check_name"] in checks)]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['failing_rows']}" for r in failed)
        raise ValidationFailed(f"validation failed: {detail}")
    return rows


# ---------------------------------------------------------------------------
# Scoring records


def scoring_rules(
    programs: tuple[str, ...] = spec.PROGRAMS,
    entry_types: tuple[str, ...] = spec.ENTRY_TYPES,
) -> list[tuple[str, Column]]:
    """(field, breaks-the-rule) for each field of a scoring record, in record order; null breaks every rule."""
    c = F.col
    bounds: dict[str, tuple[float | None, float | None]] = {
        "term_number": (1, None),
        "credits_attempted": (0, 30),
        "credits_completed": (0, 30),
        "credit_completion_rate": (0, 1),
        "cumulative_credits_attempted": (0, None),
        "cumulative_credits_completed": (0, None),
        "cumulative_credit_completion_rate": (0, 1),
        "term_gpa": (0, 4),
        "cumulative_gpa": (0, 4),
        "gpa_change": (-4, 4),
        "academic_momentum": (-4, 4),
        "courses_withdrawn": (0, 20),
        "cumulative_withdrawals": (0, None),
        "courses_repeated": (0, 20),
        "cumulative_repeats": (0, None),
        "advising_contact_flag": (0, 1),
        "financial_aid_flag": (0, 1),
        "prior_term_enrolled_flag": (0, 1),
    }
    flags = {"advising_contact_flag", "financial_aid_flag", "prior_term_enrolled_flag"}
    enums = {
        "enrollment_intensity": spec.INTENSITIES,
        "program": programs,
        "entry_type": entry_types,
    }
    rules = []
    for name in spec.REQUEST_FIELDS:
        if name in enums:
            ok = F.coalesce(c(name).isin(*enums[name]), F.lit(False))
        elif name in flags:
            ok = F.coalesce(c(name).isin(0, 1), F.lit(False))
        else:
            lo, hi = bounds[name]
            v = c(name)
            ok = in_closed_range(v, lo, hi) & ~F.coalesce(F.isnan(v.cast("double")), F.lit(False))
        rules.append((name, ~ok))
    return rules


def scoring_errors(programs: tuple[str, ...] = spec.PROGRAMS) -> Column:
    """Array of the fields that break the scoring record's rules, in record order; empty when valid."""
    return failing_names(scoring_rules(programs))


def validate_scoring_input(requests: DataFrame, programs: tuple[str, ...] = spec.PROGRAMS) -> DataFrame:
    """One row per distinct request_id: valid flag and the failing fields."""
    errors = scoring_errors(programs)
    return (
        distinct_requests(requests)
        .select("request_id", errors.alias("errors"))
        .select("request_id", (F.size("errors") == 0).alias("valid"), "errors")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Redelivered requests repeat their whole row under the same request_id; keep one copy."""
    return requests.dropDuplicates(["request_id"])


def missing_columns(df: DataFrame, required: tuple[str, ...] = spec.REQUEST_FIELDS) -> list[str]:
    """Required scoring fields absent from a DataFrame's schema (checked before any job runs)."""
    present = set(df.columns)
    return [c for c in required if c not in present]
