"""DuckDB reference SQL for the queries whose result can be stated as SQL over the raw tables.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads the tables as
views under their own names. Queries over the feature table are prefixed with the shared
``feature_table_ctes.sql``, which restates loading and feature building independently
(adjacency by EXISTS instead of offset windows). Tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose SQL reads the feature table CTEs.
OVER_FEATURE_TABLE = (
    "dataset_overview",
    "persistence_trend",
    "bottleneck_by_term",
    "bottleneck_by_program",
    "persistence_by_subgroup",
    "time_split_counts",
    "student_outcomes",
    "entry_cohort_retention",
    "categorical_reference",
    "feature_table",
    "serving_skew",
)


# Queries whose SQL also reads the scored-cohort CTEs (the active score card).
OVER_SCORED_COHORT = (
    "score_cohort",
    "risk_distribution",
    "confusion_by_threshold",
    "metrics_by_term",
    "evaluation_report",
    "error_analysis",
    "intervention_grid",
    "risk_histogram",
    "classification_report",
    "calibration_curve",
    "global_importance",
    "calibration_effect",
    "subgroup_performance",
)


# Queries whose SQL reads the training-row CTEs after the feature table CTEs.
OVER_TRAINING_ROWS = ("standardization_stats", "training_categories", "class_weights", "numeric_reference", "drift_report", "monthly_drift_trend")

# Queries whose SQL reads the training- and test-period rows.
OVER_PERIOD_ROWS = ("period_histograms", "ks_drift")

# Queries whose SQL reads the request-check CTEs.
OVER_CHECKED_REQUESTS = ("validate_scoring_input", "request_error_rates")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def feature_table_sql() -> str:
    return "WITH " + _read("feature_table_ctes") + "\nSELECT * FROM feature_table"


def _compose(ctes: list[str], body: str) -> str:
    """Put shared CTE blocks in front of a query body, merging with the body's own WITH list."""
    head = "WITH " + ",\n".join(_read(c) for c in ctes)
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body


# Queries whose final result equals another query's: the drift stream ends with the batch report.
SAME_AS = {"stream_drift_monitor": "drift_report"}


def reference_sql(query: str) -> str:
    """The reference SQL of one query."""
    query = SAME_AS.get(query, query)
    if query == "feature_table":
        return feature_table_sql()
    body = _read(query)
    if query in OVER_TRAINING_ROWS:
        return _compose(["feature_table_ctes", "training_rows_ctes"], body)
    if query == "additivity_check":
        return _compose(["feature_table_ctes", "additivity_ctes"], body)
    if query in ("ingest_raw_panel", "rejected_rows"):
        return _compose(["feature_table_ctes"], body)
    if query == "live_performance":
        return _compose(["feature_table_ctes", "request_errors_ctes"], body)
    if query in OVER_PERIOD_ROWS:
        return _compose(["feature_table_ctes", "period_rows_ctes"], body)
    if query in OVER_CHECKED_REQUESTS:
        return _compose(["request_errors_ctes"], body)
    if query in OVER_SCORED_COHORT:
        return _compose(["feature_table_ctes", "scored_cohort_ctes"], body)
    if query in OVER_FEATURE_TABLE:
        return _compose(["feature_table_ctes"], body)
    return body


def reference_sql_by_query() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_ctes"))
    out = {n: reference_sql(n) for n in names}
    out["feature_table"] = feature_table_sql()
    for alias, target in SAME_AS.items():
        out[alias] = reference_sql(target)
    return out
