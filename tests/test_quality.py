"""Each panel check catches its planted row and passes clean rows; the loader quarantines with reasons."""

import pytest

from panel_builders import enrollment, enrollments, student, students, terms
from termwise.operators import quality
from termwise.sources.ingest import review_panel


@pytest.fixture(scope="module")
def dirty(spark):
    t = terms(spark)
    s = students(
        spark,
        [
            student("S1"),
            student("S2"),
            student("S3", program=" biology "),
            student("S4", entry="T99"),
            student("S5", expected=0),
        ],
    )
    e = enrollments(
        spark,
        [
            enrollment("S1", "T01", 1),
            enrollment("S1", "T02", 2, gpa=3.5),
            enrollment("S1", "T02", 2, gpa=2.5),  # same key, changed GPA
            enrollment("S2", "T01", 1, label=0.0),  # label says no, but T02 exists: mismatch
            enrollment("S2", "T02", 2, label=1.0),  # label says yes, but T03 is absent: mismatch
            enrollment("S3", "T01", 1, gpa=4.33, label=None),  # out of range, active and unlabeled
            enrollment("S3", "T03", 1, comp=15, att=12),  # repeated term_number; completed > attempted
            enrollment("SX", "T01", 1),  # unknown student
            enrollment("S1", "T99", 9),  # unknown term
            enrollment("S2", "T04", 3, wd=-1, grad=1, label=1.0),  # negative count; graduating with a label
            enrollment("S2", "T05", 4, gpa=float("nan"), intensity=None),  # NaN GPA; missing intensity
        ],
    )
    return e, s, t


def test_each_check_finds_its_rows(spark, dirty):
    e, s, t = dirty
    checks = {k: v.collect() for k, v in quality.panel_checks(e, s, t).items()}
    assert [(r["student_id"], r["term_id"], r["n"]) for r in checks["duplicate_enrollment_rows"]] == [("S1", "T02", 2)]
    assert {(r["student_id"], r["term_number"]) for r in checks["duplicate_student_term_number"]} == {("S1", 2), ("S3", 1)}
    assert [r["student_id"] for r in checks["orphaned_enrollment_student"]] == ["SX"]
    assert [r["term_id"] for r in checks["orphaned_enrollment_term"]] == ["T99"]
    assert [r["term_gpa"] for r in checks["invalid_gpa_range"]] == [4.33]
    assert [(r["credits_attempted"], r["credits_completed"]) for r in checks["credits_completed_exceeds_attempted"]] == [(12, 15)]
    assert [r["term_id"] for r in checks["negative_values"]] == ["T04"]
    assert [r["term_id"] for r in checks["missing_required_fields"]] == ["T05"]
    assert [r["term_id"] for r in checks["graduating_or_censored_has_label"]] == ["T04"]
    assert [r["term_id"] for r in checks["active_row_missing_label"]] == ["T01"]
    mismatch = {(r["student_id"], r["term_id"], r["persisted_next_term"], r["has_next"]) for r in checks["label_adjacency_mismatch"]}
    assert ("S2", "T01", 0, 1) in mismatch and ("S2", "T02", 1, 0) in mismatch


def test_report_counts_and_samples(spark, dirty):
    e, s, t = dirty
    rows = {r["check_name"]: r for r in quality.validation_report(e, s, t).collect()}
    assert len(rows) == 11
    assert rows["duplicate_enrollment_rows"]["failing_rows"] == 1 and not rows["duplicate_enrollment_rows"]["passed"]
    assert all(len(r["sample"]) == min(5, r["failing_rows"]) for r in rows.values())
    with pytest.raises(quality.ValidationFailed):
        quality.gate(e, s, t)


def test_clean_panel_passes(spark):
    t = terms(spark)
    s = students(spark, [student("S1")])
    e = enrollments(spark, [enrollment("S1", "T01", 1), enrollment("S1", "T02", 2, cens=1, label=None)])
    assert all(r["passed"] for r in quality.validation_report(e, s, t).collect())
    assert set(quality.gate(e, s, t).values()) == {0}


def test_loader_reasons(spark, dirty):
    e, s, t = dirty
    panel = review_panel(t, s, e)
    got = {(r["table_name"], r["student_id"], r["term_id"]): r["reasons"] for r in panel.rejected_rows().collect()}
    assert got[("students", "S4", None)] == ["unknown_entry_term"]
    assert got[("students", "S5", None)] == ["bad_expected_terms"]
    assert got[("enrollments", "S1", "T02")] == ["duplicate_key", "duplicate_term_number"]
    assert got[("enrollments", "SX", "T01")] == ["unknown_student"]
    assert got[("enrollments", "S1", "T99")] == ["unknown_term"]
    assert set(got[("enrollments", "S3", "T01")]) == {"duplicate_term_number", "gpa_out_of_range"}
    assert got[("enrollments", "S2", "T05")] == ["missing_required"]
    assert got[("enrollments", "S2", "T04")] == ["negative_count"]
    accepted = {(r["student_id"], r["term_id"]) for r in panel.accepted_enrollments.collect()}
    assert accepted == {("S1", "T01"), ("S2", "T01"), ("S2", "T02")}
    programs = {r["student_id"]: r["program"] for r in panel.accepted_students.collect()}
    assert programs["S3"] == "Biology"


def test_scoring_rules(spark):
    from termwise import spec

    good = {f: 1.0 for f in spec.REQUEST_FIELDS}
    good.update(enrollment_intensity="full_time", program="Biology", entry_type="transfer", term_gpa=3.0)
    bad = dict(good, program="Culinary Arts", term_gpa=9.0, credits_attempted=None, entry_type="Transfer ")
    schema = ", ".join(f"{f} {'string' if f in ('enrollment_intensity', 'program', 'entry_type') else 'double'}" for f in spec.REQUEST_FIELDS)
    df = spark.createDataFrame([tuple(good[f] for f in spec.REQUEST_FIELDS), tuple(bad[f] for f in spec.REQUEST_FIELDS)], schema)
    errors = [r[0] for r in df.select(quality.scoring_errors()).collect()]
    assert errors[0] == []
    assert errors[1] == ["credits_attempted", "term_gpa", "program", "entry_type"]
