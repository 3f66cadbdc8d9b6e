"""Load the raw panel: normalise text, drop exact copies, quarantine invalid rows.

A registrar export is dirty: rows exported twice, keys repeated with changed
values, codes in other case or padded with spaces, references to unknown
students or terms, values outside their domain. The loader keeps one copy of
each distinct row, accepts the rows that satisfy every rule and routes the rest,
with every reason that applies, to a quarantine table.

Rules
-----
students: rejected when the id has two distinct rows (``duplicate_key``), the
entry term is not in the calendar (``unknown_entry_term``) or the expected
number of terms is below 1 (``bad_expected_terms``).

enrollments: rejected when (student, term) or (student, term_number) has
another distinct row, the student is unknown or rejected, the term is unknown,
GPA is null, NaN or outside [0, 4], credits or intensity are missing, the
intensity is not a known value, a count is negative, more credits were
completed than attempted, or a flag is not 0/1.

Partitioning: enrollments move once, to one hash partitioning by ``student_id``.
There one sort removes copies and serves the first of the per-student rules, so
no task holds a table of all rows it has seen; the feature windows reuse the partitioning.
A large table gets partitions by its number of rows, so that the tasks which sort and
window them, and later jobs on the features, stay the same size however long the history. Small sides (the calendar, the student status
at small scale) are broadcast by adaptive execution only after their measured
size is under the broadcast threshold; larger sides stay sort-merge joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import failing_names
from termwise.sources.tables import read_table

STUDENT_TEXT = (
    "student_id",
    "entry_type",
    "program",
    "entry_term_id",
    "age_band",
    "gender",
    "distance_from_campus_band",
)
ENROLLMENT_TEXT = ("student_id", "term_id", "enrollment_intensity")
COUNTS = ("credits_attempted", "credits_completed", "courses_withdrawn", "courses_repeated")
FLAGS = ("advising_contact_flag", "financial_aid_flag", "is_graduating_term", "censored_flag")
#: Enrollments that one task sorts and windows, on average.
ROWS_PER_TASK = 250_000


def _canonical(c: Column, values: tuple[str, ...]) -> Column:
    """Map a trimmed value to its listed spelling when it matches case-insensitively; else keep it trimmed."""
    trimmed = F.trim(c)
    mapping = F.create_map(*[x for v in values for x in (F.lit(v.lower()), F.lit(v))])
    return F.coalesce(mapping[F.lower(trimmed)], trimmed)


def normalise_terms(terms: DataFrame) -> DataFrame:
    return terms.select(F.trim("term_id").alias("term_id"), "term_order", F.trim("term_name").alias("term_name"))


def normalise_students(students: DataFrame, programs: tuple[str, ...] = spec.PROGRAMS) -> DataFrame:
    cols = []
    for f in students.columns:
        if f == "program":
            cols.append(_canonical(F.col(f), programs).alias(f))
        elif f == "entry_type":
            cols.append(F.lower(F.trim(f)).alias(f))
        elif f in STUDENT_TEXT:
            cols.append(F.trim(f).alias(f))
        else:
            cols.append(F.col(f))
    return students.select(*cols)


def normalise_enrollments(enrollments: DataFrame) -> DataFrame:
    cols = []
    for f in enrollments.columns:
        if f == "enrollment_intensity":
            cols.append(F.lower(F.trim(f)).alias(f))
        elif f in ENROLLMENT_TEXT:
            cols.append(F.trim(f).alias(f))
        else:
            cols.append(F.col(f))
    return enrollments.select(*cols)


def review_students(students: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per distinct normalised student row with its rejection reasons (empty when accepted)."""
    distinct = students.distinct()
    by_id = Window.partitionBy("student_id")
    known_terms = terms.select(F.col("term_id").alias("_entry_term"), F.lit(True).alias("_term_known"))
    reviewed = (
        distinct.withColumn("_rows_with_id", F.count(F.lit(1)).over(by_id))
        .join(known_terms, F.col("entry_term_id") == F.col("_entry_term"), "left")
    )
    reasons = failing_names(
        [
            ("duplicate_key", F.col("_rows_with_id") > 1),
            ("unknown_entry_term", F.col("_term_known").isNull()),
            ("bad_expected_terms", F.coalesce(F.col("expected_program_terms") < 1, F.lit(True))),
        ]
    )
    return reviewed.select(*students.columns, reasons.alias("reasons"))


def student_status(reviewed_students: DataFrame) -> DataFrame:
    """One row per student id: whether it is rejected, and the attributes of an accepted student."""
    attrs = [c for c in reviewed_students.columns if c not in ("student_id", "reasons")]
    return reviewed_students.groupBy("student_id").agg(
        F.max(F.size("reasons") > 0).alias("_student_rejected"),
        *[F.first(c).alias(c) for c in attrs],
    )


def one_of_each(rows: DataFrame, first: tuple[str, ...]) -> DataFrame:
    """One copy of each distinct row, found in the order of the columns ``first`` and then all others.

    Unlike ``distinct`` this holds no hash table of rows, and a window partitioned by ``first`` needs no further sort.
    """
    columns = [*first, *(c for c in rows.columns if c not in first)]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(first[0]))
    return rows.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def partition_by_student(enrollments: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables hash partitioned by student, in as many partitions as the number of enrollments needs.

    Without a number, adaptive execution merges partitions until there is about one per core, so tasks would grow with the
    table. Where one per core is enough, that is left to it. With the same number on both sides a join moves no row again.
    """
    tasks = -(-enrollments.count() // ROWS_PER_TASK)
    if tasks <= enrollments.sparkSession.sparkContext.defaultParallelism:
        return enrollments.repartition("student_id"), students
    return enrollments.repartition(tasks, "student_id"), students.repartition(tasks, "student_id")


def review_enrollments(enrollments: DataFrame, students_reviewed: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per distinct normalised enrollment row with its term_order, student attributes and reasons."""
    # One hash partitioning by student serves the removal of copies, both key windows and the join to the student status.
    placed, students_placed = partition_by_student(enrollments, students_reviewed)
    distinct = one_of_each(placed, ("student_id", "term_id"))
    by_key = Window.partitionBy("student_id", "term_id")
    by_number = Window.partitionBy("student_id", "term_number")
    status = student_status(students_placed)
    term_lookup = terms.select("term_id", "term_order")
    gpa = F.col("term_gpa")
    reviewed = (
        distinct.withColumn("_rows_with_key", F.count(F.lit(1)).over(by_key))
        .withColumn("_rows_with_number", F.count(F.lit(1)).over(by_number))
        .join(status.withColumn("_student_known", F.lit(True)), "student_id", "left")
        .join(term_lookup, "term_id", "left")
    )
    any_negative = F.lit(False)
    for c in COUNTS:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    bad_flag = F.lit(False)
    for c in FLAGS:
        bad_flag = bad_flag | ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))
    missing = (
        gpa.isNull()
        | F.isnan(gpa)
        | F.col("credits_attempted").isNull()
        | F.col("credits_completed").isNull()
        | F.col("enrollment_intensity").isNull()
    )
    reasons = failing_names(
        [
            ("duplicate_key", F.col("_rows_with_key") > 1),
            ("duplicate_term_number", F.col("_rows_with_number") > 1),
            ("rejected_student", F.coalesce(F.col("_student_rejected"), F.lit(False))),
            ("unknown_student", F.col("_student_known").isNull()),
            ("unknown_term", F.col("term_order").isNull()),
            ("missing_required", missing),
            ("gpa_out_of_range", ~F.isnan(gpa) & ((gpa < 0) | (gpa > 4))),
            ("negative_count", any_negative),
            (
                "completed_exceeds_attempted",
                F.coalesce(F.col("credits_completed") > F.col("credits_attempted"), F.lit(False)),
            ),
            (
                "bad_enum",
                F.col("enrollment_intensity").isNotNull() & ~F.col("enrollment_intensity").isin(*spec.INTENSITIES),
            ),
            ("bad_flag", bad_flag),
        ]
    )
    student_attrs = [c for c in status.columns if c not in ("student_id", "_student_rejected")]
    return reviewed.select(
        *enrollments.columns,
        "term_order",
        *student_attrs,
        F.array_sort(reasons).alias("reasons"),
    )


@dataclass
class ReviewedPanel:
    """The raw panel after normalisation and review: every distinct row, with its reasons."""

    terms_raw: DataFrame
    students_raw: DataFrame
    enrollments_raw: DataFrame
    terms: DataFrame
    students: DataFrame
    enrollments: DataFrame

    @property
    def accepted_students(self) -> DataFrame:
        return self.students.where(F.size("reasons") == 0).drop("reasons")

    @property
    def accepted_enrollments(self) -> DataFrame:
        """Accepted enrollment rows, already carrying term_order and the student's attributes."""
        return self.enrollments.where(F.size("reasons") == 0).drop("reasons")

    @property
    def accepted_enrollment_rows(self) -> DataFrame:
        """Accepted enrollment rows with only the enrollments columns."""
        return self.accepted_enrollments.select(*self.enrollments_raw.columns)

    def rejected_rows(self) -> DataFrame:
        """One row per rejected (table_name, student_id, term_id) with the sorted union of its reasons."""
        students = self.students.where(F.size("reasons") > 0).select(
            F.lit("students").alias("table_name"),
            "student_id",
            F.lit(None).cast("string").alias("term_id"),
            "reasons",
        )
        enrollments = self.enrollments.where(F.size("reasons") > 0).select(
            F.lit("enrollments").alias("table_name"), "student_id", "term_id", "reasons"
        )
        return (
            students.unionByName(enrollments)
            .groupBy("table_name", "student_id", "term_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))
        )

    def quarantine(self) -> DataFrame:
        """Every distinct rejected row of either table with its reasons, rendered as JSON to share one schema."""
        students = self.students.where(F.size("reasons") > 0).select(
            F.lit("students").alias("table_name"),
            "student_id",
            F.lit(None).cast("string").alias("term_id"),
            "reasons",
            F.to_json(F.struct(*self.students_raw.columns)).alias("row"),
        )
        enrollments = self.enrollments.where(F.size("reasons") > 0).select(
            F.lit("enrollments").alias("table_name"),
            "student_id",
            "term_id",
            "reasons",
            F.to_json(F.struct(*self.enrollments_raw.columns)).alias("row"),
        )
        return students.unionByName(enrollments)

    def counts(self) -> DataFrame:
        """Rows read, loaded (distinct accepted) and rejected (distinct rejected) per table."""

        def one(name: str, raw: DataFrame, reviewed: DataFrame | None) -> DataFrame:
            read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
            if reviewed is None:
                split = raw.distinct().agg(F.count(F.lit(1)).alias("rows_loaded"), F.lit(0).cast("long").alias("rows_rejected"))
            else:
                split = reviewed.agg(
                    F.count_if(F.size("reasons") == 0).alias("rows_loaded"),
                    F.count_if(F.size("reasons") > 0).alias("rows_rejected"),
                )
            return read.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                split.select("rows_loaded").scalar().alias("rows_loaded"),
                split.select("rows_rejected").scalar().alias("rows_rejected"),
            )

        return one("terms", self.terms_raw, None).unionByName(one("students", self.students_raw, self.students)).unionByName(
            one("enrollments", self.enrollments_raw, self.enrollments)
        )


def review_panel(terms_raw: DataFrame, students_raw: DataFrame, enrollments_raw: DataFrame) -> ReviewedPanel:
    terms = normalise_terms(terms_raw)
    students = review_students(normalise_students(students_raw), terms)
    enrollments = review_enrollments(normalise_enrollments(enrollments_raw), students, terms)
    return ReviewedPanel(terms_raw, students_raw, enrollments_raw, terms, students, enrollments)


def read_reviewed_panel(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> ReviewedPanel:
    """Read terms, students and enrollments from ``data_dir`` with their declared schemas and review them."""
    return review_panel(
        read_table(spark, data_dir, "terms", fmt),
        read_table(spark, data_dir, "students", fmt),
        read_table(spark, data_dir, "enrollments", fmt),
    )


def write_loaded_panel(panel: ReviewedPanel, out_dir: str) -> dict[str, str]:
    """Write accepted rows as typed tables and rejected rows to a quarantine table, replacing old contents."""
    out = out_dir.rstrip("/")
    paths = {
        "terms": f"{out}/terms",
        "students": f"{out}/students",
        "enrollments": f"{out}/enrollments",
        "quarantine": f"{out}/quarantine",
    }
    # The reviewed rows feed three writes; keep them for the duration instead of reviewing three times.
    panel.students.persist(StorageLevel.MEMORY_AND_DISK)
    panel.enrollments.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        panel.terms.write.mode("overwrite").parquet(paths["terms"])
        panel.accepted_students.write.mode("overwrite").parquet(paths["students"])
        panel.accepted_enrollment_rows.write.mode("overwrite").parquet(paths["enrollments"])
        panel.quarantine().write.mode("overwrite").parquet(paths["quarantine"])
    finally:
        panel.enrollments.unpersist()
        panel.students.unpersist()
    return paths
