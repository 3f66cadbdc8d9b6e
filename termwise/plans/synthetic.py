"""A made-up retention panel of any size, free of real student records.

All students of a batch advance together, a term at a time. Every random value comes from the student's number, the term and
its purpose, so equal parameters give equal rows on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.hashed import Draws
from termwise.session import work_path
from termwise.sources.tables import read_table

#: Values of the students' attributes and the chance of each.
ATTRIBUTES = {
    "entry_type": {"first_time": 0.75, "transfer": 0.25},
    "program": {p: 1 / len(spec.PROGRAMS) for p in spec.PROGRAMS},
    "age_band": {"18-20": 0.55, "21-24": 0.25, "25-34": 0.12, "35+": 0.08},
    "gender": {"A": 0.48, "B": 0.48, "C": 0.04},
    "distance_from_campus_band": {"local": 0.4, "commuter": 0.4, "remote": 0.2},
}
#: Terms at the end of the calendar in which nobody enters, and the most terms anyone attends.
NO_ENTRY, MOST_TERMS = 6, 16
#: What raises the log-odds of leaving for good after a term, and by how much.
LEAVING = {
    "always": -1.4,
    "gpa_below_2.5": 1.1,
    "credits_not_completed": 0.9,
    "courses_withdrawn": 0.35,
    "courses_repeated": 0.3,
    "advising_contact_flag": -0.5,
    "financial_aid_flag": -0.35,
    "first_gen_flag": 0.25,
    "resilience": -0.4,
    "chance": 0.4,
}
STUDENT_COLUMNS = (
    "student_id string, entry_type string, program string, entry_term_id string, expected_program_terms int, age_band string, gender string, "
    "first_gen_flag int, distance_from_campus_band string"
)
ENROLLMENT_COLUMNS = (
    "student_id string, term_id string, term_number int, enrollment_intensity string, credits_attempted int, credits_completed int, "
    "term_gpa double, courses_withdrawn int, courses_repeated int, advising_contact_flag int, financial_aid_flag int, is_graduating_term int, "
    "censored_flag int, persisted_next_term double"
)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def made_up_students(numbers: np.ndarray, last_term: int, seed: int) -> pd.DataFrame:
    """Attributes and hidden traits of students by number."""
    draws = Draws(numbers, seed)
    out = pd.DataFrame({"number": numbers, "student_id": [f"S{n:010d}" for n in numbers]})
    for k, (name, chances) in enumerate(ATTRIBUTES.items()):
        upto = np.cumsum(list(chances.values()))[:-1]
        out[name] = np.array(list(chances))[np.searchsorted(upto, draws.uniform(k), side="right")]
    out["first_gen_flag"] = (draws.uniform(10) < 0.35).astype(int)
    out["expected_program_terms"] = np.clip(np.rint(8 + 1.3 * draws.normal(11)), 5, 14).astype(int)
    out["entry_order"] = 1 + np.floor(draws.uniform(12) * max(1, last_term - NO_ENTRY)).astype(int)
    out["financial_aid_flag"] = (draws.uniform(13) < 0.45).astype(int)
    out["ability"], out["resilience"] = draws.normal(14), draws.normal(15)
    return out


def attended_terms(students: pd.DataFrame, last_term: int, seed: int) -> Iterator[pd.DataFrame]:
    """The students' rows, one frame per attended term, with ``term_order``."""
    now = students.assign(term_order=students["entry_order"], tried=0, done=0, drift=0.0)
    for term_number in range(1, MOST_TERMS + 1):
        if now.empty:
            return
        draws = Draws(now["number"].to_numpy(), seed + 1_000_003 * term_number)
        aid, resilience = now["financial_aid_flag"], now["resilience"]
        full_time = draws.uniform(0) < np.where(aid == 1, 0.72, 0.58)
        tried = np.clip(np.where(full_time, 15, 8) + 1.5 * draws.normal(1), 3, 19).astype(int)
        gpa = np.clip(2.7 + 0.5 * now["ability"] + now["drift"] + 0.55 * draws.normal(2), 0, 4)
        share = np.clip(0.55 + 0.15 * gpa + 0.08 * draws.normal(3), 0.15, 1)
        done = np.rint(tried * share).astype(int)
        row = now[["student_id", "term_order"]].assign(
            term_number=term_number,
            enrollment_intensity=np.where(full_time, "full_time", "part_time"),
            credits_attempted=tried,
            credits_completed=done,
            term_gpa=gpa.round(3),
            courses_withdrawn=draws.poisson(4, np.maximum(0, 0.35 - 0.09 * gpa.to_numpy())),
            courses_repeated=draws.poisson(5, np.maximum(0, 0.25 - 0.07 * gpa.to_numpy())),
            advising_contact_flag=(draws.uniform(6) < np.where(resilience > 0, 0.5 + 0.1 * resilience, 0.4)).astype(int),
            financial_aid_flag=aid,
        )
        now = now.assign(tried=now["tried"] + tried, done=now["done"] + done, drift=0.5 * (gpa - 2.7))
        may_graduate = (term_number >= now["expected_program_terms"]) & (now["done"] > 0.7 * now["tried"])
        graduates = may_graduate & (draws.uniform(7) < _chance(1.2 * (gpa - 2) + 0.5))
        reasons = row.assign(
            always=1, resilience=resilience, first_gen_flag=now["first_gen_flag"], chance=draws.normal(8),
            **{"gpa_below_2.5": 2.5 - gpa, "credits_not_completed": 1 - share},
        )
        leaves = draws.uniform(9) < _chance(sum(weight * reasons[name] for name, weight in LEAVING.items()))
        pauses = draws.uniform(10) < _chance(-1.5 + 0.5 * (2.5 - gpa))
        returns_at = now["term_order"] + np.where(pauses, np.where(draws.uniform(11) < 0.5, 2, 3), 1)
        unseen = ~graduates & ~leaves & (returns_at > last_term)
        returns = ~graduates & ~leaves & ~unseen & (term_number < MOST_TERMS)
        label = (returns & (returns_at == now["term_order"] + 1)).astype(float).mask(graduates | unseen)
        yield row.assign(is_graduating_term=graduates.astype(int), censored_flag=unseen.astype(int), persisted_next_term=label)
        now = now.assign(term_order=returns_at)[returns]


def synthetic_panel(
    spark: SparkSession, data_dir: str, students: int | None = None, seed: int = spec.SEED, out_dir: str | None = None
) -> DataFrame:
    """Simulate ``students`` students over the calendar in ``data_dir`` and return their enrollments.

    By default there are as many as the students table has. The folder ``out_dir`` then holds ``terms.csv``,
    ``students.csv`` and ``enrollments.csv``, which all loading jobs can read.
    """
    out = out_dir or work_path(spark, "synthetic-panel")
    terms = read_table(spark, data_dir, "terms")
    if students is None:
        students = read_table(spark, data_dir, "students").select(F.count_distinct("student_id")).first()[0]
    term_ids = {r["term_order"]: r["term_id"] for r in terms.collect()}  # a row per term of the calendar
    last = max(term_ids, default=0)
    columns = {name: [c.split()[0] for c in schema.split(", ")] for name, schema in (("s", STUDENT_COLUMNS), ("e", ENROLLMENT_COLUMNS))}

    def people(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            made = made_up_students(part["id"].to_numpy(), last, seed)
            yield made.assign(entry_term_id=made["entry_order"].map(term_ids))[columns["s"]]

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for term in attended_terms(made_up_students(part["id"].to_numpy(), last, seed), last, seed):
                yield term.assign(term_id=term["term_order"].map(term_ids))[columns["e"]]

    numbers = spark.range(1, students + 1 if term_ids else 1)
    for name, table in (
        ("terms", terms),
        ("students", numbers.mapInPandas(people, STUDENT_COLUMNS)),
        ("enrollments", numbers.mapInPandas(rows, ENROLLMENT_COLUMNS)),
    ):
        table.write.mode("overwrite").option("header", True).csv(f"{out}/{name}.csv")
    return spark.read.schema(ENROLLMENT_COLUMNS).option("header", True).csv(f"{out}/enrollments.csv")
