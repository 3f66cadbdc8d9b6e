"""Signal patterns against plain counting over all sets of signals."""

import itertools
import random

from termwise.operators.patterns import risk_patterns

SCHEMA = (
    "student_id string, term_order int, enrollment_intensity_numeric int, courses_withdrawn int, courses_repeated int, credits_completed int, "
    "credits_attempted int, gpa_change double, advising_contact_flag int, prior_term_enrolled_flag int, persisted_next_term int"
)


def made_up_rows(students=60):
    rng = random.Random(3)
    rows = []
    for s in range(students):
        for t in range(rng.randint(1, 6)):
            done = rng.choice([9, 12])
            rows.append(
                (f"s{s}", 2 * t, rng.choice([1, 1, 0]), rng.choice([0, 0, 1]), 0, done, 12, rng.choice([0.0, -0.5, None]), 1, rng.choice([0, 1]), rng.choice([0, 1, 1, None]))
            )
    return rows


def counted(rows, min_share):
    by_student = {}
    for r in rows:
        by_student.setdefault(r[0], []).append(r)
    covered = []
    for own in by_student.values():
        held = []
        for k, (_, _, full, withdrew, _, done, tried, change, _, prior, _) in enumerate(own):
            marks = {"part_time": not full, "withdrew": withdrew > 0, "unfinished": done < tried, "gpa_fell": (change or 0) < 0, "gap": not prior and k > 0}
            held.append([name for name, on in marks.items() if on])
        covered += [
            (sorted(f"{b}:{name}" for b in range(3) for name in held[k - b]), 1 - own[k][-1]) for k in range(2, len(own)) if own[k][-1] is not None
        ]
    counts = {}
    for items, left in covered:
        for size in range(1, len(items) + 1):
            for chosen in itertools.combinations(items, size):
                n, gone = counts.get(chosen, (0, 0))
                counts[chosen] = (n + 1, gone + left)
    rate = sum(left for _, left in covered) / len(covered)
    return {",".join(c): (n, gone / n, gone / n / rate) for c, (n, gone) in counts.items() if n / len(covered) >= min_share}


def test_patterns_equal_plain_counting(spark):
    rows = made_up_rows()
    found = {r["pattern"]: (r["n"], r["attrition_rate"], r["lift"]) for r in risk_patterns(spark.createDataFrame(rows, SCHEMA), 0.05).collect()}
    expected = counted(rows, 0.05)
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(abs(a - b) < 1e-12 for p in found for a, b in zip(found[p], expected[p]))


def test_no_rows_and_no_departures(spark):
    assert risk_patterns(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [("a", t, 0, 0, 0, 12, 12, 0.0, 1, 1, 1) for t in range(3)]
    found = risk_patterns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 7 and all((r["n"], r["attrition_rate"], r["lift"]) == (1, 0.0, None) for r in found)
