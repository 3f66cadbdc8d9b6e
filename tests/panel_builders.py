"""Small hand-built panels for the tests (all values made up for the tests)."""

from termwise.sources.tables import ENROLLMENTS, STUDENTS, TERMS


def terms(spark, n=8):
    return spark.createDataFrame([(f"T{i:02d}", i, f"Term {i}") for i in range(1, n + 1)], TERMS)


def student(sid, program="Biology", entry="T01", expected=8, entry_type="first_time"):
    return (sid, entry_type, program, entry, expected, "18-20", "A", 0, "local")


def enrollment(sid, term, number, gpa=3.0, att=12, comp=12, wd=0, rep=0, grad=0, cens=0, label=1.0, intensity="full_time"):
    return (sid, term, number, intensity, att, comp, gpa, wd, rep, 0, 1, grad, cens, label)


def students(spark, rows):
    return spark.createDataFrame(rows, STUDENTS)


def enrollments(spark, rows):
    return spark.createDataFrame(rows, ENROLLMENTS)
