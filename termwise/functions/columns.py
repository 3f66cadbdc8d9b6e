"""Scalar column expressions shared by the operators. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN sorts above every number in Spark; treat it as missing instead."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null (ANSI mode would raise on x / 0)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the magnitude)."""
    return F.round(c, places)


def in_closed_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when c is not null and lo <= c <= hi (either bound optional); false for null."""
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def failing_names(checks: Iterable[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that date and time fields read in UTC whatever the session time zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_month(ts: Column) -> Column:
    """UTC calendar month of a timestamp as yyyy-MM."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))
