"""Exact sums of large integer arrays over all partitions of a table, without gathering the arrays in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Integers of any size travel as digits of this many bits, so that adding up digits never overflows 64 bits.
DIGIT_BITS = 31
#: Partial sums are first added up in this many tasks.
SPREAD = 16


def to_digits(values: np.ndarray, digits: int) -> np.ndarray:
    """Python integers as ``digits`` rows of 64-bit numbers, the lowest digit first; the highest carries the sign."""
    mask = (1 << DIGIT_BITS) - 1
    rows = [(values >> (DIGIT_BITS * k)) & mask for k in range(digits - 1)] + [values >> (DIGIT_BITS * (digits - 1))]
    return np.array(rows, dtype=object).astype(np.int64)


def from_digits(rows: np.ndarray) -> np.ndarray:
    """The Python integers of ``to_digits``, also after digits of several arrays have been added up."""
    return sum(row.astype(object) << (DIGIT_BITS * k) for k, row in enumerate(rows))


def packed(values: np.ndarray) -> pa.RecordBatch:
    """One row that holds an array, for ``sum_arrays``."""
    return pa.RecordBatch.from_arrays([pa.array([values.astype("<i8").tobytes()], pa.binary())], ["total"])


def sum_arrays(partial: DataFrame, size: int) -> np.ndarray:
    """Elementwise sum of the 64-bit arrays in the binary column ``total``; zeros if there are no rows.

    Each task holds one array at a time, so memory depends on the array and not on the number of partitions.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer(), dtype="<i8")
        yield packed(total)

    spread = partial.repartition(SPREAD).mapInArrow(add, "total binary")
    rows = spread.repartition(1).mapInArrow(add, "total binary").collect()
    return np.frombuffer(rows[0]["total"], dtype="<i8") if rows else np.zeros(size, dtype=np.int64)
