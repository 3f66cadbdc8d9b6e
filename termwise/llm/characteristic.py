"""Eigenvalues and eigenvectors of a symmetric integer matrix from its exact characteristic polynomial.

The polynomial is found modulo many primes, each by reduction to Hessenberg form in a Spark task of its own, and put
together by the Chinese remainder theorem. All its roots are real, so sign changes of its shifted coefficients count
the roots above any number exactly; halving intervals isolates each root to well over double precision. Eigenvectors
follow by inverse iteration in long decimals, so that roots close to each other keep separate vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Eigenvalues are exact up to this binary place after the point; nearer ones count as one repeated value.
PLACES = 128
#: Decimal digits of the inverse iteration.
DIGITS = 90


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below a limit of at most 2 ** 31."""
    small = np.ones(math.isqrt(limit) + 1, dtype=bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        if small[p]:
            small[p * p :: p] = False
    found: list[int] = []
    high = limit
    while len(found) < count:
        low = max(high - 100_000, len(small))
        prime = np.ones(high - low, dtype=bool)
        for p in np.flatnonzero(small).tolist():
            prime[-low % p :: p] = False
        found += (np.flatnonzero(prime)[::-1] + low).tolist()
        high = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2 ** 31, constant term first."""
    h = matrix.astype(np.int64) % p
    n = len(h)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), dtype=np.int64)  # row k: polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, n + 1):
        through = np.empty(k, dtype=np.int64)  # products of the entries below the diagonal, down to row k
        product = 1
        for i in range(k - 1, -1, -1):
            through[i] = product
            product = product * int(h[i, i - 1]) % p if i else 0
        weights = h[:k, k - 1] * through % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a positive semidefinite matrix of Python integers, constant term first."""
    n, trace = len(matrix), int(np.trace(matrix))
    # The sum of all coefficients' sizes is the product of (1 + root), largest when the roots are equal.
    bits = n * (max(trace // n, 1) + 1).bit_length() + 2
    primes = primes_below(1 << 31, bits // 30 + 1)
    shipped = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [polynomial_modulo(shipped.value % p, p).tolist() for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": rows})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    remainders = table.mapInPandas(reduce, "prime long, coefficients array<long>").collect()
    whole = math.prod(primes)
    total = [0] * (n + 1)
    for r in remainders:
        others = whole // r["prime"]
        unit = others * pow(others, -1, r["prime"])
        for k, c in enumerate(r["coefficients"]):
            total[k] += c * unit
    return [c - whole if 2 * (c := t % whole) > whole else c for t in total]


def roots_above(polynomial: list[int], at: int) -> int:
    """Number of roots above an integer, repeated ones included, of a polynomial whose roots are all real."""
    shifted = polynomial[::-1]
    for length in range(len(shifted), 1, -1):
        for k in range(1, length):
            shifted[k] += at * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[int]:
    """The largest positive roots, highest first, as integers in units of 2 ** -PLACES, rounded up.

    ``limit`` lies above every root.
    """
    degree = len(polynomial) - 1
    scaled = [c << (PLACES * (degree - k)) for k, c in enumerate(polynomial)]
    found: list[int] = []
    for k in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high = 0, limit << PLACES
        above_low, above_high = degree, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == k and above_high == k - 1:  # one root is left, so the sign tells its side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = k if value and (value < 0) == (k % 2 == 1) else k - 1
            else:
                above = roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system of decimals by elimination; a pivot of zero counts as a very small one."""
    rows = np.column_stack([matrix, right])
    n = len(rows)
    least = Decimal(10) ** (-DIGITS // 2)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        if rows[k, k] == 0:
            rows[k, k] = least
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    out = rows[:, n].copy()
    for k in range(n - 1, -1, -1):
        out[k] = (out[k] - np.dot(rows[k, k + 1 : n], out[k + 1 :])) / rows[k, k]
    return out


@dataclass(frozen=True)
class Components:
    """Eigenvalues, highest first, as floats, and unit eigenvectors as rows."""

    values: np.ndarray
    vectors: np.ndarray


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> Components:
    """The ``count`` largest positive eigenvalues of a positive semidefinite integer matrix, with unit eigenvectors.

    There are fewer if the matrix has a lower rank. Vectors of a repeated eigenvalue are orthogonal to each other.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, int(np.trace(matrix)) + 1)
    start = np.random.default_rng(7).normal(size=(len(roots), len(matrix)))
    vectors: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.vectorize(Decimal, otypes=[object])
        entries = exact(matrix)
        for k, root in enumerate(roots):
            shifted = entries - np.diag([Decimal(root) / (1 << PLACES)] * len(matrix))
            vector = exact(start[k])
            for _ in range(3):
                vector = _solve(shifted, vector)
                for known in vectors:
                    vector = vector - known * np.dot(known, vector)
                vector = vector / np.dot(vector, vector).sqrt()
            vectors.append(vector)
        values = [float(Decimal(root) / (1 << PLACES)) for root in roots]
    return Components(np.array(values), np.array([v.astype(float) for v in vectors]).reshape(len(roots), len(matrix)))
