"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a number that is neither NULL, NaN nor +/-Infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else NULL: NaN and infinities count as missing."""
    return F.when(is_finite(c), c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; infinities are kept as numbers."""
    return F.when(~F.isnan(c), c)


def is_nonfinite(c: Column) -> Column:
    """True for NaN or +/-Infinity (NULL is not counted)."""
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is zero."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def key_place(key: str) -> Column:
    """A place from 0 to 1 for each value of ``key``, spread evenly. Tables cut
    by ranges of it and tasks that hold ranges of it meet few of each other."""
    return F.xxhash64(key) / F.lit(2.0**64) + F.lit(0.5)
