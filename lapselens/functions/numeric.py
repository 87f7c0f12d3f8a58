"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL (ANSI-safe)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_or_inf(num: Column, den: Column) -> Column:
    """``num / den``, positive infinity when ``den`` is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(
        F.lit(float("inf"))
    )


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinite values, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even_int(c: Column) -> Column:
    """Round to an integer with halves to even (Python's ``round``)."""
    return F.bround(c, 0).cast("long")
