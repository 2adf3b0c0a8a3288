"""Aggregates with exact results, rounded half-up once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_parts(c: str, name: str) -> list[Column]:
    """Aggregate expressions for ``half_up_mean``: exact sum and count of the
    non-NULL values of ``c``."""
    return [F.sum(F.col(c)).alias(f"_sum_{name}"), F.count(F.col(c)).alias(f"_cnt_{name}")]


def _int_quotient(num: Column, den: Column) -> Column:
    """Exact integer quotient of two non-negative whole numbers."""
    exact = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return exact.cast("decimal(38,0)")


def half_up_mean(name: str, scale: int = 2, precision: int = 16) -> Column:
    """Exact mean from ``mean_parts`` columns, rounded half-up (away from
    zero) once to ``scale`` places; NULL when there are no values.

    The sum of a decimal column is exact, so the mean is the integer quotient
    of twice the sum in units of ``10**-scale``, plus the count, by twice the
    count: rounding happens on the exact remainder, not on a 6-place
    intermediate as ``avg`` does.
    """
    s, n = F.col(f"_sum_{name}"), F.col(f"_cnt_{name}")
    units = F.abs(s * F.lit(10 ** scale)).cast("decimal(38,0)")
    q = _int_quotient(units * 2 + n, n * 2)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})").alias(name)


def pct_half_up(part: Column, whole: Column, scale: int) -> Column:
    """``part * 100 / whole`` for non-negative counts, rounded half-up to
    ``scale`` places from the exact quotient, as a double; NULL when
    ``whole`` is 0."""
    num = part.cast("decimal(38,0)") * F.lit(2 * 100 * 10 ** scale) + whole
    units = _int_quotient(num, whole.cast("decimal(38,0)") * 2)
    return F.when(whole > 0, units.cast("double") / F.lit(float(10 ** scale)))
