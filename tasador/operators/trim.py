"""Outlier trimming against percentile cut-offs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.operators.quantiles import exact_percentiles


def group_bounds(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    low: float = 0.05,
    high: float = 0.95,
    names: tuple[str, str] = ("p_low", "p_high"),
) -> DataFrame:
    """Exact low and high percentiles of ``value`` per group (non-NULL values)."""
    return exact_percentiles(df, value, by, [low, high], list(names))


def trim_by_group(
    df: DataFrame,
    value: str,
    bounds: DataFrame,
    by: Sequence[str],
    names: tuple[str, str] = ("p_low", "p_high"),
    small_bounds: bool = False,
) -> DataFrame:
    """Rows whose ``value`` lies within their group's bounds, inclusive.

    An inner equi-join on ``by``, so rows with a NULL key or a NULL value drop
    out. ``small_bounds`` asks for a broadcast join; set it only when the
    number of groups is known to be small (otherwise adaptive execution
    decides from the measured size).
    """
    lo, hi = names
    b = F.broadcast(bounds) if small_bounds else bounds
    joined = df.join(b, list(by), "inner")
    return joined.where(F.col(value).between(F.col(lo), F.col(hi))).drop(lo, hi)


def trim_global(df: DataFrame, bounds: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition`` against a one-row bounds table.

    ``bounds`` must hold exactly one row (a global aggregate), so the join is
    a broadcast nested-loop join that adds no shuffle.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    return joined.where(condition).drop(*bounds.columns)
