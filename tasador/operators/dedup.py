"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], met_by: str | None = None) -> DataFrame:
    """The first row of each ``keys`` group under ``order``.

    Rows meet by key before they are sorted. Sorting them where they are read
    too would drop few rows where most keys differ, and large input files
    would spill. ``met_by`` names a column, equal for equal keys, by which
    ``df`` is partitioned already.
    """
    met = df if met_by else df.withColumn("_key", F.xxhash64(*keys)).repartition("_key")
    w = Window.partitionBy(met_by or "_key", *keys).orderBy(*order)
    return met.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_key")


def text_order(cols: Sequence[str]) -> list[Column]:
    """Ascending order of columns compared as text, NULLs last: the final
    tie-breaker that makes the choice among equal keys repeatable."""
    return [F.col(c).cast("string").asc_nulls_last() for c in cols]
