"""Rows laid out in files so that a filter on either of two columns opens few of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slice(df: DataFrame, within: Sequence[str], by: str, spread: Column, slices: int, name: str) -> DataFrame:
    """``df`` with a number from 0 to ``slices`` - 1 that rises with ``by`` and deals out rows evenly.

    Only the counts of each value are put in order. A value with more rows
    than a slice holds is spread over several by ``spread``, from 0 to 1.
    """
    counts = df.groupBy(*within, by).agg(F.count(F.lit(1)).alias("_n"))
    rising = Window.partitionBy(*within).orderBy(F.col(by).asc_nulls_first())
    before = F.sum("_n").over(rising) - F.col("_n")
    places = counts.select(*within, F.col(by).alias("_value"), "_n", before.alias("_before"), F.sum("_n").over(Window.partitionBy(*within)).alias("_all"))
    same = F.col(f"d.{by}").eqNullSafe(F.col("_value"))
    for c in within:
        same &= F.col(f"d.{c}") == F.col(f"p.{c}")
    place = F.floor((F.col("_before") + spread * F.col("_n")) * slices / F.col("_all"))
    return df.alias("d").join(places.alias("p"), same).select("d.*", F.least(place, F.lit(slices - 1)).cast("int").alias(name))


def grid(df: DataFrame, first: str, second: str, unique: str, side: int = 8) -> DataFrame:
    """``df`` in ``side`` * ``side`` partitions of nearly equal size, to be written as files.

    Rows are cut into ``side`` ranges of ``first``, and each of these into as
    many ranges of ``second``, so one value of either lies in about ``side``
    partitions. ``unique`` spreads the rows of very frequent values. Both
    columns have few enough values for a count of each to be put in order.
    """
    part = lambda seed: F.pmod(F.xxhash64(F.lit(seed), unique), F.lit(1 << 20)) / (1 << 20)
    cut = _slice(_slice(df, [], first, part(1), side, "_row"), ["_row"], second, part(2), side, "_column")
    return cut.repartitionById(side * side, F.col("_row") * side + F.col("_column")).sortWithinPartitions(first, second).select(df.columns)


def files_to_open(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each value of each column: its rows, and the files whose range of values holds it."""
    parts = []
    for name in columns:
        values = stored.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("valor")).agg(F.count(F.lit(1)).alias("registros"))
        files = stored.groupBy(F.col("_metadata.file_path")).agg(F.min(name).alias("low"), F.max(name).alias("high"))
        held = values.join(F.broadcast(files), F.col("valor").between(F.col("low"), F.col("high")))  # a row for each file
        parts.append(held.groupBy(F.lit(name).alias("columna"), "valor", "registros").agg(F.count(F.lit(1)).alias("archivos")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
