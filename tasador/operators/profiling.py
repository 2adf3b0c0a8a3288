"""Profiling operators for any table: NULL shares, schema listing, value
distributions, duplicate groups and column summaries.

Each one scans its input once and aggregates before anything is ordered or
windowed, so results scale with the number of distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.operators.aggregates import pct_half_up
from tasador.operators.quantiles import exact_percentiles

NULL_FLAGS = {
    "high": "Descartar o Imputar en Silver (>50% null)",
    "some": "Imputar o Filtrar",
    "clean": "Limpia / Clave",
}


def row_count(df: DataFrame, name: str = "registros") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(
    df: DataFrame,
    cols: Sequence[str] | Mapping[str, str] | None = None,
    flags: Mapping[str, str] = NULL_FLAGS,
) -> DataFrame:
    """Per column: ``column_name``, ``null_count``, ``pct_nulls`` (half-up to
    2 places, NULL for an empty table) and ``action_flag`` from the rounded
    share: above 50, above 0, else clean. Highest share first.

    ``cols`` may map column names to display labels. One aggregation pass
    computes every count; the result is unpivoted to one row per column.
    """
    if cols is None:
        cols = {c: c for c in df.columns}
    elif not isinstance(cols, Mapping):
        cols = {c: c for c in cols}
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[(F.count(F.lit(1)) - F.count(F.col(c))).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "_total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                    for i, label in enumerate(cols.values())
                ]
            )
        ).alias("_s"),
    ).select("_total", "_s.column_name", "_s.null_count")
    pct = pct_half_up(F.col("null_count"), F.col("_total"), 2)
    out = stacked.withColumn("pct_nulls", pct).withColumn(
        "action_flag",
        F.when(F.col("pct_nulls") > 50, F.lit(flags["high"]))
        .when(F.col("pct_nulls") > 0, F.lit(flags["some"]))
        .otherwise(F.lit(flags["clean"])),
    )
    return out.select("column_name", "null_count", "pct_nulls", "action_flag").orderBy(
        F.col("pct_nulls").desc_nulls_last(), "column_name"
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based ordinal, Spark's simple type name and the
    number of non-NULL values (one scan)."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


def value_distribution(df: DataFrame, col: str, scale: int = 2, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Count and percent of rows per raw value of ``col``, NULL included,
    largest first. The total comes from a one-row aggregate joined back, so
    no window ever runs over the whole table."""
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("total"))
    whole = df.agg(F.count(F.lit(1)).alias("_all"))
    out = per_value.crossJoin(F.broadcast(whole)).withColumn(
        "pct", pct_half_up(F.col("total"), F.col("_all"), scale)
    )
    extras = [e.alias(k) for k, e in (extra or {}).items()]
    return out.select(col, *extras, "total", "pct").orderBy(F.col("total").desc(), F.col(col).asc_nulls_last())


def frequent_values(df: DataFrame, col: str, min_pct: float = 0.5, scale: int = 2) -> DataFrame:
    """Values whose rounded share of rows is at least ``min_pct`` percent."""
    return value_distribution(df, col, scale).where(F.col("pct") >= min_pct)


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of ``keys`` with more than one row (NULL keys group together)."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("repetidos")).where(F.col("repetidos") > 1)
    )


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: number of repeated groups, their rows and their surplus rows;
    (0, NULL, NULL) when nothing repeats."""
    return repeated_groups(df, keys).agg(
        F.count(F.lit(1)).alias("registros_repetidos"),
        F.sum("repetidos").alias("total_registros_repetidos"),
        (F.sum("repetidos") - F.count(F.lit(1))).alias("total_extras"),
    )


def top_duplicates(df: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most repeated groups; ties by the keys ascending, NULLs last."""
    order = [F.col("repetidos").desc(), *[F.col(c).asc_nulls_last() for c in keys]]
    return repeated_groups(df, keys).orderBy(*order).limit(k).select("repetidos", *keys)


def column_summary(
    df: DataFrame,
    columns: Mapping[str, str],
    probs: Sequence[float] = (0.001, 0.5, 0.999),
    names: Sequence[str] = ("p001", "mediana", "p999"),
) -> DataFrame:
    """One labelled row per column over that column's positive values: count,
    min, max, mean and percentiles, rounded half-up to 2 places.

    ``columns`` maps labels to columns. The columns are stacked into (label,
    value) pairs in one scan, then aggregated by label.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias("columna"), F.col(c).cast("double").alias("_x"))
                    for label, c in columns.items()
                ]
            )
        ).alias("_s")
    ).select("_s.columna", "_s._x").where(F.col("_x") > 0)
    basic = stacked.groupBy("columna").agg(
        F.count(F.lit(1)).alias("cantidad_no_nulos"),
        F.round(F.min("_x"), 2).alias("minimo"),
        F.round(F.max("_x"), 2).alias("maximo"),
        F.round(F.avg("_x"), 2).alias("promedio"),
    )
    pct = exact_percentiles(stacked, "_x", ["columna"], list(probs), list(names))
    labels = df.sparkSession.createDataFrame([(lbl,) for lbl in columns], "columna string")
    out = labels.join(basic, "columna", "left").join(pct, "columna", "left")
    return out.select(
        "columna",
        F.coalesce(F.col("cantidad_no_nulos"), F.lit(0)).cast("long").alias("cantidad_no_nulos"),
        "minimo", "maximo", "promedio",
        *[F.round(F.col(n), 2).alias(n) for n in names],
    )
