"""As-of lookup against a small daily series.

For each row, the value of the latest series date on or before the row's
date. The series is expanded to one row per calendar day between its first
and last date (each day carrying the value in force), so the lookup is a
plain equi-join on the day; dates after the last day take the last value.
The expansion is bounded by the series' span in days, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_as_of(series: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """``(day, value)`` for every day from the first to the last series date,
    with the value of the latest series date on or before that day."""
    nxt = F.lead(F.col(date_col)).over(Window.orderBy(date_col))
    spans = series.select(
        F.col(date_col).alias("_from"),
        F.coalesce(F.date_sub(nxt, 1), F.col(date_col)).alias("_to"),
        F.col(value_col).alias("_value"),
    )
    return spans.select(
        F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("_day"), "_value"
    )


def join_as_of(df: DataFrame, on_date: str, days: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the as-of value for ``df[on_date]``; NULL before the
    series starts."""
    last = days.agg(F.max("_day").alias("_last"))
    keyed = df.crossJoin(F.broadcast(last)).withColumn(
        "_key", F.least(F.col(on_date), F.col("_last"))
    )
    lookup = days.select(F.col("_day").alias("_key"), F.col("_value").alias(out))
    return keyed.join(F.broadcast(lookup), "_key", "left").drop("_key", "_last")
