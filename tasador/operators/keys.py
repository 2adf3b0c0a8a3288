"""Surrogate keys: dense 1..n numbers in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_keys_small(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """Number rows 1..n in ``order``. For dimensions only: the numbering runs
    in one task, which is fine for tables bounded by a vocabulary or a
    calendar, never for a fact-sized table (see ``dense_keys_by_hash``)."""
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def hash_bucket(hash_: Column, prefix_chars: int = 3) -> Column:
    """The bucket of a hex hash: its first digits. There are 16**k buckets,
    evenly filled because the hash is uniform."""
    return F.substring(hash_, 1, prefix_chars)


def place_in_bucket(df: DataFrame, bucket: str, hash_col: str) -> DataFrame:
    """Adds ``_place``, the row's number from 1 in its bucket in ascending order of the hash."""
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(bucket).orderBy(hash_col)))


def number_places(df: DataFrame, name: str, bucket: str) -> DataFrame:
    """Turns each row's place in its bucket into its number among all rows.

    A broadcast table of cumulative bucket sizes, one row for each bucket,
    shifts the places. The rows themselves aren't shuffled.
    """
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy(bucket)) - F.col("_size")
    offsets = sizes.select(bucket, before.alias("_before"))
    numbered = df.join(F.broadcast(offsets), bucket)
    return numbered.withColumn(name, (F.col("_place") + F.col("_before")).cast("long")).drop(bucket, "_place", "_before")


def dense_keys_by_hash(df: DataFrame, name: str, hash_col: str, prefix_chars: int = 3) -> DataFrame:
    """Number rows 1..n in ascending order of a unique hex hash column, in
    parallel. The result equals a global ``row_number()`` ordered by the hash."""
    bucketed = df.withColumn("_bucket", hash_bucket(F.col(hash_col), prefix_chars))
    return number_places(place_in_bucket(bucketed, "_bucket", hash_col), name, "_bucket")
