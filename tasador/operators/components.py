"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources.tables import shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``first``, the smallest value that it is linked to directly or through others.

    ``links`` has two columns, ``a`` and ``b``, of one type that can be ordered.
    Values without a link to another one are left out. Each step hangs the
    neighbours of every value on the smallest of them, so that a chain needs
    few steps. Steps are checkpointed; a much-linked value is never gathered in
    one place, as its smallest neighbour is a partial aggregate.
    """
    context = links.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(links.sparkSession))
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("first")).distinct()
    before = None
    while True:
        pairs = pairs.checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("member", "first"))).first()
        if now == before or not now[0]:
            return pairs.union(pairs.select("first", "first").distinct())
        before = now
        # Everything above a value moves to that value's smallest neighbour ...
        lowest = pairs.groupBy("member").agg(F.min("first").alias("lowest"))
        above = pairs.join(lowest.withColumnRenamed("member", "first"), "first", "left")
        moved = above.select("member", F.coalesce("lowest", "first").alias("first")).distinct()
        # ... and then what lies below a value does so too.
        lowest = moved.groupBy("member").agg(F.min("first").alias("lowest"))
        below = moved.join(lowest, "member").where("first > lowest").select(F.col("first").alias("member"), F.col("lowest").alias("first"))
        pairs = below.union(lowest).distinct()
