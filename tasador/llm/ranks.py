"""Row numbers over a whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.llm.scratch import Scratch

#: Spark's rising row ids hold the partition above so many bits and the row in it below.
ROW_BITS = 33


def numbered(df: DataFrame, keys: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``df`` with ``row``, each row's number from 0 in rising order of ``keys``, nulls first.

    The rows are dealt out by ranges of the keys and written, so that their
    places stay fixed; then each range needs only the sizes of those before
    it, one number for each partition. Rows that are equal in all keys are
    numbered in any order.
    """
    places = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    places = scratch.put(places, name).withColumn("_part", F.shiftright("_place", ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = places.groupBy("_part").count()
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    row = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return places.join(F.broadcast(starts), "_part").select(*df.columns, row.alias("row"))
