"""Small append-only records in a shared folder: state that outlives a session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Journal:
    """Entries with ascending numbers ``seq``, for one writer at a time.

    The entries of one call are one Parquet file, which is renamed into place
    when it is complete, so readers see all of them or none.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.schema = spark, path, f"seq bigint, {columns}"
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def latest(self, key: str) -> DataFrame:
        """The newest entry of each value of ``key``."""
        entries = self.read()
        return entries.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*entries.columns)).alias("entry")).select("entry.*")

    def add(self, entries: Sequence[tuple], after: int | None = None) -> None:
        """Append ``entries``. A writer that knows the number of the last one gives it as ``after``; otherwise it is read."""
        last = (self.read().agg(F.max("seq")).first()[0] or 0) if after is None else after
        numbered = [(last + i, *entry) for i, entry in enumerate(entries, 1)]
        self.spark.createDataFrame(numbered, self.schema).coalesce(1).write.mode("append").parquet(self.path)
