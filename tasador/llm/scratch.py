"""Intermediate tables that cut a long job's lineage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tasador.sources.tables import shared_dir


class Scratch:
    """Written tables of one run, in a new folder of the session's shared folder.

    A written table survives the loss of executors, and later jobs start from
    it instead of repeating the work before it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = os.path.join(shared_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it again."""
        path = os.path.join(self.root, name)
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete table ``name``, which :meth:`put` wrote in this run."""
        path = os.path.join(self.root, name)
        if path not in self._made:
            raise KeyError(f"no table {name} was written in this run")
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        self._made.remove(path)
