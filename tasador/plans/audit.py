"""Audit of the files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources import landing


def arrival_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: snapshot date, arrival time, data/empty/well-formed/malformed
    line counts, whether it holds only a header, and whether a newer snapshot
    supersedes it. One aggregation per file plus a one-row newest date."""
    c = landing.classify_lines(lines)
    per_file = c.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("kind") == "empty"), F.lit(1))).alias("empty_lines"),
        F.count(F.when(F.col("kind") == "well_formed", F.lit(1))).alias("well_formed"),
        F.count(F.when(F.col("kind") == "malformed", F.lit(1))).alias("malformed"),
    )
    per_file = per_file.withColumn("snapshot_date", landing.snapshot_date(F.col("file_name")))
    newest = per_file.agg(F.max("snapshot_date").alias("_newest"))
    return per_file.crossJoin(F.broadcast(newest)).select(
        "file_name", "snapshot_date", "arrived_at", "data_lines", "empty_lines", "well_formed", "malformed",
        (F.col("data_lines") == 0).alias("header_only"),
        (F.col("snapshot_date") < F.col("_newest")).alias("superseded"),
    )
