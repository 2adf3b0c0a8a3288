"""Stored input tables and the session's shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder of its own; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="tasador-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Sizes and modification times of the files under ``path``: equal
    fingerprints mean unchanged input. Reads file-system metadata only."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (path, None)
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (path, tuple(sorted(entries)))
