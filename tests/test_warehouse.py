"""Warehouse refresh from landing lines: laws, idempotence, views, inventory."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tasador.sources.warehouse import Warehouse, write_clustered


def test_declare_makes_an_empty_table_and_keeps_a_full_one(spark):
    from tasador.schemas import SILVER_SCHEMA

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix="c_")
    wh.declare("silver", "propiedades", SILVER_SCHEMA, "Clean listings")
    t = wh.table("silver", "propiedades")
    assert t.count() == 0 and [f.name for f in t.schema.fields] == SILVER_SCHEMA.names
    wh.overwrite(spark.createDataFrame([(1, *[None] * 16)], SILVER_SCHEMA), "silver", "propiedades")
    wh.declare("silver", "propiedades", SILVER_SCHEMA, "Clean listings")
    assert wh.table("silver", "propiedades").count() == 1
    wh.declare("silver", "propiedades", SILVER_SCHEMA[:3], "Other columns")
    assert wh.table("silver", "propiedades").count() == 0


def test_hot_cluster_key_is_split_across_files(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix="h_")
    df = spark.range(20000).select(
        F.lit("venta").alias("tipo_operacion"), F.lit("capital federal").alias("region"),
        F.lit("capital federal").alias("partido"), F.col("id").alias("propiedad_id"),
    )
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = wh.overwrite(df, "silver", "hot", cluster_by=("tipo_operacion", "region", "partido"),
                              tie_breaker="propiedad_id")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(stored.inputFiles()) > 1
    assert stored.count() == 20000


def test_small_clustered_table_is_written_without_sampling(spark):
    df = spark.range(0, 20000, 1, 4).withColumn("day", F.col("id") % 7)
    context = spark.sparkContext
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    context.setJobGroup("small-write", "one job writes, one reads the schema")
    try:
        stored = write_clustered(df, tempfile.mkdtemp(prefix="wh-", dir="/tmp") + "/small", ["day"], "id", rows=20000)
        assert len(context.statusTracker().getJobIdsForGroup("small-write")) == 2
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(stored.inputFiles()) == 1
    assert [r["day"] for r in stored.collect()] == sorted(i % 7 for i in range(20000))
