"""Invariant checks and audits over the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dup_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row count of key values that occur more than once."""
    return (
        df.groupBy(*keys).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def star_consistency(silver, features, dates, operations, zones, fact, wide) -> DataFrame:
    """One row of counts that are equal (rows) or zero (duplicates, missing
    keys) when the star schema is consistent."""
    def count_of(df, name):
        return df.agg(F.count(F.lit(1)).alias(name))

    dup_dims = None
    for df, key in (
        (features, "caracteristicas_id"), (dates, "fecha_id"),
        (operations, "tipo_operacion_id"), (zones, "zona_id"),
    ):
        d = _dup_keys(df, [key])
        dup_dims = d if dup_dims is None else dup_dims.unionByName(d)
    dup_dims = dup_dims.agg(F.sum("n").cast("long").alias("duplicate_dim_keys"))
    null_keys = fact.agg(
        F.count(
            F.when(
                F.col("zona_id").isNull() | F.col("tipo_operacion_id").isNull()
                | F.col("fecha_id").isNull() | F.col("caracteristicas_id").isNull(),
                F.lit(1),
            )
        ).alias("null_fact_keys")
    )
    parts = [
        count_of(silver, "silver_rows"),
        count_of(fact, "fact_rows"),
        count_of(wide, "wide_rows"),
        _dup_keys(silver, ["url", "precio_usd"]).select(F.col("n").alias("duplicate_listing_keys")),
        dup_dims,
        null_keys,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.select(
        "silver_rows", "fact_rows", "wide_rows", "duplicate_listing_keys",
        "duplicate_dim_keys", "null_fact_keys",
    )


def repriced_urls(silver: DataFrame) -> DataFrame:
    """URLs present in silver at two or more prices: count, price range, date
    range and the latest price (latest date, ties to the larger price)."""
    latest = F.max_by(
        F.col("precio_usd"), F.struct(F.col("fecha_publicacion"), F.col("precio_usd"))
    )
    return (
        silver.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_precios"),
            F.min("precio_usd").alias("precio_min"),
            F.max("precio_usd").alias("precio_max"),
            F.min("fecha_publicacion").alias("primera_fecha"),
            F.max("fecha_publicacion").alias("ultima_fecha"),
            latest.alias("precio_ultimo"),
        )
        .where(F.col("n_precios") >= 2)
    )

