"""One row per distinct raw value (or pair) with the value the cleaning rule
gives it and how many rows carry it.

Rules are applied after grouping, to distinct values only, so the report
costs one aggregation over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import RunConfig
from tasador.functions import listing as L
from tasador.functions.parsing import normalize_text


def _counted(raw: DataFrame, *cols: str) -> DataFrame:
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def usd_price_rule(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    g = _counted(raw, "precio", "moneda")
    return g.select("precio", "moneda", L.usd_price(F.col("precio"), F.col("moneda"), cfg.usd_rate).alias("precio_usd"), "n_rows")


def usd_fee_rule(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    g = _counted(raw, "expensas", "moneda")
    return g.select("expensas", "moneda", L.usd_fees(F.col("expensas"), F.col("moneda"), cfg.usd_rate).alias("expensas_usd"), "n_rows")


def rooms_bucket_rule(raw: DataFrame) -> DataFrame:
    return _counted(raw, "ambientes").select("ambientes", L.rooms_bucket(F.col("ambientes")).alias("bucket"), "n_rows")


def area_text_rule(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL area texts of either area column, parsed, with the
    rows holding each text in each column."""
    stacked = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("metros_cuadrados_totales").alias("texto"), F.lit(1).alias("_t"), F.lit(0).alias("_c")),
                F.struct(F.col("metros_cuadrados_cubiertos").alias("texto"), F.lit(0).alias("_t"), F.lit(1).alias("_c")),
            )
        ).alias("_s")
    ).select("_s.*").where(F.col("texto").isNotNull())
    g = stacked.groupBy("texto").agg(
        F.sum("_t").cast("long").alias("n_totales"), F.sum("_c").cast("long").alias("n_cubiertos")
    )
    return g.select("texto", L.area_m2(F.col("texto")).alias("m2"), "n_totales", "n_cubiertos")


def age_rule(raw: DataFrame) -> DataFrame:
    return _counted(raw, "antiguedad").select("antiguedad", L.age_years(F.col("antiguedad")).alias("antiguedad_anios"), "n_rows")


def garage_rule(raw: DataFrame) -> DataFrame:
    return _counted(raw, "cochera").select("cochera", L.garage_flag(F.col("cochera")).alias("tiene_cochera"), "n_rows")


def condition_rule(raw: DataFrame) -> DataFrame:
    return _counted(raw, "estado").select(
        F.col("estado").alias("estado_raw"), L.condition_label(F.col("estado")).alias("estado"), "n_rows"
    )


def publication_date_rule(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    return _counted(raw, "fecha").select(
        "fecha", L.publication_date(F.col("fecha"), cfg.run_date).alias("fecha_publicacion"), "n_rows"
    )


def zone_rule(raw: DataFrame) -> DataFrame:
    z = normalize_text(F.col("zona"))
    return _counted(raw, "zona").select("zona", L.district(z).alias("partido"), L.region(z).alias("region"), "n_rows")
