"""Dollar prices at the daily reference rate in force on the publication date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import RunConfig
from tasador.functions import listing as L
from tasador.functions.parsing import parse_double
from tasador.operators.asof import daily_as_of, join_as_of


def effective_rates(fx: DataFrame) -> DataFrame:
    """One rate per business day: the latest publication with a rate (a
    revision replaces the first value); days with no rate are left out."""
    published = fx.where(F.col("ars_per_usd").isNotNull())
    return published.groupBy("rate_date").agg(
        F.max_by("ars_per_usd", "published_at").alias("ars_per_usd")
    )


def usd_price_daily_rate(raw: DataFrame, fx: DataFrame, cfg: RunConfig) -> DataFrame:
    """Admissible rows with the as-of daily rate for pesos prices; dollar
    rows keep the fixed-rule price and no rate."""
    rows = raw.where(L.admissibility_filter(F.col("url"), F.col("tipo_de_operacion"), F.col("moneda"))).select(
        "id", "url", "moneda", "precio",
        L.publication_date(F.col("fecha"), cfg.run_date).alias("fecha_publicacion"),
    )
    days = daily_as_of(effective_rates(fx), "rate_date", "ars_per_usd")
    with_rate = join_as_of(rows, "fecha_publicacion", days, "_rate")
    pesos = F.coalesce(L.is_pesos(F.col("moneda")), F.lit(False))
    x = parse_double(F.col("precio"))
    tasa = F.when(pesos, F.col("_rate"))
    daily = F.when(pesos, F.when(x > 0, F.round(x / tasa, 2))).otherwise(
        L.usd_price(F.col("precio"), F.col("moneda"), cfg.usd_rate)
    )
    return with_rate.select(
        "id", "url", "fecha_publicacion", "moneda", tasa.alias("tasa"), daily.alias("precio_usd_diario")
    )
