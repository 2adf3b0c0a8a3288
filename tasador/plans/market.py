"""Market metrics over the analytics view: counts, exact means and medians by
zone and operation, rental yield, dashboard numbers and their slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import rules
from tasador.operators.aggregates import half_up_mean, mean_parts
from tasador.operators.quantiles import approx_percentiles, exact_percentiles


def medians(rows: DataFrame, by: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Exact medians per group, unrounded: a column for each name in ``values``,
    over the column that it maps to. Several are stacked as (label, value)
    rows and ranked in one pass."""
    by = list(by)
    if len(values) == 1:
        ((name, value),) = values.items()
        return exact_percentiles(rows, value, by, [0.5], [name])
    pairs = [F.struct(F.lit(n).alias("_m"), F.col(v).cast("double").alias("_x")) for n, v in values.items()]
    stacked = rows.select(*by, F.explode(F.array(*pairs)).alias("_s")).select(*by, "_s._m", "_s._x")
    found = exact_percentiles(stacked, "_x", [*by, "_m"], [0.5], ["_med"])
    return found.groupBy(*by).agg(*(F.max(F.when(F.col("_m") == n, F.col("_med"))).alias(n) for n in values))


def _with_medians(agg: DataFrame, wide: DataFrame, by: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Join exact medians, rounded half-up to 2 places, onto a per-group aggregate."""
    rounded = medians(wide, by, values).select(*by, *(F.round(n, 2).alias(n) for n in values))
    return agg.join(rounded, list(by), "left")


def market_by_zone(wide: DataFrame) -> DataFrame:
    """Per region, district and operation: listings, exact mean and median
    price, mean price per m2 and mean total area."""
    by = ["region", "partido", "tipo_operacion"]
    agg = wide.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_publicaciones"),
        *mean_parts("precio_usd", "precio_promedio_usd"),
        *mean_parts("precio_por_m2", "precio_m2_promedio_usd"),
        *mean_parts("m2_totales", "m2_promedio"),
    )
    agg = agg.select(
        *by,
        "total_publicaciones",
        half_up_mean("precio_promedio_usd"),
        half_up_mean("precio_m2_promedio_usd"),
        half_up_mean("m2_promedio"),
    )
    out = _with_medians(agg, wide, by, {"precio_mediana_usd": "precio_usd"})
    return out.select(
        *by, "total_publicaciones", "precio_promedio_usd", "precio_mediana_usd",
        "precio_m2_promedio_usd", "m2_promedio",
    )


def _yield(wide: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    med = exact_percentiles(wide, "precio_usd", [*by, "tipo_operacion"], [0.5], ["_med"])
    med = med.withColumn("_med", F.round("_med", 2))
    per_zone = med.groupBy(*by).agg(
        F.first(F.when(F.col("tipo_operacion") == rules.SALE, F.col("_med")), ignorenulls=True).alias(
            "precio_venta_mediana"
        ),
        F.first(F.when(F.col("tipo_operacion") == rules.RENT, F.col("_med")), ignorenulls=True).alias(
            "alquiler_mensual_mediana"
        ),
        F.max((F.col("tipo_operacion") == rules.SALE).cast("int")).alias("_has_sale"),
        F.max((F.col("tipo_operacion") == rules.RENT).cast("int")).alias("_has_rent"),
    ).where((F.col("_has_sale") == 1) & (F.col("_has_rent") == 1))
    ratio = F.col("alquiler_mensual_mediana") * 12 / F.nullif(F.col("precio_venta_mediana"), F.lit(0.0)) * 100
    return per_zone.select(
        *by, "precio_venta_mediana", "alquiler_mensual_mediana", F.round(ratio, 2).alias("yield_bruto_anual_pct")
    )


def rental_yield_by_zone(wide: DataFrame) -> DataFrame:
    """Gross annual yield per (region, district) from the rounded median rent
    and median sale price; only zones with both operations."""
    return _yield(wide, ["region", "partido"])


def yield_by_region(wide: DataFrame) -> DataFrame:
    return _yield(wide, ["region"])


def _kpis(wide: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    parts = [
        F.count(F.lit(1)).alias("total_publicaciones"),
        *mean_parts("precio_usd", "precio_promedio_usd"),
        *mean_parts("precio_por_m2", "precio_m2_promedio_usd"),
        *mean_parts("m2_totales", "m2_promedio"),
    ]
    agg = wide.groupBy(*by).agg(*parts) if by else wide.agg(*parts)
    return agg.select(
        *by,
        "total_publicaciones",
        half_up_mean("precio_promedio_usd"),
        half_up_mean("precio_m2_promedio_usd"),
        half_up_mean("m2_promedio"),
    )


def dashboard_kpis(wide: DataFrame, where: Column | None = None) -> DataFrame:
    """One row: listings, mean price, mean price per m2, mean total area.

    ``where`` applies a dashboard filter first (region, operation, rooms,
    condition, garage, dates: any condition on the analytics view's
    columns)."""
    return _kpis(wide if where is None else wide.where(where), [])


def kpis_by_region_operation(wide: DataFrame) -> DataFrame:
    return _kpis(wide, ["region", "tipo_operacion"])


#: What the dashboard can be filtered by.
FILTERS = ("region", "tipo_operacion", "ambientes", "estado", "cochera")


def dashboard_cube(wide: DataFrame) -> DataFrame:
    """The dashboard's numbers for every combination of its filters; one that is left open is NULL.

    Listings are added up once, for each combination of all five values. The
    coarser slices come from these few sums and counts, which stay exact.
    """
    means = {"precio_promedio_usd": "precio_usd", "precio_m2_promedio_usd": "precio_por_m2", "m2_promedio": "m2_totales"}
    listings = F.count(F.lit(1)).alias("total_publicaciones")
    finest = wide.groupBy(*FILTERS).agg(listings, *(part for name, column in means.items() for part in mean_parts(column, name)))
    slices = finest.cube(*FILTERS).agg(*(F.sum(c).alias(c) for c in finest.columns[len(FILTERS) :]))
    return slices.select(*FILTERS, "total_publicaciones", *(half_up_mean(name) for name in means))


def monthly_median_price_by_zone(wide: DataFrame) -> DataFrame:
    by = ["region", "partido", "tipo_operacion", "anio_mes"]
    agg = wide.groupBy(*by).agg(F.count(F.lit(1)).alias("total_publicaciones"))
    out = _with_medians(
        agg, wide, by,
        {"precio_mediana_usd": "precio_usd", "precio_m2_mediana_usd": "precio_por_m2"},
    )
    return out.select(*by, "total_publicaciones", "precio_mediana_usd", "precio_m2_mediana_usd")


def zone_price_index(wide: DataFrame) -> DataFrame:
    """Monthly median price per m2 of each zone and operation, and its index:
    100 in the first month that has listings. NULL if that month's median is 0."""
    zone = ["region", "partido", "tipo_operacion"]
    monthly = medians(wide, [*zone, "anio_mes"], {"precio_m2_mediana_usd": "precio_por_m2"})
    since = Window.partitionBy(*zone).orderBy("anio_mes")  # a row for each month
    base = F.nullif(F.first("precio_m2_mediana_usd").over(since), F.lit(0.0))
    return monthly.select(
        *zone, "anio_mes", F.first("anio_mes").over(since).alias("mes_base"), "precio_m2_mediana_usd",
        (F.col("precio_m2_mediana_usd") / base * 100).alias("indice"),
    )


def price_per_m2_by_rooms(wide: DataFrame) -> DataFrame:
    by = ["tipo_operacion", "ambientes"]
    agg = wide.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_publicaciones"),
        *mean_parts("precio_por_m2", "precio_m2_promedio_usd"),
    ).select(*by, "total_publicaciones", half_up_mean("precio_m2_promedio_usd"))
    out = _with_medians(agg, wide, by, {"precio_m2_mediana_usd": "precio_por_m2"})
    return out.select(*by, "total_publicaciones", "precio_m2_promedio_usd", "precio_m2_mediana_usd")


def condition_garage_mix(wide: DataFrame) -> DataFrame:
    """Share of listings per (condition, garage) within each operation."""
    by = ["tipo_operacion", "estado", "cochera"]
    agg = wide.groupBy(*by).agg(F.count(F.lit(1)).alias("total_publicaciones"))
    op_total = F.sum("total_publicaciones").over(Window.partitionBy("tipo_operacion"))
    agg = agg.withColumn("pct", F.round(F.col("total_publicaciones") * 100.0 / op_total, 2))
    out = _with_medians(agg, wide, by, {"precio_mediana_usd": "precio_usd"})
    return out.select(*by, "total_publicaciones", "pct", "precio_mediana_usd")


def weekday_publication_counts(fact: DataFrame, dates: DataFrame, operations: DataFrame) -> DataFrame:
    """Listings per weekday and operation, with the calendar's weekend flag."""
    joined = fact.join(dates.select("fecha_id", "dia_semana", "es_fin_de_semana"), "fecha_id", "inner").join(
        F.broadcast(operations.select("tipo_operacion_id", "tipo_operacion")), "tipo_operacion_id", "inner"
    )
    return joined.groupBy("dia_semana", "es_fin_de_semana", "tipo_operacion").agg(
        F.count(F.lit(1)).alias("total_publicaciones")
    )


def approx_median_by_zone(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region, district and operation: exact count and a sketch-based
    median whose rank error is at most ``1/accuracy`` of the group. Stored
    listings all have a price, so one aggregation gives both."""
    by = ["region", "partido", "tipo_operacion"]
    med = approx_percentiles(wide, "precio_usd", by, [0.5], ["precio_mediana_aprox_usd"], accuracy)
    return med.withColumnRenamed("n_values", "total_publicaciones")


__all__ = [
    "market_by_zone", "rental_yield_by_zone", "yield_by_region", "dashboard_kpis", "dashboard_cube",
    "kpis_by_region_operation", "monthly_median_price_by_zone", "zone_price_index", "price_per_m2_by_rooms",
    "condition_garage_mix", "weekday_publication_counts", "approx_median_by_zone",
]
