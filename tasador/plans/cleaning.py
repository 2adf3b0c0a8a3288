"""Raw listings to silver: admissibility, parsing, outlier trimming, geography
and deduplication.

Both sets of cut-offs are computed from the same untrimmed prepared rows;
price trimming is per operation, area trimming is global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import RunConfig
from tasador.functions import listing as L
from tasador.functions.hashing import row_hash
from tasador.functions.kept import built_once
from tasador.functions.parsing import normalize_text, parse_double, parse_int
from tasador.operators.conform import conform_schema
from tasador.operators.dedup import keep_first, text_order
from tasador.operators.keys import hash_bucket, number_places, place_in_bucket
from tasador.operators.quantiles import exact_percentiles
from tasador.schemas import LANDING_COLUMNS, MONEY, SILVER_SCHEMA

PREPARED_COLUMNS = [
    "id", "url", "tipo_operacion", "zona", "precio_usd", "expensas_usd", "ambientes",
    "m2_totales", "m2_cubiertos", "antiguedad", "cochera", "estado", "fecha_publicacion",
]
TRIMMED_COLUMNS = [
    "id", "url", "tipo_operacion", "zona", "partido", "region", "precio_usd",
    "expensas_usd", "ambientes", "m2_totales", "m2_cubiertos", "antiguedad",
    "cochera", "estado", "fecha_publicacion",
]


def prepare_listings(raw: DataFrame, cfg: RunConfig, keep: Sequence[str] = ()) -> DataFrame:
    """Admissible raw rows with every field parsed; repeats kept.

    Texts are parsed once in a first projection and the rules applied to the
    parsed values in a second, so no text is read twice per row. The columns
    named in ``keep`` follow as they are.
    """
    ok = L.admissibility_filter(F.col("url"), F.col("tipo_de_operacion"), F.col("moneda"))
    return raw.where(ok).select(*_parsed_texts(cfg), *keep).select(*_prepared_fields(cfg), *keep)


@built_once
def _parsed_texts(cfg: RunConfig) -> list[Column]:
    return [
        F.col("id"),
        F.col("url"),
        normalize_text(F.col("tipo_de_operacion")).alias("tipo_operacion"),
        normalize_text(F.col("zona")).alias("zona"),
        parse_double(F.col("precio")).alias("_price"),
        parse_double(F.col("expensas")).alias("_fees"),
        F.coalesce(L.is_pesos(F.col("moneda")), F.lit(False)).alias("_pesos"),
        parse_double(F.col("ambientes")).alias("_rooms"),
        L.area_m2(F.col("metros_cuadrados_totales")).alias("m2_totales"),
        L.area_m2(F.col("metros_cuadrados_cubiertos")).alias("m2_cubiertos"),
        parse_int(F.col("antiguedad")).alias("_age"),
        L.garage_flag(F.col("cochera")).alias("cochera"),
        L.condition_label(F.col("estado")).alias("estado"),
        L.publication_date(F.col("fecha"), cfg.run_date).alias("fecha_publicacion"),
    ]


@built_once
def _prepared_fields(cfg: RunConfig) -> list[Column]:
    rate = cfg.usd_rate
    return [
        *(F.col(c) for c in ("id", "url", "tipo_operacion", "zona")),
        L.usd_from_number(F.col("_price"), F.col("_pesos"), rate).alias("precio_usd"),
        F.coalesce(L.usd_from_number(F.col("_fees"), F.col("_pesos"), rate), F.lit(0.0)).alias("expensas_usd"),
        L.rooms_bucket_from_number(F.col("_rooms")).alias("ambientes"),
        F.col("m2_totales"), F.col("m2_cubiertos"),
        L.age_from_number(F.col("_age")).alias("antiguedad"),
        F.col("cochera"), F.col("estado"), F.col("fecha_publicacion"),
    ]


def reject_listings(raw: DataFrame) -> DataFrame:
    """Raw rows that fail admissibility, unchanged, with the first failed test."""
    reason = L.rejection_reason(F.col("url"), F.col("tipo_de_operacion"), F.col("moneda"))
    return raw.select(*LANDING_COLUMNS, reason.alias("motivo")).where(F.col("motivo").isNotNull())


def cut_off_values(prepared: DataFrame) -> DataFrame:
    """The values that the cut-offs are taken from, as (series, operation,
    value) rows: prices per operation and both areas."""
    no_op = F.lit(None).cast("string")
    positive_total = F.col("m2_totales") > 0
    return prepared.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("price").alias("_w"), F.col("tipo_operacion").alias("tipo_operacion"),
                    F.col("precio_usd").alias("_x"),
                ),
                F.struct(
                    F.lit("total").alias("_w"), no_op.alias("tipo_operacion"),
                    F.when(positive_total, F.col("m2_totales").cast("double")).alias("_x"),
                ),
                F.struct(
                    F.lit("covered").alias("_w"), no_op.alias("tipo_operacion"),
                    F.when(positive_total, F.col("m2_cubiertos").cast("double")).alias("_x"),
                ),
            )
        ).alias("_s")
    ).select("_s.*")


def count_cut_off_values(prepared: DataFrame) -> DataFrame:
    """How often each value occurs (``rows``). The counts of several inputs
    together give the cut-offs of all their rows."""
    values = cut_off_values(prepared).where("_x is not null")
    return values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("rows"))


def cut_offs(prepared: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per operation with its price cut-offs and the global area
    cut-offs, from the same untrimmed prepared rows and one percentile pass.
    At most two rows (the admissible operations)."""
    return cut_offs_of_values(cut_off_values(prepared), cfg)


def cut_offs_of_values(values: DataFrame, cfg: RunConfig, weight: str | None = None) -> DataFrame:
    """The cut-offs from the rows of :func:`cut_off_values`, or from their counts in column ``weight``.

    The three series are ranked together in one exact percentile pass."""
    stacked = exact_percentiles(
        values, "_x", ["_w", "tipo_operacion"], [*cfg.price_probs, *cfg.area_probs], ["_plo", "_phi", "_alo", "_ahi"], weight=weight
    )
    one = stacked.agg(
        F.max(F.when(F.col("_w") == "total", F.col("_alo"))).alias("p001_totales"),
        F.max(F.when(F.col("_w") == "total", F.col("_ahi"))).alias("p999_totales"),
        F.max(F.when(F.col("_w") == "covered", F.col("_alo"))).alias("p001_cubiertos"),
        F.max(F.when(F.col("_w") == "covered", F.col("_ahi"))).alias("p999_cubiertos"),
        F.collect_list(
            F.when(
                F.col("_w") == "price",
                F.struct(
                    F.col("tipo_operacion"), F.col("_plo").alias("p05_precio"), F.col("_phi").alias("p95_precio")
                ),
            )
        ).alias("_ops"),
    )
    return one.select(F.explode("_ops").alias("_o"), "*").select(
        "_o.tipo_operacion", "_o.p05_precio", "_o.p95_precio",
        "p001_totales", "p999_totales", "p001_cubiertos", "p999_cubiertos",
    )


def price_bounds(prepared: DataFrame, cfg: RunConfig) -> DataFrame:
    """Exact price cut-offs per operation over the untrimmed prepared rows."""
    low, high = cfg.price_probs
    return exact_percentiles(
        prepared, "precio_usd", ["tipo_operacion"], [low, high], ["p05_precio", "p95_precio"]
    )


def area_bounds(prepared: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row: exact area cut-offs over prepared rows with a positive total
    area. Both columns are stacked and ranked in one pass; a column without
    values gives NULL bounds."""
    low, high = cfg.area_probs
    base = prepared.where(F.col("m2_totales") > 0)
    stacked = base.select(
        F.explode(
            F.array(
                F.struct(F.lit("t").alias("_w"), F.col("m2_totales").cast("double").alias("_a")),
                F.struct(F.lit("c").alias("_w"), F.col("m2_cubiertos").cast("double").alias("_a")),
            )
        ).alias("_s")
    ).select("_s._w", "_s._a")
    pct = exact_percentiles(stacked, "_a", ["_w"], [low, high], ["_lo", "_hi"])
    return pct.agg(
        F.max(F.when(F.col("_w") == "t", F.col("_lo"))).alias("p001_totales"),
        F.max(F.when(F.col("_w") == "t", F.col("_hi"))).alias("p999_totales"),
        F.max(F.when(F.col("_w") == "c", F.col("_lo"))).alias("p001_cubiertos"),
        F.max(F.when(F.col("_w") == "c", F.col("_hi"))).alias("p999_cubiertos"),
    )


def within_cut_offs(prepared: DataFrame, bounds: DataFrame) -> DataFrame:
    """Prepared rows inside their price and area cut-offs.

    ``bounds`` (from ``cut_offs``) holds one row per admissible operation, at
    most two, so it is broadcast once and every test runs map-side.
    """
    m2t, m2c = F.col("m2_totales"), F.col("m2_cubiertos")
    keep = (
        F.col("precio_usd").between(F.col("p05_precio"), F.col("p95_precio"))
        & m2t.between(F.col("p001_totales"), F.col("p999_totales"))
        & (m2c.isNull() | m2c.between(F.col("p001_cubiertos"), F.col("p999_cubiertos")))
    )
    return prepared.join(F.broadcast(bounds), ["tipo_operacion"], "inner").where(keep).select(*PREPARED_COLUMNS)


def trim_listings(prepared: DataFrame, bounds: DataFrame) -> DataFrame:
    """Prepared rows inside their cut-offs, with geography."""
    return within_cut_offs(prepared, bounds).select("*", *_located()).select(*TRIMMED_COLUMNS)


@built_once
def _located() -> list[Column]:
    """District and region of the zone."""
    return [L.district(F.col("zona")).alias("partido"), L.region(F.col("zona")).alias("region")]


def outlier_report(prepared: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per operation: prepared rows and where each one leaves the trimming,
    tested in order: no price, price outside its cut-offs, total area
    missing or outside, covered area outside; the rest are kept. The five
    outcome counts add up to the prepared rows."""
    p = F.col("precio_usd")
    m2t, m2c = F.col("m2_totales"), F.col("m2_cubiertos")
    price_ok = F.coalesce(p.between(F.col("p05_precio"), F.col("p95_precio")), F.lit(False))
    total_ok = F.coalesce(m2t.between(F.col("p001_totales"), F.col("p999_totales")), F.lit(False))
    covered_ok = m2c.isNull() | F.coalesce(m2c.between(F.col("p001_cubiertos"), F.col("p999_cubiertos")), F.lit(False))
    outcome = (
        F.when(p.isNull(), F.lit("no_price"))
        .when(~price_ok, F.lit("price"))
        .when(~total_ok, F.lit("total_area"))
        .when(~covered_ok, F.lit("covered_area"))
        .otherwise(F.lit("kept"))
    )
    rows = prepared.join(F.broadcast(bounds), ["tipo_operacion"], "left").select("tipo_operacion", outcome.alias("_o"))

    def n(o):
        return F.count(F.when(F.col("_o") == o, F.lit(1))).alias(f"n_{o}")

    return rows.groupBy("tipo_operacion").agg(
        F.count(F.lit(1)).alias("n_prepared"),
        n("no_price"), n("price"), n("total_area"), n("covered_area"), n("kept"),
    )


def whole_number(c) -> F.Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("decimal(38,0)"))


def newest_first(last: Sequence[str] = ()) -> list[Column]:
    """The order among rows of one listing: newest date, larger numeric id,
    then the other columns as text, those named in ``last`` at the end.
    District and region follow from the zone, so they decide nothing."""
    return [
        F.col("fecha_publicacion").desc_nulls_last(),
        whole_number(F.col("id")).desc_nulls_last(),
        *text_order([*(c for c in PREPARED_COLUMNS if c not in ("precio_usd", "url")), *last]),
    ]


def latest_per_listing(trimmed: DataFrame, within: Sequence[str] = (), last: Sequence[str] = ()) -> DataFrame:
    """The newest row per (USD price, URL); a URL at two prices stays two
    listings. ``within`` names further key columns, ``last`` further columns
    to decide between equal rows."""
    return keep_first(trimmed, [*within, "precio_usd", "url"], newest_first(last))


def price_per_m2(price, area) -> F.Column:
    """Price over total area from the stored 2-place values, half-up to 2
    places; NULL for a zero or missing area."""
    q = F.try_divide(price.cast(MONEY), F.nullif(area.cast(MONEY), F.lit(0)))
    return F.round(q, 2).cast(MONEY)


def latest_in_places(kept: DataFrame) -> DataFrame:
    """The newest row per listing of the rows inside the cut-offs, typed as
    stored, with its place in ascending row-hash order.

    Rows of one listing have one hash, so they meet by its bucket and are
    chosen and placed after a single shuffle and sort. Zones are looked up for
    the chosen rows only.
    """
    hashed = row_hash(F.col("url"), F.col("precio_usd"))
    met = kept.withColumn("_bucket", hash_bucket(hashed)).repartition("_bucket").withColumn("_row_hash", hashed)
    latest = keep_first(met, ["_row_hash", "precio_usd", "url"], newest_first(), met_by="_bucket")
    typed = place_in_bucket(latest, "_bucket", "_row_hash").select(
        "_bucket", "_place",
        *_located(), "tipo_operacion",
        F.col("precio_usd").cast(MONEY).alias("precio_usd"),
        F.col("expensas_usd").cast(MONEY).alias("expensas_usd"),
        "ambientes", "m2_totales", "m2_cubiertos", "antiguedad", "cochera", "estado",
        "url", "fecha_publicacion",
    )
    return typed.withColumn("precio_por_m2", price_per_m2(F.col("precio_usd"), F.col("m2_totales")))


def build_silver(placed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Silver rows from the rows of :func:`latest_in_places`, keyed 1..n."""
    keyed = number_places(placed, "propiedad_id", "_bucket").withColumns(
        {
            "_source_table": F.lit(cfg.source_table),
            "_processing_timestamp": F.lit(cfg.run_ts).cast("timestamp"),
        }
    )
    return conform_schema(keyed, SILVER_SCHEMA)


def kept_listings(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Raw rows through admissibility and both kinds of cut-offs; repeats kept."""
    prepared = prepare_listings(raw, cfg)
    return within_cut_offs(prepared, cut_offs(prepared, cfg))


def silver_from_raw(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """The whole cleaning chain from raw (bronze) rows to silver rows."""
    return build_silver(latest_in_places(kept_listings(raw, cfg)), cfg)
