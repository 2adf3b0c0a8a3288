"""Monthly snapshots side by side: the silver rows of each one, what changed
between them, how long listings stay on the market, and properties that
several sellers offer.

Each snapshot is cleaned on its own, with cut-offs from its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import RunConfig
from tasador.functions import listing as L
from tasador.functions.parsing import normalize_text
from tasador.operators.components import linked_groups
from tasador.operators.quantiles import exact_percentiles
from tasador.plans.cleaning import latest_per_listing, prepare_listings, price_per_m2
from tasador.plans.market import medians
from tasador.schemas import LANDING_COLUMNS, MONEY
from tasador.sources.warehouse import Warehouse

DAY = "snapshot_date"
NO_TYPE = "no especifica"
HISTORY_COLUMNS = [
    DAY, "url", "precio_usd", "tipo_propiedad", "tipo_operacion", "partido", "region", "expensas_usd", "ambientes",
    "m2_totales", "m2_cubiertos", "antiguedad", "cochera", "estado", "fecha_publicacion", "precio_por_m2",
]

#: What a version of a listing consists of; a change in any of them starts a new one.
OFFERED = [
    "precio_usd", "tipo_propiedad", "tipo_operacion", "partido", "region", "expensas_usd", "ambientes", "m2_totales", "m2_cubiertos",
    "antiguedad", "cochera", "estado",
]


def _trimmed(prepared: DataFrame, cfg: RunConfig, price_by: Sequence[str]) -> DataFrame:
    """Rows inside the price cut-offs of their ``price_by`` group and the area cut-offs of their snapshot."""
    prices = exact_percentiles(prepared, "precio_usd", [DAY, *price_by], cfg.price_probs, ["_plow", "_phigh"])
    measured = prepared.where("m2_totales > 0")
    areas = [
        exact_percentiles(measured, column, [DAY], cfg.area_probs, [f"_{column}_low", f"_{column}_high"])
        for column in ("m2_totales", "m2_cubiertos")
    ]
    rows = prepared.join(prices, [DAY, *price_by])
    for bounds in areas:  # a row for each snapshot
        rows = rows.join(F.broadcast(bounds), DAY, "left")
    inside = lambda column: F.col(column).between(F.col(f"_{column}_low"), F.col(f"_{column}_high"))
    kept = F.col("precio_usd").between(F.col("_plow"), F.col("_phigh")) & inside("m2_totales")
    return rows.where(kept & (F.col("m2_cubiertos").isNull() | inside("m2_cubiertos"))).select(prepared.columns)


def _prepared(raw: DataFrame, cfg: RunConfig, keep: Sequence[str]) -> DataFrame:
    rows = prepare_listings(raw, cfg, keep)
    return rows.withColumns({"partido": L.district(F.col("zona")), "region": L.region(F.col("zona"))})


def silver_history(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Silver rows of every snapshot, with the property type.

    Prices are trimmed per snapshot, district, property type and operation;
    one row stays for each snapshot, URL and price.
    """
    kind = F.coalesce(F.nullif(normalize_text(F.col("tipo_propiedad")), F.lit("")), F.lit(NO_TYPE))
    prepared = _prepared(raw, cfg, [DAY, "tipo_propiedad"]).withColumn("tipo_propiedad", kind)
    trimmed = _trimmed(prepared, cfg, ["partido", "tipo_propiedad", "tipo_operacion"])
    latest = latest_per_listing(trimmed, within=[DAY], last=["tipo_propiedad"])
    typed = latest.withColumns({c: F.col(c).cast(MONEY) for c in ("precio_usd", "expensas_usd")})
    typed = typed.withColumn("antiguedad", F.col("antiguedad").cast("int"))
    return typed.withColumn("precio_por_m2", price_per_m2(F.col("precio_usd"), F.col("m2_totales"))).select(HISTORY_COLUMNS)


def price_changes(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """URLs that are new (``alta``), gone (``baja``) or at another price (``precio``) since the snapshot before.

    Prices are those of silver, trimmed per snapshot and operation. A URL's
    price is that of its newest row, the highest of several. The first
    snapshot has nothing to be compared with and gives no rows.
    """
    silver = _trimmed(_prepared(raw, cfg, [DAY]), cfg, ["tipo_operacion"])
    price = F.max(F.struct("fecha_publicacion", F.col("precio_usd").cast(MONEY).alias("precio")))["precio"]
    state = silver.groupBy(DAY, "url").agg(price.alias("precio"))
    in_order = Window.orderBy(DAY)  # over the snapshots' dates alone
    days = raw.select(DAY).distinct().select(
        DAY, F.lead(DAY).over(in_order).alias("next"), F.lag(DAY).over(in_order).isNull().alias("first")
    )
    nothing = F.lit(None).cast(MONEY)
    now = F.when(~F.col("first"), F.struct(F.col(DAY), nothing.alias("precio_anterior"), F.col("precio").alias("precio_nuevo")))
    then = F.struct(F.col("next").alias(DAY), F.col("precio").alias("precio_anterior"), nothing.alias("precio_nuevo"))
    sides = state.join(F.broadcast(days), DAY).select("url", F.explode(F.array(now, then)).alias("side"))
    both = sides.select("side.*", "url").where(F.col(DAY).isNotNull()).groupBy(DAY, "url").agg(
        F.max("precio_anterior").alias("precio_anterior"), F.max("precio_nuevo").alias("precio_nuevo")
    )
    change = (
        F.when(F.col("precio_anterior").isNull(), F.lit("alta"))
        .when(F.col("precio_nuevo").isNull(), F.lit("baja"))
        .when(F.col("precio_anterior") != F.col("precio_nuevo"), F.lit("precio"))
    )
    return both.select(DAY, "url", change.alias("cambio"), "precio_anterior", "precio_nuevo").where("cambio is not null")


def time_on_market(history: DataFrame, newest: DataFrame) -> DataFrame:
    """Listed and withdrawn URLs per zone, property type and operation, with the
    median days on the market and median price change of the withdrawn.

    ``history`` is that of :func:`silver_history`; ``newest`` is one row with the
    date of the newest snapshot. A URL is withdrawn if it isn't in that one.
    """
    by = ["region", "partido", "tipo_propiedad", "tipo_operacion"]
    last = F.max(F.struct(DAY, "fecha_publicacion", "precio_usd", *by))
    earliest_first = F.datediff(F.lit("1970-01-01").cast("date"), F.col(DAY)).alias("age")
    first = F.max(F.struct(earliest_first, "fecha_publicacion", "precio_usd"))
    urls = history.groupBy("url").agg(last.alias("last"), first.alias("first")).crossJoin(F.broadcast(newest))
    gone = F.col(f"last.{DAY}") < F.col("newest")
    days = F.datediff(f"last.{DAY}", "first.fecha_publicacion")
    before, after = (F.col(f"{x}.precio_usd").cast("double") for x in ("first", "last"))
    urls = urls.select(
        *(f"last.{c}" for c in by),
        gone.alias("gone"),
        F.when(gone & (days >= 0), days).alias("days"),
        F.when(gone & (before != 0), (F.try_divide(after, before) - 1) * 100).alias("change"),
    )
    counts = urls.groupBy(*by).agg(F.count_if(~F.col("gone")).alias("n_activas"), F.count_if("gone").alias("n_retiradas"))
    return counts.join(medians(urls, by, {"dias_mediana": "days", "variacion_mediana_pct": "change"}), by, "left")


def _with_address_key(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Priced rows with ``huella``, a hash of street, number, floor, zone, operation and total area.

    Without a street, number or area it is the URL's hash, which no other URL shares.
    """
    rows = prepare_listings(raw, cfg, [DAY, "calle", "numero", "piso"]).where("precio_usd is not null")
    text = {c: F.coalesce(normalize_text(F.col(c)), F.lit("")) for c in ("calle", "numero", "piso", "zona", "tipo_operacion")}
    area = F.coalesce(F.col("m2_totales").cast("string"), F.lit(""))
    address = F.concat_ws("|", *text.values(), area)
    known = (text["calle"] != "") & (text["numero"] != "") & (area != "")
    return rows.withColumn("huella", F.md5(F.when(known, address).otherwise(F.col("url")).cast("binary")))


def one_listing_per_property(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per snapshot and property, however many URLs offer it.

    A property is known by its address and total area. The newest listing
    stays, the cheapest of several.
    """
    rows = _with_address_key(raw, cfg)
    newest_first = F.datediff(F.lit("1970-01-01").cast("date"), F.col("fecha_publicacion")).alias("age")
    kept = F.min(F.struct(newest_first, "precio_usd", "url", "fecha_publicacion")).alias("kept")
    groups = rows.groupBy(DAY, "huella").agg(
        kept, F.countDistinct("url").alias("n_urls"), F.min("precio_usd").alias("precio_min"), F.max("precio_usd").alias("precio_max")
    )
    return groups.select(DAY, "huella", "kept.url", "kept.precio_usd", "kept.fecha_publicacion", "n_urls", "precio_min", "precio_max")


def property_histories(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Time on offer and first and last price of each property, over all snapshots and URLs.

    URLs with the same address in any snapshots are one property, also through
    other URLs: one whose address was corrected joins those of both addresses.
    """
    rows = _with_address_key(raw, cfg).select(DAY, "url", "huella", "precio_usd", "fecha_publicacion")
    addresses = rows.select("huella", "url").distinct()
    first = addresses.groupBy("huella").agg(F.min("url").alias("a"))
    groups = linked_groups(addresses.join(first, "huella").select("a", F.col("url").alias("b")))
    rows = rows.join(groups.withColumnRenamed("member", "url"), "url", "left")
    newest_first = F.datediff(F.lit("1970-01-01").cast("date"), F.col(DAY)).alias("age")
    return rows.groupBy(F.coalesce("first", "url").alias("propiedad")).agg(
        F.countDistinct("url").alias("n_urls"),
        F.countDistinct(DAY).alias("n_snapshots"),
        F.min(DAY).alias("primera_snapshot"),
        F.max(DAY).alias("ultima_snapshot"),
        F.min("fecha_publicacion").alias("primera_publicacion"),
        F.min(F.struct(DAY, "precio_usd"))["precio_usd"].alias("precio_inicial"),
        F.min(F.struct(newest_first, "precio_usd"))["precio_usd"].alias("precio_final"),
    )


def listing_states(history: DataFrame) -> DataFrame:
    """Each URL as a snapshot of :func:`silver_history` offers it: its newest row, the dearest of several."""
    newest = F.max(F.struct("fecha_publicacion", *OFFERED)).alias("newest")
    return history.where("precio_usd is not null").groupBy(DAY, "url").agg(newest).select(DAY, "url", *(f"newest.{c}" for c in OFFERED))


def validity_periods(states: DataFrame, days: DataFrame) -> DataFrame:
    """Versions of each URL: runs of consecutive snapshots in which nothing changes.

    ``days`` are the dates of all snapshots, also of those without any state. A
    version ends with the snapshot after its last one; the newest stay open. A
    URL has one row for each snapshot at most, so its window stays small.
    """
    in_order = Window.orderBy(DAY)  # over the snapshots' dates alone
    numbered = days.distinct().select(DAY, F.row_number().over(in_order).alias("_n"), F.lead(DAY).over(in_order).alias("_next"))
    rows = states.join(F.broadcast(numbered), DAY).withColumn("_offer", F.struct(*OFFERED))
    by_day = Window.partitionBy("url").orderBy(DAY)
    same = (F.lag("_n").over(by_day) == F.col("_n") - 1) & F.lag("_offer").over(by_day).eqNullSafe(F.col("_offer"))
    rows = rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("_new").over(by_day).cast("int"))
    runs = rows.groupBy("url", "version").agg(
        F.min(DAY).alias("valido_desde"), F.max_by("_next", DAY).alias("valido_hasta"), F.first("_offer").alias("_offer")
    )
    return runs.select("url", "version", "valido_desde", "valido_hasta", "_offer.*")


def load_listing_history(wh: Warehouse, raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Add the snapshots in ``raw`` to the stored states and store the versions of all listings anew.

    Snapshots of earlier sessions count too; one that is loaded again replaces itself."""
    table = "propiedades_estados"
    states = listing_states(silver_history(raw, cfg))
    wh.replace_days(states, "silver", table, DAY, raw.select(DAY))
    periods = validity_periods(wh.table("silver", table), wh.loaded_days("silver", table).withColumnRenamed("day", DAY))
    return wh.overwrite(periods, "silver", "propiedades_vigencias", cluster_by=("valido_desde",), tie_breaker="url")


def snapshot_drift(raw: DataFrame) -> DataFrame:
    """How far each raw column of a snapshot moved from the snapshot before.

    ``distancia`` is the total variation distance of the two value
    distributions: 0 for equal shares, 1 without a common value. NULL is a
    value of its own. Values are counted before they are compared.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("tipo_propiedad", *LANDING_COLUMNS)))
    counts = raw.select(DAY, F.inline(pairs)).groupBy(DAY, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy(DAY)  # over the snapshots' dates alone
    days = raw.groupBy(DAY).agg(F.count(F.lit(1)).alias("registros")).select(
        DAY, "registros", F.lag("registros").over(in_order).alias("before"), F.lead(DAY).over(in_order).alias("next")
    )
    none = F.lit(None).cast("long")
    sides = counts.join(F.broadcast(days.select(DAY, "next")), DAY).select(
        "column_name", "value",
        F.inline(F.array(
            F.struct(F.col(DAY), F.col("n").alias("now"), none.alias("then")),
            F.struct(F.col("next").alias(DAY), none.alias("now"), F.col("n").alias("then")),
        )),
    )
    values = sides.groupBy(DAY, "column_name", "value").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    compared = values.join(F.broadcast(days.where("before is not null").drop("next")), DAY)
    now, then = F.coalesce("now", F.lit(0)), F.coalesce("then", F.lit(0))
    size, before = F.col("registros"), F.col("before")
    total = lambda rows, where: F.sum(F.when(where, rows).otherwise(0))
    return compared.groupBy(DAY, "column_name", "registros", "before").agg(
        total(now, F.col("value").isNull()).alias("nulls"), total(then, F.col("value").isNull()).alias("nulls_before"),
        total(now, F.col("then").isNull()).alias("new"), (F.sum(F.abs(now / size - then / before)) / 2).alias("distancia"),
    ).select(
        DAY, "column_name", "registros", (F.col("nulls") * 100 / size).alias("pct_nulos"),
        (F.col("nulls_before") * 100 / before).alias("pct_nulos_anterior"), (F.col("new") * 100 / size).alias("pct_nuevos"), "distancia",
    )
