"""Jobs over stored tables: each takes a Spark session and the folder that
holds the input tables, and returns the job's result as a DataFrame.

Jobs that load a layer write it to the warehouse in the session's shared
folder and return the stored rows; analytics jobs read the stored star
schema, so silver is computed once per job, not once per consumer.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import RunConfig, resolve
from tasador.plans import cleaning, market, star
from tasador.sources.tables import fingerprint, read_table, shared_dir
from tasador.sources.warehouse import Warehouse, write_new

LISTINGS = "landing_listings"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


@dataclass
class StarTables:
    silver: DataFrame
    features: DataFrame
    dates: DataFrame
    operations: DataFrame
    zones: DataFrame
    fact: DataFrame

    def wide(self) -> DataFrame:
        return star.denormalize_star(self.fact, self.features, self.dates, self.operations, self.zones)


def load_silver(wh: Warehouse, raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Build silver from raw rows and replace the silver table."""
    return store_silver(wh, cleaning.kept_listings(raw, cfg), cfg)


def store_silver(wh: Warehouse, kept: DataFrame, cfg: RunConfig) -> DataFrame:
    """Replace the silver table with the newest row per listing of the rows
    ``kept`` by the cut-offs, clustered by operation, region and district.

    The chosen rows are written to the shared working area once, so numbering
    and clustering read them back instead of recomputing the chain."""
    scratch = wh.scratch("deduplicated")
    latest = write_new(cleaning.latest_in_places(kept), scratch)
    stored = wh.overwrite(
        cleaning.build_silver(latest, cfg), "silver", "propiedades", cluster_by=("tipo_operacion", "region", "partido"),
        comment="Clean listings, one row per URL and USD price", tie_breaker="propiedad_id", rows=latest.count(),
    )
    wh.drop_scratch(scratch)
    return stored


def load_gold(wh: Warehouse, silver: DataFrame, cfg: RunConfig) -> StarTables:
    """The four dimensions, loaded as concurrent Spark jobs since they only
    read silver, then the fact table built against the stored dimensions, so
    its keys are those the dimensions hold."""
    wh.ensure_databases()
    loads = {
        "dim_caracteristicas": star.features_dimension(silver, cfg),
        "dim_tiempo": star.date_dimension(silver, cfg),
        "dim_tipo_operacion": star.operation_dimension(silver, cfg),
        "dim_zona": star.zone_dimension(silver, cfg),
    }
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(wh.overwrite, df, "gold", name) for name, df in loads.items()}
        stored = {name: f.result() for name, f in futures.items()}
    features, dates = stored["dim_caracteristicas"], stored["dim_tiempo"]
    operations, zones = stored["dim_tipo_operacion"], stored["dim_zona"]
    fact = star.build_fact(silver, features, dates, operations, zones, cfg)
    fact = wh.overwrite(
        fact, "gold", "fact_propiedades", cluster_by=("fecha_id", "zona_id"), tie_breaker="row_hash", rows=silver.count()
    )
    return StarTables(silver, features, dates, operations, zones, fact)


# The silver table and the star schema stored last, each under the input it was built from.
_STORED_SILVER: dict[tuple, DataFrame] = {}
_STORED_STARS: dict[tuple, StarTables] = {}


def _input_key(spark: SparkSession, data_dir: str, cfg: RunConfig) -> tuple:
    sc = spark.sparkContext
    files = fingerprint(spark, os.path.join(data_dir, f"{LISTINGS}.parquet"))
    return (sc.applicationId, sc.startTime, id(spark), files, cfg)


def stored_silver(spark: SparkSession, data_dir: str, cfg: RunConfig, reuse: bool = True) -> DataFrame:
    """The stored silver table for the listings under ``data_dir``.

    Built on first use, and reused by later jobs of the same session for as
    long as the input files are unchanged and the run parameters are equal. It
    is an immutable folder, so later loads do not alter it.
    """
    key = _input_key(spark, data_dir, cfg)
    if not reuse or key not in _STORED_SILVER:
        silver = load_silver(Warehouse.in_shared_dir(spark), listings(spark, data_dir), cfg)
        _STORED_SILVER.clear()
        _STORED_SILVER[key] = silver
    return _STORED_SILVER[key]


def stored_star(spark: SparkSession, data_dir: str, cfg: RunConfig, reuse: bool = True) -> StarTables:
    """The stored star schema for the listings under ``data_dir``, built from
    stored silver and reused like it."""
    key = _input_key(spark, data_dir, cfg)
    if not reuse or key not in _STORED_STARS:
        tables = load_gold(Warehouse.in_shared_dir(spark), stored_silver(spark, data_dir, cfg, reuse), cfg)
        _STORED_STARS.clear()
        _STORED_STARS[key] = tables
    return _STORED_STARS[key]


def _view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for the session and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# Cleaning stages -----------------------------------------------------------

def prepared_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    return cleaning.prepare_listings(listings(spark, data_dir), cfg)


def rejected_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Rejected rows, written to the quarantine table and read back."""
    wh = Warehouse.in_shared_dir(spark)
    rejected = cleaning.reject_listings(listings(spark, data_dir))
    return wh.overwrite(rejected, "quarantine", "rejected_listings")


def price_bounds_by_operation_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    return cleaning.price_bounds(cleaning.prepare_listings(listings(spark, data_dir), cfg), cfg)


def area_bounds_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    return cleaning.area_bounds(cleaning.prepare_listings(listings(spark, data_dir), cfg), cfg)


def trimmed_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    prepared = cleaning.prepare_listings(listings(spark, data_dir), cfg)
    return cleaning.trim_listings(prepared, cleaning.cut_offs(prepared, cfg))


def outlier_report_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """How many prepared rows each cut-off removes, per operation."""
    cfg = resolve(spark, config)
    prepared = cleaning.prepare_listings(listings(spark, data_dir), cfg)
    return cleaning.outlier_report(prepared, cleaning.cut_offs(prepared, cfg))


def latest_per_listing_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return cleaning.latest_per_listing(trimmed_listings_job(spark, data_dir, config))


def build_silver_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Loads silver, always anew."""
    return stored_silver(spark, data_dir, resolve(spark, config), reuse=False)


def silver_row_hash_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.functions.hashing import row_hash

    silver = stored_silver(spark, data_dir, resolve(spark, config))
    return silver.select("url", "precio_usd", row_hash(F.col("url"), F.col("precio_usd")).alias("row_hash"))


def price_per_m2_rule_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    silver = stored_silver(spark, data_dir, resolve(spark, config))
    return silver.select("url", "precio_usd", "m2_totales", "precio_por_m2")


# Star schema ---------------------------------------------------------------

def _star(spark, data_dir, config) -> StarTables:
    return stored_star(spark, data_dir, resolve(spark, config))


def load_dim_caracteristicas_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    rows = star.features_dimension(stored_silver(spark, data_dir, cfg), cfg)
    return Warehouse.in_shared_dir(spark).overwrite(rows, "gold", "dim_caracteristicas")


def load_dim_tiempo_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    rows = star.date_dimension(stored_silver(spark, data_dir, cfg), cfg)
    return Warehouse.in_shared_dir(spark).overwrite(rows, "gold", "dim_tiempo")


def load_dim_tipo_operacion_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    rows = star.operation_dimension(stored_silver(spark, data_dir, cfg), cfg)
    return Warehouse.in_shared_dir(spark).overwrite(rows, "gold", "dim_tipo_operacion")


def load_dim_zona_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    cfg = resolve(spark, config)
    rows = star.zone_dimension(stored_silver(spark, data_dir, cfg), cfg)
    return Warehouse.in_shared_dir(spark).overwrite(rows, "gold", "dim_zona")


def load_fact_propiedades_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Loads silver, the dimensions and then the fact table, always anew."""
    return stored_star(spark, data_dir, resolve(spark, config), reuse=False).fact


def analytics_wide_view_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return _view(_star(spark, data_dir, config).wide(), "v_propiedades_analytics")


def star_consistency_checks_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.checks import star_consistency

    t = _star(spark, data_dir, config)
    return star_consistency(t.silver, t.features, t.dates, t.operations, t.zones, t.fact, t.wide())


def repriced_urls_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.checks import repriced_urls

    return repriced_urls(stored_silver(spark, data_dir, resolve(spark, config)))


# Market metrics ------------------------------------------------------------

def market_by_zone_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return _view(market.market_by_zone(_star(spark, data_dir, config).wide()), "v_mercado_por_zona")


def rental_yield_by_zone_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return _view(
        market.rental_yield_by_zone(_star(spark, data_dir, config).wide()), "v_ratio_rentabilidad_zona"
    )


def yield_by_region_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.yield_by_region(_star(spark, data_dir, config).wide())


def dashboard_kpis_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.dashboard_kpis(_star(spark, data_dir, config).wide())


def kpis_by_region_operation_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.kpis_by_region_operation(_star(spark, data_dir, config).wide())


def dashboard_cube_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The dashboard's numbers for all filters, as a stored table."""
    cube = market.dashboard_cube(_star(spark, data_dir, config).wide())
    return Warehouse.in_shared_dir(spark).overwrite(cube, "gold", "dashboard_cube", cluster_by=market.FILTERS)


def optimize_fact_layout_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Stores the fact table anew in 64 files; reports how many of them each date and each zone needs."""
    from tasador.operators.layout import files_to_open, grid

    laid_out = grid(_star(spark, data_dir, config).fact, "fecha_id", "zona_id", unique="row_hash")
    return files_to_open(Warehouse.in_shared_dir(spark).overwrite(laid_out, "gold", "fact_propiedades"), ["fecha_id", "zona_id"])


def estimate_prices_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.valuation import estimate_prices

    return estimate_prices(build_silver_history_job(spark, data_dir, config))


def yield_by_comparables_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.valuation import yield_by_comparables

    return yield_by_comparables(build_silver_history_job(spark, data_dir, config))


def monthly_median_price_by_zone_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.monthly_median_price_by_zone(_star(spark, data_dir, config).wide())


def zone_price_index_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.zone_price_index(_star(spark, data_dir, config).wide())


def price_per_m2_by_rooms_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.price_per_m2_by_rooms(_star(spark, data_dir, config).wide())


def condition_garage_mix_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.condition_garage_mix(_star(spark, data_dir, config).wide())


def weekday_publication_counts_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    t = _star(spark, data_dir, config)
    return market.weekday_publication_counts(t.fact, t.dates, t.operations)


def approx_median_by_zone_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    return market.approx_median_by_zone(_star(spark, data_dir, config).wide())


# Exploration ---------------------------------------------------------------

def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import null_profile

    return null_profile(listings(spark, data_dir))


def null_profile_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import null_profile

    return null_profile(read_table(spark, data_dir, "events"))


def schema_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import schema_profile

    return schema_profile(listings(spark, data_dir))


def operation_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import value_distribution

    return value_distribution(listings(spark, data_dir), "tipo_de_operacion", 4)


def currency_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import value_distribution

    return value_distribution(listings(spark, data_dir), "moneda", 4)


def condition_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import value_distribution

    return value_distribution(listings(spark, data_dir), "estado", 2)


def rooms_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.exploration import rooms_distribution

    return rooms_distribution(listings(spark, data_dir))


def frequent_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.profiling import frequent_values

    return frequent_values(listings(spark, data_dir), "zona", 0.5)


def numeric_typed_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.exploration import numeric_typed

    return _view(numeric_typed(listings(spark, data_dir)), "properties_clean")


def coarse_usd_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.exploration import coarse_usd

    cfg = resolve(spark, config)
    return _view(coarse_usd(listings(spark, data_dir), cfg), "properties_usd")


def eda_price_bounds_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.exploration import coarse_bounds

    return coarse_bounds(coarse_usd_listings_job(spark, data_dir, config))


def eda_trimmed_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.exploration import eda_trimmed

    cfg = resolve(spark, config)
    return _view(eda_trimmed(listings(spark, data_dir), cfg), "properties_clean_2")


def price_quantiles_by_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.exploration import price_quantiles_by_currency

    return price_quantiles_by_currency(listings(spark, data_dir))


def area_summary_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.exploration import area_summary

    return area_summary(eda_trimmed_listings_job(spark, data_dir, config))


def duplicate_summary_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.operators.profiling import duplicate_summary

    return duplicate_summary(eda_trimmed_listings_job(spark, data_dir, config), ["precio", "url"])


def top_duplicates_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.operators.profiling import top_duplicates

    return top_duplicates(eda_trimmed_listings_job(spark, data_dir, config), ["precio", "url"], 5)


def stage_row_counts_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Row counts from raw to stored silver."""
    from tasador.plans.exploration import coarse_bounds, coarse_trimmed, coarse_usd, numeric_typed

    cfg = resolve(spark, config)
    raw = listings(spark, data_dir)
    typed = numeric_typed(raw)
    coarse = coarse_usd(raw, cfg)
    prepared = cleaning.prepare_listings(raw, cfg)
    trimmed = cleaning.trim_listings(prepared, cleaning.cut_offs(prepared, cfg))
    silver = stored_silver(spark, data_dir, cfg)
    stages = [
        ("bronze", raw), ("numeric_typed", typed), ("coarse_usd", coarse),
        ("eda_trimmed", coarse_trimmed(coarse, coarse_bounds(coarse))),
        ("prepared", prepared), ("trimmed", trimmed), ("silver", silver),
    ]
    return _stack_counts(stages, "etapa")


def _stack_counts(stages, label: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias(label), "registros")
        for name, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    silver = stored_silver(spark, data_dir, resolve(spark, config))
    return _stack_counts([("bronze", listings(spark, data_dir)), ("silver", silver)], "tabla")


# Rule reports --------------------------------------------------------------

def usd_price_rule_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.rule_reports import usd_price_rule

    return usd_price_rule(listings(spark, data_dir), resolve(spark, config))


def usd_fee_rule_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.rule_reports import usd_fee_rule

    return usd_fee_rule(listings(spark, data_dir), resolve(spark, config))


def rooms_bucket_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import rooms_bucket_rule

    return rooms_bucket_rule(listings(spark, data_dir))


def area_text_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import area_text_rule

    return area_text_rule(listings(spark, data_dir))


def age_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import age_rule

    return age_rule(listings(spark, data_dir))


def garage_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import garage_rule

    return garage_rule(listings(spark, data_dir))


def condition_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import condition_rule

    return condition_rule(listings(spark, data_dir))


def publication_date_rule_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.rule_reports import publication_date_rule

    return publication_date_rule(listings(spark, data_dir), resolve(spark, config))


def zone_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.rule_reports import zone_rule

    return zone_rule(listings(spark, data_dir))


# Finer grains, rule maintenance and rates ----------------------------------

def price_bounds_by_zone_operation_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.functions.listing import district
    from tasador.operators.quantiles import exact_percentiles

    cfg = resolve(spark, config)
    prepared = cleaning.prepare_listings(listings(spark, data_dir), cfg).where(F.col("precio_usd").isNotNull())
    zoned = prepared.withColumn("partido", district(F.col("zona")))
    by = ["partido", "tipo_operacion"]
    return exact_percentiles(
        zoned, "precio_usd", by, list(cfg.price_probs), ["p05_precio", "p95_precio"], size="n_precios"
    )


def approx_price_bounds_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.operators.quantiles import approx_percentiles

    cfg = resolve(spark, config)
    prepared = cleaning.prepare_listings(listings(spark, data_dir), cfg)
    out = approx_percentiles(prepared, "precio_usd", ["tipo_operacion"], list(cfg.price_probs), ["p05_precio", "p95_precio"])
    return out.select("tipo_operacion", F.col("n_values").alias("n_precios"), "p05_precio", "p95_precio")


def unmapped_zones_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador import rules
    from tasador.functions.listing import district, region
    from tasador.operators.aggregates import pct_half_up

    cfg = resolve(spark, config)
    prepared = cleaning.prepare_listings(listings(spark, data_dir), cfg)
    total = prepared.agg(F.count(F.lit(1)).alias("_all"))
    unmapped = prepared.where(district(F.col("zona")) == rules.UNKNOWN_AREA)
    per_zone = unmapped.groupBy("zona").agg(F.count(F.lit(1)).alias("total"))
    return per_zone.crossJoin(F.broadcast(total)).select(
        "zona", region(F.col("zona")).alias("region"), "total",
        pct_half_up(F.col("total"), F.col("_all"), 2).alias("pct"),
    )


def usd_price_daily_rate_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.rates import usd_price_daily_rate

    return usd_price_daily_rate(listings(spark, data_dir), read_table(spark, data_dir, "fx_daily"), resolve(spark, config))


def trim_lineitem_by_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.operators.trim import group_bounds, trim_by_group

    items = read_table(spark, data_dir, "lineitem").where(
        F.col("l_extendedprice").isNotNull() & F.col("l_returnflag").isNotNull()
    )
    bounds = group_bounds(items, "l_extendedprice", ["l_returnflag"], 0.05, 0.95, ("p05", "p95"))
    kept = trim_by_group(items, "l_extendedprice", bounds, ["l_returnflag"], names=("p05", "p95"), small_bounds=True)
    n_rows = items.groupBy("l_returnflag").agg(F.count(F.lit(1)).alias("n_rows"))
    n_kept = kept.groupBy("l_returnflag").agg(F.count(F.lit(1)).alias("n_kept"))
    return n_rows.join(n_kept, "l_returnflag", "left").join(bounds, "l_returnflag", "left").select(
        "l_returnflag", "n_rows", F.coalesce(F.col("n_kept"), F.lit(0)).cast("long").alias("n_kept"), "p05", "p95"
    )


# Landing lines and the warehouse -------------------------------------------

LINES = "landing_lines"


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def parse_landing_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.sources import landing

    return landing.well_formed_rows(landing.classify_lines(landing_lines(spark, data_dir)))


def quarantine_malformed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.sources import landing

    bad = landing.malformed_rows(landing.classify_lines(landing_lines(spark, data_dir)))
    return Warehouse.in_shared_dir(spark).overwrite(bad, "quarantine", "landing_lines")


def arrival_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.audit import arrival_file_audit

    return arrival_file_audit(landing_lines(spark, data_dir))


def load_bronze_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.refresh import load_bronze

    return load_bronze(Warehouse.in_shared_dir(spark), landing_lines(spark, data_dir), resolve(spark, config))


def refresh_warehouse_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.refresh import refresh_warehouse

    return refresh_warehouse(Warehouse.in_shared_dir(spark), landing_lines(spark, data_dir), resolve(spark, config))


def layer_inventory_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.refresh import TABLE_ORDER, refresh_tables

    wh = Warehouse.in_shared_dir(spark)
    refresh_tables(wh, landing_lines(spark, data_dir), resolve(spark, config))
    return wh.inventory(TABLE_ORDER)


def warehouse_data_dictionary_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.refresh import refreshed_dictionary

    return refreshed_dictionary(Warehouse.in_shared_dir(spark), landing_lines(spark, data_dir), resolve(spark, config))


def warehouse_versions_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Publishes each landing snapshot as a version of a warehouse of its own and lists all versions."""
    from tasador.plans.versions import VersionedWarehouse

    root = os.path.join(shared_dir(spark), "versioned", uuid.uuid4().hex)
    versions = VersionedWarehouse(Warehouse(spark, root, prefix="versioned_"))
    versions.publish_snapshots(landing_lines(spark, data_dir), resolve(spark, config))
    return versions.report()


def publish_semantic_views_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.refresh import refresh_tables, view_counts

    wh = Warehouse.in_shared_dir(spark)
    refresh_tables(wh, landing_lines(spark, data_dir), resolve(spark, config))
    return view_counts(wh)


# Snapshots over time ---------------------------------------------------------

SNAPSHOTS = "listing_snapshots"


def build_silver_history_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Loads the silver history of all snapshots given; those of other days stay as they are."""
    from tasador.plans.history import silver_history

    raw = read_table(spark, data_dir, SNAPSHOTS)
    rows = silver_history(raw, resolve(spark, config))
    wh = Warehouse.in_shared_dir(spark)
    return wh.replace_days(rows, "silver", "propiedades_historia", "snapshot_date", raw.select("snapshot_date"))


def silver_change_log_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Logs each snapshot's changes against the one before it."""
    from tasador.plans.history import price_changes

    raw = read_table(spark, data_dir, SNAPSHOTS)
    rows = price_changes(raw, resolve(spark, config))
    wh = Warehouse.in_shared_dir(spark)
    return wh.replace_days(rows, "silver", "propiedades_cambios", "snapshot_date", raw.select("snapshot_date"))


def time_on_market_by_zone_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.history import time_on_market

    newest = read_table(spark, data_dir, SNAPSHOTS).agg(F.max("snapshot_date").alias("newest"))
    return time_on_market(build_silver_history_job(spark, data_dir, config), newest)


def purge_cross_listings_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.history import one_listing_per_property

    return one_listing_per_property(read_table(spark, data_dir, SNAPSHOTS), resolve(spark, config))


def property_histories_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    from tasador.plans.history import property_histories

    return property_histories(read_table(spark, data_dir, SNAPSHOTS), resolve(spark, config))


def load_listing_history_job(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Adds the snapshots to the listing history kept for this input folder."""
    from tasador.plans.history import load_listing_history

    name = "market_" + hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    wh = Warehouse.in_shared_dir(spark, name, prefix=f"{name}_")
    return load_listing_history(wh, read_table(spark, data_dir, SNAPSHOTS), resolve(spark, config))


def snapshot_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans.history import snapshot_drift

    return snapshot_drift(read_table(spark, data_dir, SNAPSHOTS))
