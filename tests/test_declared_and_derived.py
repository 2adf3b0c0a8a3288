"""Declared tables, the dashboard's cube, the fact's layout and price estimates, on small made-up rows."""

import random
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tasador.operators.layout import files_to_open, grid
from tasador.plans.market import FILTERS, dashboard_cube, dashboard_kpis
from tasador.plans.valuation import estimate_prices
from tasador.sources.warehouse import Warehouse


def test_cube_answers_every_slice(spark):
    rng = random.Random(4)
    money = lambda: Decimal(rng.randrange(1, 10**7)) / 100
    rows = [
        (rng.choice("ab"), rng.choice(["venta", "alquiler"]), rng.choice("12"), rng.choice("xy"), rng.random() < 0.5, money(), rng.choice([None, money()]), money())
        for _ in range(200)
    ]
    kinds = "region string, tipo_operacion string, ambientes string, estado string, cochera boolean"
    wide = spark.createDataFrame(rows, f"{kinds}, precio_usd decimal(15,2), precio_por_m2 decimal(15,2), m2_totales decimal(15,2)")
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard_cube(wide).collect()}
    assert len(cube) == 3**5
    for slice_ in [(None,) * 5, *rng.sample(sorted(cube, key=str), 12)]:
        chosen = F.lit(True)
        for name, value in zip(FILTERS, slice_):
            chosen &= F.lit(True) if value is None else F.col(name) == value
        assert cube[slice_] == tuple(dashboard_kpis(wide, chosen).first())
    assert dashboard_cube(wide.limit(0)).collect() == []


def test_grid_files_are_even_and_hold_narrow_ranges(spark):
    hot = F.when(F.rand(1) < 0.4, 7).otherwise((F.rand(2) * 150).cast("int"))
    rows = spark.range(20000).select(F.col("id").cast("string").alias("key"), (F.rand(3) * 700).cast("int").alias("day"), hot.alias("zone"))
    rows = rows.union(spark.createDataFrame([("a", None, 3), ("b", 5, None), ("b", 5, None)], rows.schema))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix="g_")
    stored = wh.overwrite(grid(rows, "day", "zone", "key"), "gold", "grid")
    sizes = [r[1] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 64 and sum(sizes) == 20003 and max(sizes) < 1.5 * 20003 / 64
    found = files_to_open(stored, ["day", "zone"]).toPandas()
    assert found.groupby("columna")["archivos"].mean().max() < 12
    assert found.groupby("columna")["registros"].sum().to_dict() == {"day": 20002, "zone": 20001}


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        kind, place, area = rng.choice(["casa", "ph"]), rng.choice(["tigre", "pilar", None]), rng.choice([None, *range(30, 300)])
        price = (2000 if kind == "casa" else 1000) * (2 if place == "tigre" else 1) * (area or 100) ** 0.8 * rng.uniform(0.9, 1.1)
        rows.append((date(2024, 8, 1), f"https://x/{i}", Decimal(round(price, 2)), kind, "venta", place, None, "2", area, None, None, None))
    rows.append((date(2024, 8, 1), "https://x/new", Decimal(5), "castillo", "alquiler", "marte", "x", None, None, None, True, "?"))
    kinds = "snapshot_date date, url string, precio_usd decimal(15,2), tipo_propiedad string, tipo_operacion string, partido string, region string"
    return spark.createDataFrame(rows, f"{kinds}, ambientes string, m2_totales int, m2_cubiertos int, cochera boolean, estado string")


def test_estimates_come_near_unseen_prices(history):
    found = estimate_prices(history).toPandas()
    assert len(found) == 3001 and found["precio_estimado_usd"].min() > 0
    held = found[found["es_prueba"]]
    assert 400 < len(held) < 700
    assert (held["precio_estimado_usd"] / held["precio_usd"].astype(float) - 1).abs().median() < 0.1


def test_held_out_prices_change_no_estimate(history):
    first = estimate_prices(history)
    key = F.substring(F.md5("url"), 1, 1).isin("0", "1", "2")
    changed = history.withColumn("precio_usd", F.when(key, F.lit(7)).otherwise(F.col("precio_usd")).cast("decimal(15,2)"))
    by_url = lambda df: {r["url"]: r["precio_estimado_usd"] for r in df.collect()}
    assert by_url(estimate_prices(changed)) == by_url(first)
    assert {r["precio_estimado_usd"] for r in estimate_prices(history.where(key)).collect()} == {1.0}
    assert estimate_prices(history.limit(0)).collect() == []
