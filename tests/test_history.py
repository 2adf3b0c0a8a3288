"""Snapshots over time, on small made-up listings with results worked out by hand."""

import random
import statistics
import tempfile
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tasador import rules
from tasador.operators.components import linked_groups
from tasador.plans import history, market, valuation
from tasador.schemas import LANDING_COLUMNS
from tasador.sources.warehouse import Warehouse

AUG, SEP, OCT = date(2024, 8, 1), date(2024, 9, 1), date(2024, 10, 1)
SCHEMA = "snapshot_date date, tipo_propiedad string, " + ", ".join(f"{c} string" for c in LANDING_COLUMNS)


@pytest.fixture(scope="module")
def untrimmed(cfg):
    return replace(cfg, price_probs=(0.0, 1.0), area_probs=(0.0, 1.0))


@pytest.fixture(scope="module")
def snapshots(spark):
    def build(*rows):
        usual = {"tipo_propiedad": "Casa", "tipo_de_operacion": "venta", "moneda": "USD", "zona": "Pilar", "fecha": "2024-07-22",
                 "metros_cuadrados_totales": "50"}
        names = ["snapshot_date", "tipo_propiedad", *LANDING_COLUMNS]
        full = [usual | {"snapshot_date": day, "url": f"https://x/{url}", "precio": str(price)} | more for day, url, price, more in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], SCHEMA)

    return build


def test_changes_between_snapshots(snapshots, untrimmed):
    raw = snapshots(
        (AUG, "a", 100, {}), (AUG, "b", 200, {}),
        (SEP, "a", 110, {}), (SEP, "a", 90, {"fecha": "2024-07-01"}), (SEP, "c", 300, {}), (SEP, "c", 300, {}),
        (OCT, "a", 110, {}), (OCT, "b", 250, {}), (OCT, "c", 300, {}),
    )
    got = {(r[0], r[1][-1]): (r[2], r[3], r[4]) for r in history.price_changes(raw, untrimmed).collect()}
    assert got == {
        (SEP, "a"): ("precio", Decimal("100.00"), Decimal("110.00")),
        (SEP, "b"): ("baja", Decimal("200.00"), None),
        (SEP, "c"): ("alta", None, Decimal("300.00")),
        (OCT, "b"): ("alta", None, Decimal("250.00")),
    }
    assert history.price_changes(raw.where("false"), untrimmed).count() == 0


def test_history_trims_each_snapshot_and_type_alone(snapshots, cfg):
    raw = snapshots(
        (AUG, "a", 100, {}), (AUG, "b", 200, {"tipo_propiedad": " CASA "}),  # two prices in one group: both are cut off
        (AUG, "c", 300, {"tipo_propiedad": None}), (AUG, "c", 300, {"tipo_propiedad": " "}),
        (SEP, "a", 100, {}),
    )
    rows = history.silver_history(raw, cfg).collect()
    assert sorted((r["snapshot_date"], r["url"][-1], r["tipo_propiedad"], r["precio_por_m2"]) for r in rows) == [
        (AUG, "c", "no especifica", Decimal("6.00")), (SEP, "a", "casa", Decimal("2.00")),
    ]


def test_days_on_the_market_of_withdrawn_listings(spark, snapshots, untrimmed):
    raw = snapshots((AUG, "a", 100, {}), (AUG, "b", 200, {}), (SEP, "b", 150, {}), (OCT, "a", 100, {}))
    newest = spark.createDataFrame([(OCT,)], "newest date")
    got = history.time_on_market(history.silver_history(raw, untrimmed), newest).collect()
    assert [tuple(r) for r in got] == [(rules.UNKNOWN_AREA, "pilar", "casa", "venta", 1, 1, 41.0, -25.0)]


def test_one_listing_for_each_property(snapshots, cfg):
    home = {"calle": "Mitre", "numero": "12"}
    raw = snapshots(
        (AUG, "a", 100, home), (AUG, "b", 90, home | {"calle": " MITRE"}), (AUG, "b", 90, home), (AUG, "c", 80, home | {"piso": "2"}),
        (AUG, "d", 70, {}), (AUG, "e", 70, {}), (SEP, "a", 100, home),
    )
    got = sorted((r["snapshot_date"], r["url"][-1], r["n_urls"], r["precio_min"], r["precio_max"])
                 for r in history.one_listing_per_property(raw, cfg).collect())
    assert got == [(AUG, "b", 2, 90.0, 100.0), (AUG, "c", 1, 80.0, 80.0), (AUG, "d", 1, 70.0, 70.0), (AUG, "e", 1, 70.0, 70.0),
                   (SEP, "a", 1, 100.0, 100.0)]


def test_only_the_given_days_of_a_table_are_replaced(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix="d_")
    rows = lambda *r: spark.createDataFrame(list(r), "day date, n int")
    write = lambda df, days: wh.replace_days(df, "silver", "daily", "day", rows(*((d, 0) for d in days)).select("day"))
    write(rows((AUG, 1), (SEP, 2), (OCT, 3)), [AUG, SEP, OCT])
    written = write(rows((SEP, 4), (SEP, 5)), [AUG, SEP])
    assert sorted(map(tuple, written.collect())) == [(SEP, 4), (SEP, 5)]
    stored = wh.table("silver", "daily").select("day", "n")
    assert sorted(map(tuple, stored.collect())) == [(SEP, 4), (SEP, 5), (OCT, 3)]
    assert write(rows((OCT, 1)).where("false"), [OCT]).count() == 0
    assert wh.table("silver", "daily").where(F.col("day") == OCT).count() == 0


def test_price_index_starts_at_100(spark):
    rows = [("r", "p", "venta", m, x) for m, x in (("2024-01", 1900.0), ("2024-01", 2100.0), ("2024-02", 2100.0), ("2024-04", 1900.0))]
    rows += [("r", "q", "venta", "2024-03", 0.0), ("r", "q", "venta", "2024-02", None)]
    wide = spark.createDataFrame(rows, "region string, partido string, tipo_operacion string, anio_mes string, precio_por_m2 double")
    got = {(r["partido"], r["anio_mes"]): (r["mes_base"], r["indice"]) for r in market.zone_price_index(wide).collect()}
    assert got == {
        ("p", "2024-01"): ("2024-01", 100.0), ("p", "2024-02"): ("2024-01", pytest.approx(105.0)),
        ("p", "2024-04"): ("2024-01", pytest.approx(95.0)), ("q", "2024-03"): ("2024-03", None),
    }


def test_a_session_without_the_table_finds_earlier_days(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    rows = lambda *r: spark.createDataFrame(list(r), "day date, n int")
    first, later = (Warehouse(spark, root, prefix=p) for p in ("e1_", "e2_"))  # the later one's catalog has no table yet
    first.replace_days(rows((AUG, 1), (SEP, 2)), "silver", "daily", "day", rows((AUG, 0), (SEP, 0)).select("day"))
    later.replace_days(rows((SEP, 3), (OCT, 4)), "silver", "daily", "day", rows((SEP, 0), (OCT, 0)).select("day"))
    assert sorted(map(tuple, later.table("silver", "daily").select("day", "n").collect())) == [(AUG, 1), (SEP, 3), (OCT, 4)]


def test_listing_versions_grow_with_each_load(spark, snapshots, untrimmed):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    loaded = [
        snapshots((AUG, "a", 100, {}), (AUG, "a", 90, {"fecha": "2024-07-01"}), (AUG, "b", 200, {}), (AUG, "c", 300, {"estado": None})),
        snapshots((SEP, "a", 100, {}), (SEP, "c", 300, {"estado": None})),
        snapshots((OCT, "a", 110, {}), (OCT, "b", 200, {}), (OCT, "c", 300, {})),
    ]
    for i, raw in enumerate([*loaded, loaded[1]]):  # each with a new catalog; the second snapshot comes twice
        got = history.load_listing_history(Warehouse(spark, root, prefix=f"l{i}_"), raw, untrimmed)
    assert sorted((r["url"][-1], r["version"], r["valido_desde"], r["valido_hasta"], int(r["precio_usd"])) for r in got.collect()) == [
        ("a", 1, AUG, OCT, 100), ("a", 2, OCT, None, 110), ("b", 1, AUG, SEP, 200), ("b", 2, OCT, None, 200), ("c", 1, AUG, None, 300),
    ]


def test_drift_of_raw_columns(snapshots):
    raw = snapshots(
        (AUG, "a", 1, {}), (AUG, "b", 1, {"zona": None}), (SEP, "a", 1, {}), (SEP, "a", 1, {}), (SEP, "c", 1, {"zona": "pilar"}),
        (SEP, "d", 1, {"zona": None}),
    )
    got = {r["column_name"]: tuple(r)[2:] for r in history.snapshot_drift(raw).collect()}
    assert len(got) == 23
    assert got["precio"] == (4, 0.0, 0.0, 0.0, 0.0)
    assert got["zona"] == (4, 25.0, 50.0, 25.0, 0.25)
    assert got["url"] == (4, 0.0, 0.0, 50.0, 0.5)
    assert got["piso"] == (4, 100.0, 100.0, 0.0, 0.0)


def test_linked_groups_match_a_search(spark):
    rng = random.Random(5)
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    star = [("s", f"s{i}") for i in range(30)]
    links = [*chain, *star, *((f"r{rng.randrange(60):02}", f"r{rng.randrange(60):02}") for _ in range(35)), ("x", "x"), ("y", "x")] * 2
    rng.shuffle(links)
    first = {v: v for link in links for v in link}
    for _ in first:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    alone = {v for v in first if not any(v in link and link[0] != link[1] for link in links)}
    got = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted(map(tuple, got)) == sorted((v, f) for v, f in first.items() if v not in alone)
    assert linked_groups(spark.createDataFrame([("x", "x")], "a string, b string")).count() == 0


def test_a_property_is_followed_through_new_urls(snapshots, cfg):
    old, corrected = {"calle": "Mitre", "numero": "12"}, {"calle": "Mitre", "numero": "21"}
    raw = snapshots(
        (AUG, "d", 100, old), (AUG, "c", 120, old | {"fecha": "2024-07-01"}), (AUG, "c", 120, old | {"fecha": "2024-07-01"}),
        (SEP, "d", 95, corrected), (OCT, "b", 90, corrected), (OCT, "a", "NaN", corrected),
        (AUG, "e", 70, {}), (OCT, "f", 70, {}), (OCT, "g", "consultar", old),
    )
    got = {r["propiedad"][-1]: tuple(r)[1:] for r in history.property_histories(raw, cfg).collect()}
    start, usual = date(2024, 7, 1), date(2024, 7, 22)
    assert got == {
        "a": (4, 3, AUG, OCT, start, 100.0, 90.0), "e": (1, 1, AUG, AUG, usual, 70.0, 70.0), "f": (1, 1, OCT, OCT, usual, 70.0, 70.0),
    }
    assert history.property_histories(raw.where("false"), cfg).count() == 0


def test_yields_from_the_nearest_rentals(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([AUG, SEP]), f"u{rng.randrange(500)}", Decimal(rng.randrange(0, 900)), "casa", rng.choice(["venta", "alquiler", "alquiler"]),
         "pilar", rng.choice(["norte"] * 5 + ["sur"]), Decimal(rng.choice([40, 50, 50, 50, rng.randrange(30, 90)])))
        for _ in range(400)
    ]
    rows = list({r[:3]: r for r in rows}.values()) + [(AUG, "alone", Decimal(100), "ph", "venta", "pilar", "norte", Decimal(50))]
    names = "snapshot_date date, url string, precio_usd decimal(15,2), tipo_propiedad string, tipo_operacion string"
    table = spark.createDataFrame(rows, f"{names}, partido string, region string, m2_totales decimal(10,2)")
    expected = {}
    for day, url, price, kind, operation, _, region, area in rows:
        if operation == "venta" and price > 0:
            same = [r for r in rows if (r[0], r[3], r[4], r[6]) == (day, kind, "alquiler", region) and r[2] > 0]
            rents = [float(r[2]) for r in sorted(same, key=lambda r: (abs(r[7] - area), r[1], r[2]))[:10]]
            rent = statistics.median(rents) if rents else None
            expected[day, url, price] = (len(rents), rent, pytest.approx(rent * 12 / float(price) * 100) if rents else None)
    got = valuation.yield_by_comparables(table).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected
    assert expected[AUG, "alone", Decimal(100)] == (0, None, None)
