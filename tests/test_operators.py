"""Generic operators on small hand-made tables."""

from inspect import signature

from pyspark.sql import Window
from pyspark.sql import functions as F

from tasador.operators.dedup import keep_first
from tasador.operators.keys import dense_keys_by_hash
from tasador.operators.profiling import duplicate_summary, null_profile, top_duplicates, value_distribution
from tasador.operators.trim import group_bounds, trim_by_group


def test_trim_by_group_example(spark):
    rows = [("g", float(x)) for x in range(1, 11)] + [("solo", 3.0), (None, 4.0), ("g", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    bounds = group_bounds(df, "v", ["k"])
    b = {r["k"]: (r["p_low"], r["p_high"]) for r in bounds.collect()}
    assert b["g"][0] == 1.45 and abs(b["g"][1] - 9.55) < 1e-12
    kept = sorted((r["k"], r["v"]) for r in trim_by_group(df, "v", bounds, ["k"]).collect())
    assert kept == [("g", float(x)) for x in range(2, 10)] + [("solo", 3.0)]


def test_keep_first_breaks_ties(spark):
    rows = [("u", 1.0, "2024-01-01", "5"), ("u", 1.0, "2024-02-01", "3"), ("u", 1.0, "2024-02-01", "4"),
            ("u", 2.0, "2023-01-01", "1"), ("v", 1.0, None, "9")]
    df = spark.createDataFrame(rows, "url string, p double, d string, id string")
    out = keep_first(df, ["url", "p"], [F.col("d").desc_nulls_last(), F.col("id").cast("int").desc_nulls_last()])
    assert sorted(tuple(r) for r in out.collect()) == [
        ("u", 1.0, "2024-02-01", "4"), ("u", 2.0, "2023-01-01", "1"), ("v", 1.0, None, "9")
    ]


def test_keep_first_sorts_after_rows_have_met(spark, capsys):
    df = spark.range(100).select(F.col("id").alias("k"), (F.col("id") % 3).alias("d"))
    keep_first(df, ["k"], [F.col("d")]).explain()
    before_shuffle = capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    assert before_shuffle and "Sort [" not in before_shuffle


def test_hash_keys_need_few_offsets(spark):
    df = spark.range(30000).select(F.md5(F.col("id").cast("string")).alias("h"))
    keyed = dense_keys_by_hash(df, "k", "h")
    assert keyed.where(F.col("k").between(1, 30000)).select("k").distinct().count() == 30000
    assert df.select(F.substring("h", 1, signature(dense_keys_by_hash).parameters["prefix_chars"].default)).distinct().count() <= 4096


def test_hash_keys_equal_global_row_number(spark):
    df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("h"))
    keyed = dense_keys_by_hash(df, "k", "h", prefix_chars=2)
    expected = df.withColumn("k2", F.row_number().over(Window.orderBy("h")))
    joined = keyed.join(expected, "h")
    assert joined.where(F.col("k") != F.col("k2")).count() == 0
    assert keyed.count() == 5000


def test_null_profile_flags(spark):
    rows = [(None, "x", "a")] * 3 + [("v", None, "b")] * 997
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {r["column_name"]: tuple(r)[1:] for r in null_profile(df).collect()}
    assert got["a"] == (3, 0.3, "Imputar o Filtrar")
    assert got["b"] == (997, 99.7, "Descartar o Imputar en Silver (>50% null)")
    assert got["c"] == (0, 0.0, "Limpia / Clave")
    tiny = spark.createDataFrame([(None,)] + [("v",)] * 99999, "a string")
    assert null_profile(tiny).collect()[0]["action_flag"] == "Limpia / Clave"
    empty = spark.createDataFrame([], "a string")
    assert null_profile(empty).collect()[0]["pct_nulls"] is None


def test_value_distribution_keeps_null_and_rounds_half_up(spark):
    rows = [("x",)] * 1 + [("y",)] * 7 + [(None,)] * 0 + [(None,)] * 8
    df = spark.createDataFrame(rows, "c string")
    got = {r["c"]: (r["total"], r["pct"]) for r in value_distribution(df, "c", 4).collect()}
    assert got == {"x": (1, 6.25), "y": (7, 43.75), None: (8, 50.0)}
    odd = spark.createDataFrame([("a",)] + [("b",)] * 7, "c string")
    got = {r["c"]: r["pct"] for r in value_distribution(odd, "c", 2).collect()}
    assert got == {"a": 12.5, "b": 87.5}


def test_duplicate_summary_and_top(spark):
    rows = [(1.0, "a")] * 3 + [(2.0, "b")] * 2 + [(3.0, "c")] + [(4.0, None)] * 2
    df = spark.createDataFrame(rows, "precio double, url string")
    assert tuple(duplicate_summary(df, ["precio", "url"]).collect()[0]) == (3, 7, 4)
    none = spark.createDataFrame([(1.0, "a")], "precio double, url string")
    assert tuple(duplicate_summary(none, ["precio", "url"]).collect()[0]) == (0, None, None)
    top = [tuple(r) for r in top_duplicates(df, ["precio", "url"], 2).collect()]
    assert top == [(3, 1.0, "a"), (2, 2.0, "b")]


def test_daily_rate_as_of_rules(spark, cfg):
    from datetime import date, datetime

    from tasador.plans.rates import usd_price_daily_rate
    from tasador.schemas import LANDING_COLUMNS

    # Made-up reference rates: a revision on the 2nd, no rate on the 3rd,
    # nothing on the weekend of the 4th-5th.
    fx = spark.createDataFrame(
        [(date(2024, 1, 1), 1000.0, datetime(2024, 1, 1, 18)),
         (date(2024, 1, 2), 1010.0, datetime(2024, 1, 2, 18)),
         (date(2024, 1, 2), 1020.0, datetime(2024, 1, 2, 20)),
         (date(2024, 1, 3), None, datetime(2024, 1, 3, 18)),
         (date(2024, 1, 6), 1100.0, datetime(2024, 1, 6, 18))],
        "rate_date date, ars_per_usd double, published_at timestamp_ntz",
    )

    def row(i, price, currency, day):
        vals = {c: None for c in LANDING_COLUMNS}
        vals.update(id=str(i), precio=price, moneda=currency, tipo_de_operacion="venta",
                    url=f"https://x.example/{i}", fecha=day)
        return tuple(vals[c] for c in LANDING_COLUMNS)

    raw = spark.createDataFrame(
        [row(1, "102000", "ARS", "2024-01-02"), row(2, "102000", "ARS", "2024-01-03"),
         row(3, "110000", "Pesos", "2024-01-05"), row(4, "100", "ARS", "2023-12-31"),
         row(5, "500", "USD", "2024-01-02"), row(6, "110000", "ARS", "2024-02-01"), row(7, "0", "ARS", "2024-01-02")],
        ", ".join(f"{c} string" for c in LANDING_COLUMNS),
    )
    got = {r["id"]: (r["tasa"], r["precio_usd_diario"]) for r in usd_price_daily_rate(raw, fx, cfg).collect()}
    assert got == {
        "1": (1020.0, 100.0), "2": (1020.0, 100.0), "3": (1020.0, 107.84), "4": (None, None),
        "5": (None, 500.0), "6": (1100.0, 100.0), "7": (1020.0, None),
    }


def test_outlier_report_adds_up(spark, cfg, sf001):
    from tasador.plans import cleaning, jobs

    prepared = cleaning.prepare_listings(jobs.listings(spark, sf001), cfg)
    rows = cleaning.outlier_report(prepared, cleaning.cut_offs(prepared, cfg)).collect()
    kept = cleaning.trim_listings(prepared, cleaning.cut_offs(prepared, cfg)).count()
    assert sum(r["n_kept"] for r in rows) == kept
    for r in rows:
        assert r["n_prepared"] == r["n_no_price"] + r["n_price"] + r["n_total_area"] + r["n_covered_area"] + r["n_kept"]


def test_trim_global_against_one_row_bounds(spark):
    from tasador.operators.trim import trim_global

    df = spark.createDataFrame([(1.0, None), (5.0, 2.0), (9.0, 9.0), (None, 1.0)], "t double, c double")
    bounds = spark.createDataFrame([(2.0, 9.0, 1.0, 5.0)], "tlo double, thi double, clo double, chi double")
    cond = F.col("t").between(F.col("tlo"), F.col("thi")) & (
        F.col("c").isNull() | F.col("c").between(F.col("clo"), F.col("chi"))
    )
    assert sorted(tuple(r) for r in trim_global(df, bounds, cond).collect()) == [(5.0, 2.0)]
    cond2 = F.col("t").between(F.col("tlo"), F.col("thi"))
    assert sorted(tuple(r) for r in trim_global(df, bounds, cond2).collect()) == [(5.0, 2.0), (9.0, 9.0)]


def test_dashboard_kpis_with_filter(spark):
    from decimal import Decimal

    from tasador.plans.market import dashboard_kpis

    rows = [("capital federal", "venta", Decimal("100.00"), Decimal("2.00"), Decimal("50.00")),
            ("capital federal", "venta", Decimal("101.00"), None, Decimal("51.00")),
            ("gba zona sur", "alquiler", Decimal("10.00"), Decimal("1.00"), Decimal("40.00"))]
    wide = spark.createDataFrame(
        rows, "region string, tipo_operacion string, precio_usd decimal(15,2), precio_por_m2 decimal(15,2), m2_totales decimal(15,2)"
    )
    (all_rows,) = dashboard_kpis(wide).collect()
    assert tuple(all_rows) == (3, Decimal("70.33"), Decimal("1.50"), Decimal("47.00"))
    (sales,) = dashboard_kpis(wide, F.col("tipo_operacion") == "venta").collect()
    assert tuple(sales) == (2, Decimal("100.50"), Decimal("2.00"), Decimal("50.50"))
    (none,) = dashboard_kpis(wide, F.col("region") == "nowhere").collect()
    assert tuple(none) == (0, None, None, None)
