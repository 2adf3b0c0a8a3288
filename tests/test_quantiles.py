"""Percentiles against a brute-force sort, and the sketch's rank bound."""

import math
import random

from tasador.operators.quantiles import approx_percentiles, exact_percentiles, value_bucket


def brute(values, p):
    vals = sorted(values, key=lambda x: (math.isnan(x), x))
    pos = (len(vals) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    a, b = vals[lo], vals[hi]
    if a == b or (math.isnan(a) and math.isnan(b)):
        return a
    return a + (pos - lo) * (b - a)


def make_rows(seed=7, n=6000):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["a", "b", None])
        r = rnd.random()
        if r < 0.01:
            v = float("nan")
        elif r < 0.03:
            v = None
        elif r < 0.35:
            v = float(rnd.randint(1, 12))
        elif r < 0.45:
            v = -rnd.random() * 1e3
        elif r < 0.5:
            v = 0.0
        else:
            v = round(rnd.lognormvariate(9, 2.5), 2)
        rows.append((g, v))
    rows += [("one", 5.0)] + [("ten", float(x)) for x in range(1, 11)]
    return rows


def same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_exact_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.001, 0.05, 0.5, 0.95, 0.999, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, "v", ["g"], probs).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for i, p in enumerate(probs):
            assert same(got[g][f"p{i}"], brute(vals, p)), (g, p)
    assert got["ten"]["p2"] == 1.45
    assert got["one"]["p2"] == got["one"]["p4"] == 5.0


def test_exact_without_groups_and_empty(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 11)], "v double")
    (row,) = exact_percentiles(df, "v", [], [0.05, 0.95], ["lo", "hi"]).collect()
    assert row["lo"] == 1.45 and abs(row["hi"] - 9.55) < 1e-12
    empty = spark.createDataFrame([(None,)], "v double")
    assert [tuple(r) for r in exact_percentiles(empty, "v", [], [0.5]).collect()] == [(None,)]
    grouped = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentiles(grouped, "v", ["g"], [0.5]).collect() == []


def test_bucket_is_monotone(spark):
    rnd = random.Random(3)
    vals = [0.0, -0.0, 1e-300, -1e-300, 1e300, float("inf"), float("-inf"), float("nan"), 100.0, 99.99999999999999,
            1000.0, 999.9999999999999, 0.001, 0.0009999999999999998]
    vals += [rnd.uniform(-1e6, 1e6) for _ in range(2000)] + [10 ** rnd.uniform(-20, 20) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    pairs = [(r[0], r[1]) for r in df.select("v", value_bucket(df["v"])).collect()]
    pairs.sort(key=lambda t: (math.isnan(t[0]), t[0]))
    buckets = [b for _, b in pairs]
    assert buckets == sorted(buckets)


def test_approx_rank_error(spark):
    rows = make_rows(11, 20000)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in approx_percentiles(df, "v", ["g"], [0.05, 0.5, 0.95]).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        n = len(vals)
        assert got[g]["n_values"] == n
        key = [(math.isnan(x), x) for x in vals]
        for i, p in enumerate([0.05, 0.5, 0.95]):
            v = got[g][f"p{i}"]
            kv = (math.isnan(v), v)
            below = sum(1 for k in key if k < kv)
            at_or_below = sum(1 for k in key if k <= kv)
            tol = max(1.0, 0.001 * n)
            assert below <= p * n + tol and at_or_below >= p * n - tol


def test_hot_group_is_spread_over_buckets(spark):
    from pyspark.sql import functions as F

    rnd = random.Random(5)
    hot = [("hot", round(rnd.uniform(100.0, 900000.0), 2)) for _ in range(30000)]
    cold = [("cold", float(i)) for i in range(100)]
    df = spark.createDataFrame(hot + cold, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", ["g"], [0.05, 0.5, 0.95]).collect()}
    vals = [v for g, v in hot]
    for i, p in enumerate([0.05, 0.5, 0.95]):
        assert got["hot"][f"p{i}"] == brute(vals, p)
    per_bucket = (
        df.where(F.col("g") == "hot").select(value_bucket(F.col("v")).alias("b"))
        .groupBy("b").count().agg(F.max("count").alias("largest"), F.count(F.lit(1)).alias("buckets"))
        .collect()[0]
    )
    assert per_bucket["buckets"] > 1000
    assert per_bucket["largest"] < 0.01 * len(hot)


def _rank_ok(values, v, p):
    key = [(math.isnan(x), x) for x in values]
    kv = (math.isnan(v), v)
    n = len(values)
    below = sum(1 for k in key if k < kv)
    at_or_below = sum(1 for k in key if k <= kv)
    tol = max(1.0, 0.001 * n)
    return v in values or (math.isnan(v) and any(math.isnan(x) for x in values)), (
        below <= p * n + tol and at_or_below >= p * n - tol
    )


def test_approx_jobs_on_listings(spark, cfg, sf001):
    from pyspark.sql import functions as F

    from tasador.plans import cleaning, jobs

    prepared = cleaning.prepare_listings(jobs.listings(spark, sf001), cfg).where(F.col("precio_usd").isNotNull())
    prices = {}
    for r in prepared.select("tipo_operacion", "precio_usd").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_price_bounds_job(spark, sf001, cfg).collect():
        vals = prices[r["tipo_operacion"]]
        assert r["n_precios"] == len(vals)
        for col, p in (("p05_precio", 0.05), ("p95_precio", 0.95)):
            assert _rank_ok(vals, r[col], p) == (True, True)

    wide = jobs.analytics_wide_view_job(spark, sf001, cfg)
    groups = {}
    for r in wide.select("region", "partido", "tipo_operacion", "precio_usd").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(float(r[3]))
    got = jobs.approx_median_by_zone_job(spark, sf001, cfg).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["region"], r["partido"], r["tipo_operacion"])]
        assert r["total_publicaciones"] == len(vals)
        assert _rank_ok(vals, r["precio_mediana_aprox_usd"], 0.5) == (True, True)
