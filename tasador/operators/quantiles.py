"""Exact and approximate percentiles per group.

Exact percentiles use linear interpolation between the two values around the
position ``(n - 1) * p`` of the ascending values ``v[0..n-1]``:
``v[lo] + (pos - lo) * (v[hi] - v[lo])``, or ``v[lo]`` when both are equal.
NaN sorts above every number, as in Spark's ordering.

The exact method never holds a whole group in one task. It works on the
distinct values of each group with their multiplicity, maps every value to a
monotone bucket, counts rows per bucket, finds the buckets that hold the
wanted ranks from running bucket counts, and sorts only the values inside
those few buckets. A group holding most of the rows is spread over many
buckets, so no task receives it whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per decade of absolute value: the four leading significant digits.
_DIGITS_PER_DECADE = 9000
_EXP_OFFSET = 400
_INF_KEY = 100_000_000


def value_bucket(v: Column) -> Column:
    """A monotone integer key of a double: ``a <= b`` implies
    ``bucket(a) <= bucket(b)`` under Spark's ordering (NaN largest).

    The key is the decimal exponent and the four leading digits of the
    absolute value, negated for negative numbers.
    """
    a = F.abs(v)
    e0 = F.floor(F.log10(a))
    e1 = (
        F.when(a < F.pow(F.lit(10.0), e0), e0 - 1)
        .when(a >= F.pow(F.lit(10.0), e0 + 1), e0 + 1)
        .otherwise(e0)
    )
    digits = F.floor(a / F.pow(F.lit(10.0), e1) * 1000)
    digits = F.least(F.greatest(digits, F.lit(1000)), F.lit(9999)) - 1000
    mag = (e1 + _EXP_OFFSET) * _DIGITS_PER_DECADE + digits + 1
    mag = F.least(F.greatest(mag, F.lit(1)), F.lit(_INF_KEY - 1))
    return (
        F.when(F.isnan(v), F.lit(_INF_KEY + 1))
        .when(v == F.lit(float("inf")), F.lit(_INF_KEY))
        .when(v == F.lit(float("-inf")), F.lit(-_INF_KEY))
        .when(v == 0, F.lit(0))
        .when(v > 0, mag)
        .otherwise(-mag)
        .cast("long")
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    size: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group of ``by`` having a non-NULL ``value``: the exact
    interpolated percentile of ``value`` (as a double) at each of ``probs``,
    and the number of its values in column ``size`` if that is given.

    With ``weight``, a whole-number column, a row stands for that many equal values.

    Group keys may be NULL; they form a group, as in ``groupBy``. Groups
    without any non-NULL value give no row; with no ``by`` the result is one
    row, NULL when there are no values, as for any global aggregate.

    Plan: distinct values with their multiplicity (partial aggregation before
    the shuffle); the buckets that hold a wanted rank, from the small
    per-bucket totals; a running count over the values of those buckets alone,
    which gives each its rank range.
    """
    by = list(by)
    names = list(names) if names is not None else [f"p{i}" for i in range(len(probs))]
    gcols = [F.col(b) for b in by]

    times = F.col(weight).cast("long") if weight else F.lit(1)
    vals = df.select(*gcols, F.col(value).cast("double").alias("_v"), times.alias("_t")).where(
        F.col("_v").isNotNull()
    )
    counts = vals.groupBy(*by, value_bucket(F.col("_v")).alias("_b"), "_v").agg(
        (F.sum("_t") if weight else F.count(F.lit(1))).alias("_c")
    )

    # Per-group bucket offsets: a few thousand rows per group at most. Only
    # buckets that hold a wanted rank go on.
    per_bucket = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    over_group = Window.partitionBy(*gcols)
    offsets = per_bucket.select(
        *by,
        "_b",
        "_bc",
        (F.sum("_bc").over(over_group.orderBy("_b")) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(over_group).alias("_n"),
    )
    exact = [(F.col("_n") - 1).cast("double") * float(p) for p in probs]
    held = [(F.col("_off") <= r) & (r < F.col("_off") + F.col("_bc")) for x in exact for r in (F.floor(x), F.ceil(x))]
    wanted = offsets.where(reduce(lambda a, b: a | b, held)).drop("_bc")

    # Rank range [start, end) of each distinct value in its group.
    placed = counts.join(wanted, "_b") if not by else _null_safe_join(counts, wanted, [*by, "_b"])
    in_bucket = Window.partitionBy(*gcols, F.col("_b")).orderBy("_v")
    placed = placed.withColumn("_end", F.col("_off") + F.sum("_c").over(in_bucket)).withColumn(
        "_start", F.col("_end") - F.col("_c")
    )

    prob_arr = F.array(
        *[F.struct(F.lit(i).alias("_pi"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)]
    )
    pos = (F.col("_n") - 1).cast("double") * F.col("_q._p")
    lo, hi = F.floor(pos), F.ceil(pos)

    def covers(r: Column) -> Column:
        return (F.col("_start") <= r) & (r < F.col("_end"))

    hits = (
        placed.select(*by, "_v", "_start", "_end", "_n", F.explode(prob_arr).alias("_q"))
        .where(covers(lo) | covers(hi))
        .select(
            *by,
            "_n",
            F.col("_q._pi").alias("_pi"),
            pos.alias("_pos"),
            lo.alias("_lo"),
            F.when(covers(lo), F.col("_v")).alias("_vlo"),
            F.when(covers(hi), F.col("_v")).alias("_vhi"),
        )
    )
    # One aggregation per group gives every probability's two neighbours.
    aggs = [F.max("_n").alias("_n")]
    for i in range(len(probs)):
        mine = F.col("_pi") == i
        aggs += [
            F.max(F.when(mine, F.col("_pos"))).alias(f"_pos{i}"),
            F.max(F.when(mine, F.col("_lo"))).alias(f"_lo{i}"),
            F.first(F.when(mine, F.col("_vlo")), ignorenulls=True).alias(f"_vlo{i}"),
            F.first(F.when(mine, F.col("_vhi")), ignorenulls=True).alias(f"_vhi{i}"),
        ]
    per_group = hits.groupBy(*by).agg(*aggs)
    out = [F.col("_n").alias(size)] if size else []
    for i, nm in enumerate(names):
        vlo, vhi = F.col(f"_vlo{i}"), F.col(f"_vhi{i}")
        frac = F.col(f"_pos{i}") - F.col(f"_lo{i}")
        out.append(F.when(vlo == vhi, vlo).otherwise(vlo + frac * (vhi - vlo)).alias(nm))
    return per_group.select(*by, *out)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL keys match each other."""
    lc, rc = left.columns, right.columns
    a, b = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda x, y: x & y, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    return a.join(b, cond, "inner").select(
        *[F.col(f"_l.{k}").alias(k) for k in keys],
        *[F.col(f"_l.{c}").alias(c) for c in lc if c not in keys],
        *[F.col(f"_r.{c}").alias(c) for c in rc if c not in keys],
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group: ``n_values`` (exact count of non-NULL values) and,
    per probability, a value of the group whose rank is within
    ``n / accuracy`` of ``p * n``.

    Built on Spark's mergeable quantile sketch, so memory per group is bounded
    by the accuracy, not by the data. NaN ranks above every number: it enters
    the sketch as +infinity and a result there is read back as NaN.
    """
    by = list(by)
    names = list(names) if names is not None else [f"p{i}" for i in range(len(probs))]
    v = F.col(value).cast("double")
    base = df.select(*[F.col(b) for b in by], v.alias("_v")).where(F.col("_v").isNotNull())
    sketch_input = F.when(F.isnan("_v"), F.lit(float("inf"))).otherwise(F.col("_v"))
    agg = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.isnan("_v"), F.lit(1))).alias("_nan"),
        F.percentile_approx(sketch_input, [float(p) for p in probs], accuracy).alias("_q"),
    )
    cols = []
    for i, nm in enumerate(names):
        q = F.col("_q")[i]
        cols.append(
            F.when((q == F.lit(float("inf"))) & (F.col("_nan") > 0), F.lit(float("nan")))
            .otherwise(q)
            .alias(nm)
        )
    return agg.select(*by, "n_values", *cols)
