"""Mixes documents so that each source has a wanted share of the words.

A source whose target is above its size is repeated whole as often as fits;
the rest of the target, less than the source, is filled by documents whose
hash lies below a threshold. The threshold comes from word counts by source
and hash bucket: the bucket in which the budget runs out is split into finer
buckets, again and again, until it holds one hash. Documents are never
sorted, and the same documents are taken in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.scratch import Scratch

WORD = "[^\\x20\\x09-\\x0D]+"
BUCKET_BITS = 12
HASH_BITS = 60


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int, scratch: Scratch) -> DataFrame:
    """The words that each source should have in the mix.

    ``sizes`` has ``source`` and ``source_size``. Sources in the order of
    their code points, null last, get the ``weights`` in turn and share the
    sum of all sizes by weight. A target stops at ``most_repeats`` times its
    source's size; the others share the excess by weight. Returns ``source``,
    ``source_size`` and ``target``.
    """
    ranked = (
        sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
        .map(lambda row: (row[0]["source"], row[0]["source_size"], float(weights[row[1] % len(weights)])))
        .toDF("source string, source_size long, weight double")
    )
    ranked = scratch.put(ranked, "ranked")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0  # words for each unit of weight; it only rises, and with it the sources at their limit
    while True:
        full = limit <= F.col("weight") * F.lit(share)
        fixed, weight = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        now = (total - (fixed or 0.0)) / weight if weight else share
        if now <= share:
            break
        share = now
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(share)).alias("target"))


def _thresholds(words: DataFrame, budgets: DataFrame, scratch: Scratch) -> DataFrame:
    """For each source the hash below which its documents fill ``budget`` words.

    ``words`` has ``source``, ``hash`` and ``size``. The documents with the
    hash at which the budget runs out come in if that is nearer to it.
    """
    open_ = scratch.put(budgets.withColumn("prefix", F.lit(0).cast("long")), "budget-0")
    for level, shift in enumerate(range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS), 1):
        bucket = F.shiftright("hash", shift)
        inside = F.shiftright(F.col("hash"), shift + BUCKET_BITS) == F.col("prefix")
        sums = (
            words.join(open_.withColumnRenamed("source", "of"), F.expr("source <=> of") & inside)
            .groupBy("source", "budget", bucket.alias("prefix")).agg(F.sum("size").alias("held"))
        )
        by_hash = Window.partitionBy("source").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("held").over(by_hash), F.lit(0))
        cut = sums.withColumn("left", F.col("budget") - before).where("left >= 0")  # up to the boundary bucket
        last = cut.groupBy("source").agg(F.max_by(F.struct("prefix", "left", "held"), "prefix").alias("x"))
        open_ = scratch.put(last.select("source", F.col("x.left").alias("budget"), "x.prefix", "x.held"), f"budget-{level}")
    whole = F.col("held") <= 2 * F.col("budget")
    return open_.select("source", (F.col("prefix") + whole.cast("long")).alias("below"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, text: str = "text"
) -> DataFrame:
    """How often each document goes into a mix with shares of words by source.

    Returns a row for each input row: ``doc_id``, ``size`` (its words; 0 for a
    null text), ``source_size``, ``target`` (both of its source), ``copies``
    (0 to ``most_repeats``) and ``taken`` (``size`` times ``copies``). Rows
    with the same ``doc_id`` are taken equally often. An empty table gives an
    empty result, and a source without words is left out of the mix.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    words = scratch.put(docs.select("doc_id", "source", size.alias("size"), key.alias("hash")), "words")
    sizes = words.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.put(source_targets(sizes, weights, most_repeats, scratch), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole.cast("int"))
    budgets = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    below = _thresholds(words.where("size > 0"), budgets, scratch).withColumnRenamed("source", "of")
    plan = plan.join(below, F.expr("source <=> of"), "left").drop("of").withColumnRenamed("source", "of")
    copies: Column = F.col("whole") + (F.col("hash") < F.coalesce("below", F.lit(0))).cast("int")
    return words.join(plan, F.expr("source <=> of")).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )
