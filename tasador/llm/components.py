"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two ``long`` columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter. Returns ``node`` and ``root``, one
    row for each node that has a link to another one.

    Alternates the large-star and small-star steps: each rewires the links of
    every node to its smallest neighbour, until each component is a star
    around its smallest node. No step gathers a node's links in one place: the
    smallest neighbour is a partial aggregation, and its join can be split.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = scratch.put(links.where("a <> b").select(high, low).distinct(), f"{name}-0")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        state, step = now, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.put(small.union(least).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
