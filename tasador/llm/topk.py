"""Exact top-k inner products by the threshold algorithm.

Candidates lie in blocks, each with one sorted list of its vectors for every
dimension. A query reads all lists from the end that raises its score and
scores what it meets. No vector that it hasn't met can score more than the
last entries read, taken together; once that bound is below the kth score,
the block is done. The best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.scratch import Scratch

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
FIRST_DEPTH = 16


def finite(vector: str) -> Column:
    """True if a vector is not null and all its components are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.col(vector).isNotNull() & F.forall(vector, number)


def threshold_search(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids and scores of a block, ties to the smaller id, without id ``own``.

    ``lists`` has for each dimension the rows of ``vectors`` by rising value.
    """
    n, dims = vectors.shape
    seen = ids == own
    best, scores = ids[:0], vectors[:0, :1].sum(axis=1)
    depth, step, dim = 0, FIRST_DEPTH, np.arange(dims)
    while depth < n:
        end = min(n, depth + step)
        at = np.arange(depth, end)
        places = np.where(query[:, None] > 0, n - 1 - at, at)
        read = lists[dim[:, None], places]
        met = np.unique(read)
        met = met[~seen[met]]
        seen[met] = True
        best, scores = np.append(best, ids[met]), np.append(scores, vectors[met] @ query)
        top = np.lexsort((best, -scores))[:k]
        best, scores = best[top], scores[top]
        if len(best) == k and int(query @ vectors[read[:, -1], dim]) < scores[-1]:
            break
        depth, step = end, step * 2
    return best, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """For each query row its ``k`` rows with the highest inner product, the query's own id apart.

    Components x count as floor(``scale`` * x). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Fewer
    than ``k`` rows are returned if there are no more. Vectors that are null or
    hold null or non-finite components take no part; those of another length
    than a query's aren't compared with it. Repeated rows count as often as
    they occur.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = scratch.put(
        vectors.where(finite(vector)).select("vec_id", whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")), "rows"
    )
    n, queries = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1
    length = F.size("v").alias("length")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("vec_id", "v", length, own(blocks).alias("b"), every(query_blocks).alias("qb"))
    asked = rows.where("q").select("vec_id", "v", length, own(query_blocks).alias("qb"), every(blocks).alias("b"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            ids, data = block["vec_id"].to_numpy(), np.stack(block["v"].to_numpy())
            lists = np.argsort(data, axis=0, kind="stable").T
            for query_id, query in zip(queries["vec_id"], queries["v"]):
                best, scores = threshold_search(query, query_id, ids, data, lists, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    by = ("b", "qb", "length")
    found = asked.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
