"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, in several tables. Each vector goes to the
cell of that point and to the neighbouring cells that lie nearest. Vectors in
one cell are compared by cosine, in blocks where a cell is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.groups import matrices, whole_groups
from tasador.llm.scratch import Scratch
from tasador.llm.topk import finite

#: So many of each that vectors at a cosine of 0.93 share a cell almost surely.
TABLES = 6
PROBES = 4
WIDTH = 1.4
BLOCK = 2048
#: Vectors that are put in their cells, and near pairs that are looked at, at a time: both bound a task's memory.
PORTION = 512
PAIRS = 1 << 15
#: The 240 lattice points next to the origin: two entries of 1 or -1, or eight halves with an even number of minus signs.
NEIGHBOURS = np.array(
    [[a * (i == x) + b * (i == y) for i in range(8)] for x, y in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0],
    float,
)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half-whole entries with an even sum."""

    def even(points: np.ndarray) -> np.ndarray:
        near = np.rint(points)
        off = points - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """A 64-bit key for each table's own and probed cells of each unit vector."""
    rng = np.random.default_rng(unit.shape[1])  # the same projections in every task
    keys = np.empty((len(unit), TABLES, 1 + PROBES), np.uint64)
    for table in range(TABLES):
        mixer = rng.integers(1, 1 << 63, 8, np.uint64) | np.uint64(1)
        points = unit @ rng.normal(size=(unit.shape[1], 8)) / WIDTH
        own = nearest_lattice_points(points)
        towards = (points - own) @ NEIGHBOURS.T
        nearest = np.argpartition(-towards, PROBES, axis=1)[:, :PROBES]
        cells = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[nearest]], axis=1)
        mixed = (np.rint(2 * cells).astype(np.int64).view(np.uint64) * mixer).sum(axis=2, dtype=np.uint64)
        keys[:, table] = mixed ^ (mixed >> np.uint64(29)) ^ mixer[0]
    return keys.reshape(len(unit), -1).view(np.int64)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps very small and large ones in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _in_cells(classes: DataFrame) -> DataFrame:
    """A row for each class and cell: ``cell``, ``id``, ``n``, ``cells``, ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, PORTION) for b in batches for start in range(0, len(b), PORTION)):
            for rows, matrix in matrices(batch["vector"]):
                cells = lattice_cells(_unit(matrix)) ^ batch["salt"].to_numpy()[rows][:, None]
                each = np.repeat(rows, cells.shape[1])
                listed = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], np.int32), cells.ravel())
                taken = batch.select(["id", "n", "vector"]).take(pa.array(each))
                again = listed.take(pa.array(np.repeat(np.arange(len(rows)), cells.shape[1])))
                columns = [pa.array(cells.ravel()), taken["id"], taken["n"], again, taken["vector"]]
                yield pa.record_batch(columns, ["cell", "id", "n", "cells", "vector"])

    schema = f"cell long, id long, n long, cells array<long>, vector {classes.schema['vector'].dataType.simpleString()}"
    return classes.mapInArrow(run, schema)


def near_pairs(unit: np.ndarray, least: float, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows at a cosine of ``least`` or more, at most ``PAIRS`` at a time.

    Where the rows are of two parts, only pairs between the parts."""
    two = part.min() != part.max()
    for start in range(0, len(unit), PORTION):
        near = np.triu(unit[start : start + PORTION] @ unit[start:].T >= least, 1)
        if two:
            near &= part[start : start + PORTION, None] != part[start:]
        a, b = np.nonzero(near)
        for at in range(0, len(a), PAIRS):
            yield a[at : at + PAIRS] + start, b[at : at + PAIRS] + start


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of each row's group, once the groups of each pair ``a``, ``b`` are one."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compared(blocks: DataFrame, least: float) -> DataFrame:
    """Links found in each block: ``id``, ``links`` to others, ``root`` (one that it is joined with)."""

    def compare(ids: np.ndarray, n: np.ndarray, part: np.ndarray, cells: np.ndarray, unit: np.ndarray, cell: int):
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in near_pairs(unit, least, part):
            # A pair that meets in several cells counts in the one with the smallest key.
            common = np.where((cells[a][:, :, None] == cells[b][:, None, :]).any(axis=2), cells[a], np.iinfo(np.int64).max)
            counted = common.min(axis=1, initial=np.iinfo(np.int64).max) == cell
            a, b = a[counted], b[counted]
            links += np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
            root = joined(root, a, b)
        linked = links > 0
        return ids[linked], links[linked].astype(np.int64), ids[root[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            found = [(np.empty(0, np.int64),) * 3]
            ids, n, part, cell = (table[c].to_numpy() for c in ("id", "n", "part", "cell"))
            cells = next(matrices(table["cells"]))[1]
            for rows, matrix in matrices(table["vector"]):
                unit, at = _unit(matrix), np.searchsorted(rows, bounds)
                for start, end in zip(at[:-1][np.diff(at) > 1].tolist(), at[1:][np.diff(at) > 1].tolist()):
                    own = rows[start:end]
                    found.append(compare(ids[own], n[own], part[own], cells[own], unit[start:end], cell[own[0]]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.record_batch(columns, ["id", "links", "root"])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "id long, links long, root long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, vector: str = "embedding") -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``least_cosine`` or more.

    Returns a row for each input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links)
    and ``kept`` (true for that one). Links are found with high probability,
    and none is below the limit. Equal vectors are compared once. A null
    label, and a vector that is null, zero or holds null or non-finite
    components, links with nothing. Rows that share a ``vec_id`` are one vector
    with the links of each.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    usable = F.col("label").isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0)
    plain = F.col(vector).cast("array<double>")
    key = F.when(usable, F.struct(F.xxhash64("label", plain).alias("x"), F.hash(plain, "label").alias("y")))
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"  # half the size, and exact
    stored = F.col(vector) if single else plain
    rows = scratch.put(vectors.select("vec_id", "label", stored.alias("vector"), key.alias("key")), "rows")
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = scratch.put(classes.withColumn("salt", F.xxhash64("label")), "classes")
    placed = scratch.put(_in_cells(classes.select("id", "n", "salt", "vector")), "cells")
    full = placed.groupBy("cell").count().where(F.col("count") > BLOCK)
    parts = full.select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    # The members of a full cell are dealt into parts, and each pair of parts is a block.
    # Few cells are full, so their sizes go to the rows, not the rows to them.
    placed = placed.join(F.broadcast(parts), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    with_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    block = F.when(F.col("parts") == 1, F.col("cell")).otherwise(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    )
    blocks = placed.select("*", with_part).withColumn("block", block).drop("parts", "other")
    found = scratch.put(_compared(blocks, least_cosine), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    groups = classes.select("key", "id", "n").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
