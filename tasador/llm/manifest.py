"""A manifest of a dataset: a tree of hashes with a proof for each document.

Documents are the leaves of one tree for each group (such as a language), and
the roots of these trees are the leaves of the last one. Eight consecutive
nodes have one parent, so whoever holds the root can check a single document
with the few digests beside its path.

Leaves are dealt out in blocks that are whole subtrees. Each block first gives
its top node only. The few nodes above the blocks are hashed level by level as
ordinary aggregations, and the digests beside the path of each block come back
to it. There, leaves and outer digests meet, and the block finishes its own
levels, the proofs of its leaves, and the way up to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.llm.ranks import numbered
from tasador.llm.scratch import Scratch

#: A node has so many children; the last one of a level may have fewer.
CHILDREN = 8
#: Levels of a block: 8**4 leaves are one group of rows.
BLOCK_LEVELS = 4
RECORD = ("doc_id", "source", "lang", "n_chars", "text")

Path = list[tuple[str, str]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(values: Sequence[Column]) -> Column:
    """Hash of a row: each value's bytes after their number and a colon, or a dash for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def levels_above(nodes: int) -> int:
    """How often ``nodes`` nodes must be joined until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def block_nodes(leaves: list[str], in_tree: int, block_levels: int) -> list[list[str]]:
    """The digests of a block level by level, its leaves first and its top node last."""
    levels = [leaves]
    for _ in range(min(block_levels, levels_above(in_tree))):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return levels


def paths(levels: list[list[str]], outer: Path) -> list[Path]:
    """For each leaf, the digests left and right of its path on each level, up to the root."""
    above = [outer]
    for nodes in reversed(levels[:-1]):
        here = []
        for i in range(len(nodes)):
            run = i - i % CHILDREN
            beside = ("".join(nodes[run:i]), "".join(nodes[i + 1 : run + CHILDREN]))
            here.append([beside, *above[i // CHILDREN]])
        above = here
    return above


def fold(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and the digests beside its path."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def merkle_manifest(
    docs: DataFrame,
    group: str = "lang",
    record: Sequence[str] = RECORD,
    received: Mapping[str, str] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a received copy of it fits them.

    ``record`` are the columns that make up a leaf, the first of them the
    document's id. ``received`` names, for some of them, the columns that hold
    the values to check; without it the documents check themselves. Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its group's tree), ``root``,
    ``proof_sha256`` (hash of all digests beside its path), ``folded_root``
    (from the received values and the proof) and ``verified``.

    Groups go in bytewise order, null first; leaves by id, then by digest, so
    repeated rows are leaves of their own and don't depend on the order of
    rows. Nulls and empty texts have different digests. A single document is
    its group's root. An empty table gives an empty result. Groups are few
    enough to be numbered in one task; their sizes don't matter.
    """
    received = received or {}
    scratch = Scratch(docs.sparkSession, "manifest")
    key = F.col(record[0])
    leaf = record_digest([F.col(c) for c in record])
    changed = F.lit(False)
    for own, copy in received.items():
        changed |= ~F.col(own).eqNullSafe(F.col(copy))
    copy = F.when(changed, record_digest([F.col(received.get(c, c)) for c in record]))
    leaves = docs.select(key.cast("long").alias("doc_id"), F.col(group).alias("kind"), leaf.alias("leaf"), copy.alias("copy"))
    rows = numbered(leaves, ["kind", "doc_id", "leaf", "copy"], scratch, "leaves")
    trees = rows.groupBy("kind").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    trees = scratch.put(trees.select("*", (F.row_number().over(Window.orderBy("first")) - 1).alias("tree")), "trees")
    size, many = trees.agg(F.max("n"), F.count("*")).first()

    block_size = CHILDREN**block_levels
    place = F.col("row") - F.col("first")
    leaves = rows.alias("r").join(trees.alias("t"), F.col("r.kind").eqNullSafe(F.col("t.kind")))
    leaves = leaves.select("doc_id", "leaf", "copy", "tree", "n", place.alias("place"), F.floor(place / block_size).alias("block"))

    def top(frame: pd.DataFrame) -> pd.DataFrame:
        ordered = frame.sort_values("place")
        nodes = block_nodes(ordered["leaf"].tolist(), int(frame["n"].iloc[0]), block_levels)
        return frame[["tree", "block", "n"]].iloc[:1].assign(digest=nodes[-1][0])

    tops = leaves.select("tree", "block", "n", "place", "leaf").groupBy("tree", "block")
    tops = tops.applyInPandas(top, "tree int, block long, n long, digest string")
    tops = tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / block_size).alias("n"), "digest")
    outer = outer_paths(scratch.put(tops, "tops"), -(-(size or 0) // block_size), many, scratch)

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        nodes = block_nodes(block["leaf"].tolist(), int(block["n"].iloc[0]), block_levels)
        around = paths(nodes, list(zip(above["left"].iloc[0], above["right"].iloc[0])))
        shown = block["copy"].where(block["copy"].notna(), block["leaf"])
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["leaf"],
                "subroot": above["subroot"].iloc[0],
                "root": above["root"].iloc[0],
                "proof_sha256": [digest("".join(left + right for left, right in path)) for path in around],
                "folded_root": [fold(one, path) for one, path in zip(shown, around)],
            }
        )

    proofs = leaves.groupBy("tree", "block").cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block"))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return proofs.applyInPandas(finish, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def outer_paths(nodes: DataFrame, size: int, trees: int, scratch: Scratch) -> DataFrame:
    """The digests beside the way from each node to the root of all trees.

    ``nodes`` has ``tree`` (from 0), ``place`` in it, ``n`` nodes of the tree,
    and ``digest``; the largest of the ``trees`` trees has ``size`` nodes.
    Returns ``tree``, ``place``, ``left`` and ``right`` (one text for each
    level), ``subroot`` and ``root``.
    """
    steps = []

    def join_up(nodes: DataFrame, levels: int) -> DataFrame:
        for _ in range(levels):
            members = F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("members")
            runs = nodes.groupBy("tree", "n", F.floor(F.col("place") / CHILDREN).alias("parent")).agg(members)
            done = F.col("n") == 1  # a tree that has come down to its root waits for the others
            joined = F.when(done, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join("members.digest", ""), 256))
            runs = scratch.put(runs.select("tree", "n", "parent", "members", joined.alias("digest")), f"level-{len(steps)}")
            steps.append(runs)
            nodes = runs.select("tree", F.col("parent").alias("place"), F.ceil(F.col("n") / CHILDREN).alias("n"), "digest")
        return nodes

    def way_down(above: DataFrame, runs: list[DataFrame]) -> DataFrame:
        for run in reversed(runs):
            each = run.select("tree", "n", "parent", "members.digest", F.posexplode("members").alias("at", "node"))
            left = F.array_join(F.slice("digest", 1, F.col("at")), "")
            right = F.array_join(F.slice("digest", F.col("at") + 2, CHILDREN), "")
            joined = each.join(above.withColumnRenamed("place", "parent"), ["tree", "parent"])
            sides = [
                F.when(F.col("n") == 1, F.col(name)).otherwise(F.concat(F.array(beside), F.col(name))).alias(name)
                for name, beside in (("left", left), ("right", right))
            ]
            above = joined.select("tree", F.col("node.place").alias("place"), *sides, "subroot", "root")
        return above

    subroots = join_up(nodes, levels_above(size))
    own = len(steps)
    tops = subroots.select(F.lit(-1).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(trees).cast("long").alias("n"), "digest")
    root = join_up(tops, levels_above(trees))
    none = F.array().cast("array<string>")
    start = root.select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    over = way_down(start, steps[own:]).select(F.col("place").alias("tree"), "left", "right", "root")
    begin = subroots.select("tree", "place", F.col("digest").alias("subroot")).join(over, "tree")
    return way_down(begin.select("tree", "place", "left", "right", "subroot", "root"), steps[:own])
