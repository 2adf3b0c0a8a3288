"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

The anchors are the code words of the binary Hamming code over 63 bits, which
leaves no point further than one bit from an anchor, times the free 64th bit.
Two fingerprints at most ``t`` bits apart have a point midway, at most
``ceil(t / 2)`` bits from both. So each fingerprint is sent to every anchor
that covers a point within ``ceil(t / 2)`` bits of it, and near pairs always
meet at an anchor. Only fingerprints a few bits apart reach the same anchor:
at most 2,081 different ones for ``t`` up to 2, however often texts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.groups import whole_groups
from tasador.llm.scratch import Scratch

SEED = 42
ONE = np.uint64(1)
#: Mask j holds the bits whose position, counted from 1, has binary digit j set.
PARITY = [np.uint64(sum(1 << (p - 1) for p in range(1, 64) if p >> j & 1)) for j in range(6)]


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half the shingle hashes of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``doc_id`` and the ``fp`` of each text: A-Z lower-cased, words split at ASCII white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col(text).cast("binary").alias("text")).mapInArrow(run, "doc_id long, fp long")


def covering_anchor(points: np.ndarray) -> np.ndarray:
    """The anchor at most one bit from each point."""
    syndrome = np.zeros(points.shape, np.uint64)
    for j, mask in enumerate(PARITY):
        syndrome |= (np.bitwise_count(points & mask).astype(np.uint64) & ONE) << np.uint64(j)
    flip = np.where(syndrome > 0, ONE << (np.maximum(syndrome, ONE) - ONE), np.uint64(0))
    return points ^ flip


def ball(radius: int) -> np.ndarray:
    """All 64-bit patterns with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)], np.uint64)


def at_anchors(fps: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint and anchor that it is sent to: ``anchor``, ``fp``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = ball(-(-max_bits // 2))
        block = max(1, 2_000_000 // len(near))
        for batch in batches:
            values = batch["fp"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for at in range(0, len(values), block):
                part = values[at : at + block]
                anchors = np.sort(covering_anchor(part[:, None] ^ near), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                yield pa.record_batch(
                    [pa.array(anchors[new].view(np.int64)), pa.array(np.repeat(part, new.sum(axis=1)).view(np.int64))],
                    ["anchor", "fp"],
                )

    return fps.select("fp").mapInArrow(run, "anchor long, fp long")


def _chains(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the first point of those that links of ``max_bits`` join it with."""
    first = np.arange(len(points))
    todo = np.ones(len(points), bool)
    for start in range(len(points)):
        if not todo[start]:
            continue
        todo[start], front = False, [start]
        while front:
            at = front.pop()
            near = np.flatnonzero(todo & (np.bitwise_count(points ^ points[at]) <= max_bits))
            todo[near] = False
            first[near] = start
            front += near.tolist()
    return first


def link_at_anchors(sent: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join the fingerprints at each anchor as all their near pairs do.

    A group gives fewer links than it has members, not one for each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "anchor"):
            fps = table["fp"].to_numpy()
            a, b = [fps[:0]], [fps[:0]]
            many = np.flatnonzero(np.diff(bounds) > 1)
            for start, end in zip(bounds[many].tolist(), bounds[many + 1].tolist()):
                points = fps[start:end]
                first = _chains(points.view(np.uint64), max_bits)
                linked = first != np.arange(len(points))
                a.append(points[linked])
                b.append(points[first[linked]])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns a row for each input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of its group. Null,
    empty and blank texts have fingerprint zero, which links like any other.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.put(fingerprints(docs, shingle, text), "fingerprints")
    distinct = scratch.put(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    links = link_at_anchors(at_anchors(distinct, max_bits), max_bits)
    roots = connected_components(links, scratch).select(F.col("node").alias("fp"), "root")
    joined = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = scratch.put(joined.join(smallest, "root").select("fp", "component_id"), "groups")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(groups, "fp").select("doc_id", digits, "component_id")
