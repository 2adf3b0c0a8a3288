"""Removes long byte strings that stand earlier, in any document.

Every string of ``length`` bytes has an anchor: the 32-byte string in it with
the smallest hash, which is the same wherever the string stands. Neighbouring
strings with one anchor make up a window. Windows meet by anchor:

1. A window that is whole at an earlier place too is removed at once. Each
   batch of documents settles its own copies before anything is shuffled.
2. Of the different windows that share an anchor, some strings may be equal.
   Their suffixes are sorted, and equal neighbours give the earlier copy.

An anchor with very many different windows is settled by hashes of the single
strings instead, which can be spread and aggregated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.groups import whole_groups
from tasador.llm.scratch import Scratch
from tasador.llm.suffixes import sort_suffixes

ANCHOR = 32
CHUNK_BYTES = 4_000_000
BATCH_BYTES = 64_000_000
SHARD_BYTES = 48_000_000
#: Windows that one task may sort for an anchor.
SORTED_WINDOWS = 20_000
MIXER = np.uint64(0x9E3779B97F4A7C15)


def windows(text: bytes, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of documents that lie in a row in ``text`` and end at ``ends``.

    Returns each window's document, first and last string start, and the
    64-bit hash of its anchor. ``anchor`` is a power of two below ``length``.
    """
    nothing = np.empty(0, np.int64)
    if len(text) < length:
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    hashes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * MIXER
    width = 1
    while width < anchor:  # of twice as many bytes each time
        hashes = hashes[:-width] * np.uint64(2 * width + 0xD6E8FEB86659FD93) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    bits = np.uint64(len(text).bit_length())
    least = (((hashes * MIXER) >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64)  # ties: the first
    span, width = length - anchor + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), sizes)[: len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + length <= ends[doc])
    if not len(starts):
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    new = np.append(True, (at[starts[1:]] != at[starts[:-1]]) | (doc[starts[1:]] != doc[starts[:-1]]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return doc[starts[first]], starts[first], starts[last], hashes[at[starts[first]]]


def later_copies(window: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where the same window stands at an earlier place."""
    order = np.lexsort((start, doc_id, window))
    w, d, s = window[order], doc_id[order], start[order]
    group = np.flatnonzero(np.append(True, w[1:] != w[:-1]))
    of = np.repeat(group, np.diff(np.append(group, len(w))))
    later = np.empty(len(w), bool)
    later[order] = (d != d[of]) | (s != s[of])
    return later


FIELDS = {"anchor": np.uint32, "window": np.uint64, "doc_id": np.int64, "start": np.int32, "end": np.int32}
SPANS = "doc_id long, start int, end int, anchor long"


def _dealt(texts: DataFrame, shards: int, length: int, anchor: int) -> DataFrame:
    """The windows of each batch by anchor, packed in a row for each shard; ``later`` marks settled copies."""

    def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_id, start, end, hashes, window = (np.concatenate(x) for x in zip(*parts))
        later = later_copies(window, doc_id, start)
        shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        order = np.argsort(shard, kind="stable")
        at = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
        columns = {"anchor": hashes, "window": window, "doc_id": doc_id, "start": start, "end": end}
        rows: dict[str, list] = {name: [] for name in ("shard", *FIELDS, "later")}
        for s in np.flatnonzero(np.diff(at)).tolist():
            own = order[at[s] : at[s + 1]]
            rows["shard"].append(s)
            rows["later"].append(later[own].tobytes())
            for name, kind in FIELDS.items():
                rows[name].append(columns[name][own].astype(kind).tobytes())
        kinds = [pa.int32()] + [pa.binary()] * 6
        return pa.record_batch([pa.array(c, k) for c, k in zip(rows.values(), kinds)], list(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        ids, texts, size, parts, held = [], [], 0, [], 0

        def cut() -> None:
            ends = np.cumsum([len(t) for t in texts])
            text = b"".join(texts)
            doc, start, last, hashes = windows(text, ends, length, anchor)
            view = memoryview(text)
            whole = np.array([digest(view[a:b]) for a, b in zip(start.tolist(), (last + length).tolist())], np.uint64)
            begins = (ends - [len(t) for t in texts])[doc]
            parts.append((np.array(ids, np.int64)[doc], start - begins, last + length - begins, hashes, whole))

        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc)
                texts.append(value.as_py() or b"")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    cut()
                    ids, texts, size, held = [], [], 0, held + size
                if held >= BATCH_BYTES:
                    yield packed(parts)
                    parts, held = [], 0
        if texts:
            cut()
        if parts:
            yield packed(parts)

    schema = "shard int, anchor binary, window binary, doc_id binary, start binary, end binary, later binary"
    return texts.mapInArrow(run, schema)


def _settled(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of later copies (null anchor), and first copies that share an anchor with other windows."""
    anchor, window, doc_id, start, end = (
        np.concatenate([np.frombuffer(x, kind) for x in frame[name]]) for name, kind in FIELDS.items()
    )
    later = np.concatenate([np.frombuffer(x, bool) for x in frame["later"]])
    open_ = np.flatnonzero(~later)
    later = later.copy()
    later[open_] = later_copies(window[open_], doc_id[open_], start[open_])
    first = np.flatnonzero(~later)
    _, of, n = np.unique(anchor[first], return_inverse=True, return_counts=True)
    shared = first[n[of] > 1]
    rows = np.concatenate([np.flatnonzero(later), shared])
    key = (np.int64(frame["shard"].iloc[0]) << 32) + anchor[shared].astype(np.int64)
    known = pd.array(np.concatenate([np.zeros(int(later.sum()), np.int64), key]), "Int64")
    known[: int(later.sum())] = pd.NA
    return pd.DataFrame({"doc_id": doc_id[rows], "start": start[rows], "end": end[rows], "anchor": known})


def _cut_out(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of windows: ``anchor``, ``doc_id``, ``start``, ``bytes``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"]):
                text = text.as_py() or b""
                rows += [(p["anchor"], doc, p["start"], text[p["start"] : p["end"]]) for p in places.as_py()]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)]
            yield pa.record_batch(columns, ["anchor", "doc_id", "start", "bytes"])

    schema = "anchor long, doc_id long, start int, bytes binary"
    return texts.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(run, schema)


def _sorted_out(cut: DataFrame, length: int) -> DataFrame:
    """Spans of strings in windows that an earlier window with the same anchor holds too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "anchor"):
            pieces = table["bytes"].to_pylist()
            sizes = np.array([len(p) for p in pieces])
            count = np.maximum(sizes - length + 1, 0)
            of = np.repeat(np.arange(len(pieces)), count)
            inside = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            order, same = sort_suffixes(b"".join(pieces), (np.cumsum(sizes) - sizes)[of] + inside, length)
            group = np.empty(len(order), np.int64)
            group[order] = np.cumsum(~same)
            doc_id, start = table["doc_id"].to_numpy()[of], table["start"].to_numpy()[of] + inside
            yield _spans(doc_id, start, later_copies(group, doc_id, start), length)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def _spans(doc_id: np.ndarray, start: np.ndarray, later: np.ndarray, length: int) -> pa.RecordBatch:
    """Removed strings, neighbours joined to one span."""
    doc_id, start = doc_id[later], start[later].astype(np.int32)
    new = np.append(True, (start[1:] != start[:-1] + 1) | (doc_id[1:] != doc_id[:-1]))[: len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    columns = [pa.array(doc_id[first]), pa.array(start[first]), pa.array(start[last] + np.int32(length)), pa.nulls(len(first), pa.int64())]
    return pa.record_batch(columns, ["doc_id", "start", "end", "anchor"])


def _by_single_strings(cut: DataFrame, length: int) -> DataFrame:
    """The same spans as :func:`_sorted_out`, from a 128-bit hash of each string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (xxhash.xxh3_128_digest(piece[i : i + length]), doc, start + i)
                for doc, start, piece in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "bytes")))
                for i in range(len(piece) - length + 1)
            ]
            kinds = (pa.binary(), pa.int64(), pa.int32())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 3, kinds)]
            yield pa.record_batch(columns, ["string", "doc_id", "start"])

    strings = cut.mapInArrow(run, "string binary, doc_id long, start int")
    place = F.struct("doc_id", "start")
    earliest = strings.groupBy("string").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(earliest, "string").where(place > F.col("earliest"))
    return later.select("doc_id", "start", (F.col("start") + length).alias("end"), F.lit(None).cast("long").alias("anchor"))


def _kept(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """What remains of each text, as figures and a digest."""
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, kept, at, n, open_ = text.as_py() or b"", [], 0, 0, -1
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    n += start > open_
                    kept.append(text[at:start])
                    at = open_ = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(run, schema)


def remove_repeated_strings(docs: DataFrame, length: int = 100, text: str = "text", anchor: int = ANCHOR) -> DataFrame:
    """Remove each byte of a text that a string of ``length`` bytes covers which also starts earlier.

    Texts count as UTF-8 bytes, null as empty. Earlier means in a document with
    a smaller ``doc_id``, or further up in the same one; copies may overlap,
    and all are judged on the texts as they were. Returns for each row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    runs), ``kept_sha256`` and ``kept``, the bytes that remain. Rows with the
    same ``doc_id`` count as one place and lose the same spans.
    """
    scratch = Scratch(docs.sparkSession, "substrings")
    texts = docs.select("doc_id", F.col(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _dealt(texts, max(1, round(size / SHARD_BYTES)), length, anchor)
    found = scratch.put(dealt.groupBy("shard").applyInPandas(_settled, SPANS), "found")
    shared = found.where("anchor is not null")
    crowded = shared.groupBy("anchor").count().where(F.col("count") > SORTED_WINDOWS).select("anchor")
    crowded = scratch.put(crowded, "crowded")
    cut = scratch.put(_cut_out(texts, shared), "cut")
    spans = found.where("anchor is null").union(_sorted_out(cut.join(crowded, "anchor", "left_anti"), length))
    return _kept(texts, spans.union(_by_single_strings(cut.join(crowded, "anchor", "left_semi"), length)))
