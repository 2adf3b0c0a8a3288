"""Packs documents into token sequences of one length with little room left over.

Documents become token ids that end in an end mark; those longer than a
sequence are cut. Groups of pieces of a bounded size are packed side by side:
best fit first, then a local search that exchanges or moves pieces between
underfull sequences. Each step of it raises the sum of squared fills, until
the emptiest sequences have nothing left. The emptiest sequences of all
groups are opened again and packed together, round by round, down to one group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.groups import portions
from tasador.llm.scratch import Scratch
from tasador.llm.tokens import WORD_TOKENIZER, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_SEQUENCES = 1024
#: Texts are encoded together, up to about so many bytes at a time.
BATCH_BYTES = 4 << 20
#: One in so many sequences of a group, the emptiest, may be opened again.
REOPENED = 32


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 1, text: str = "text") -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut every ``capacity`` ids.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (ids before it), ``length``
    and ``ids_crc32`` of its little-endian 32-bit ids. A null text counts as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in portions(batches, "text", BATCH_BYTES):
            rows, (ids, ends) = [], encoder.encode(batch["text"])
            for doc, first, last in zip(batch["doc_id"].to_pylist(), ends.tolist(), ends[1:].tolist()):
                own = ids[first:last].tobytes() + end
                for i, at in enumerate(range(0, len(own), 4 * capacity)):
                    part = own[at : at + 4 * capacity]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest piece first, each into the fullest bin that still has room for it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    bins: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[target].append(piece)
        else:
            room, target = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the emptiest bins into the room that the others have.

    A piece of the emptiest bin moves where it fits, or takes the place of one
    or two shorter pieces of another bin, which come back in exchange. Every
    step moves weight from an emptier to a fuller bin, so the squared fill
    rises and the search ends. It stops at the fewest bins that can hold all,
    or after a pass over all bins that changed nothing.
    """
    fewest = -(-int(lengths.sum()) // capacity)
    fill = np.array([lengths[b].sum() for b in bins])
    given = {b: _exchangeable(lengths[bins[b]]) for b in range(len(bins)) if fill[b] < capacity}
    live, changed = len(bins), True
    while changed and live > fewest:
        changed = False
        for source in sorted(given, key=fill.__getitem__):
            if live <= fewest:
                break
            while bins[source] and (step := _best_step(source, given, lengths[bins[source]], fill, capacity)):
                size, other, returned = step
                moved = [next(p for p in bins[source] if lengths[p] == size)]
                back = _pieces_of(returned, bins[other], lengths)
                bins[source] = [p for p in bins[source] if p not in moved] + back
                bins[other] = [p for p in bins[other] if p not in back] + moved
                fill[source] -= size - returned
                fill[other] += size - returned
                for b in (source, other):
                    given.pop(b)
                    if 0 < fill[b] < capacity:
                        given[b] = _exchangeable(lengths[bins[b]])
                changed = True
            live -= not bins[source]
    return [b for b in bins if b]


def _exchangeable(sizes: np.ndarray) -> np.ndarray:
    """What a bin can give back: nothing, one piece, or two."""
    each, counts = np.unique(sizes, return_counts=True)
    pairs = np.add.outer(each, each)[np.triu_indices(len(each), 1)]
    return np.unique(np.concatenate([[0], each, pairs, 2 * each[counts > 1]]))


def _pieces_of(total: int, members: list[int], lengths: np.ndarray) -> list[int]:
    """No, one or two members whose lengths add up to ``total``."""
    if not total:
        return []
    seen: dict[int, int] = {}
    for piece in members:
        size = int(lengths[piece])
        if size == total:
            return [piece]
        if total - size in seen:
            return [seen[total - size], piece]
        seen[size] = piece
    raise ValueError(f"no pieces of {total}")


def _best_step(
    source: int, given: dict[int, np.ndarray], sizes: np.ndarray, fill: np.ndarray, capacity: int
) -> tuple[int, int, int] | None:
    """The move or exchange that takes the most out of ``source``: its piece's size, the other bin, what comes back."""
    others = [b for b in given if fill[b] >= fill[source] and b != source]
    if not others:
        return None
    returned = np.concatenate([given[b] for b in others])
    owner = np.repeat(others, [len(given[b]) for b in others])
    room = capacity - fill[owner]
    best, most = None, 0
    for size in np.unique(sizes)[::-1].tolist():
        if size <= most:
            break
        gain = np.where(size - returned <= room, size - returned, 0)
        at = int(gain.argmax())
        if gain[at] > most:
            best, most = (size, int(owner[at]), int(returned[at])), int(gain[at])
    return best


def pack_pieces(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """``pieces`` (with ``length`` up to ``capacity``) with a ``sequence_id`` and the ``offset`` in it.

    Sequences have no gaps; their ids are any numbers. Repeated rows are
    packed one by one. An empty table gives an empty one.
    """
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, offset long, open boolean"
    columns = [*pieces.columns, "sequence_id", "offset"]

    def packer(level: int, groups: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda frame: pack(frame, level, groups)

    def pack(frame: pd.DataFrame, level: int, groups: int) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        fill = np.array([lengths[b].sum() for b in bins])
        again = np.zeros(len(bins), bool)
        if groups > 1:
            again[np.argsort(fill, kind="stable")[: 1 + len(bins) // REOPENED]] = True
            again &= fill < capacity
        first = (level << 56) + (int(frame["part"].iloc[0]) << 20)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        ordered = lengths[order]
        before = np.cumsum(ordered) - ordered
        out = frame.drop(columns="part").iloc[order]
        return out.assign(
            sequence_id=first + np.repeat(np.arange(len(bins)), sizes),
            offset=before - np.repeat(before[np.cumsum(sizes) - sizes], sizes),
            open=np.repeat(again, sizes),
        )

    done, level, left = [], 0, pieces
    while True:
        tokens = left.agg(F.sum("length")).first()[0] or 0
        groups = max(1, round(tokens / (capacity * GROUP_SEQUENCES)))
        part = F.pmod(F.xxhash64(F.lit(level), "doc_id", "piece", "start"), F.lit(groups)).alias("part")
        packed = left.select(*pieces.columns, part).groupBy("part").applyInPandas(packer(level, groups), schema)
        packed = scratch.put(packed, f"packed-{level}")
        done.append(packed.where("not open").select(columns))
        if groups == 1:
            break
        left, level = packed.where("open").select(pieces.columns), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 4096, text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and a text column; others are ignored. Returns a
    row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. An empty or null text is one
    piece that holds the end mark alone; repeated rows are packed each.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = token_pieces(docs, capacity, os.path.join(tokenizer_dir, WORD_TOKENIZER), text=text)
    return pack_pieces(scratch.put(pieces, "pieces"), capacity, scratch)
