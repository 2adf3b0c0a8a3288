"""Finds stretches of text that repeat themselves, as in a loop of a few words.

A stretch of period p agrees with itself p words further on. So it is enough
to compare words p apart on a grid, and to ask for each hit how far the text
agrees to both sides. A grammar answers that: runs of one symbol and then pairs
of symbols are replaced by new symbols, again and again, until one is left.
Where a phrase begins depends on the two symbols around that place alone, so
equal texts have equal phrases, and a comparison climbs to long ones and comes
down again only where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.groups import portions

#: A run has this many words at least, and is this many times as long as its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts are searched together, up to about so many bytes at a time.
BATCH_BYTES = 4 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Level(NamedTuple):
    """Symbols and how they make up the phrases that are the next level's symbols."""

    symbols: np.ndarray
    phrase: np.ndarray  # of each symbol
    first: np.ndarray  # symbol of each phrase, and the end
    pairs: bool  # or else runs of one symbol


class Grammar:
    """A sequence as a grammar of runs and pairs.

    The first and the last symbol must stand nowhere else in the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        turn = 0
        while len(symbols) > 1:
            pairs, turn = turn % 2 == 1, turn + 1
            if pairs:
                left = self._side(symbols, turn)
                ways = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
                joined = max(ways, key=np.count_nonzero)
            else:
                joined = symbols[:-1] == symbols[1:]
            if not joined.any():
                continue
            begins = np.append(True, ~joined)
            first = np.flatnonzero(begins)
            lengths = np.diff(np.append(first, len(symbols)))
            more = lengths if not pairs else np.where(lengths == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
            names = pd.factorize((symbols[first].astype(np.int64) << 32) | more)[0]
            ends = np.append(first, len(symbols)).astype(np.int32)
            self.levels.append(Level(symbols, (np.cumsum(begins) - 1).astype(np.int32), ends, pairs))
            symbols = names.astype(np.int32)

    @staticmethod
    def _side(symbols: np.ndarray, turn: int) -> np.ndarray:
        """Deals symbols out to two sides, anew in each turn."""
        mixed = (symbols.astype(np.uint64) + np.uint64(turn << 32)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63) == 1

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols are equal from each place in ``one`` and its different place in ``other`` on."""
        a, b, rows = one.astype(np.int64), other.astype(np.int64), np.arange(len(one))
        apart = []  # on each level, the comparisons that have come to a difference there
        for level in self.levels:
            phrase_a, phrase_b = level.phrase[a], level.phrase[b]
            equal = level.symbols[a] == level.symbols[b]
            inside = (level.first[phrase_a] < a) | (level.first[phrase_b] < b)
            step = np.minimum(level.first[phrase_a + 1] - a, level.first[phrase_b + 1] - b) * (equal & inside)
            a, b = a + step, b + step
            equal = level.symbols[a] == level.symbols[b]
            apart.append((a[~equal], b[~equal], rows[~equal]))
            a, b, rows = level.phrase[a[equal]].astype(np.int64), level.phrase[b[equal]].astype(np.int64), rows[equal]
            if not len(rows):
                break
        a, b, rows = apart[-1]
        for level, (more_a, more_b, more_rows) in zip(reversed(self.levels[: len(apart) - 1]), reversed(apart[:-1])):
            # Different phrases may begin alike: pairs in one symbol, runs of one symbol as far as the shorter.
            start_a, start_b = level.first[a].astype(np.int64), level.first[b].astype(np.int64)
            equal = level.symbols[start_a] == level.symbols[start_b]
            step = equal * (1 if level.pairs else np.minimum(level.first[a + 1] - start_a, level.first[b + 1] - start_b))
            a = np.concatenate([start_a + step, more_a])
            b = np.concatenate([start_b + step, more_b])
            rows = np.concatenate([rows, more_rows])
        agreed = np.zeros(len(one), np.int64)
        agreed[rows] = a - one[rows]
        return agreed


def grid_hits(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may be: at least one for each run.

    ``symbols`` are texts of up to ``longest`` words, with a symbol of its own
    before, between and after them, which no run can cross.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // LEAST_PERIODS + 1):
        # All words of a run but those of its last period equal the one a period on, and the grid can't step over them.
        step = (LEAST_PERIODS - 1) * period
        hits = np.flatnonzero(symbols[:-period:step] == symbols[period::step]) * step
        places.append(hits)
        periods.append(np.full(len(hits), period))
    at, period = np.concatenate(places), np.concatenate(periods)
    # In the shortest run, six times one word, five words equal the next one; longer periods have more such words.
    around = LEAST_WORDS - 2
    equal = np.zeros(len(at), np.int64)
    for way in (1, -1):
        going = np.ones(len(at), bool)
        for step in range(1, around + 1):
            one = np.clip(at + way * step, 0, len(symbols) - 1)
            going &= symbols[one] == symbols[np.clip(at + way * step + period, 0, len(symbols) - 1)]
            equal += going
    return at[equal >= around], period[equal >= around]


def periodic_runs(symbols: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs at the given places, by start, then by period."""
    end = at + period + Grammar(symbols).agreement(at, at + period)
    start = at - Grammar(symbols[::-1]).agreement(len(symbols) - at, len(symbols) - at - period)
    runs = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[runs], end[runs], period[runs]
    # A run is found again by the multiples of its period; the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _search(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The result rows of some texts."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    some = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # text with outer white space has an empty word there
    ends = np.append(0, np.cumsum(some))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words.filter(pa.array(some))
    n = len(texts)
    # Each text stands after a border of its own, and one more border after the last text.
    first = ends[:-1] + np.arange(1, n + 1)
    codes = words.dictionary_encode()
    symbols = np.zeros(len(words) + n + 1, np.int32)
    borders = np.append(first - 1, len(symbols) - 1)
    inside = np.ones(len(symbols), bool)
    inside[borders] = False
    symbols[inside] = codes.indices.to_numpy()
    symbols[borders] = len(codes.dictionary) + np.arange(n + 1)

    at, period = grid_hits(symbols, int(np.diff(ends).max()))
    own = np.searchsorted(first, at, "right") - 1
    together = at + period < borders[own + 1]  # other hits are words of two texts
    at, period, own = at[together], period[together], own[together]
    hit = np.unique(own)  # only texts with a hit need a grammar
    start = end = own[:0]
    if len(hit):
        taken = np.repeat(np.isin(np.arange(n), hit), np.diff(borders))
        moved = np.cumsum(np.append(0, taken))
        start, end, period = periodic_runs(np.append(symbols[:-1][taken], symbols[-1]), moved[at], period)
        back = np.flatnonzero(taken)
        start, end = back[start], back[end - 1] + 1
        own = np.searchsorted(first, start, "right") - 1

    dropped = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped)[:-1][inside] == 0
    kept_ends = np.append(0, np.cumsum(kept))[ends]
    lists = pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept)))
    parts = [pa.array(x, pa.int64()) for x in (start - first[own], end - start, period)]
    offsets = pa.array(np.searchsorted(own, np.arange(n + 1)), pa.int32())
    runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    columns = [ids, pa.array(np.diff(ends), pa.int64()), runs, pc.binary_join(lists, " ")]
    return pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """All runs of repeated words of each document, and its text with each run cut to one period.

    A run is a stretch of words with a smallest period q that is at least four
    periods and six words long and can't be extended with this period. Returns
    ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by
    start, then period) and ``collapsed``: the words that no run holds after
    its first period, joined by single spaces. Words are split at ASCII white
    space. Null and blank texts have no words; repeated rows give repeated
    results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text", BATCH_BYTES):
            yield _search(part["doc_id"], part["text"])

    found = f"doc_id long, n_words long, runs {RUNS}, collapsed string"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, found)


def run_summary(found: DataFrame) -> DataFrame:
    """One line for each document out of :func:`find_periodic_runs`.

    The longest run (of equally long ones the first, then the one with the
    smaller period) with its number of periods in thousandths, and digests of
    all runs and of the collapsed text. Without a run the four numbers are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.withColumn("best", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.less")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.less div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
