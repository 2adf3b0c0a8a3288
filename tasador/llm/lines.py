"""Removes runs of lines that stand earlier in the same or another document.

The shortest runs of lines with ``min_words`` words that start or end at a line
are windows, known by the hash of all their lines. A repeated run that long is
made up of windows, so none is missed. Windows that stood earlier are deleted,
and together make up whole runs. The smallest line hash of a window goes along
as its fingerprint; it selects nothing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm.scratch import Scratch

#: Words of a short line. Notices and licence lines have about as many or more; lines of one to three words
#: ("Yes.", "And then?") also recur by chance, so they go only inside a longer run.
SHORT_LINE = 4
WINDOWS = "doc_id long, fingerprint long, around long, first int, last int"


def line_windows(text: bytes, min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Each window's fingerprint, the hash of its lines, its first and its last line.

    Blank lines belong to the run they stand in but are no part of a hash.
    """
    lines = [(i, line, len(line.split())) for i, line in enumerate(text.split(b"\n")) if line.strip()]
    hashes = [xxhash.xxh3_64_intdigest(line) - (1 << 63) for _, line, _ in lines]
    until = [0, *accumulate(words for _, _, words in lines)]  # words before each line
    spans = set()
    for i in range(len(lines)):
        end = bisect_left(until, until[i] + min_words)  # the shortest run that starts here
        if end <= len(lines):
            spans.add((i, end))
        start = bisect_right(until, until[i + 1] - min_words) - 1  # and the one that ends here
        if start >= 0:
            spans.add((start, i + 1))
    for start, end in spans:
        around = hashes[start]
        if end > start + 1:
            around = xxhash.xxh3_64_intdigest(b"\n".join(line for _, line, _ in lines[start:end])) - (1 << 63)
        yield min(hashes[start:end]), around, lines[start][0], lines[end - 1][0]


def _windows(docs: DataFrame, min_words: int, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *window)
                for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"])
                for window in line_windows(value.as_py() or b"", min_words)
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                ["doc_id", "fingerprint", "around", "first", "last"],
            )

    return docs.select("doc_id", F.col(text).cast("binary").alias("text")).mapInArrow(run, WINDOWS)


def without_lines(text: str, runs: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The text without the given runs of lines, the lines removed, and the separate runs of them."""
    lines, keep, spans, at = text.split("\n"), [], 0, 0
    for first, last in sorted(runs):
        if first > at or not spans:
            keep += lines[at:first]
            spans += 1
        at = max(at, last + 1)
    keep += lines[at:]
    return "\n".join(keep), len(lines) - len(keep), spans


def dedup_lines(docs: DataFrame, min_words: int = SHORT_LINE, text: str = "text") -> DataFrame:
    """``docs`` without the runs of lines, ``min_words`` words or longer, that also stand earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one. All columns stay; ``lines_removed`` and ``runs_removed`` follow
    (existing columns of these names are replaced). The earliest copy stays,
    as do shorter runs. Rows with the same ``doc_id`` are copies of one
    document and keep the same lines. A null text stays null.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    docs = docs.drop("lines_removed", "runs_removed")
    windows = scratch.put(_windows(docs, min_words, text), "windows")
    place = F.struct("doc_id", "first")
    earliest = windows.groupBy("fingerprint", "around").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
    # Both joins are shuffled at any size: what they add grows with the documents.
    repeated = windows.join(earliest.where("n > 1").hint("merge"), ["fingerprint", "around"]).where(place > F.col("earliest"))
    runs = repeated.select("doc_id", F.struct("first", "last").alias("run")).groupBy("doc_id")
    runs = scratch.put(runs.agg(F.collect_set("run").alias("runs_removed")), "runs")  # at most one for each line of a document
    changed = docs.join(runs.hint("merge"), "doc_id", "left").select(*(docs[c] for c in docs.columns), "runs_removed")
    at = docs.columns.index(text)
    names = [*docs.columns, "lines_removed", "runs_removed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, spans = [], [], []
            for value, runs in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                result = (value.as_py(), 0, 0)
                if runs.is_valid and value.is_valid:
                    result = without_lines(value.as_py(), [(r["first"], r["last"]) for r in runs.as_py()])
                for column, item in zip((texts, removed, spans), result):
                    column.append(item)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(removed, pa.int32()), pa.array(spans, pa.int32())], names)

    counts = [T.StructField(name, T.IntegerType()) for name in names[-2:]]
    schema = T.StructType([*docs.schema.fields, *counts])
    return changed.mapInArrow(run, schema)
