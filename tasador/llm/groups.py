"""Arrow batches in other portions: whole groups of sorted rows, or texts of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold all rows of each of their groups, and where the groups start and end.

    ``batches`` are sorted by ``key``, a ``long`` without nulls; a group that
    goes on in the next batch is held back until it is whole.
    """
    rest: list[pa.RecordBatch] = []

    def told(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        keys = table[key].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if rest and rest[-1][key][-1].as_py() != keys[0]:
            yield told(rest)
            rest = []
        if last:
            yield told([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield told(rest)


def matrices(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column without nulls as a matrix for each length: (row numbers, matrix)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def portions(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of the column ``text``, or of one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy())
        cuts = (np.flatnonzero(np.diff(sizes // size)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
