"""A compact n-gram trie: sorted levels with pointers to children, in one memory-mapped file."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

ONE = np.uint64(1)


class Packed:
    """Unsigned numbers of ``width`` bits each, without gaps."""

    def __init__(self, words: np.ndarray, width: int):
        self.words, self.width = words, width

    @classmethod
    def encode(cls, values: np.ndarray, width: int) -> "Packed":
        words = np.zeros((len(values) * width >> 6) + 2, np.uint64)
        bit = np.arange(len(values)) * width
        word, at = bit >> 6, (bit & 63).astype(np.uint64)
        np.bitwise_or.at(words, word, values << at)
        np.bitwise_or.at(words, word + 1, (values >> ONE) >> (np.uint64(63) - at))
        return cls(words, width)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit = places * self.width
        word, at = bit >> 6, (bit & 63).astype(np.uint64)
        both = (self.words[word] >> at) | ((self.words[word + 1] << ONE) << (np.uint64(63) - at))
        return both & np.uint64((1 << self.width) - 1)


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The position of the set bit with each rank (from 0) in each 64-bit word."""
    position, left = np.zeros(len(words), np.uint64), ranks.astype(np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        part = (words >> position) & np.uint64((1 << width) - 1)
        count = np.bitwise_count(part).astype(np.int64)
        beyond = left >= count
        left -= np.where(beyond, count, 0)
        position += np.where(beyond, np.uint64(width), np.uint64(0))
    return position.astype(np.int64)


class EliasFano:
    """Numbers below 2**63 that never fall: low bits packed, high bits as distances in unary code."""

    def __init__(self, low: Packed, high: np.ndarray, ones: np.ndarray):
        self.low, self.high, self.ones = low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        size, top = len(values), int(values[-1]) if len(values) else 0
        shift = max(0, top.bit_length() - max(1, size).bit_length())
        bits = (values >> np.uint64(shift)).astype(np.int64) + np.arange(size)
        high = np.zeros(((top >> shift) + size >> 6) + 1, np.uint64)
        np.bitwise_or.at(high, bits >> 6, ONE << (bits & 63).astype(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high).astype(np.int64))])
        return cls(Packed.encode(values & np.uint64((1 << shift) - 1), shift), high, ones)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, places, "right") - 1
        bit = 64 * word + _select(self.high[word], places - self.ones[word])
        return ((bit - places).astype(np.uint64) << np.uint64(self.low.width)) | self.low[places]


def successors(numbers: Packed | EliasFano, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each value, the first place from ``start`` on (before ``end``, or else ``end``) whose number isn't below it."""
    start, end = start.copy(), end.copy()
    open_ = np.flatnonzero(start < end)
    while len(open_):
        middle = (start[open_] + end[open_]) >> 1
        less = numbers[middle] < values[open_]
        start[open_[less]] = middle[less] + 1
        end[open_[~less]] = middle[~less]
        open_ = open_[start[open_] < end[open_]]
    return start


class Trie:
    """Entries level by level, each with a quantised value and pointers to its children.

    The entries of the first level are any rising numbers. Those of a lower
    level are told apart by numbers that only rise among the children of one
    entry; the pointers to where these children begin rise over the whole level.
    """

    STEP = 1 / 2048

    def __init__(self, roots: np.ndarray, values: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``levels`` hold each entry's parent (its place in the level above), number and value, in order."""
        self._file = tempfile.TemporaryFile()  # has no name, so nothing of it stays
        kept = [(EliasFano.encode(roots), None, self._quantised(values, np.int32))]
        size = len(roots)
        for parents, numbers, values in levels:
            pointers = np.searchsorted(parents, np.arange(size + 1)).astype(np.uint64)
            width = int(numbers.max()).bit_length() if len(numbers) else 0
            kept.append((Packed.encode(numbers.astype(np.uint64), width), EliasFano.encode(pointers), self._quantised(values, np.int16)))
            size = len(numbers)
        arrays = self._mapped([x for numbers, pointers, values in kept for x in (*self._parts(numbers), *self._parts(pointers), values)])
        take = iter(arrays)
        self.levels = [(self._rebuilt(n, take), self._rebuilt(p, take), next(take)) for n, p, _ in kept]
        self.size = len(roots)

    def _quantised(self, values: np.ndarray, kind: type) -> np.ndarray:
        return np.rint(values / self.STEP).astype(kind)

    @staticmethod
    def _parts(coded: Packed | EliasFano | None) -> list[np.ndarray]:
        if coded is None:
            return []
        return [coded.words] if isinstance(coded, Packed) else [coded.low.words, coded.high, coded.ones]

    @staticmethod
    def _rebuilt(coded: Packed | EliasFano | None, arrays) -> Packed | EliasFano | None:
        if coded is None:
            return None
        if isinstance(coded, Packed):
            return Packed(next(arrays), coded.width)
        return EliasFano(Packed(next(arrays), coded.low.width), next(arrays), next(arrays))

    def _mapped(self, arrays: list[np.ndarray]) -> list[np.ndarray]:
        places = []
        for array in arrays:
            places.append(self._file.tell())
            self._file.write(array.tobytes() + bytes(-array.nbytes % 8))
        self._file.write(bytes(8))
        self._file.flush()
        mapped = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        self._file.close()
        return [np.frombuffer(mapped, a.dtype, len(a), at) for a, at in zip(arrays, places)]

    def find(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (-1 if there is none) and value of each first-level entry."""
        return self._found(0, roots, np.zeros(len(roots), np.int64), np.full(len(roots), self.size))

    def below(self, level: int, parents: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the child with each number under each parent, which may be -1."""
        pointers = self.levels[level][1]
        there = np.maximum(parents, 0)
        if not self.size or not len(there):
            return np.full(len(parents), -1), np.zeros(len(parents))
        start, end = pointers[there].astype(np.int64), pointers[there + 1].astype(np.int64)
        return self._found(level, numbers.astype(np.uint64), start, np.where(parents < 0, start, end))

    def _found(self, level: int, numbers: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coded, _, values = self.levels[level]
        at = successors(coded, numbers, start, end)
        inside = np.flatnonzero(at < end)
        inside = inside[coded[at[inside]] == numbers[inside]]
        place, value = np.full(len(numbers), -1), np.zeros(len(numbers))
        place[inside], value[inside] = at[inside], values[at[inside]] * self.STEP
        return place, value
