"""Fingerprints that tell how far one text must be edited to become another.

A text's runs of three words are numbered by occurrence, so that repeats
count, and hashed. Each of 64 random orders of the hashes selects the smallest
two; they are put back in the order in which they stand in the text, and their
hash is one entry of the fingerprint. Two texts agree in an entry only if they
share both runs, in the same order, so moved passages lower the likeness as
edits do.

The 64 orders are one order that starts at 64 different points and wraps
around. One sorted list for each text then answers all of them. Everything is
built from Spark's own array functions and stays within a row: no shuffle, and
no Python process.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
ENTRIES = 64
CHOSEN = 2
#: A number holds a hash above so many bits and a place in the text, from 1, below.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
ENTRY_DIGITS = 4


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place)


def _hash_of(number: Column) -> Column:
    return F.shiftright(number, PLACE_BITS)


def _place_of(number: Column) -> Column:
    return number.bitwiseAND(F.lit(PLACES))


def _runs(words: Column, length: int) -> Column:
    """Hash and place of each run of words, sorted; a shorter text is one run."""
    last = F.greatest(F.size(words) - length, F.lit(0))

    def run(at: Column) -> Column:
        return _packed(F.xxhash64(F.slice(words, at + 1, length)), (at % PLACES + 1).cast("long"))

    return F.sort_array(F.transform(F.sequence(F.lit(0), last), run))


def _occurrences(runs: Column) -> Column:
    """The sorted runs with new hashes for the second, third, ... occurrence of one."""

    def begins(at: Column) -> Column:
        return (at == 0) | (_hash_of(runs[at]) != _hash_of(F.get(runs, at - 1)))

    def of_groups(starts: Column) -> Column:
        def occurrence(start: Column) -> Callable[[Column], Column]:
            again = lambda at: _packed(F.xxhash64(_hash_of(runs[at]), at - start), _place_of(runs[at]))
            return lambda at: F.when(at == start, runs[at]).otherwise(again(at))

        def numbered(start: Column, group: Column) -> Column:
            end = F.coalesce(F.get(starts, group + 1), F.size(runs)) - 1
            return F.transform(F.sequence(start, end), occurrence(start))

        return F.when(F.size(starts) == F.size(runs), runs).otherwise(F.flatten(F.transform(starts, numbered)))

    return _with(F.filter(F.sequence(F.lit(0), F.size(runs) - 1), begins), of_groups)


def _entries(items: Column, entries: int, chosen: int) -> Column:
    """For each starting point, the next ``chosen`` items in text order, as one hash in hexadecimal."""
    points = F.array(*(F.lit((i * (1 << 64) // entries - (1 << 63)) >> PLACE_BITS << PLACE_BITS) for i in range(entries)))
    is_point = lambda number: _place_of(number) == 0

    def select(both: Column) -> Column:
        def told(sorted_items: Column) -> Column:
            def entry(at: Column, point: Column) -> Column:
                # As many points as ``point`` stand before this one, so its next item has this number among items.
                def item(step: Column) -> Column:
                    number = sorted_items[(at - point + step) % F.size(sorted_items)]
                    return F.struct(_place_of(number).alias("place"), _hash_of(number).alias("run"))

                ordered = F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(chosen - 1)), item))
                hashed = F.xxhash64(F.transform(ordered, lambda one: one["run"]))
                return F.lpad(F.hex(hashed.bitwiseAND(F.lit(16**ENTRY_DIGITS - 1))), ENTRY_DIGITS, "0")

            places = F.filter(F.sequence(F.lit(0), F.size(both) - 1), lambda at: is_point(both[at]))
            return F.lower(F.array_join(F.transform(places, entry), ""))

        return _with(F.filter(both, lambda number: ~is_point(number)), told)

    return _with(F.sort_array(F.concat(items, points)), select)


def edit_fingerprint(text: Column, run_words: int = RUN_WORDS, entries: int = ENTRIES, chosen: int = CHOSEN) -> Column:
    """The fingerprint of a whole text, ``entries`` groups of four hexadecimal digits.

    Words are split at ASCII white space. Equal texts have equal fingerprints.
    A text without words, or null, has an empty one. A text of fewer than
    ``run_words`` words counts as one run. Beyond 16 million words, places
    start again from 1, which can only change the order within an entry.
    """
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))

    def of_words(words: Column) -> Column:
        return _entries(_with(_runs(words, run_words), _occurrences), entries, chosen)

    return _with(bare, lambda bare: F.when(bare == "", "").otherwise(_with(F.split(bare, r"[ \t-\r]+"), of_words)))


def likeness(one: Column, other: Column, entries: int = ENTRIES, chosen: int = CHOSEN) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    An entry is equal if all its ``chosen`` runs are shared, so the root of
    the share of equal entries estimates the share of the text that is.
    Two empty fingerprints are alike, an empty and another one aren't.
    """

    def equal(entry: Column) -> Column:
        at = entry * ENTRY_DIGITS + 1
        return F.substr(one, at, F.lit(ENTRY_DIGITS)) == F.substr(other, at, F.lit(ENTRY_DIGITS))

    share = F.size(F.filter(F.sequence(F.lit(0), F.lit(entries - 1)), equal)) / entries
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.pow(share, F.lit(1 / chosen)))
