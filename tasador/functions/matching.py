"""Ordered first-match rules and token tests over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_pattern(words: str) -> str:
    """SQL LIKE pattern matching the words in order, anywhere in the text:
    ``"san isidro"`` gives ``%san%isidro%``."""
    return "%" + "%".join(words.split()) + "%"


def first_match(c: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label of the first rule whose word patterns match ``c``, else ``default``.

    ``rules`` is an ordered list of ``(label, [words, ...])``; a rule matches
    when any of its word sequences occurs in order in the text. NULL text gives
    the default.
    """
    out = None
    for label, alternatives in rules:
        cond = None
        for words in alternatives:
            test = c.like(words_pattern(words))
            cond = test if cond is None else (cond | test)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def map_synonyms(c: Column, synonyms: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label whose spelling list holds ``c`` exactly, else ``default``."""
    out = None
    for label, spellings in synonyms:
        cond = c.isin(*spellings)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def contains_any(c: Column, tokens: Sequence[str]) -> Column:
    """True when ``c`` contains any token; NULL when ``c`` is NULL."""
    cond = None
    for tok in tokens:
        test = c.contains(tok)
        cond = test if cond is None else (cond | test)
    return cond


def parse_flag(c: Column, exact: Sequence[str], any_case: Sequence[str]) -> Column:
    """True for the exact tokens or the case-insensitive ones; false otherwise,
    NULL included."""
    cond = c.isin(*exact) | F.lower(c).isin(*any_case)
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))
