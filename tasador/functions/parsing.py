"""Strict, null-safe readers for numbers and dates held as text.

Spark's own casts accept more than the listing rules allow (``12d`` as a
double, ``+12345-01-01`` as a date, ``Infinity``), so every reader first checks
the text against the syntax it promises and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. The word NaN is accepted separately.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = "NaN"
# Whole number: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Plain unsigned decimal: digits, optionally a literal dot and more digits.
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# Leading calendar part of a date text: yyyy, yyyy-M or yyyy-M-d. Only the last
# one may be followed by a space or 'T' and anything (a time).
DATE_PATTERN = r"^([0-9]{4}(?:-[0-9]{1,2})?$|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?=$|[ T]))"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c) -> Column:
    """Text as a double under standard number syntax, else NULL.

    Blanks around the text are ignored; ``NaN`` gives NaN. Grouped thousands
    (``1.250.000``), decimal commas, units and words give NULL.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t == F.lit(NAN_TEXT), F.lit(float("nan")))
    )


def parse_int(c) -> Column:
    """Text as an int when it is a whole number (sign and digits), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(c, precision: int = 15, scale: int = 2) -> Column:
    """Text as ``decimal(precision, scale)``, rounded half-up; NULL if unreadable
    or too large for the type."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_unsigned_decimal(c) -> Column:
    """Double when the whole text is digits with an optional ``.digits`` part."""
    t = _col(c)
    return F.when(t.rlike(UNSIGNED_DECIMAL_PATTERN), t.try_cast("double"))


def parse_date_or(c, fallback) -> Column:
    """Calendar date from ``yyyy[-M[-d[ time]]]`` text, else ``fallback``.

    Missing month or day is 1. Impossible dates (``2024-13-01``), other layouts
    (``dd/MM/yyyy``), words and NULL all give the fallback.
    """
    t = F.trim(_col(c))
    head = F.regexp_extract(t, DATE_PATTERN, 1)
    ok = t.rlike(DATE_PATTERN)
    parsed = F.when(ok, head.try_cast("date"))
    return F.coalesce(parsed, fallback if isinstance(fallback, Column) else F.lit(fallback))


def normalize_text(c) -> Column:
    """Trim blanks and lower-case; accents are kept."""
    return F.lower(F.trim(_col(c)))


def safe_ratio(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half-up, NULL when ``den`` is 0 or NULL."""
    return F.round(F.try_divide(_col(num), F.nullif(_col(den), F.lit(0))), scale)


def impute_out_of_range(n, low, high, sentinel) -> Column:
    """``n`` when it lies within ``[low, high]``, else ``sentinel`` (NULL
    included)."""
    c = _col(n)
    return F.when(c.between(low, high), c).otherwise(F.lit(sentinel))
