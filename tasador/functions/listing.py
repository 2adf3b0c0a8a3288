"""Column rules of the listing cleaning: price, fees, rooms, areas, age,
garage, condition, publication date and geography.

Every function maps raw text columns to one typed column and never fails on
bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador import rules
from tasador.functions.matching import contains_any, first_match, map_synonyms, parse_flag
from tasador.functions.parsing import (
    impute_out_of_range,
    normalize_text,
    parse_date_or,
    parse_decimal,
    parse_double,
    parse_int,
)


def is_pesos(currency: Column) -> Column:
    """Lower-cased currency contains a pesos token (``dollars`` does: 'ars')."""
    return contains_any(F.lower(currency), rules.PESOS_TOKENS)


def usd_from_number(x: Column, pesos: Column, rate: float) -> Column:
    """A parsed amount in dollars: positive amounts only (NaN counts as
    positive), converted when ``pesos``, rounded half-up to 2 places."""
    return F.when(x > 0, F.round(F.when(pesos, x / F.lit(float(rate))).otherwise(x), 2))


def usd_amount(amount: Column, currency: Column, rate: float) -> Column:
    """Positive amount in dollars, rounded half-up to 2 places; NULL when the
    text is unreadable, zero or negative. NaN counts as positive."""
    return usd_from_number(parse_double(amount), is_pesos(currency), rate)


def usd_price(amount: Column, currency: Column, rate: float) -> Column:
    return usd_amount(amount, currency, rate)


def usd_fees(amount: Column, currency: Column, rate: float) -> Column:
    """As ``usd_price`` but 0.0 wherever the price rule gives NULL."""
    return F.coalesce(usd_amount(amount, currency, rate), F.lit(0.0))


def rooms_bucket(rooms: Column) -> Column:
    """'1'..'9' for [1, 10) rounded half-up ('9.5' gives '10'), '10+' for
    [10, 20], else 'No Especificado'."""
    return rooms_bucket_from_number(parse_double(rooms))


def rooms_bucket_from_number(x: Column) -> Column:
    return (
        F.when((x >= 1) & (x < 10), F.round(x).cast("int").cast("string"))
        .when((x >= 10) & (x <= 20), F.lit(rules.ROOMS_TOP_BUCKET))
        .otherwise(F.lit(rules.NOT_SPECIFIED))
    )


def area_m2(text: Column) -> Column:
    """Area as ``decimal(15,2)``; NULL when unreadable or too large."""
    return parse_decimal(text, 15, 2)


def age_years(text: Column) -> Column:
    """Whole years within the allowed range, else the sentinel 999."""
    return age_from_number(parse_int(text))


def age_from_number(n: Column) -> Column:
    low, high = rules.AGE_RANGE
    return impute_out_of_range(n, low, high, rules.AGE_SENTINEL)


def garage_flag(text: Column) -> Column:
    return parse_flag(text, rules.GARAGE_TRUE_EXACT, rules.GARAGE_TRUE_ANY_CASE)


def condition_label(text: Column) -> Column:
    """Label of the lower-cased, untrimmed condition text."""
    return map_synonyms(F.lower(text), rules.CONDITION_SYNONYMS, rules.NOT_SPECIFIED)


def publication_date(text: Column, run_date) -> Column:
    return parse_date_or(text, F.lit(run_date).cast("date"))


def district(zone_norm: Column) -> Column:
    """District of a normalised (lower-cased, trimmed) zone text."""
    return first_match(zone_norm, rules.DISTRICT_RULES, rules.UNKNOWN_AREA)


def region(zone_norm: Column) -> Column:
    """Region of a normalised zone text, independent of the district."""
    return first_match(zone_norm, rules.REGION_RULES, rules.UNKNOWN_AREA)


def admissibility_filter(url: Column, operation: Column, currency: Column) -> Column:
    """The admissibility test as a filter condition: https URL, exact
    operation, known currency. A NULL in any of them makes the condition
    NULL, which a filter drops. The URL and operation tests are plain
    conjuncts, so Parquet scans receive them as pushed filters."""
    return (
        url.startswith("https")
        & operation.isin(*rules.OPERATIONS)
        & contains_any(F.lower(currency), rules.ADMISSIBLE_CURRENCY_TOKENS)
    )


def admissible(url: Column, operation: Column, currency: Column) -> Column:
    """The admissibility test as a boolean column, false for NULL inputs."""
    return F.coalesce(admissibility_filter(url, operation, currency), F.lit(False))


def rejection_reason(url: Column, operation: Column, currency: Column) -> Column:
    """First failed admissibility test: 'url', 'operacion' or 'moneda'."""
    url_ok = F.coalesce(url.startswith("https"), F.lit(False))
    op_ok = F.coalesce(operation.isin(*rules.OPERATIONS), F.lit(False))
    cur_ok = F.coalesce(contains_any(F.lower(currency), rules.ADMISSIBLE_CURRENCY_TOKENS), F.lit(False))
    return (
        F.when(~url_ok, F.lit("url"))
        .when(~op_ok, F.lit("operacion"))
        .when(~cur_ok, F.lit("moneda"))
    )


def zone_norm(zone: Column) -> Column:
    return normalize_text(zone)
