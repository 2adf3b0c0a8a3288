"""Stable row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(url: Column, price: Column) -> Column:
    """Lower-case hex MD5 of ``url|price``, the price as ``decimal(15,2)`` text
    (``7.00``); a NULL part is skipped, as ``concat_ws`` does."""
    return F.md5(F.concat_ws("|", url, price.cast("decimal(15,2)").cast("string")))
