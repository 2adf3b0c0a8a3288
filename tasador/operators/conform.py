"""Make a DataFrame match a declared schema before it is stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasador.functions.kept import built_once


def conform_schema(df: DataFrame, schema: StructType, check_not_null: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Casts run under ANSI rules, so a value that overflows its decimal type
    fails the job rather than turning into NULL. Each column of
    ``check_not_null`` raises an error on its first NULL.
    """
    return df.select(*_conforming(schema, tuple(check_not_null)))


@built_once
def _conforming(schema: StructType, check_not_null: tuple[str, ...]) -> list[Column]:
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in check_not_null:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}")).cast(f.dataType)
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return cols


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add the columns a load leaves out, with constant values; a column the
    load does provide keeps its values, NULLs included."""
    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df
