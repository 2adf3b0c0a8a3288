"""Column expressions that are built once and used by every later job."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., list[Column]]) -> Callable[..., list[Column]]:
    """Keep the columns that ``build`` gives for the same arguments.

    Each part of an expression is a call to Spark's JVM. A refresh that runs
    for every small file would spend more time on these calls than on its
    rows. The columns are built anew if the JVM was replaced.
    """
    kept: dict[Hashable, tuple[object, list[Column]]] = {}

    @wraps(build)
    def columns(*args: Hashable) -> list[Column]:
        jvm = SparkContext._jvm
        if args not in kept or kept[args][0] is not jvm:
            kept[args] = (jvm, build(*args))
        return kept[args][1]

    return columns
