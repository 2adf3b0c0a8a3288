"""The layered warehouse: bronze, silver and gold tables plus semantic views,
registered in the session catalog.

Every write goes to a new folder; only when it has completed is the catalog
table pointed at it. A failed load (a broken constraint, a lost job) leaves
the previous version in place, and readers never see a half-written table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tasador.sources.journal import Journal
from tasador.sources.tables import shared_dir

LAYERS = ("bronze", "silver", "gold")
#: Versions of a table that stay when its writer replaces it: the new one and the one that readers may still use.
KEPT_VERSIONS = 2
#: Rows in each file of a clustered table whose size is known.
FILE_ROWS = 200_000


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _note(column: StructField) -> str:
    return column.metadata.get("comment", "")


def _columns_sql(schema: StructType) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_quoted(_note(f))}" if _note(f) else "") for f in schema
    )


def write_clustered(
    df: DataFrame, location: str, cluster_by: Sequence[str] = (), tie_breaker: str | None = None, rows: int | None = None
) -> DataFrame:
    """Write ``df`` to a new folder, laid out as :meth:`Warehouse.overwrite` says; return the stored rows."""
    if cluster_by:
        keys = [*cluster_by, *([tie_breaker] if tie_breaker else [])]
        files = [] if rows is None else [rows // FILE_ROWS + 1]
        df = df.repartitionByRange(*files, *keys).sortWithinPartitions(*keys)
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)


def write_new(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new folder; return the stored rows. Their columns are known, so no file is opened for them."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@dataclass
class Warehouse:
    """Tables under ``root``; layer ``x`` is the catalog database
    ``{prefix}{x}``, views go to ``{prefix}semantic``."""

    spark: SparkSession
    root: str
    prefix: str = ""
    _databases: set = field(default_factory=set, repr=False)
    _declared: dict[str, StructType] = field(default_factory=dict, repr=False)
    # Folders that this object wrote; it deletes no others.
    _versions: dict[str, list[str]] = field(default_factory=dict, repr=False)
    _scratch: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str = "warehouse", prefix: str = "") -> "Warehouse":
        return cls(spark, os.path.join(shared_dir(spark), name), prefix)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_database(self, layer: str) -> None:
        db = self.database(layer)
        if db not in self._databases or not self.spark.catalog.databaseExists(db):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
            self._databases.add(db)

    def ensure_databases(self) -> None:
        for layer in (*LAYERS, "semantic", "quarantine"):
            self.ensure_database(layer)

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        cluster_by: Sequence[str] = (),
        comment: str | None = None,
        tie_breaker: str | None = None,
        rows: int | None = None,
    ) -> DataFrame:
        """Replace ``layer.table`` with ``df`` as a whole; return the stored rows.

        ``cluster_by`` lays rows out range-partitioned and sorted on those
        columns, so Parquet min/max statistics let later filters skip files.
        ``tie_breaker`` (a high-cardinality column) is appended to the range
        key so that one hot combination of clustering values can still be
        split across many write tasks. The ranges come from sampled keys, a
        number for each range: give the number of ``rows`` where it is known,
        so that a small table has few ranges, or one without any sample.
        """
        self.ensure_database(layer)
        location = os.path.join(self.root, layer, table, uuid.uuid4().hex)
        stored = write_clustered(df, location, cluster_by, tie_breaker, rows)
        name = self.qualified(layer, table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            note = f" COMMENT '{comment}'" if comment else ""
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'{note}")
        versions = self._versions.setdefault(name, [])
        versions.append(location)
        while len(versions) > KEPT_VERSIONS:
            self._delete(versions.pop(0))
        return stored

    def replace_days(self, df: DataFrame, layer: str, table: str, day: str, days: DataFrame) -> DataFrame:
        """Replace the rows of ``layer.table`` for all ``days`` with ``df``; return the rows written.

        The table is partitioned by the date column ``day``. New rows go to a
        new folder, and the catalog is then pointed to it for each of the days
        (one-column rows, at most one for each day of the calendar). Other days
        keep their files, so a rerun neither doubles rows nor rewrites history.
        A journal beside the table names each day's folder; a session whose
        catalog doesn't know the table yet finds the earlier days there.
        """
        name, home = self.qualified(layer, table), os.path.join(self.root, layer, table)
        location = os.path.join(home, uuid.uuid4().hex)
        df.repartitionByRange(day, F.xxhash64(*df.columns)).write.partitionBy(day).parquet(location)
        stored = self.spark.read.schema(df.schema).parquet(location)
        filled = {r[0] for r in stored.select(day).distinct().collect()}
        places = {
            str(value): os.path.join(location, f"{day}={value}") if value in filled else None
            for (value,) in days.distinct().collect()
        }
        journal = self._days(layer, table)
        journal.add(list(places.items()))
        if not self.spark.catalog.tableExists(name):
            places = {r["day"]: r["place"] for r in journal.latest("day").collect()}
        self.place_parts(layer, table, df.schema, day, places)
        return stored.select(df.columns)

    def _days(self, layer: str, table: str) -> Journal:
        return Journal(self.spark, os.path.join(self.root, layer, f"{table}_days"), "day string, place string")

    def loaded_days(self, layer: str, table: str) -> DataFrame:
        """Every ``day`` that :meth:`replace_days` was given for this table, in any session, with rows or without."""
        return self._days(layer, table).read().select(F.to_date("day").alias("day")).distinct()

    def place_parts(self, layer: str, table: str, schema: StructType, part: str, places: Mapping[str, str | None]) -> None:
        """Point parts of ``layer.table`` to stored folders; without a folder a part is taken out.

        The table is partitioned by the column ``part``, whose values are the
        keys of ``places``, and is created if it doesn't exist. No file is
        moved or deleted.
        """
        self.ensure_database(layer)
        name = self.qualified(layer, table)
        if not self.spark.catalog.tableExists(name):
            home = os.path.join(self.root, layer, table)
            self.spark.sql(f"CREATE TABLE {name} ({_columns_sql(schema)}) USING parquet PARTITIONED BY (`{part}`) LOCATION '{home}'")
        for value, place in places.items():
            spec = f"PARTITION (`{part}` = {_quoted(value)})"
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
            if place:
                self.spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION {_quoted(place)}")

    def scratch(self, name: str) -> str:
        """A new folder for an intermediate result of this run."""
        path = os.path.join(self.root, "_scratch", f"{name}-{uuid.uuid4().hex}")
        self._scratch.add(path)
        return path

    def drop_scratch(self, path: str) -> None:
        """Delete a folder that came from :meth:`scratch` of this object."""
        self._scratch.remove(path)
        self._delete(path)

    def _delete(self, path: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def declare(self, layer: str, table: str, schema: StructType, comment: str) -> None:
        """Declare ``layer.table`` with the types and comments of ``schema``.

        A new table is empty. One that exists with the same columns keeps its
        rows and gets the comments; with other columns it is dropped (its
        files stay) and starts empty. Later loads keep types and comments, so
        this object declares a table once.
        """
        name = self.qualified(layer, table)
        if self._declared.get(name) == schema:
            return
        self.ensure_database(layer)
        self._declared[name] = schema
        if self.spark.catalog.tableExists(name):
            stored = self.spark.table(name).schema
            if [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema]:
                for old, new in zip(stored, schema):
                    if _note(old) != _note(new):
                        self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{new.name}` COMMENT {_quoted(_note(new))}")
                self.spark.sql(f"COMMENT ON TABLE {name} IS {_quoted(comment)}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        location = os.path.join(self.root, layer, table, uuid.uuid4().hex)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
        self.spark.sql(f"CREATE TABLE {name} ({_columns_sql(schema)}) USING parquet LOCATION '{location}' COMMENT {_quoted(comment)}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def publish_view(self, name: str, sql: str, comment: str) -> None:
        """Create or replace a persistent view in the semantic layer."""
        self.ensure_database("semantic")
        text = comment.replace("'", "''")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database('semantic')}.{name} COMMENT '{text}' AS {sql}"
        )

    def inventory(self, tables: Collection[tuple[str, str]] | None = None) -> DataFrame:
        """Layer, name, catalog type and row count of each stored table (views
        excluded), sorted by layer and name. ``tables`` (layers and names)
        leaves out all others."""
        rows = []
        for layer in LAYERS:
            db = self.database(layer)
            if not self.spark.catalog.databaseExists(db):
                continue
            for t in self.spark.catalog.listTables(db):
                if t.tableType == "VIEW" or t.isTemporary or tables is not None and (layer, t.name) not in tables:
                    continue
                rows.append((layer, t.name, t.tableType))
        if not rows:
            schema = "capa string, table_name string, table_type string, registros bigint"
            return self.spark.createDataFrame([], schema)
        counted = [
            self.table(layer, name).agg(F.count(F.lit(1)).alias("registros")).select(
                F.lit(layer).alias("capa"), F.lit(name).alias("table_name"),
                F.lit(ttype).alias("table_type"), "registros",
            )
            for layer, name, ttype in sorted(rows)
        ]
        out = counted[0]
        for c in counted[1:]:
            out = out.unionByName(c)
        return out
