"""Every refresh as one version of all seven warehouse tables.

A refresh writes its tables to a folder of its own that no reader sees.
Publishing adds one line to a journal. The tables' plain names are views that
read the version which the newest line names, so all tables and the semantic
views built on them change in that one step, and a refresh that stops earlier
changes nothing.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tasador.config import RunConfig
from tasador.plans.dictionary import DECLARED, described
from tasador.plans.jobs import load_gold, load_silver
from tasador.plans.refresh import load_bronze, publish_views
from tasador.sources.journal import Journal
from tasador.sources.landing import snapshot_date
from tasador.sources.warehouse import Warehouse, write_clustered

PUBLISHED, REMOVED = "published", "removed"


class Draft(Warehouse):
    """The tables of one refresh as plain folders, outside the catalog."""

    def ensure_database(self, layer: str) -> None:
        pass

    def folder(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def overwrite(
        self, df: DataFrame, layer: str, table: str, cluster_by: Sequence[str] = (), comment: str | None = None,
        tie_breaker: str | None = None, rows: int | None = None,
    ) -> DataFrame:
        return write_clustered(df, self.folder(layer, table), cluster_by, tie_breaker, rows)


class VersionedWarehouse:
    """Versions of the tables of ``warehouse``, which needs database names of its own.

    A later session that opens the same root sees all versions again. One
    writer at a time.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.journal = Journal(
            self.spark, os.path.join(warehouse.root, "versions"), "version int, snapshot_date date, folder string, state string"
        )
        # Databases of this root alone, so that two roots never share a table.
        self.layer = "versions_" + hashlib.md5(warehouse.root.encode()).hexdigest()[:12]
        self.record = warehouse.qualified(self.layer, "journal")
        warehouse.ensure_database(self.layer)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.record} ({self.journal.schema}) USING parquet LOCATION '{self.journal.path}'"
        )
        self._register({r["version"]: r["folder"] for r in self.kept().collect()})
        self._show_current()

    def kept(self) -> DataFrame:
        """The versions that can be read, each with its date and folder."""
        return self.journal.latest("version").where(F.col("state") == PUBLISHED).drop("state")

    def current(self) -> int | None:
        """The version that the plain names show."""
        newest = self.journal.read().where(F.col("state") == PUBLISHED).agg(F.max_by("version", "seq"))
        return newest.first()[0]

    def table(self, layer: str, table: str, version: int) -> DataFrame:
        rows = self.warehouse.table(self.layer, f"{layer}_{table}")
        return rows.where(F.col("version") == version).drop("version")

    def publish(self, lines: DataFrame, cfg: RunConfig) -> int:
        """Refresh from the newest snapshot among ``lines`` and make the result current; return its number."""
        draft = Draft(self.spark, os.path.join(self.warehouse.root, "refreshes", uuid.uuid4().hex))
        load_gold(draft, load_silver(draft, load_bronze(draft, lines, cfg), cfg), cfg)
        day = lines.agg(F.max(snapshot_date(F.col("file_name")))).first()[0]
        version = (self.journal.read().agg(F.max("version")).first()[0] or 0) + 1
        self._register({version: draft.root})
        self._add(version, day, draft.root, PUBLISHED)
        return version

    def publish_snapshots(self, lines: DataFrame, cfg: RunConfig) -> None:
        """One version for each snapshot date in the names of the files, in order; undated files are left out."""
        dated = lines.withColumn("_day", snapshot_date(F.col("file_name")))
        for (day,) in dated.where("_day is not null").select("_day").distinct().orderBy("_day").collect():
            self.publish(dated.where(F.col("_day") == day).drop("_day"), cfg)

    def switch_to(self, version: int) -> None:
        """Make a kept version current again."""
        self._add(version, *self._entry(version), PUBLISHED)

    def remove(self, version: int) -> str:
        """Take a version that isn't current out of all tables, also one of an earlier session.

        Returns its folder, which nothing reads any more. The files stay: other
        sessions may still be reading them, and only the owner of the storage
        knows when to delete them."""
        if version == self.current():
            raise ValueError(f"version {version} is current")
        day, folder = self._entry(version)
        self._add(version, day, folder, REMOVED)
        self._register({version: None})
        return folder

    def report(self) -> DataFrame:
        """Rows of each table in each kept version, and whether that version is current."""
        kept = self.kept().select("version", "snapshot_date")
        parts = []
        for layer, table, *_ in DECLARED:
            counts = self.warehouse.table(self.layer, f"{layer}_{table}").groupBy("version").agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                kept.join(counts, "version", "left").select(
                    "version", F.lit(layer).alias("capa"), F.lit(table).alias("tabla"), "snapshot_date",
                    F.coalesce("n", F.lit(0)).cast("long").alias("registros"), (F.col("version") == self.current()).alias("vigente"),
                )
            )
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _entry(self, version: int) -> tuple:
        found = self.kept().where(F.col("version") == version).first()
        if found is None:
            raise ValueError(f"there is no version {version}")
        return found["snapshot_date"], found["folder"]

    def _add(self, *entry) -> None:
        self.journal.add([entry])
        self.spark.catalog.refreshTable(self.record)

    def _register(self, folders: dict[int, str | None]) -> None:
        """Make the folders readable as parts of one table for each of the seven; none takes a version out."""
        for layer, table, schema, texts, _ in DECLARED:
            columns = StructType(described(schema, texts).fields).add("version", IntegerType())
            places = {str(v): folder and os.path.join(folder, layer, table) for v, folder in folders.items()}
            self.warehouse.place_parts(self.layer, f"{layer}_{table}", columns, "version", places)

    def _show_current(self) -> None:
        chosen = f"(SELECT max_by(version, seq) FROM {self.record} WHERE state = '{PUBLISHED}')"
        for layer, table, schema, *_ in DECLARED:
            self.warehouse.ensure_database(layer)
            source = self.warehouse.qualified(self.layer, f"{layer}_{table}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.warehouse.qualified(layer, table)} AS "
                f"SELECT {', '.join(schema.names)} FROM {source} WHERE version = {chosen}"
            )
        publish_views(self.warehouse)
