"""Published versions of the warehouse, from small made-up landing files."""

import tempfile

import pytest

from tasador.plans import versions
from tasador.sources.warehouse import Warehouse


def lines_of(spark, files):
    rows = [(name, i, line) for name, _, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def silver_count(warehouse):
    return warehouse.table("silver", "propiedades").count()


def test_readers_open_the_current_version_alone(spark, cfg, capsys):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix="one_")
    versions.VersionedWarehouse(wh)
    wh.table("silver", "propiedades").explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert any("version" in line and "ubquery" in line for line in filters)
