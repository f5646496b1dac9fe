"""A warehouse built from landed CSV at a named place, and built again there."""

from __future__ import annotations

import pytest

from aerostar import catalog
from aerostar.__main__ import main
from aerostar.plans.lake import build_warehouse, build_warehouse_at
from aerostar.session import unique_name
from aerostar.sources.raw_csv import land_raw_csv
from aerostar.sources.tables import raw_crashes


def counts(rows) -> dict[str, int]:
    return {r.table_name: r.row_count for r in rows.collect()}


@pytest.fixture
def place(tmp_path, spark):
    database = unique_name("named")
    catalog.create_schema(spark, database, str(tmp_path / "database"))
    return str(tmp_path / "warehouse"), database


def test_another_run_replaces_every_table(spark, tiny_dir, tmp_path, place):
    root, database = place
    raw = raw_crashes(spark, tiny_dir)
    land_raw_csv(raw, str(tmp_path / "all"))
    land_raw_csv(raw.where("Date LIKE '%/19__'"), str(tmp_path / "some"))

    first = counts(build_warehouse_at(spark, str(tmp_path / "all"), root, database))
    assert first == counts(build_warehouse(spark, tiny_dir))

    fewer = counts(build_warehouse_at(spark, str(tmp_path / "some"), root, database))
    assert fewer["raw_crashes"] == raw.where("Date LIKE '%/19__'").count()
    assert fewer["fact_plane_crashes"] < first["fact_plane_crashes"]
    assert spark.table(f"{database}.fact_plane_crashes").where("year >= 2000").isEmpty()

    # A run that stopped midway leaves files without a table.
    spark.sql(f"DROP TABLE {database}.fact_plane_crashes")
    spark.sql(f"DROP TABLE {database}.stg_airplane_crashes")
    assert counts(build_warehouse_at(spark, str(tmp_path / "all"), root, database)) == first


def test_commands_on_own_paths(spark, tiny_dir, tmp_path, place, capsys):
    root, database = place
    land_raw_csv(raw_crashes(spark, tiny_dir), str(tmp_path / "raw"))
    table = f"{database}.airplane_crashes_parquet"
    assert main(["build", str(tmp_path / "raw"), root, database]) == 0
    assert "fact_plane_crashes" in capsys.readouterr().out
    years = catalog.partition_values(spark, table)

    assert main(["drop-partitions", table]) == 0
    assert catalog.partition_values(spark, table) == []
    assert main(["add-partitions", table, f"{root}/airplane_crashes_parquet"]) == 0
    assert catalog.partition_values(spark, table) == years

    streamed = tmp_path / "streamed"
    assert main(["stream", str(tmp_path / "raw"), str(streamed), str(tmp_path / "checkpoint")]) == 0
    assert spark.read.parquet(str(streamed)).count() == raw_crashes(spark, tiny_dir).count()
