"""Catalog states of the external table over the lake."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerostar import catalog
from aerostar.operators.curate import curate_crashes
from aerostar.plans.lake import declare_lake_table, drop_year_partitions, register_partitions, sync_partitions
from aerostar.schemas import CURATED_SCHEMA
from aerostar.session import unique_name
from aerostar.sources import lake as L
from tests.test_functions import edge_frame


def lake_table(spark):
    base = tempfile.mkdtemp(prefix="aerostar-cat-")
    path = os.path.join(base, "lake")
    L.write_partitioned_parquet(curate_crashes(edge_frame(spark)), path)
    db = unique_name("cat")
    catalog.create_schema(spark, db, os.path.join(base, "db"))
    table = f"{db}.crashes"
    catalog.replace_external_table(spark, table, CURATED_SCHEMA, path)
    return table, path


def test_new_table_is_empty(spark):
    table, _ = lake_table(spark)
    assert spark.table(table).count() == 0
    assert catalog.partition_values(spark, table) == []
    cols = catalog.table_columns(spark, table).collect()
    assert [c.name for c in cols][-1] == "year" and cols[-1].is_partition


def test_registration_is_idempotent_and_skips_null_year(spark):
    table, path = lake_table(spark)
    register_partitions(spark, table, path)
    first = sorted(catalog.partition_values(spark, table))
    register_partitions(spark, table, path)
    assert sorted(catalog.partition_values(spark, table)) == first
    assert first == ["1908", "1972", "1985", "2008", "2009"]
    assert spark.table(table).count() == 10


def test_drop_keeps_files_and_reports(spark):
    table, path = lake_table(spark)
    register_partitions(spark, table, path)
    dropped = {r.year: r.dropped for r in drop_year_partitions(spark, table).collect()}
    assert dropped == {1908: True, 1972: True, 1985: True, 2008: True, 2009: True}
    assert spark.table(table).count() == 0
    assert os.path.isdir(os.path.join(path, "year=1972"))
    failed = catalog.drop_partitions(spark, table, [1972])
    assert not failed[0].ok


def test_replace_keeps_files(spark):
    table, path = lake_table(spark)
    register_partitions(spark, table, path)
    catalog.replace_external_table(spark, table, CURATED_SCHEMA, path)
    assert spark.table(table).count() == 0
    assert L.read_lake(spark, path).count() == 12


def test_model_table_has_description(spark):
    db = unique_name("cat")
    catalog.create_schema(spark, db, os.path.join(tempfile.mkdtemp(prefix="aerostar-db-"), db))
    catalog.materialize_table(spark.range(3), f"{db}.t", "three rows")
    assert catalog.table_comment(spark, f"{db}.t") == "three rows"
    catalog.materialize_table(spark.range(2), f"{db}.t", "two rows")
    assert spark.table(f"{db}.t").count() == 2


def test_failed_registration_is_reported_and_others_go_on(spark):
    table, path = lake_table(spark)
    good = os.path.join(path, "year=1972")
    changes = catalog.add_partitions(spark, table, [(1972, good), ("not a year", good), (1985, os.path.join(path, "year=1985"))])
    assert [c.ok for c in changes] == [True, False, True]
    assert sorted(catalog.partition_values(spark, table)) == ["1972", "1985"]


def test_a_year_that_cannot_be_registered_is_named(spark, tmp_path, monkeypatch):
    failed = [catalog.PartitionChange("1972", "somewhere", False, "no such place")]
    monkeypatch.setattr("aerostar.plans.lake.register_partitions", lambda *_: failed)
    database = unique_name("years")
    with pytest.warns(UserWarning, match="1972"):
        declare_lake_table(spark, database, str(tmp_path))
    with pytest.raises(RuntimeError, match="1972"):
        declare_lake_table(spark, database, str(tmp_path), complete=True)


def test_sync_mends_the_catalog_and_then_keeps_it(spark):
    table, path = lake_table(spark)
    years = sorted(int(d[5:]) for d in os.listdir(path) if d.startswith("year=") and d[5:].isdigit())
    kept, moved, added = years[0], years[1], years[2:]
    gone = tempfile.mkdtemp(prefix="aerostar-gone-")
    places = {kept: f"{path}/year={kept}", moved: f"{gone}/a", 1850: f"{gone}/b"}
    catalog.add_partitions(spark, table, list(places.items()))
    for folder in ("a", "b"):  # made by the registration
        os.rmdir(f"{gone}/{folder}")
    actions = {r.year: r.action for r in sync_partitions(spark, table, path).collect()}
    assert actions == {kept: "kept", moved: "moved", 1850: "dropped"} | dict.fromkeys(added, "added")
    assert spark.table(table).count() == L.read_lake(spark, path).where("year IS NOT NULL").count()
    again = sync_partitions(spark, table, path).collect()
    assert {r.year for r in again} == set(years) and {r.action for r in again} == {"kept"}
