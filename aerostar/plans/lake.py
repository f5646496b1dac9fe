"""Jobs over the curated lake and its external table.

Each job writes into new folders under the shared work area and a new
database, so runs never share or clobber each other's outputs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import catalog
from aerostar.operators.curate import curate_crashes
from aerostar.operators.storage import directory_partitions, list_partitions
from aerostar.plans.common import CURATED_SQL, curated_lake, fresh_database, saved_staging
from aerostar.plans.models import BUILD_MODELS_SQL, build_core_models
from aerostar.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_COLUMNS
from aerostar.session import child_directories, new_work_dir, path_exists, remove_own_dir
from aerostar.sources import lake as L
from aerostar.sources.raw_csv import land_raw_csv as land_csv
from aerostar.sources.raw_csv import read_raw_csv, scan_landed_csv
from aerostar.sources.tables import raw_crashes

SCAN_YEAR, SCAN_MONTH = 1981, 1
PREVIEW_YEAR, PREVIEW_ROWS = 2009, 5
LAKE_TABLE = "airplane_crashes_parquet"

# DuckDB SQL stating the result of the jobs whose result is the curated rows.
CURATE_TO_LAKE_SQL = CURATED_SQL
SCAN_PARTITION_SQL = (
    CURATED_SQL + f" WHERE year = {SCAN_YEAR} AND month(crash_date) = {SCAN_MONTH}"
)
REGISTER_LAKE_TABLE_SQL = CURATED_SQL + " WHERE year IS NOT NULL"
COMPACT_YEAR_PARTITIONS_SQL = CURATED_SQL
_SCHEMA_ROWS = ", ".join(
    f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(CURATED_SCHEMA.fields)
)
DESCRIBE_SCHEMA_SQL = f"SELECT * FROM (VALUES {_SCHEMA_ROWS}) t(position, name, type)"
REPLACE_EXTERNAL_TABLE_SQL = (
    "SELECT position, name, type, name = 'year' AS is_partition "
    f"FROM (VALUES {_SCHEMA_ROWS}) t(position, name, type)"
)
BUILD_WAREHOUSE_SQL = (
    "SELECT 'raw_crashes' AS table_name, count(*) AS row_count FROM crash_records UNION ALL "
    + "SELECT 'airplane_crashes_parquet', count(*) FROM (" + REGISTER_LAKE_TABLE_SQL + ") t UNION ALL "
    + "SELECT * FROM (" + BUILD_MODELS_SQL + ") m"
)
LAND_RAW_CSV_SQL = "SELECT " + ", ".join(
    f"""CASE WHEN "{c}" = '' THEN NULL ELSE "{c}" END AS "{c}\"""" for c in RAW_COLUMNS
) + " FROM crash_records"


def curate_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the raw rows into a year-partitioned lake and read it back."""
    return L.read_lake(spark, curated_lake(spark, source_dir))


def land_raw_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw rows as a header CSV folder and read it back as strings."""
    raw = raw_crashes(spark, source_dir)
    path = new_work_dir(spark, "raw-csv")
    land_csv(raw, path)
    return read_raw_csv(spark, path, tuple(raw.columns))


def scan_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """January 1981 of the curated lake; only the 1981 directory is read."""
    return L.scan_partition(spark, curated_lake(spark, source_dir), SCAN_YEAR, SCAN_MONTH)


def describe_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the lake as stored, its schema inferred from the files."""
    lake = curated_lake(spark, source_dir)
    return L.describe_schema(spark, spark.read.parquet(lake))


def preview_year_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of 2009, without the year column."""
    return L.preview_year_partition(spark, curated_lake(spark, source_dir), PREVIEW_YEAR, PREVIEW_ROWS)


def compact_year_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite every year of a freshly written lake into fewer files and read it back."""
    lake = curated_lake(spark, source_dir)
    staging = new_work_dir(spark, "compact-staging")
    L.compact_year_partitions(spark, lake, staging)
    remove_own_dir(spark, staging)
    return L.read_lake(spark, lake)


def discover_lake_partitions(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's direct child directories whose name holds ``year=`` and four digits.

    One listing of the lake root on the driver, so empty year directories are
    found too; ``__HIVE_DEFAULT_PARTITION__`` and other names give no year.
    """
    return directory_partitions(spark, child_directories(spark, lake))


def list_table_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Distinct years named by a table's registered partition locations, ascending."""
    db, _, name = table.rpartition(".")
    listing = catalog.partition_listing(spark, table)
    return list_partitions(listing, db or spark.catalog.currentDatabase(), name)


def register_partitions(spark: SparkSession, table: str, lake: str) -> list[catalog.PartitionChange]:
    """Register every year directory directly under ``lake`` as a partition of ``table``.

    For each year the smallest matching directory, in byte order, is added, and
    only when the year is not registered yet, so a second run changes nothing.
    """
    return catalog.add_partitions(spark, table, list(year_directories(spark, lake).items()))


def year_directories(spark: SparkSession, lake: str) -> dict[int, str]:
    """The directory of each year directly under ``lake``: the smallest matching one, in byte order."""
    found = discover_lake_partitions(spark, lake)
    chosen = found.groupBy("year").agg(F.min("location").alias("location")).orderBy("location")
    return {r["year"]: r["location"] for r in chosen.collect()}


def sync_partitions(spark: SparkSession, table: str, lake: str) -> DataFrame:
    """Bring the registered years of an external table in line with the directories under ``lake``.

    A year whose registered directory exists is ``kept``.  One whose directory is gone is ``moved``
    to the year's directory (see :func:`year_directories`), or ``dropped`` if it has none.  A
    directory whose year is not registered is ``added``.  All files stay.  A partition whose value
    is not a year of four digits is left alone.

    Returns ``year``, ``action`` and ``location``, its directory afterwards.  A change that
    fails is left out, a warning names it, and the others go on.  A second run keeps all.
    """
    found = year_directories(spark, lake)
    existing = {path.rstrip("/") for _, path in child_directories(spark, lake)}
    done, add, changes = [], dict(found), []
    for value in catalog.partition_values(spark, table):
        if not re.fullmatch("[0-9]{4}", value):
            continue
        year = int(value)
        add.pop(year, None)
        location = catalog.partition_location(spark, table, "year", value)
        if location.rstrip("/") in existing or path_exists(spark, location):
            done.append((year, "kept", location))
        elif year in found:
            changes.append(catalog.move_partition(spark, table, value, found[year]))
            done += [(year, "moved", found[year])] * changes[-1].ok
        else:
            changes += catalog.drop_partitions(spark, table, [value])
            done += [(year, "dropped", None)] * changes[-1].ok
    added = catalog.add_partitions(spark, table, list(add.items()))
    done += [(int(c.value), "added", c.location) for c in added if c.ok]
    catalog.report_failures(table, changes + added)
    return spark.createDataFrame(done, "year int, action string, location string")


def declare_lake_table(spark: SparkSession, database: str, lake: str, complete: bool = False) -> str:
    """Create the namespace, declare the external table over ``lake`` and register its years.

    A year that cannot be registered is missing from the table.  The others are
    registered all the same; then a warning names the missing ones, or an error
    does if the table has to be ``complete``.
    """
    catalog.create_schema(spark, database)
    table = f"{database}.{LAKE_TABLE}"
    catalog.replace_external_table(spark, table, CURATED_SCHEMA, lake, by="year")
    catalog.report_failures(table, register_partitions(spark, table, lake), complete)
    return table


def replace_external_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the external table over a fresh lake, with no partition registered."""
    lake = curated_lake(spark, source_dir)
    db = fresh_database(spark)
    table = f"{db}.{LAKE_TABLE}"
    catalog.replace_external_table(spark, table, CURATED_SCHEMA, lake, by="year")
    return catalog.table_columns(spark, table)


def register_lake_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate into the lake, declare the external table, register its years, read through it."""
    lake = curated_lake(spark, source_dir)
    table = declare_lake_table(spark, fresh_database(spark), lake)
    return spark.table(table).select(*CURATED_COLUMNS)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole flow in one run: land, curate, register, model; count every table.

    Each stage reads what the previous one wrote: the landed CSV, the lake
    through the external table, and staging by name.  A year that cannot be
    registered stops the build with an error that names it.
    """
    raw = raw_crashes(spark, source_dir)
    raw_path = new_work_dir(spark, "raw-csv")
    land_csv(raw, raw_path)
    landed = read_raw_csv(spark, raw_path, tuple(raw.columns))
    return _load_warehouse(spark, landed, new_work_dir(spark, "lake"), fresh_database(spark))


def build_warehouse_at(spark: SparkSession, raw_csv: str, root: str, database: str) -> DataFrame:
    """Build the warehouse from a folder of header CSV files, at a place of your choice; count every table.

    The lake and the model tables lie in folders under ``root``, and their names
    are in ``database``, which is created if missing.  Another run with the same
    names replaces every table, also where the one before was stopped midway.
    A year that cannot be registered stops the build with an error that names it.
    """
    root = root.rstrip("/")
    landed = scan_landed_csv(spark, raw_csv)
    return _load_warehouse(spark, landed, f"{root}/{LAKE_TABLE}", database, root)


def _load_warehouse(
    spark: SparkSession, landed: DataFrame, lake: str, db: str, root: str | None = None
) -> DataFrame:
    L.write_partitioned_parquet(curate_crashes(landed), lake)
    table = declare_lake_table(spark, db, lake, complete=True)
    stg = saved_staging(spark, spark.table(table), db, root)
    models = build_core_models(spark, db, stg, fact_by_year=root is not None, root=root)
    landed_count = landed.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("raw_crashes").alias("table_name"), "row_count"
    )
    through_table = catalog.row_counts(spark, [(LAKE_TABLE, table)])
    return landed_count.unionByName(through_table).unionByName(models)


def drop_year_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Unregister every year named by the table's partition locations, ascending; files stay.

    Each location is lower-cased and its first ``year=`` plus four digits gives
    the year; the partition whose value is that year is dropped.  A failed
    drop is reported as ``dropped = false`` and the others still run.
    """
    years = [r["year"] for r in list_table_partitions(spark, table).collect()]
    changes = catalog.drop_partitions(spark, table, years)
    rows = [(int(c.value), c.ok) for c in changes]
    return spark.createDataFrame(rows, "year int, dropped boolean")
