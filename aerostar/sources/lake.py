"""The curated lake: snappy Parquet with one directory per accident year.

Writes rebalance rows by year first.  Without that, every task would write one
small file for every year it happens to hold; with it, each year goes to as
few tasks as its size needs, and adaptive execution splits a large year into
several tasks of the advisory partition size instead of one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.schemas import CURATED_COLUMNS, CURATED_SCHEMA

PARTITION_COLUMN = "year"


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    by: str = PARTITION_COLUMN,
    mode: str = "overwrite",
    partition_overwrite: str = "static",
) -> None:
    """Write ``df`` as snappy Parquet partitioned by ``by``.

    ``partition_overwrite="static"`` with ``mode="overwrite"`` replaces the
    whole dataset, including years missing from ``df``; ``"dynamic"`` replaces
    only the years ``df`` has rows for.  Rows with a NULL year go to the
    ``__HIVE_DEFAULT_PARTITION__`` directory.
    """
    (
        df.hint("rebalance", by)
        .write.mode(mode)
        .option("partitionOverwriteMode", partition_overwrite)
        .option("compression", "snappy")
        .partitionBy(by)
        .parquet(path)
    )


def read_lake(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Read the lake with its fixed schema; ``year`` comes from the directory names."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def scan_partition(spark: SparkSession, path: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of one year, or of one year and month, of the lake.

    The year predicate is a partition filter, so other years' directories are
    not listed or read; the month predicate runs on the rows of that year.
    """
    df = read_lake(spark, path).where(F.col(PARTITION_COLUMN) == F.lit(int(year)))
    if month is not None:
        df = df.where(F.month("crash_date") == F.lit(int(month)))
    return df


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The columns of ``df`` as ``(position, name, type)`` rows, position from 1."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in no set order unless ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def preview_year_partition(spark: SparkSession, path: str, year: int, n: int = 5) -> DataFrame:
    """The first rows of one year, without the year column the directory carries."""
    rows = scan_partition(spark, path, year)
    return preview(rows.select(*[c for c in CURATED_COLUMNS if c != PARTITION_COLUMN]), n)


def refresh_years(batch: DataFrame, path: str, by: str = PARTITION_COLUMN) -> None:
    """Replace only the year partitions ``batch`` has rows for, the NULL year included."""
    write_partitioned_parquet(batch, path, by=by, mode="overwrite", partition_overwrite="dynamic")


def compact_year_partitions(spark: SparkSession, path: str, staging_path: str) -> None:
    """Rewrite every year of the lake into fewer, larger files.

    The lake is first copied to ``staging_path``, which cuts the lineage from
    the files about to be replaced; the copy is then written back with dynamic
    partition overwrite, so Spark replaces each year directory it writes, the
    NULL year included, and removes the old files.  ``staging_path`` must be a
    new folder; it is left for the caller, who created it, to remove.
    """
    current = spark.read.schema(CURATED_SCHEMA).parquet(path)
    current.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.schema(CURATED_SCHEMA).parquet(staging_path)
    refresh_years(staged, path)
