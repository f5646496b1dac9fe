"""Namespaces, external tables and their partitions in the Spark catalog.

Catalog calls run on the driver by nature; only partition lists pass through
it, never rows.  Identifiers are quoted and paths escaped before they are put
into DDL text.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.schemas import ddl_columns


def quote_ident(name: str) -> str:
    """Back-quote each part of a dotted identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it is missing."""
    where = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}{where}")


def replace_external_table(
    spark: SparkSession, table: str, schema: T.StructType, path: str, by: str = "year"
) -> None:
    """Drop the table if present and declare it again over ``path``.

    The files stay; the new table has no partition registered, so it reads no
    rows until partitions are added.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(table)}")
    spark.sql(
        f"CREATE TABLE {quote_ident(table)} ({ddl_columns(schema)}) USING PARQUET "
        f"PARTITIONED BY ({quote_ident(by)}) LOCATION {quote_literal(path)}"
    )


def scan_external_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table through the catalog: only its registered partitions are visible."""
    return spark.table(table)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Declared columns as ``(position, name, type, is_partition)``, position from 1."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, name string, type string, is_partition boolean")


@dataclass
class PartitionChange:
    """Outcome of registering or unregistering one partition."""

    value: str
    location: str | None
    ok: bool
    error: str | None = None


def _spec(column: str, value) -> str:
    return f"{quote_ident(column)}={quote_literal(str(value))}"


# Partitions per ALTER TABLE statement when registering many at once.
ADD_BATCH = 500


def add_partitions(
    spark: SparkSession, table: str, partitions: list[tuple[object, str]], column: str = "year"
) -> list[PartitionChange]:
    """Register each ``(value, location)`` unless the value is already registered.

    Partitions go in batched ``ALTER TABLE ... ADD IF NOT EXISTS`` statements
    of up to ``ADD_BATCH``; if a batch fails, each of its partitions is retried
    alone and a failure is reported while the others go on.  Adding the same
    partitions again changes nothing.
    """
    changes: list[PartitionChange] = []
    for start in range(0, len(partitions), ADD_BATCH):
        changes.extend(_add_batch(spark, table, partitions[start:start + ADD_BATCH], column))
    return changes


def _add_batch(
    spark: SparkSession, table: str, partitions: list[tuple[object, str]], column: str
) -> list[PartitionChange]:
    clauses = " ".join(
        f"PARTITION ({_spec(column, v)}) LOCATION {quote_literal(loc)}" for v, loc in partitions
    )
    try:
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {clauses}")
        return [PartitionChange(str(v), loc, True) for v, loc in partitions]
    except Exception:  # the batch is retried one partition at a time below
        pass
    changes = []
    for v, loc in partitions:
        try:
            spark.sql(
                f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS "
                f"PARTITION ({_spec(column, v)}) LOCATION {quote_literal(loc)}"
            )
            changes.append(PartitionChange(str(v), loc, True))
        except Exception as exc:  # reported to the caller; the rest still run
            changes.append(PartitionChange(str(v), loc, False, str(exc).splitlines()[0]))
    return changes


def move_partition(spark: SparkSession, table: str, value: object, location: str, column: str = "year") -> PartitionChange:
    """Point a registered partition at another folder; no file moves.  A failure is reported."""
    try:
        spark.sql(
            f"ALTER TABLE {quote_ident(table)} PARTITION ({_spec(column, value)}) SET LOCATION {quote_literal(location)}"
        )
        return PartitionChange(str(value), location, True)
    except Exception as exc:  # reported to the caller; the rest still run
        return PartitionChange(str(value), location, False, str(exc).splitlines()[0])


def report_failures(table: str, changes: list[PartitionChange], complete: bool = False) -> None:
    """Name the partitions whose change failed: in a warning, or in an error if all had to succeed."""
    failed = [f"{c.value} ({c.error})" for c in changes if not c.ok]
    if failed:
        message = f"partitions of {table} left as they were: {', '.join(failed)}"
        if complete:
            raise RuntimeError(message)
        warnings.warn(message, stacklevel=3)


def partition_values(spark: SparkSession, table: str) -> list[str]:
    """Registered partition values, as ``SHOW PARTITIONS`` prints them."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_ident(table)}").collect()
    return [r[0].split("=", 1)[1] for r in rows]


def partition_location(spark: SparkSession, table: str, column: str, value: str) -> str | None:
    """The registered location of one partition."""
    rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_ident(table)} PARTITION ({_spec(column, value)})"
    ).collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def partition_listing(spark: SparkSession, table: str, column: str = "year") -> DataFrame:
    """Registered partitions as ``(schemaname, tablename, values, location)`` rows.

    ``values`` is the partition value as a one-element JSON list, the same shape
    as an exported catalog listing, so the listing reports apply to both.
    """
    db, _, name = table.rpartition(".")
    db = db or spark.catalog.currentDatabase()
    rows = []
    for value in partition_values(spark, table):
        rows.append((db, name, f'["{value}"]', partition_location(spark, table, column, value)))
    return spark.createDataFrame(rows, "schemaname string, tablename string, values string, location string")


def drop_partitions(
    spark: SparkSession, table: str, values: list[object], column: str = "year"
) -> list[PartitionChange]:
    """Unregister each partition in the given order; files stay.

    A value that is not registered makes its drop fail; the failure is
    reported and the remaining drops still run.
    """
    changes = []
    for v in values:
        try:
            spark.sql(f"ALTER TABLE {quote_ident(table)} DROP PARTITION ({_spec(column, v)})")
            changes.append(PartitionChange(str(v), None, True))
        except Exception as exc:  # reported to the caller; the rest still run
            changes.append(PartitionChange(str(v), None, False, str(exc).splitlines()[0]))
    return changes


def materialize_table(
    df: DataFrame,
    name: str,
    comment: str | None = None,
    partition_by: tuple[str, ...] = (),
    path: str | None = None,
) -> None:
    """Rebuild a model as a table in full, with its description.

    With ``path`` the table's files are kept there, and what a stopped run left
    in that folder is replaced.

    With ``partition_by`` the table gets one directory per value, written
    after a rebalance on those columns so each value lands in few files.
    """
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    if path:
        writer = writer.option("path", path)
    writer.mode("overwrite").format("parquet").saveAsTable(name)
    if comment:
        df.sparkSession.sql(f"COMMENT ON TABLE {quote_ident(name)} IS {quote_literal(comment)}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The description attached to a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    for r in rows:
        if r[0] == "Comment":
            return r[1]
    return None


def row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """``(table_name, row_count)`` for each ``(label, table)``, as one lazy union of counts."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def switch_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the rows of the external Parquet table ``name`` by ``df``, which may read that table.

    The rows are written to the new folder ``path`` before one catalog call points the table there.  So a run that
    stops midway leaves the old table whole.  The old files stay.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_literal(path)}")
    spark.catalog.refreshTable(name)
