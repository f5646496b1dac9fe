"""Adding rows to standing Parquet tables, once, also when a run is stopped midway.

A load works in three steps:

1. its rows are written to a new folder beside the tables;
2. one file is added to the ledger, which names all that the load brings.  From then on
   these sources count as loaded;
3. the written files are moved into the tables.

A load that stops before step 2 has changed nothing, and its sources are loaded by the
next run.  One that stops after it is finished by the next run, which moves what is left.
Spark gives each written file a name of its own, so no file can arrive twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.session import child_directories, move_files, path_exists, remove_folder_of_run


class Loads:
    """The ledger and the unfinished loads of some tables, kept under ``folder``.

    ``tables`` gives each table's path by a short name; it must be the same in every run.
    ``entries`` is the DDL of the ledger's columns.  One run at a time may load.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, str], entries: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = tables
        self.entries = f"load string, {entries}"
        self.load = uuid.uuid4().hex

    def ledger(self) -> DataFrame:
        """All that has been loaded, one row for each source."""
        if not path_exists(self.spark, f"{self.folder}/ledger"):
            return self.spark.createDataFrame([], self.entries)
        return self.spark.read.schema(self.entries).parquet(f"{self.folder}/ledger")

    def finish(self) -> None:
        """Move what earlier loads had entered into the ledger but not yet into the tables."""
        begun = dict(child_directories(self.spark, f"{self.folder}/staged"))
        entered = {r[0] for r in self.ledger().where(F.col("load").isin(list(begun))).select("load").distinct().collect()}
        for load in sorted(entered):
            self._move(load)

    def stage(self, table: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write this load's rows of one table, in folders by the column ``by``; returns them as read back."""
        path = f"{self.folder}/staged/{self.load}/{table}"
        writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
        writer.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, entries: DataFrame) -> None:
        """Enter the load's sources into the ledger, then move its rows into the tables."""
        named = entries.select(F.lit(self.load).alias("load"), *entries.columns)
        named.coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")  # one file: all or nothing
        self._move(self.load)
        remove_folder_of_run(self.spark, f"{self.folder}/staged/{self.load}", self.load)

    def _move(self, load: str) -> None:
        for table, target in self.tables.items():
            move_files(self.spark, f"{self.folder}/staged/{load}/{table}", target)
