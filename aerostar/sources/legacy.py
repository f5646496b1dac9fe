"""The older nested Parquet layouts and their re-layout into the flat lake.

Two older layouts exist: ``Year=YYYY/data.parquet/*.parquet`` and
``Year=YYYY/Month=M/*.parquet``, next to decoys (``other/``, ``.bak``
folders, ``.tmp`` files).  Mixed partition names under one root defeat
partition discovery, so these readers list files recursively, select them by
path, and take the year and month from the path themselves.

Damaged files are skipped whole.  Spark's ``ignoreCorruptFiles`` alone would keep
the rows in front of the damage, so the rows that decode are counted per file and
compared with the number that the file's footer states.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.functions.paths import scanned_path
from aerostar.schemas import LEGACY_COLUMNS, LEGACY_SCHEMA
from aerostar.session import new_work_dir, qualified, remove_own_dir
from aerostar.sources.lake import write_partitioned_parquet


def _relative(path_col, base: str | None):
    """``path_col`` with the qualified ``base`` folder and its slash cut off."""
    if base is None:
        return path_col
    return path_col.substr(len(base) + 2, 1 << 30)


def nested_file_selected(relative_path):
    """The nested layout's data files: ``.parquet`` under both ``Year=`` and ``data.parquet/``."""
    return (
        relative_path.endswith(".parquet")
        & relative_path.contains("Year=")
        & relative_path.contains("data.parquet/")
    )


def _tolerant_reader(spark: SparkSession):
    """Reads Parquet files at any depth and passes over what it cannot read."""
    return (
        spark.read.schema(LEGACY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreCorruptFiles", "true")
    )


def _parquet_files(spark: SparkSession, root: str, selected=lambda path: F.lit(True)) -> DataFrame:
    """Stored rows and ``_path`` of the files under ``root`` that are selected and undamaged."""
    files = _tolerant_reader(spark).parquet(root)
    path = scanned_path()
    rows = files.select(*LEGACY_COLUMNS, path.alias("_path")).where(selected(F.col("_path")))
    # Without a data column only footers are read; the hash makes Spark decode every column.
    stated = files.select(path.alias("_path")).where(selected(F.col("_path"))).groupBy("_path").agg(F.count("*").alias("stated"))
    decoded = rows.groupBy("_path").agg(F.count("*").alias("decoded"), F.max(F.xxhash64(*LEGACY_COLUMNS)).alias("hash"))
    whole = decoded.join(stated, "_path").where((F.col("decoded") == F.col("stated")) & F.col("hash").isNotNull())
    return rows.join(whole, "_path", "left_semi")


def scan_nested_parquet(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Rows of the nested layout's data files with their path, stored values unchanged.

    ``file_path`` is relative to ``relative_to`` when given.  The path
    predicate only reads the file metadata column, so Spark prunes the
    non-matching files from the scan instead of reading and dropping them.
    """
    base = qualified(spark, relative_to) if relative_to else None
    rows = _parquet_files(spark, root, lambda path: nested_file_selected(_relative(path, base)))
    return rows.select(_relative(F.col("_path"), base).alias("file_path"), *LEGACY_COLUMNS)


def list_files(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Paths of all files under ``root``; only the listing is read, not the contents."""
    base = qualified(spark, relative_to) if relative_to else None
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    )
    return listing.select(_relative(F.col("path"), base).alias("file_path"))


def list_nested_files(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """The ``file_path`` of the nested layout's data files, readable or not."""
    return list_files(spark, root, relative_to).where(nested_file_selected(F.col("file_path")))


def skipped_nested_files(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Selected data files that gave no rows: the damaged ones, and any that hold none."""
    read = scan_nested_parquet(spark, root, relative_to).select("file_path").distinct()
    return list_nested_files(spark, root, relative_to).join(read, "file_path", "left_anti")


def copy_whole_files(
    spark: SparkSession,
    root: str,
    listed: DataFrame,
    store: Callable[[str, DataFrame], DataFrame],
    relative_to: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Copy the ``listed`` data files, each whole or not at all, and account for every one.

    The files are read once, into a table that ``store`` writes and reads back.  A file whose
    copied rows are fewer than its footer states is left out.  All files left out are then
    read once more: if one can be read now, its first failure was a passing one, and the job
    stops with an error instead of taking the file for a damaged one.

    Returns the rows with their ``file_path``, and the paths of the files left out.
    """
    base = qualified(spark, relative_to) if relative_to else None
    path = _relative(scanned_path(), base).alias("file_path")
    files = _tolerant_reader(spark).parquet(root)
    rows = files.select(path, *LEGACY_COLUMNS).where(nested_file_selected(F.col("file_path")))
    copied = store("copied", rows.join(listed, "file_path", "left_semi"))
    stated = files.select(path).where(nested_file_selected(F.col("file_path"))).groupBy("file_path").agg(F.count("*").alias("stated"))
    counted = copied.groupBy("file_path").agg(F.count("*").alias("copied"))
    whole = store("whole", counted.join(stated, "file_path").where("copied = stated").select("file_path"))
    left_out = sorted(r[0] for r in listed.join(whole, "file_path", "left_anti").collect())
    if left_out:
        again = _parquet_files(spark, root, lambda p: _relative(p, base).isin(left_out)).select("_path").distinct()
        passing = [r[0] for r in again.limit(10).collect()]
        if passing:
            raise OSError(f"files that could not be read at first can be read now; run again: {', '.join(passing)}")
    return copied.join(whole, "file_path", "left_semi"), left_out


def report_skipped(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The skipped files as a table; a warning gives their number and the first of them."""
    if paths:
        warnings.warn(f"{len(paths)} files could not be read and were skipped: {', '.join(paths[:10])}", stacklevel=3)
    return spark.createDataFrame([(p,) for p in paths], "file_path string")


def relayout_by_year(
    spark: SparkSession, root: str, target: str, mode: str = "overwrite", relative_to: str | None = None
) -> DataFrame:
    """Copy the nested layout's rows into one ``year=YYYY`` directory per year under ``target``.

    The year comes from the path (the integer after the first ``Year=``).  The source stays in
    place.  Rows are first copied to a work folder; ``target`` changes only after every file is
    accounted for (see :func:`copy_whole_files`), so an error in passing leaves its years as
    they were.  The default replaces only the years being written (dynamic partition
    overwrite), so a rerun gives the same rows; ``mode="append"`` adds to what is there.

    Returns the ``file_path`` of the files that this run skipped: those that cannot be read
    whole, and any without rows.  A warning names them too.
    """
    work = new_work_dir(spark, "relayout")

    def store(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    rows, skipped = copy_whole_files(spark, root, list_nested_files(spark, root, relative_to), store, relative_to)
    out = rows.select(*LEGACY_COLUMNS, AF.path_year(F.col("file_path")).alias("year"))
    write_partitioned_parquet(out, target, mode=mode, partition_overwrite="dynamic")
    remove_own_dir(spark, work)
    return report_skipped(spark, skipped)


def scan_monthly_layout(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Rows of one ``Year=YYYY/Month=M`` folder as one partition, year and month from the path."""
    folder = f"{root.rstrip('/')}/Year={int(year)}/Month={int(month)}"
    rows = _parquet_files(spark, folder)
    y = F.regexp_extract(F.col("_path"), r"/Year=([0-9]+)/Month=([0-9]+)/", 1).cast("int")
    m = F.regexp_extract(F.col("_path"), r"/Year=([0-9]+)/Month=([0-9]+)/", 2).cast("int")
    return rows.select(*LEGACY_COLUMNS, y.alias("year"), m.alias("month"))


def first_file_schema(spark: SparkSession, folder: str):
    """The stored schema of the first readable ``.parquet`` file under ``folder``, by path order."""
    paths = list_files(spark, folder).where(F.col("file_path").endswith(".parquet")).orderBy("file_path")
    for row in paths.toLocalIterator():
        try:
            return spark.read.parquet(row["file_path"]).schema
        except Exception:  # an unreadable file: try the next one
            continue
    raise FileNotFoundError(f"no readable parquet file under {folder}")
