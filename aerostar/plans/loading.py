"""Jobs that bring new rows into a standing lake.

They keep a ledger of what they loaded (see :mod:`aerostar.sources.loads`), so that they
can be repeated at any time, also after a stop midway, without losing or doubling a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.operators.curate import curate_crashes
from aerostar.operators.quality import bad_fields
from aerostar.schemas import LEGACY_COLUMNS, RAW_COLUMNS
from aerostar.session import qualified
from aerostar.sources.legacy import copy_whole_files, list_nested_files, report_skipped
from aerostar.sources.loads import Loads
from aerostar.sources.raw_csv import check_names, scan_landed_csv

#: What the ledger of landed files keeps of each file.
LANDING_ENTRIES = (
    "file_name string, digest string, landed_at timestamp, outcome string, same_as string, records bigint, quarantined bigint"
)
#: What the ledger of backfilled files keeps.
BACKFILL_ENTRIES = "file_path string, rows bigint"


def ingest_landing(
    spark: SparkSession,
    landing: str,
    lake: str,
    quarantine: str,
    log: str,
    arrivals: DataFrame | None = None,
    relative_to: str | None = None,
) -> DataFrame:
    """Load the landed CSV files that are new, each content once, and set bad records aside.

    A record whose date or counts hold text that cannot be typed goes to the ``quarantine``
    table with its raw values, ``file_name``, ``record_no`` and ``bad_fields``.  All others go
    to the ``lake``, curated and partitioned by year, with ``file_name`` and ``record_no``.
    Bad records count in the numbering.

    Of files with the same bytes only the first to land is loaded.  ``arrivals`` (``file_name``,
    ``landed_at``, ``file_id``) says which that is; without it, files count as landed when
    they were last modified, and the smaller name wins a tie.  File names are relative to
    ``relative_to``.

    Returns the ledger kept in the folder ``log``: every file seen, with ``outcome`` ``loaded`` or
    ``repeat`` (then ``same_as`` is the loaded file), its records and how many are in quarantine.
    With no new file, nothing is written.
    """
    loads = Loads(spark, log, {"lake": lake, "quarantine": quarantine}, LANDING_ENTRIES)
    loads.finish()
    known = loads.ledger()
    base = qualified(spark, relative_to) if relative_to else None
    name = F.expr(f"substring(path, {len(base) + 2})") if base else F.col("path")
    check_names(spark, landing)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    seen = files.select(
        name.alias("file_name"), "path", F.sha2("content", 256).alias("digest"), F.col("modificationTime").alias("modified")
    )
    if arrivals is None:
        seen = seen.select("*", F.col("modified").alias("landed_at"), F.lit(0).cast("bigint").alias("file_id"))
    else:
        times = arrivals.select("file_name", F.col("landed_at").cast("timestamp").alias("landed_at"), "file_id")
        seen = seen.join(times, "file_name", "left").withColumn("landed_at", F.coalesce("landed_at", "modified"))
    new = loads.stage("files", seen.join(known, ["file_name", "digest"], "left_anti"))
    if new.isEmpty():
        return known.drop("load")

    # One row for each content: the file that was loaded before, or else the first to land.
    before = known.where("outcome = 'loaded'").select("digest", F.col("file_name").alias("loaded_before"))
    first = new.groupBy("digest").agg(F.min(F.struct("landed_at", "file_id", "file_name")).alias("first"))
    origin = first.join(before, "digest", "left").select(
        "digest", F.coalesce("loaded_before", "first.file_name").alias("origin"), F.col("loaded_before").isNull().alias("is_new")
    )
    judged = new.join(origin, "digest").withColumn("loaded", F.col("is_new") & (F.col("file_name") == F.col("origin")))
    judged = loads.stage("judged", judged)

    chosen = [r[0] for r in judged.where("loaded").select("path").collect()]  # names, which the scan uses to leave out files
    records = scan_landed_csv(spark, landing, relative_to, only=chosen)
    records = loads.stage("records", records.withColumn("bad_fields", bad_fields()))
    bad = F.size("bad_fields") > 0
    loads.stage("lake", curate_crashes(records.where(~bad), keep=("file_name", "record_no")), by="year")
    loads.stage("quarantine", records.where(bad).select("file_name", "record_no", *RAW_COLUMNS, "bad_fields"))

    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("quarantined"))
    number = lambda c: F.when(F.col("loaded"), F.coalesce(c, F.lit(0))).alias(c)
    loads.commit(
        judged.join(counts, "file_name", "left").select(
            "file_name",
            "digest",
            "landed_at",
            F.when(F.col("loaded"), "loaded").otherwise("repeat").alias("outcome"),
            F.when(~F.col("loaded"), F.col("origin")).alias("same_as"),
            number("records"),
            number("quarantined"),
        )
    )
    return loads.ledger().drop("load")


def backfill_from_legacy(
    spark: SparkSession, legacy: str, lake: str, log: str, relative_to: str | None = None
) -> DataFrame:
    """Add the rows of the older nested layout to a lake, beside the rows it holds.

    Each row goes to the year that its file's path names; its other values stay as stored.
    The legacy files stay in place.  The folder ``log`` keeps a ledger of the files brought in,
    so another run adds only what is new, such as a file that has been repaired since.

    Returns the ``file_path`` of the files that were skipped because they could not be read whole.
    """
    loads = Loads(spark, log, {"lake": lake}, BACKFILL_ENTRIES)
    loads.finish()
    listed = list_nested_files(spark, legacy, relative_to)
    new = loads.stage("listed", listed.join(loads.ledger().select("file_path"), "file_path", "left_anti"))
    if new.isEmpty():
        return report_skipped(spark, [])
    rows, skipped = copy_whole_files(spark, legacy, new, loads.stage, relative_to)
    entries = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    if not entries.isEmpty():
        loads.stage("lake", rows.select(*LEGACY_COLUMNS, AF.path_year(F.col("file_path")).alias("year")), by="year")
        loads.commit(entries)
    return report_skipped(spark, skipped)
