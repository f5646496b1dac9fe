"""Streaming ingestion of CSV files landing in a watched folder.

The file source remembers in its checkpoint which files it has read, so each
file is read once; the curation is stateless, so each micro-batch is the batch
plan over the new files.  Two sinks:

* the curated lake, through the Parquet file sink, whose commit log makes each
  micro-batch visible exactly once, so a restart after a stop neither loses
  nor repeats records;
* running per-year totals, a stateful aggregate whose state lives in the
  checkpoint; each micro-batch rewrites the complete result.

Lateness here is about landing time, not accident time, so no watermark drops
anything: every file that lands is counted in full whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostar.operators.curate import curate_crashes
from aerostar.session import qualified
from aerostar.sources.raw_csv import landed_records, positional

# The file source ignores files older than this, relative to the newest one; the
# longest time that it takes, so that every file counts, however late or old.
MAX_FILE_AGE = f"{2**63 - 1}ms"
# Fields that a landed file's header may have.
MAX_FIELDS = 100
# Tasks that write one year of a micro-batch.
YEAR_TASKS = 4


def landed_stream(
    spark: SparkSession,
    watch_dir: str,
    relative_to: str | None = None,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Records of files landing under ``watch_dir``, mapped by each file's header.

    A header with more than ``max_fields`` fields stops the stream with an error that names the file.

    The file source lists the whole watched folder on every trigger.  With
    ``archive_dir`` set, files are moved there once their batch is committed,
    which keeps that listing short on a folder that grows for years; the
    default leaves landed files where they are.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    base = qualified(spark, relative_to) if relative_to else None
    return landed_records(positional(reader, watch_dir, max_fields), base)


def _curate_keeping_ids(records: DataFrame) -> DataFrame:
    """Curate landed records, keeping their ``file_name`` and ``record_no``."""
    return curate_crashes(records, keep=("file_name", "record_no"))


def stream_to_lake(
    records: DataFrame, lake: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append curated records to the year-partitioned lake through the file sink.

    Adaptive execution does not run in streams, so each micro-batch is
    hash-partitioned by year before the sink: a year's rows of one batch land
    in at most ``YEAR_TASKS`` files instead of one per task, and as many tasks
    share a large year.
    """
    writer = (
        _curate_keeping_ids(records)
        .repartition("year", F.pmod(F.xxhash64("file_name"), F.lit(YEAR_TASKS)))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("year")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(lake)


def year_totals(records: DataFrame) -> DataFrame:
    """Running accidents and fatalities per year, NULL year included."""
    curated = _curate_keeping_ids(records)
    return curated.groupBy("year").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
    )


def stream_year_totals(
    records: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-year totals in the checkpoint's state; each batch rewrites the complete result.

    Rewriting the complete result is idempotent, so a micro-batch replayed
    after a failure leaves the same result.
    """

    def write_result(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        year_totals(records)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_result)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
