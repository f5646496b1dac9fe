"""Reading the source tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, one Parquet dataset per source table."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed accident rows: every column a nullable string."""
    return read_table(spark, source_dir, "crash_records")
