"""Jobs over the rows of the older nested Parquet layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators.legacy import legacy_year_mismatch as year_mismatch
from aerostar.sources.tables import read_table

# DuckDB SQL stating the result of the year mismatch check.
LEGACY_YEAR_MISMATCH_SQL = """
SELECT file_path, row_in_file, crash_date, path_year FROM (
  SELECT file_path, row_in_file, crash_date,
         TRY_CAST(regexp_extract(file_path, 'Year=([^/]*)', 1) AS INTEGER) AS path_year
  FROM legacy_crash_files WHERE contains(file_path, 'Year=')) r
WHERE crash_date IS NOT NULL AND year(crash_date) <> path_year"""


def legacy_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy rows whose accident year differs from the year in their path."""
    return year_mismatch(read_table(spark, source_dir, "legacy_crash_files"))
