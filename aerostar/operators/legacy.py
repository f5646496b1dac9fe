"""Checks on rows of the older nested Parquet layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF


def legacy_year_mismatch(rows: DataFrame) -> DataFrame:
    """Rows whose accident year differs from the year named by their ``Year=`` path."""
    named = rows.where(F.col("file_path").contains("Year=")).select(
        "file_path", "row_in_file", "crash_date", AF.path_year(F.col("file_path")).alias("path_year")
    )
    return named.where(
        F.col("crash_date").isNotNull() & (F.year("crash_date") != F.col("path_year"))
    )
