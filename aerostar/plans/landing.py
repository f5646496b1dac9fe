"""Jobs over the landing table itself: header checks and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import landing as LD
from aerostar.schemas import RAW_COLUMNS
from aerostar.sources.tables import read_table

# DuckDB SQL stating the result of the re-delivery report.
REDELIVERED_FILES_SQL = """
SELECT f.file_name, g.first_file, f.landed_at FROM landing_files f JOIN (
  SELECT content, arg_min(file_name, (landed_at, file_id)) AS first_file, min(landed_at) AS first_at
  FROM landing_files GROUP BY content) g ON f.content = g.content
WHERE f.landed_at > g.first_at"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]"
LANDING_HEADER_CHECK_SQL = f"""
SELECT file_name, CAST(len(header) AS INTEGER) AS n_columns,
       list_filter({_EXPECTED}, lambda c: NOT list_contains(header, c)) AS missing,
       list_filter(header, lambda c: NOT list_contains({_EXPECTED}, c)) AS unexpected,
       header = {_EXPECTED} AS same_order
FROM (SELECT file_name, string_split(regexp_extract(content, '^[^\r\n]*'), ',') AS header FROM landing_files) h"""


def landing_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed file's header against the expected raw columns."""
    return LD.landing_header_check(read_table(spark, source_dir, "landing_files"))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file."""
    return LD.redelivered_files(read_table(spark, source_dir, "landing_files"))
