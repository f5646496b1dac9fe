"""Pieces shared by the jobs: curated input, per-run databases and lakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar import catalog
from aerostar.operators.curate import curate_crashes
from aerostar.operators.models import MODEL_DESCRIPTIONS, stg_crashes
from aerostar.session import new_work_dir, unique_name
from aerostar.sources.lake import read_lake, write_partitioned_parquet
from aerostar.sources.tables import raw_crashes

STAGING = "stg_airplane_crashes"


def curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw accident rows of ``source_dir``, typed (lazy; nothing is written)."""
    return curate_crashes(raw_crashes(spark, source_dir))


def fresh_database(spark: SparkSession, prefix: str = "crash_dwh") -> str:
    """A new namespace with its own location under the shared folder."""
    name = unique_name(prefix)
    catalog.create_schema(spark, name, new_work_dir(spark, name))
    return name


def curated_lake(spark: SparkSession, source_dir: str) -> str:
    """Curate the raw rows into a new lake folder and return its path."""
    path = new_work_dir(spark, "lake")
    write_partitioned_parquet(curated(spark, source_dir), path)
    return path


def saved_staging(spark: SparkSession, curated_rows: DataFrame, database: str, root: str | None = None) -> str:
    """Build staging once as a table, its files under ``root`` if given; the other models read it by name."""
    name = f"{database}.{STAGING}"
    path = f"{root}/{STAGING}" if root else None
    catalog.materialize_table(stg_crashes(curated_rows), name, MODEL_DESCRIPTIONS[STAGING], path=path)
    return name


def staging_from_lake(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Curate into a lake, then save staging from it; returns (database, staging table)."""
    lake = curated_lake(spark, source_dir)
    db = fresh_database(spark)
    return db, saved_staging(spark, read_lake(spark, lake), db)


# DuckDB SQL stating the result of the curation, used by the tests of every job built
# on it.  DuckDB's own casts are laxer than the rules ('12.9' casts to 13 and
# try_strptime accepts '1/5/1990'), so the rules are spelled out: a shape check
# before the date parse, the integer-part regex before the cast, NULLIF before
# dividing, and trim of the space character only.
CURATED_CTE = r"""
curated AS (
  SELECT
    crash_date, location, operator, type, aircraft_maker, aboard, fatalities, ground,
    TRY_CAST(CAST(aboard AS BIGINT) - fatalities AS INTEGER) AS survivors,
    fatalities > 0 AS is_fatal,
    CASE WHEN fatalities = 0 THEN 'None'
         WHEN round(fatalities / NULLIF(aboard, 0) * 100, 1) < 5 THEN 'Low'
         WHEN round(fatalities / NULLIF(aboard, 0) * 100, 1) < 30 THEN 'Medium'
         ELSE 'High' END AS crash_severity,
    CAST(year(crash_date) AS INTEGER) AS year
  FROM (
    SELECT
      CASE WHEN regexp_full_match("Date", '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime("Date", '%m/%d/%Y') AS DATE) END AS crash_date,
      "Location" AS location,
      "Operator" AS operator,
      "Type" AS type,
      split_part("Type", ' ', 1) AS aircraft_maker,
      TRY_CAST(regexp_extract("Aboard", '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS aboard,
      TRY_CAST(regexp_extract("Fatalities", '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS fatalities,
      TRY_CAST(regexp_extract("Ground", '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS ground
    FROM crash_records
  ) typed
)"""

STAGING_CTE = CURATED_CTE + r""",
stg AS (
  SELECT crash_date, location, operator, type AS aircraft_type_full,
         split_part(type, ' ', 1) AS aircraft_maker,
         aboard, fatalities, ground, survivors, is_fatal, crash_severity, year
  FROM curated WHERE year IS NOT NULL
)"""

FACT_CTE = STAGING_CTE + r""",
fact AS (
  SELECT crash_date, location,
         trim(nullif(regexp_extract(location, ',[^,]*$'), '')[2:], ' ') AS country,
         operator, aircraft_type_full AS aircraft_type,
         aboard, fatalities, ground, survivors, is_fatal, crash_severity, year
  FROM stg
)"""

# The curated rows, as written to and read back from the lake.
CURATED_SQL = "WITH " + CURATED_CTE + "\nSELECT * FROM curated"
