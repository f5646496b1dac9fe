"""Jobs mapping each distinct raw text to the value the curation derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import values as V
from aerostar.sources.tables import raw_crashes

_INT = r"TRY_CAST(regexp_extract({c}, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER)"

# DuckDB SQL stating the result of the lookup tables.
PARSE_DATE_SQL = """
SELECT "Date", CASE WHEN regexp_full_match("Date", '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime("Date", '%m/%d/%Y') AS DATE) END AS crash_date
FROM (SELECT DISTINCT "Date" FROM crash_records) d"""
LENIENT_COUNTS_SQL = f"""
SELECT raw, {_INT.format(c="raw")} AS value FROM (
  SELECT "Aboard" AS raw FROM crash_records UNION SELECT "Fatalities" FROM crash_records
  UNION SELECT "Ground" FROM crash_records) v"""
AIRCRAFT_MAKER_SQL = """
SELECT "Type", split_part("Type", ' ', 1) AS aircraft_maker FROM (SELECT DISTINCT "Type" FROM crash_records) t"""
LOCATION_COUNTRY_SQL = """
SELECT "Location", trim(nullif(regexp_extract("Location", ',[^,]*$'), '')[2:], ' ') AS country
FROM (SELECT DISTINCT "Location" FROM crash_records) l"""
CASUALTY_MEASURES_SQL = f"""
SELECT "Aboard" AS raw_aboard, "Fatalities" AS raw_fatalities, a AS aboard, f AS fatalities,
       TRY_CAST(CAST(a AS BIGINT) - f AS INTEGER) AS survivors,
       round(f / NULLIF(a, 0) * 100, 1) AS severity_pct,
       CASE WHEN f = 0 THEN 'None' WHEN round(f / NULLIF(a, 0) * 100, 1) < 5 THEN 'Low'
            WHEN round(f / NULLIF(a, 0) * 100, 1) < 30 THEN 'Medium' ELSE 'High' END AS crash_severity,
       f > 0 AS is_fatal
FROM (SELECT "Aboard", "Fatalities", {_INT.format(c='"Aboard"')} AS a, {_INT.format(c='"Fatalities"')} AS f
      FROM (SELECT DISTINCT "Aboard", "Fatalities" FROM crash_records) p) t"""
SURVIVAL_RATE_SQL = f"""
SELECT "Aboard", "Fatalities", TRY_CAST(CAST(a AS BIGINT) - f AS INTEGER) / NULLIF(a, 0) * 100 AS survival_rate
FROM (SELECT "Aboard", "Fatalities", {_INT.format(c='"Aboard"')} AS a, {_INT.format(c='"Fatalities"')} AS f
      FROM (SELECT DISTINCT "Aboard", "Fatalities" FROM crash_records) p) t"""


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw date text and its strict ``MM/dd/yyyy`` date."""
    return V.parse_date_values(raw_crashes(spark, source_dir))


def lenient_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw people-count text and its integer."""
    return V.lenient_count_values(raw_crashes(spark, source_dir))


def aircraft_maker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw aircraft type and its maker."""
    return V.aircraft_maker_values(raw_crashes(spark, source_dir))


def location_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw location and its country."""
    return V.location_country_values(raw_crashes(spark, source_dir))


def casualty_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw (aboard, fatalities) pair and its survivors, percentage, class and flag."""
    return V.casualty_measure_values(raw_crashes(spark, source_dir))


def survival_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw (aboard, fatalities) pair and its survival rate."""
    return V.survival_rate_values(raw_crashes(spark, source_dir))
