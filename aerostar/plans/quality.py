"""Data quality jobs over the raw and curated accident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import narratives
from aerostar.operators import quality as Q
from aerostar.plans.common import CURATED_CTE, curated
from aerostar.sources.tables import raw_crashes

_DATE = """CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"""
_INT = r"TRY_CAST(regexp_extract({c}, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER)"
_RAW = '"Date", "Time", "Location", "Operator", "Flight", "Route", "Type", "Registration", "Aboard", "Fatalities", "Ground", "Summary"'


def _bad_sql(c: str, rule: str) -> str:
    return f"(coalesce({c}, '') <> '' AND {rule.format(c=c)} IS NULL)"


# DuckDB SQL stating the result of the checks.
RAW_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce("{name}", '') = '') AS missing_rows,
       {f'count(*) FILTER (WHERE {_bad_sql(chr(34) + name + chr(34), rule)})' if rule else 'CAST(0 AS BIGINT)'} AS unparsed_rows
FROM crash_records"""
    for name, rule in [
        ("Date", _DATE), ("Location", None), ("Operator", None), ("Type", None),
        ("Aboard", _INT), ("Fatalities", _INT), ("Ground", _INT),
    ]
)
UNPARSED_RAW_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_RAW}, list_filter([
      CASE WHEN {_bad_sql('"Date"', _DATE)} THEN 'Date' END,
      CASE WHEN {_bad_sql('"Aboard"', _INT)} THEN 'Aboard' END,
      CASE WHEN {_bad_sql('"Fatalities"', _INT)} THEN 'Fatalities' END,
      CASE WHEN {_bad_sql('"Ground"', _INT)} THEN 'Ground' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM crash_records) r
WHERE len(bad_fields) > 0"""
ROWS_WITHOUT_YEAR_SQL = f"""
SELECT "Date", count(*) AS rows FROM crash_records WHERE {_DATE.format(c='"Date"')} IS NULL GROUP BY "Date" """
IMPLAUSIBLE_COUNTS_SQL = "WITH " + CURATED_CTE + """
SELECT * FROM (
  SELECT crash_date, operator, type, aboard, fatalities, ground, survivors,
         coalesce(fatalities > aboard, false) AS fatalities_exceed_aboard,
         coalesce(aboard < 0 OR fatalities < 0 OR ground < 0, false) AS negative_count
  FROM curated) c
WHERE fatalities_exceed_aboard OR negative_count"""
DUPLICATE_RAW_RECORDS_SQL = f"""
SELECT {_RAW}, count(*) AS copies FROM crash_records GROUP BY ALL HAVING count(*) > 1"""

NARRATIVE_WORDS_SQL = rf"""
WITH told AS (
  SELECT Summary, {_INT.format(c='"Fatalities"')} > 0 AS fatal FROM crash_records
  WHERE Summary IS NOT NULL AND {_INT.format(c='"Fatalities"')} IS NOT NULL),
words AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(Summary, '\p{{L}}+'), lambda w: lower(w)))) AS word, fatal FROM told)
SELECT word, count(*) AS accidents, count(*) FILTER (WHERE fatal) AS fatal_accidents,
       count(*) FILTER (WHERE fatal) / count(*)
         / nullif((SELECT count(*) FILTER (WHERE fatal) / count(*) FROM told), 0) AS fatal_lift
FROM words GROUP BY word"""


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparsable rows per used raw column."""
    return Q.raw_quality_report(raw_crashes(spark, source_dir))


def unparsed_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a present but untypable date or count, and which fields fail."""
    return Q.unparsed_raw_rows(raw_crashes(spark, source_dir))


def rows_without_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date texts that leave rows without a year, with their counts."""
    return Q.rows_without_year(raw_crashes(spark, source_dir))


def implausible_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows whose people counts contradict each other."""
    return Q.implausible_counts(curated(spark, source_dir))


def duplicate_raw_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return Q.duplicate_raw_records(raw_crashes(spark, source_dir))


def operator_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator spellings that differ only in case or spacing."""
    return Q.operator_name_variants(raw_crashes(spark, source_dir))


def narrative_words_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the accident narratives, and how they go with fatal accidents."""
    return narratives.words_by_outcome(raw_crashes(spark, source_dir))
