"""Report jobs over the star schema, built from the raw rows without writes.

Each job derives the models it needs lazily from the raw table; on a built
warehouse the same operators run over the saved model tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostar.operators import analytics as A
from aerostar.operators import models as M
from aerostar.plans.common import FACT_CTE, curated

_DIMS = FACT_CTE + """,
dim_operator AS (SELECT DISTINCT country, operator FROM fact WHERE operator IS NOT NULL),
dim_date AS (
  SELECT DISTINCT crash_date AS date, CAST(year(crash_date) AS INTEGER) AS year,
         CAST(month(crash_date) AS INTEGER) AS month
  FROM stg WHERE crash_date IS NOT NULL),
dim_aircraft AS (
  SELECT DISTINCT aircraft_type_full AS full_type, aircraft_maker
  FROM stg WHERE aircraft_type_full IS NOT NULL)"""

# DuckDB SQL stating the result of the reports, written as the plain join and
# aggregate that each report stands for.
OPERATOR_CRASH_TOTALS_SQL = "WITH " + _DIMS + """
SELECT d.operator, d.country, count(f.operator) AS crashes, CAST(sum(f.fatalities) AS BIGINT) AS fatalities
FROM dim_operator d LEFT JOIN fact f
  ON f.operator = d.operator AND f.country IS NOT DISTINCT FROM d.country
GROUP BY d.operator, d.country"""
MONTHLY_CRASH_COUNTS_SQL = "WITH " + _DIMS + """
SELECT d.year, d.month, count(*) AS crashes, count(*) FILTER (WHERE f.is_fatal) AS fatal_crashes,
       CAST(sum(f.fatalities) AS BIGINT) AS fatalities
FROM fact f JOIN dim_date d ON f.crash_date = d.date
GROUP BY d.year, d.month"""
MAKER_SAFETY_SUMMARY_SQL = "WITH " + _DIMS + """
SELECT aircraft_maker, crashes, fatal_crashes, aboard, survivors,
       CASE WHEN aboard <> 0 THEN 100 * CAST(survivors AS DOUBLE) / aboard END AS survival_pct
FROM (
  SELECT d.aircraft_maker, count(*) AS crashes, count(*) FILTER (WHERE f.is_fatal) AS fatal_crashes,
         CAST(sum(f.aboard) FILTER (WHERE f.aboard IS NOT NULL AND f.survivors IS NOT NULL) AS BIGINT) AS aboard,
         CAST(sum(f.survivors) FILTER (WHERE f.aboard IS NOT NULL AND f.survivors IS NOT NULL) AS BIGINT) AS survivors
  FROM fact f JOIN dim_aircraft d ON f.aircraft_type = d.full_type
  GROUP BY d.aircraft_maker) m"""
FATALITIES_BY_YEAR_SQL = "WITH " + FACT_CTE + """
SELECT year, count(*) AS crashes, count(*) FILTER (WHERE is_fatal) AS fatal_crashes,
       CAST(sum(aboard) AS BIGINT) AS aboard, CAST(sum(fatalities) AS BIGINT) AS fatalities,
       CAST(sum(ground) AS BIGINT) AS ground
FROM fact GROUP BY year"""
SEVERITY_BY_YEAR_SQL = "WITH " + FACT_CTE + """
SELECT year, crash_severity, count(*) AS crashes FROM fact GROUP BY year, crash_severity"""
TOP_OPERATORS_BY_FATALITIES_SQL = "WITH " + FACT_CTE + """
SELECT operator, fatalities, crashes, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT operator, fatalities, crashes, rank() OVER (ORDER BY fatalities DESC) AS rnk FROM (
    SELECT operator, CAST(sum(fatalities) AS BIGINT) AS fatalities, count(*) AS crashes
    FROM fact WHERE operator IS NOT NULL GROUP BY operator) t
  WHERE fatalities IS NOT NULL) r
WHERE rnk <= 10"""
FATALITIES_BY_COUNTRY_SQL = "WITH " + FACT_CTE + """
SELECT country, count(*) AS crashes, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM fact GROUP BY country"""
OPERATOR_COUNTRY_SPREAD_SQL = "WITH " + _DIMS + """
SELECT operator, count(DISTINCT country) AS n_countries, bool_or(country IS NULL) AS has_unknown
FROM dim_operator GROUP BY operator"""

SURVIVAL_BY_DECADE_SQL = "WITH " + FACT_CTE + """
SELECT decade, crashes, fatal_crashes, aboard, survivors,
       CASE WHEN aboard <> 0 THEN 100 * CAST(survivors AS DOUBLE) / aboard END AS survival_pct
FROM (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS crashes,
         count(*) FILTER (WHERE is_fatal) AS fatal_crashes,
         CAST(sum(aboard) FILTER (WHERE aboard IS NOT NULL AND survivors IS NOT NULL) AS BIGINT) AS aboard,
         CAST(sum(survivors) FILTER (WHERE aboard IS NOT NULL AND survivors IS NOT NULL) AS BIGINT) AS survivors
  FROM fact GROUP BY 1) d"""
FATALITIES_ROLLUP_SQL = "WITH " + FACT_CTE + """
SELECT CAST(grouping(country, year) AS INTEGER) AS level, country, year, count(*) AS crashes,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM fact GROUP BY ROLLUP (country, year)"""
OPERATOR_ACTIVITY_SPAN_SQL = "WITH " + FACT_CTE + """
SELECT operator, min(crash_date) AS first_crash, max(crash_date) AS last_crash,
       count(DISTINCT CASE WHEN crash_date IS NOT NULL THEN year END) AS active_years, count(*) AS crashes
FROM fact WHERE operator IS NOT NULL GROUP BY operator"""

DEADLIEST_CRASHES_BY_YEAR_SQL = "WITH " + FACT_CTE + """
SELECT year, CAST(rnk AS INTEGER) AS rank, crash_date, location, operator, aircraft_type, fatalities FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY fatalities DESC) AS rnk
  FROM fact WHERE fatalities IS NOT NULL) r
WHERE rnk <= 3"""


OPERATOR_ACCIDENT_FREE_SPANS_SQL = "WITH " + FACT_CTE + """,
spans AS (
  SELECT operator, lag(crash_date) OVER (PARTITION BY operator ORDER BY crash_date) AS span_start, crash_date AS span_end
  FROM (SELECT DISTINCT operator, crash_date FROM fact WHERE operator IS NOT NULL AND crash_date IS NOT NULL) d),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY operator) AS accident_days,
         row_number() OVER (PARTITION BY operator ORDER BY span_end - span_start DESC NULLS LAST, span_start) AS place
  FROM spans)
SELECT operator, accident_days, CAST(span_end - span_start AS INTEGER) AS longest_span_days, span_start,
       CASE WHEN span_start IS NOT NULL THEN span_end END AS span_end
FROM ranked WHERE place = 1"""

def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.stg_crashes(curated(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.fact_crashes(_staging(spark, source_dir))


def operator_crash_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and fatalities per operator dimension row."""
    stg = _staging(spark, source_dir)
    return A.operator_crash_totals(M.fact_crashes(stg), M.dim_operator(stg))


def monthly_crash_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatalities per year and month of the date dimension."""
    stg = _staging(spark, source_dir)
    return A.monthly_crash_counts(M.fact_crashes(stg), M.dim_date(stg))


def maker_safety_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and survival per aircraft maker."""
    stg = _staging(spark, source_dir)
    return A.maker_safety_summary(M.fact_crashes(stg), M.dim_aircraft(stg))


def fatalities_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and people sums per accident year."""
    return A.fatalities_by_year(_fact(spark, source_dir))


def severity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per year and severity class."""
    return A.severity_by_year(_fact(spark, source_dir))


def top_operators_by_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten operators with the most fatalities, ties at tenth place kept."""
    return A.top_operators_by_fatalities(_fact(spark, source_dir))


def fatalities_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and fatalities per accident country."""
    return A.fatalities_by_country(_fact(spark, source_dir))


def operator_country_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accident countries per operator, from the operator dimension."""
    return A.operator_country_spread(M.dim_operator(_staging(spark, source_dir)))


def approx_distinct_operators_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of the distinct operators per year."""
    return A.approx_distinct_operators_by_year(_fact(spark, source_dir))


def approx_fatality_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile of fatalities per year."""
    return A.approx_fatality_quantiles(_fact(spark, source_dir))


def survival_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and the share of people who survived, per decade."""
    return A.survival_by_decade(_fact(spark, source_dir))


def fatalities_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes and fatalities per country and year, per country, and in total."""
    return A.fatalities_rollup(_fact(spark, source_dir))


def operator_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last accident and active years per operator."""
    return A.operator_activity_span(_fact(spark, source_dir))


def deadliest_crashes_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three accidents with the most fatalities in each year, ties kept."""
    return A.deadliest_crashes_by_year(_fact(spark, source_dir))


def operator_accident_free_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each operator's longest time between two accident days."""
    return A.operator_accident_free_spans(M.fact_crashes(M.stg_crashes(curated(spark, source_dir))))
