"""The models, reports, lookups and checks agree with DuckDB SQL stating the same result."""

from __future__ import annotations

import pytest

from aerostar.plans import models, quality, reports, values
from tests.duck import assert_same_rows

CASES = [
    (models.stg_crashes, models.STG_CRASHES_SQL),
    (models.fact_crashes, models.FACT_CRASHES_SQL),
    (models.fact_since_year, models.FACT_SINCE_YEAR_SQL),
    (models.dim_aircraft, models.DIM_AIRCRAFT_SQL),
    (models.dim_date, models.DIM_DATE_SQL),
    (models.dim_operator, models.DIM_OPERATOR_SQL),
    (models.build_models, models.BUILD_MODELS_SQL),
    (reports.operator_crash_totals, reports.OPERATOR_CRASH_TOTALS_SQL),
    (reports.monthly_crash_counts, reports.MONTHLY_CRASH_COUNTS_SQL),
    (reports.maker_safety_summary, reports.MAKER_SAFETY_SUMMARY_SQL),
    (reports.fatalities_by_year, reports.FATALITIES_BY_YEAR_SQL),
    (reports.severity_by_year, reports.SEVERITY_BY_YEAR_SQL),
    (reports.top_operators_by_fatalities, reports.TOP_OPERATORS_BY_FATALITIES_SQL),
    (reports.fatalities_by_country, reports.FATALITIES_BY_COUNTRY_SQL),
    (reports.operator_country_spread, reports.OPERATOR_COUNTRY_SPREAD_SQL),
    (reports.survival_by_decade, reports.SURVIVAL_BY_DECADE_SQL),
    (reports.fatalities_rollup, reports.FATALITIES_ROLLUP_SQL),
    (reports.operator_accident_free_spans, reports.OPERATOR_ACCIDENT_FREE_SPANS_SQL),
    (models.fact_by_year_partitioned, models.FACT_CRASHES_SQL),
    (models.check_models, models.CHECK_MODELS_SQL),
    (reports.operator_activity_span, reports.OPERATOR_ACTIVITY_SPAN_SQL),
    (reports.deadliest_crashes_by_year, reports.DEADLIEST_CRASHES_BY_YEAR_SQL),
    (values.parse_date, values.PARSE_DATE_SQL),
    (values.lenient_counts, values.LENIENT_COUNTS_SQL),
    (values.aircraft_maker, values.AIRCRAFT_MAKER_SQL),
    (values.location_country, values.LOCATION_COUNTRY_SQL),
    (values.casualty_measures, values.CASUALTY_MEASURES_SQL),
    (values.survival_rate, values.SURVIVAL_RATE_SQL),
    (quality.raw_quality_report, quality.RAW_QUALITY_REPORT_SQL),
    (quality.unparsed_raw_rows, quality.UNPARSED_RAW_ROWS_SQL),
    (quality.rows_without_year, quality.ROWS_WITHOUT_YEAR_SQL),
    (quality.implausible_counts, quality.IMPLAUSIBLE_COUNTS_SQL),
    (quality.duplicate_raw_records, quality.DUPLICATE_RAW_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)
