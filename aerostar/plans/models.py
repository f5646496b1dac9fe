"""Jobs that build the warehouse models and return them as saved tables.

Staging is written once as a table and every other model reads it by name,
so the raw scan and the curation run once per build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerostar import catalog
from aerostar.operators import model_checks
from aerostar.operators import models as M
from aerostar.plans.common import (
    FACT_CTE,
    STAGING_CTE,
    curated,
    curated_lake,
    fresh_database,
    saved_staging,
    staging_from_lake,
)
from aerostar.schemas import FACT_COLUMNS, STAGING_COLUMNS
from aerostar.sources.lake import read_lake

FACT_SINCE_YEAR = 1999

# DuckDB SQL stating the result of the models, over the raw table.
STG_CRASHES_SQL = "WITH " + STAGING_CTE + "\nSELECT * FROM stg"
FACT_CRASHES_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"
FACT_SINCE_YEAR_SQL = "WITH " + FACT_CTE + f"\nSELECT * FROM fact WHERE year >= {FACT_SINCE_YEAR}"
DIM_AIRCRAFT_SQL = "WITH " + STAGING_CTE + """
SELECT DISTINCT aircraft_type_full AS full_type, aircraft_maker,
       split_part(aircraft_type_full, ' ', 1) AS model_prefix
FROM stg WHERE aircraft_type_full IS NOT NULL"""
DIM_DATE_SQL = "WITH " + STAGING_CTE + """
SELECT DISTINCT crash_date AS date, CAST(year(crash_date) AS INTEGER) AS year,
       CAST(month(crash_date) AS INTEGER) AS month, CAST(day(crash_date) AS INTEGER) AS day
FROM stg WHERE crash_date IS NOT NULL"""
DIM_OPERATOR_SQL = "WITH " + FACT_CTE + """
SELECT DISTINCT country, operator FROM fact WHERE operator IS NOT NULL"""
BUILD_MODELS_SQL = "WITH " + FACT_CTE + """
SELECT 'stg_airplane_crashes' AS table_name, count(*) AS row_count FROM stg
UNION ALL SELECT 'dim_aircraft', count(DISTINCT aircraft_type_full) FROM stg
UNION ALL SELECT 'dim_date', count(DISTINCT crash_date) FROM stg
UNION ALL SELECT 'dim_operator', (SELECT count(*) FROM (SELECT DISTINCT country, operator FROM fact WHERE operator IS NOT NULL))
UNION ALL SELECT 'fact_plane_crashes', count(*) FROM fact"""

# The checks of freshly built models: null counts of each column, and no other failure.
_MODEL_SQL = (
    ("stg_airplane_crashes", STG_CRASHES_SQL, STAGING_COLUMNS),
    ("dim_aircraft", DIM_AIRCRAFT_SQL, ("full_type", "aircraft_maker", "model_prefix")),
    ("dim_date", DIM_DATE_SQL, ("date", "year", "month", "day")),
    ("dim_operator", DIM_OPERATOR_SQL, ("country", "operator")),
    ("fact_plane_crashes", FACT_CRASHES_SQL, FACT_COLUMNS),
)
CHECK_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
    f"count(*) - count({c}) AS failed_rows FROM ({sql}) m"
    for name, sql, columns in _MODEL_SQL
    for c in columns
) + """ UNION ALL SELECT *, 0 FROM (VALUES
  ('dim_aircraft', 'unique', 'full_type'), ('dim_date', 'unique', 'date'), ('dim_operator', 'unique', 'country,operator'),
  ('fact_plane_crashes', 'accepted_values', 'crash_severity'), ('fact_plane_crashes', 'relationships', 'crash_date'),
  ('fact_plane_crashes', 'relationships', 'aircraft_type'), ('fact_plane_crashes', 'relationships', 'country,operator')) t"""

# Model table names and the functions that build them from staging.
CORE_MODELS = (
    ("dim_aircraft", M.dim_aircraft),
    ("dim_date", M.dim_date),
    ("dim_operator", M.dim_operator),
    ("fact_plane_crashes", M.fact_crashes),
)


def _save_model(
    spark: SparkSession,
    database: str,
    name: str,
    df: DataFrame,
    partition_by: tuple[str, ...] = (),
    root: str | None = None,
) -> DataFrame:
    table = f"{database}.{name}"
    path = f"{root}/{name}" if root else None
    catalog.materialize_table(df, table, M.MODEL_DESCRIPTIONS[name], partition_by, path)
    return spark.table(table)


def _staged(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    db = fresh_database(spark)
    stg = saved_staging(spark, curated(spark, source_dir), db)
    return db, spark.table(stg)


def stg_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging model from the raw rows, saved as ``stg_airplane_crashes``."""
    return _staged(spark, source_dir)[1]


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft dimension, saved as ``dim_aircraft``."""
    db, stg = _staged(spark, source_dir)
    return _save_model(spark, db, "dim_aircraft", M.dim_aircraft(stg))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension, saved as ``dim_date``."""
    db, stg = _staged(spark, source_dir)
    return _save_model(spark, db, "dim_date", M.dim_date(stg))


def dim_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator dimension, saved as ``dim_operator``."""
    db, stg = _staged(spark, source_dir)
    return _save_model(spark, db, "dim_operator", M.dim_operator(stg))


def fact_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table from raw rows, saved as ``fact_plane_crashes``; the flagship job."""
    db, stg = _staged(spark, source_dir)
    return _save_model(spark, db, "fact_plane_crashes", M.fact_crashes(stg))


def fact_by_year_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fact table with one partition per year, so that year-range reports read only those years."""
    db, stg = _staged(spark, source_dir)
    return _save_model(spark, db, "fact_plane_crashes", M.fact_crashes(stg), partition_by=("year",))


def conform_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fact with one spelling for each operator, and the operator dimension made from it."""
    fact = fact_crashes(spark, source_dir)
    db = fresh_database(spark, "conformed")
    conformed = _save_model(spark, db, "fact_plane_crashes", M.conform_operators(fact))
    _save_model(spark, db, "dim_operator", M.dim_operator(conformed))
    return conformed


def fact_since_year(spark: SparkSession, source_dir: str, min_year: int = FACT_SINCE_YEAR) -> DataFrame:
    """Fact rows from ``min_year`` on, read from the year-partitioned lake.

    The year filter reaches the lake scan as a partition filter, so earlier
    years' directories are never read.
    """
    lake = read_lake(spark, curated_lake(spark, source_dir))
    return M.fact_crashes(M.stg_crashes(lake, min_year=min_year), min_year=min_year)


def build_core_models(
    spark: SparkSession, database: str, staging_table: str, fact_by_year: bool = False, root: str | None = None
) -> DataFrame:
    """Save the four core models from saved staging, each with its description; count all five.

    ``fact_by_year`` saves the fact table partitioned by year, so year-range
    reports over the built warehouse read only the years they ask for.  With
    ``root`` each table's files are in a folder of its name there.
    """
    staged = spark.table(staging_table)
    names = [("stg_airplane_crashes", staging_table)]
    for name, build in CORE_MODELS:
        by = ("year",) if fact_by_year and name == "fact_plane_crashes" else ()
        _save_model(spark, database, name, build(staged), by, root)
        names.append((name, f"{database}.{name}"))
    return catalog.row_counts(spark, names)


def build_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate into the lake, save staging from it, then build and count the five models."""
    db, stg = staging_from_lake(spark, source_dir)
    return build_core_models(spark, db, stg)


def check_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five models and test them; one row per check with the rows that fail it."""
    db, stg = staging_from_lake(spark, source_dir)
    build_core_models(spark, db, stg)
    return check_warehouse(spark, db)


def check_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Test the saved model tables of one warehouse database."""
    names = ["stg_airplane_crashes", *(name for name, _ in CORE_MODELS)]
    return model_checks.check_models({name: spark.table(f"{database}.{name}") for name in names})


@dataclass(frozen=True)
class StarSchema:
    """The saved model tables of one warehouse database, read through the catalog."""

    staging: DataFrame
    fact: DataFrame
    dim_aircraft: DataFrame
    dim_date: DataFrame
    dim_operator: DataFrame


def read_star_schema(spark: SparkSession, database: str) -> StarSchema:
    """The built warehouse's tables, for running reports over saved models instead of raw rows."""
    return StarSchema(
        staging=spark.table(f"{database}.stg_airplane_crashes"),
        fact=spark.table(f"{database}.fact_plane_crashes"),
        dim_aircraft=spark.table(f"{database}.dim_aircraft"),
        dim_date=spark.table(f"{database}.dim_date"),
        dim_operator=spark.table(f"{database}.dim_operator"),
    )
