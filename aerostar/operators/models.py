"""The warehouse models: staging, three dimensions and the fact table.

Each model is a plain ``DataFrame -> DataFrame`` function.  Staging keeps the
curated grain; the dimensions are distinct projections of staging, which Spark
runs as a partial hash aggregate before the shuffle, so a hot value costs one
row per map task rather than one per accident; the fact is a narrow projection
and needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.schemas import FACT_COLUMNS, STAGING_COLUMNS

# Descriptions attached to the saved model tables.
MODEL_DESCRIPTIONS = {
    "stg_airplane_crashes": "Curated accident rows that have a year, type renamed, maker recomputed.",
    "dim_aircraft": "One row per distinct aircraft type with its maker and model prefix.",
    "dim_date": "Each distinct observed accident date with its year, month and day.",
    "dim_operator": "Each distinct pair of accident country and operator.",
    "fact_plane_crashes": "One row per staging accident with the accident country added.",
}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by an ``old -> new`` mapping, keeping their positions."""
    return df.withColumnsRenamed(mapping)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is NULL; empty strings pass."""
    return df.where(F.col(column).isNotNull())


def filter_min_year(df: DataFrame, min_year: int | None) -> DataFrame:
    """Keep years from ``min_year`` on; ``None`` keeps everything.

    Over a year-partitioned source the predicate becomes a partition filter, so
    earlier years are never read.
    """
    if min_year is None:
        return df
    return df.where(F.col("year") >= F.lit(int(min_year)))


def country(location: Column) -> Column:
    """Accident country: trimmed text after the last comma of the location."""
    return AF.last_segment(location)


def stg_crashes(curated: DataFrame, min_year: int | None = None) -> DataFrame:
    """Curated rows with a year; ``type`` becomes ``aircraft_type_full`` and the maker is recomputed."""
    staged = filter_min_year(filter_not_null(curated, "year"), min_year)
    return staged.select(
        "crash_date",
        "location",
        "operator",
        F.col("type").alias("aircraft_type_full"),
        AF.first_token(F.col("type")).alias("aircraft_maker"),
        "aboard",
        "fatalities",
        "ground",
        "survivors",
        "is_fatal",
        "crash_severity",
        "year",
    ).select(*STAGING_COLUMNS)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove duplicate rows of the projection; NULLs compare equal."""
    projected = df.select(*columns) if columns else df
    return projected.distinct()


def dim_aircraft(stg: DataFrame) -> DataFrame:
    """One row per distinct non-null type: full text, maker and model prefix."""
    typed = filter_not_null(stg, "aircraft_type_full")
    return distinct_rows(
        typed.select(
            F.col("aircraft_type_full").alias("full_type"),
            F.col("aircraft_maker"),
            AF.first_token(F.col("aircraft_type_full")).alias("model_prefix"),
        )
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """Each distinct observed accident date with its calendar parts.

    The distinct runs on the date alone and the parts are computed after it,
    on at most one row per calendar day.
    """
    dates = distinct_rows(filter_not_null(stg, "crash_date").select(F.col("crash_date").alias("date")))
    year, month, day = AF.date_parts(F.col("date"))
    return dates.select("date", year.alias("year"), month.alias("month"), day.alias("day"))


def dim_operator(stg: DataFrame) -> DataFrame:
    """Each distinct (country, operator) pair for non-null operators."""
    operated = filter_not_null(stg, "operator")
    return distinct_rows(operated.select(country(F.col("location")).alias("country"), "operator"))


def fact_crashes(stg: DataFrame, min_year: int | None = None) -> DataFrame:
    """One row per staging row, repeats kept: country added, maker dropped."""
    return filter_min_year(stg, min_year).select(
        "crash_date",
        "location",
        country(F.col("location")).alias("country"),
        "operator",
        F.col("aircraft_type_full").alias("aircraft_type"),
        "aboard",
        "fatalities",
        "ground",
        "survivors",
        "is_fatal",
        "crash_severity",
        "year",
    ).select(*FACT_COLUMNS)


def conform_operators(fact: DataFrame) -> DataFrame:
    """The fact with one spelling for each operator, the one most of its rows have.

    Spellings that differ only in case or white space are one operator; of equally frequent ones the first
    by code points wins.  Rows are counted per spelling first, and only the spellings that change are joined back.
    """
    spellings = filter_not_null(fact, "operator").groupBy("operator").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.withColumn("normal_name", AF.normal_name(F.col("operator")))
    names = spellings.groupBy("normal_name").agg(F.min(F.struct(-F.col("n"), "operator"))["operator"].alias("name"))
    changed = spellings.join(names, "normal_name").where("operator <> name").select("operator", "name")
    named = fact.join(changed, "operator", "left").withColumn("operator", F.coalesce("name", "operator"))
    return named.select(*fact.columns)
