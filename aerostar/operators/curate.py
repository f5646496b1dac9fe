"""Typing raw accident rows into the curated lake schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.schemas import CURATED_COLUMNS


def curate_crashes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw rows and add the derived columns; removes no row.

    One narrow projection per stage, so Catalyst collapses it into a single
    codegen'd ``Project`` over the scan and the job needs no shuffle.  Raw
    columns other than the seven it reads are dropped, except the ``keep``
    columns (such as record ids), which lead the output unchanged.
    """
    typed = raw.select(
        *keep,
        AF.parse_date(F.col("Date")).alias("crash_date"),
        F.col("Location").alias("location"),
        F.col("Operator").alias("operator"),
        F.col("Type").alias("type"),
        AF.first_token(F.col("Type")).alias("aircraft_maker"),
        AF.lenient_int(F.col("Aboard")).alias("aboard"),
        AF.lenient_int(F.col("Fatalities")).alias("fatalities"),
        AF.lenient_int(F.col("Ground")).alias("ground"),
    )
    measured = typed.select(
        "*",
        AF.survivors(F.col("aboard"), F.col("fatalities")).alias("survivors"),
        AF.severity_pct(F.col("fatalities"), F.col("aboard")).alias("severity_pct"),
        AF.is_fatal(F.col("fatalities")).alias("is_fatal"),
        F.year("crash_date").alias("year"),
    )
    classed = measured.withColumn(
        "crash_severity", AF.crash_severity(F.col("fatalities"), F.col("severity_pct"))
    )
    return project_curated(classed, keep)


def project_curated(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the 12 curated columns in stored order, dropping helpers such as ``severity_pct``."""
    return df.select(*keep, *CURATED_COLUMNS)
