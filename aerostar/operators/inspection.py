"""Looking at tables: small literal tables, row counts and survival rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import functions as AF


def inline_table(spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A table from literal rows, with types inferred from the values (integers become bigint)."""
    return spark.createDataFrame(list(rows), list(columns))


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows, as a one-row ``row_count`` table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def with_survival_rate(
    df: DataFrame, survivors: str = "survivors", aboard: str = "aboard", name: str = "survival_pct"
) -> DataFrame:
    """Add the unrounded percentage of people aboard who survived."""
    return df.withColumn(name, AF.survival_rate(F.col(survivors), F.col(aboard)))
