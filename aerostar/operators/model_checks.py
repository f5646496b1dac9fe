"""Tests of the built warehouse tables, to be run before anyone reports from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that may occur once only, by table.
UNIQUE = {"dim_aircraft": ("full_type",), "dim_date": ("date",), "dim_operator": ("country", "operator")}
#: Values that a column may hold, by table.
ACCEPTED = {"fact_plane_crashes": {"crash_severity": ("None", "Low", "Medium", "High")}}
#: Columns that must have an equal key in another table: ``(columns, other table, its columns)``.
RELATIONSHIPS = {
    "fact_plane_crashes": (
        (("crash_date",), "dim_date", ("date",)),
        (("aircraft_type",), "dim_aircraft", ("full_type",)),
        (("country", "operator"), "dim_operator", ("country", "operator")),
    )
}
#: Part of a key that may be null, and is then equal to null.
NULL_ALLOWED = "country"


def _result(failed: DataFrame, table: str, check: str, columns: tuple[str, ...]) -> DataFrame:
    """One row from a table with the column ``failed``, added up."""
    return failed.agg(F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(",".join(columns)).alias("column_name"), "failed_rows"
    )


def not_null(table: DataFrame, name: str) -> DataFrame:
    """Per column, the rows where it is null; one pass over the table."""
    counts = table.agg(*(F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failed_rows")) for i, c in enumerate(table.columns)))
    return counts.select(F.inline(rows)).select(
        F.lit(name).alias("table_name"), F.lit("not_null").alias("check_name"), "column_name", "failed_rows"
    )


def unique(table: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key another row has too, null equal to null."""
    repeated = table.groupBy(*key).agg(F.count(F.lit(1)).alias("failed")).where("failed > 1")
    return _result(repeated, name, "unique", key)


def accepted_values(table: DataFrame, name: str, column: str, values: tuple[str, ...]) -> DataFrame:
    """Rows holding another value; null is none of them."""
    wrong = ~F.coalesce(F.col(column).isin(*values), F.lit(False))
    return _result(table.where(wrong).select(F.lit(1).alias("failed")), name, "accepted_values", (column,))


def relationship(
    table: DataFrame, name: str, columns: tuple[str, ...], other: DataFrame, other_columns: tuple[str, ...]
) -> DataFrame:
    """Rows whose key the other table lacks.

    Rows are first counted per key, so a frequent key is looked up once.  A null in a
    column other than ``NULL_ALLOWED`` leaves the row out.
    """
    needed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns if c != NULL_ALLOWED])
    keys = table.where(needed).groupBy(*(F.col(c).alias(f"key_{i}") for i, c in enumerate(columns))).agg(F.count(F.lit(1)).alias("failed"))
    known = other.select(*(F.col(c).alias(f"known_{i}") for i, c in enumerate(other_columns)))
    same = reduce(lambda a, b: a & b, [F.col(f"key_{i}").eqNullSafe(F.col(f"known_{i}")) for i in range(len(columns))])
    return _result(keys.join(known, same, "left_anti"), name, "relationships", columns)


def check_models(tables: dict[str, DataFrame]) -> DataFrame:
    """Run every check on the model tables, given by name.

    One row per check with ``failed_rows``, 0 where it passes: ``not_null`` for each column,
    ``unique`` keys of the dimensions, ``accepted_values``, and ``relationships``, which finds fact
    rows without a row in a dimension.  Null is only expected where a source value may be missing.
    """
    results = [not_null(table, name) for name, table in tables.items()]
    results += [unique(tables[name], name, key) for name, key in UNIQUE.items()]
    results += [accepted_values(tables[t], t, c, values) for t, columns in ACCEPTED.items() for c, values in columns.items()]
    results += [
        relationship(tables[name], name, columns, tables[other], other_columns)
        for name, links in RELATIONSHIPS.items()
        for columns, other, other_columns in links
    ]
    return reduce(DataFrame.unionByName, results)
