"""Checks on raw and curated accident rows, run before or beside the curation.

All of them are single-pass aggregates or filters over the input; none removes
rows from the curation itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerostar import functions as AF
from aerostar.schemas import RAW_COLUMNS, USED_RAW_COLUMNS

# Raw columns whose text is typed, with the rule that types them.
TYPED_RAW_COLUMNS = {
    "Date": AF.parse_date,
    "Aboard": AF.lenient_int,
    "Fatalities": AF.lenient_int,
    "Ground": AF.lenient_int,
}

# Tasks that the copies of one value are spread over in a join.
JOIN_SHARES = 32


def _present(column: str):
    c = F.col(column)
    return c.isNotNull() & (c != "")


def _bad(column: str):
    """Present text whose typed value is NULL."""
    return _present(column) & TYPED_RAW_COLUMNS[column](F.col(column)).isNull()


def bad_fields():
    """The fields of a raw row that hold text which cannot be typed: Date, Aboard, Fatalities, Ground."""
    return F.array_compact(F.array(*[F.when(_bad(n), F.lit(n)) for n in TYPED_RAW_COLUMNS]))


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per used raw column: total, missing (NULL or ``''``) and unparsed rows.

    One aggregate pass computes every counter; ``stack`` then turns the single
    row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in USED_RAW_COLUMNS:
        aggs.append(F.count_if(~_present(name)).alias(f"missing__{name}"))
        if name in TYPED_RAW_COLUMNS:
            aggs.append(F.count_if(_bad(name)).alias(f"unparsed__{name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"unparsed__{name}"))
    counters = raw.agg(*aggs)
    pieces = ", ".join(f"'{n}', `missing__{n}`, `unparsed__{n}`" for n in USED_RAW_COLUMNS)
    stacked = counters.selectExpr(
        "total_rows",
        f"stack({len(USED_RAW_COLUMNS)}, {pieces}) AS (column_name, missing_rows, unparsed_rows)",
    )
    return stacked.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.col("unparsed_rows").cast("bigint").alias("unparsed_rows"),
    )


def unparsed_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a date or count that is present but cannot be typed.

    ``bad_fields`` names the failing fields in the order Date, Aboard,
    Fatalities, Ground.
    """
    return raw.select(*RAW_COLUMNS, bad_fields().alias("bad_fields")).where(F.size("bad_fields") > 0)


def rows_without_year(raw: DataFrame) -> DataFrame:
    """Raw date texts that leave a curated row without a year, with their row counts."""
    return (
        raw.where(AF.parse_date(F.col("Date")).isNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def implausible_counts(curated: DataFrame) -> DataFrame:
    """Curated rows with more fatalities than people aboard, or a negative count."""
    exceed = F.coalesce(F.col("fatalities") > F.col("aboard"), F.lit(False))
    negative = F.coalesce(
        (F.col("aboard") < 0) | (F.col("fatalities") < 0) | (F.col("ground") < 0), F.lit(False)
    )
    flagged = curated.select(
        "crash_date",
        "operator",
        "type",
        "aboard",
        "fatalities",
        "ground",
        "survivors",
        exceed.alias("fatalities_exceed_aboard"),
        negative.alias("negative_count"),
    )
    return flagged.where(F.col("fatalities_exceed_aboard") | F.col("negative_count"))


def duplicate_raw_records(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (NULL equal to NULL) with more than one member.

    Rows are long (the narrative alone runs to thousands of characters) and
    copies are rare, so the job first counts a 64-bit hash of each row, which
    shuffles one small partial count per hash and task, and only rows whose
    hash occurs more than once are then grouped on their full text.  The
    second grouping is exact, so a hash collision cannot merge different rows.
    Both aggregates fold copies map-side.  The join in between spreads the copies
    of a row over ``JOIN_SHARES`` tasks, by the input partition they come from.
    """
    share = F.pmod(F.spark_partition_id(), F.lit(JOIN_SHARES)).alias("_share")
    hashed = raw.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("_h"), share)
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    shares = F.explode(F.sequence(F.lit(0), F.lit(JOIN_SHARES - 1))).alias("_share")
    candidates = hashed.join(repeated.select("_h", shares), ["_h", "_share"], "left_semi").drop("_h", "_share")
    return (
        candidates.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def operator_name_variants(raw: DataFrame) -> DataFrame:
    """Raw operator spellings whose normal form is shared with another spelling.

    The rows are first counted per raw spelling; the window then only sees one
    row per spelling, so it stays small even when one operator dominates.
    """
    spellings = (
        raw.where(F.col("Operator").isNotNull())
        .groupBy(F.col("Operator").alias("operator"))
        .agg(F.count(F.lit(1)).alias("crashes"))
        .withColumn("normal_name", AF.normal_name(F.col("operator")))
    )
    by_name = Window.partitionBy("normal_name")
    return (
        spellings.withColumn("n_spellings", F.count(F.lit(1)).over(by_name))
        .where(F.col("n_spellings") > 1)
        .select("normal_name", "operator", "crashes")
    )
