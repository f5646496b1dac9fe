"""Checks on landed CSV files before and after they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.operators.quality import JOIN_SHARES
from aerostar.schemas import RAW_COLUMNS

# The first record of a file's content, its header; a line break inside quotes is part of a name.
FIRST_RECORD = r"^([^\"\r\n]*+(?:\"[^\"]*+\"[^\"\r\n]*+)*+)"
# A comma outside double quotes (an even number of quotes follows it).
FIELD_SEPARATOR = r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"
BATCH_DATE = r"batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def header_fields(content):
    """Fields of the header record of a CSV text, unquoted, as an array of strings."""
    line = F.regexp_extract(content, FIRST_RECORD, 1)
    raw = F.split(line, FIELD_SEPARATOR)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.regexp_replace(F.substring(x, 2, F.length(x) - 2), '""', '"'),
        ).otherwise(x),
    )


def landing_header_check(files: DataFrame, expected: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Each file's header against the expected columns: count, missing, unexpected, same order."""
    want = F.array(*[F.lit(c) for c in expected])
    checked = files.select("file_name", header_fields(F.col("content")).alias("header"))
    return checked.select(
        "file_name",
        F.size("header").cast("int").alias("n_columns"),
        F.filter(want, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(want, c)).alias("unexpected"),
        (F.col("header") == want).alias("same_order"),
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Files whose content repeats a file that landed strictly earlier.

    Files are grouped by a SHA-256 digest of their content, so only digests,
    not contents, are shuffled.  The first copy of each group is found with an
    aggregate (``min_by`` on landing time, then file id), whose partial stage
    collapses a large group of copies map-side.  Files whose digest repeats are
    then joined to their group's first copy, each group in ``JOIN_SHARES`` tasks.
    """
    share = F.pmod(F.xxhash64("file_id"), F.lit(JOIN_SHARES)).cast("int").alias("share")
    keyed = files.select(
        "file_id", "file_name", "landed_at", F.sha2(F.col("content"), 256).alias("digest"), share
    )
    first = keyed.groupBy("digest").agg(
        F.min_by(F.struct("file_name", "landed_at"), F.struct("landed_at", "file_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(JOIN_SHARES - 1))).alias("share")
    joined = keyed.join(first.where("copies > 1").select("digest", "first", shares), ["digest", "share"])
    return joined.where(F.col("landed_at") > F.col("first.landed_at")).select(
        "file_name", F.col("first.file_name").alias("first_file"), "landed_at"
    )


def landing_batch_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per landed file: records, accident date range and days late against its batch date.

    ``records`` are the file's records as read (``file_name`` and ``Date``);
    they are aggregated per file before the join, so the join moves one row
    per file.  ``late_days`` counts whole days from the batch date in the file
    name to the date of ``landed_at``.
    """
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(AF.parse_date(F.col("Date"))).alias("first_date"),
        F.max(AF.parse_date(F.col("Date"))).alias("last_date"),
    )
    batch_date = F.try_to_date(F.regexp_extract(F.col("file_name"), BATCH_DATE, 1), "yyyy-MM-dd")
    audited = files.select("file_name", "landed_at").join(per_file, "file_name", "left")
    return audited.select(
        "file_name",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "first_date",
        "last_date",
        F.datediff(F.to_date(F.col("landed_at")), batch_date).cast("int").alias("late_days"),
    )


def landing_record_counts(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Records of each landed batch per accident year, beside the rows that the lake holds for that year.

    ``records`` are landed records with their ``file_name``, whose folder ``batch_date=YYYY-MM-DD`` names the
    batch.  A missing batch date and an unreadable accident date each count as a value of their own.
    """
    batch_date = F.try_to_date(F.regexp_extract("file_name", r"(?:^|/)batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    landed = records.groupBy(batch_date.alias("batch_date"), F.year(AF.parse_date(F.col("Date"))).alias("year")).agg(
        F.count(F.lit(1)).alias("records")
    )
    held = lake.groupBy(F.col("year").alias("lake_year")).agg(F.count(F.lit(1)).alias("rows"))
    return landed.join(held, F.col("year").eqNullSafe(F.col("lake_year")), "left").select(
        "batch_date", "year", "records", F.coalesce("rows", F.lit(0)).cast("bigint").alias("lake_rows")
    )
