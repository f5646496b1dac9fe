"""Years named in file, object and partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole path segment that is exactly year=YYYY, in any case.
SEGMENT_YEAR = r"(?i)(?:^|/)year=([0-9]{4})(?:/|$)"
# Lower-case year= followed by four digits anywhere in the text.
YEAR_TOKEN = r"year=([0-9]{4})"
# The text after the first case-sensitive Year= up to the next slash.
PATH_YEAR = r"Year=([^/]*)"


def segment_year(path: Column) -> Column:
    """Year of the first path segment that is exactly ``year=YYYY`` in any case.

    ``year=1995_old``, ``year=199`` and ``year=__HIVE_DEFAULT_PARTITION__`` give NULL.
    """
    return F.regexp_extract(path, SEGMENT_YEAR, 1).try_cast("int")


def first_year_token(text: Column) -> Column:
    """First four digits after a lower-case ``year=``; ``year=1995_old`` gives 1995.

    Callers that match any case lower-case the text first.
    """
    return F.regexp_extract(text, YEAR_TOKEN, 1).try_cast("int")


def path_year(path: Column) -> Column:
    """Integer after the first case-sensitive ``Year=`` up to the next ``/``."""
    return F.regexp_extract(path, PATH_YEAR, 1).try_cast("int")


def scanned_path() -> Column:
    """The path of the file that a row was read from, as a listing gives it.

    Spark's file metadata writes spaces and other signs of a name as ``%XX``.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
