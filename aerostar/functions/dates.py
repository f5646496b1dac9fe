"""Accident date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape: two-digit month, two-digit day, four-digit year.
STRICT_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DATE_PATTERN = "MM/dd/yyyy"


def parse_date(text: Column) -> Column:
    """Parse ``MM/dd/yyyy`` strictly; anything else, including impossible days, is NULL.

    The shape check rejects single-digit parts, two-digit years, other
    separators and surrounding spaces before the calendar check runs, so the
    result does not depend on how lenient the session's date parser is.
    """
    return F.when(text.rlike(STRICT_DATE_SHAPE), F.try_to_date(text, DATE_PATTERN))


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Calendar year, month (1-12) and day of month (1-31) of a date."""
    return F.year(date), F.month(date), F.dayofmonth(date)
