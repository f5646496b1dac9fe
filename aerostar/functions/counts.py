"""People counts and the measures derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits, optional '.' and digits, optional
# white space.  Group 1 is the signed integer part.  Java's \s is ASCII white space.
LENIENT_INT_SHAPE = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"

# Severity classes, tested in this order on the rounded fatality percentage.
SEVERITY_NONE = "None"
SEVERITY_LOW = "Low"
SEVERITY_MEDIUM = "Medium"
SEVERITY_HIGH = "High"
LOW_BELOW_PCT = 5
MEDIUM_BELOW_PCT = 30


def lenient_int(text: Column) -> Column:
    """Integer part of a count written as ``12``, ``12.0``, `` 12 `` or ``-3.7``.

    Text of any other shape, and values beyond the 32-bit range, give NULL.
    A plain cast would turn every ``12.0`` into NULL under ANSI mode, and going
    through a double would accept ``1e2``; the regular expression avoids both.
    """
    return F.regexp_extract(text, LENIENT_INT_SHAPE, 1).try_cast("int")


def survivors(aboard: Column, fatalities: Column) -> Column:
    """People aboard minus fatalities; may be negative; NULL on NULL or overflow."""
    return F.try_subtract(aboard, fatalities)


def severity_pct(fatalities: Column, aboard: Column) -> Column:
    """Fatalities as a percentage of people aboard, rounded half up to one decimal.

    Divide, multiply by 100, then round, all in doubles.  NULL when either input
    is NULL or nobody was aboard.
    """
    return F.round(F.try_divide(fatalities, aboard) * F.lit(100), 1)


def crash_severity(fatalities: Column, pct: Column) -> Column:
    """Severity class; the first matching rule wins and unknowns fall to ``High``."""
    return (
        F.when(fatalities == 0, F.lit(SEVERITY_NONE))
        .when(pct < LOW_BELOW_PCT, F.lit(SEVERITY_LOW))
        .when(pct < MEDIUM_BELOW_PCT, F.lit(SEVERITY_MEDIUM))
        .otherwise(F.lit(SEVERITY_HIGH))
    )


def is_fatal(fatalities: Column) -> Column:
    """Whether anybody died aboard; NULL when fatalities are unknown."""
    return fatalities > 0


def survival_rate(survivor_count: Column, aboard: Column) -> Column:
    """Survivors as an unrounded percentage of people aboard; NULL when aboard is 0."""
    return F.try_divide(survivor_count, aboard) * F.lit(100)
