"""Text tokens taken from free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(text: Column) -> Column:
    """Text before the first space (U+0020), or all of it without one.

    A leading space gives ``''``; tabs and no-break spaces do not split.  The
    token holds no space, so trimming it would change nothing.
    """
    return F.substring_index(text, " ", 1)


def last_segment(text: Column) -> Column:
    """Text after the last comma with spaces (U+0020) trimmed; NULL without a comma.

    ``F.trim`` removes only the space character, so line breaks and other white
    space inside the segment are kept.  A trailing comma gives ``''``.
    """
    return F.when(text.contains(","), F.trim(F.substring_index(text, ",", -1)))


def normal_name(text: Column) -> Column:
    """Lower-case form with outer white space removed and inner runs made one space.

    ``(?U)`` makes ``\\s`` follow Unicode white space, so no-break and other
    Unicode spaces count as spacing too.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"(?U)\s+", " ")
