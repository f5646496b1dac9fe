"""Column expressions used by the curation, the models and the reports.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so whole-stage code generation stays on.  All of them are safe with
ANSI mode on or off: bad text gives NULL instead of an error.
"""

from aerostar.functions.counts import (
    crash_severity,
    is_fatal,
    lenient_int,
    severity_pct,
    survival_rate,
    survivors,
)
from aerostar.functions.dates import date_parts, parse_date
from aerostar.functions.paths import (
    first_year_token,
    path_year,
    segment_year,
)
from aerostar.functions.text import first_token, last_segment, normal_name

__all__ = [
    "crash_severity",
    "date_parts",
    "first_token",
    "first_year_token",
    "is_fatal",
    "last_segment",
    "lenient_int",
    "normal_name",
    "parse_date",
    "path_year",
    "segment_year",
    "severity_pct",
    "survival_rate",
    "survivors",
]
