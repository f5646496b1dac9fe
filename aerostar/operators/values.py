"""Lookup tables of raw texts and their typed values.

Each table holds one row per distinct raw value (NULL included), with the value
the curation derives from it.  They document and test the typing rules on the
real spread of inputs, and the distinct runs before the rule, so the rule is
evaluated once per distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF


def parse_date_values(raw: DataFrame) -> DataFrame:
    """Each distinct ``Date`` text with its strict ``MM/dd/yyyy`` date."""
    dates = raw.select("Date").distinct()
    return dates.select("Date", AF.parse_date(F.col("Date")).alias("crash_date"))


def lenient_count_values(raw: DataFrame) -> DataFrame:
    """Each distinct text of ``Aboard``, ``Fatalities`` or ``Ground`` with its integer."""
    texts = (
        raw.select(F.col("Aboard").alias("raw"))
        .union(raw.select(F.col("Fatalities").alias("raw")))
        .union(raw.select(F.col("Ground").alias("raw")))
        .distinct()
    )
    return texts.select("raw", AF.lenient_int(F.col("raw")).alias("value"))


def aircraft_maker_values(raw: DataFrame) -> DataFrame:
    """Each distinct ``Type`` with its maker, the text before the first space."""
    types = raw.select("Type").distinct()
    return types.select("Type", AF.first_token(F.col("Type")).alias("aircraft_maker"))


def location_country_values(raw: DataFrame) -> DataFrame:
    """Each distinct ``Location`` with its country, the trimmed text after the last comma."""
    locations = raw.select("Location").distinct()
    return locations.select("Location", AF.last_segment(F.col("Location")).alias("country"))


def casualty_measure_values(raw: DataFrame) -> DataFrame:
    """Each distinct pair of aboard and fatality texts with the measures derived from it."""
    aboard, fatalities = AF.lenient_int(F.col("raw_aboard")), AF.lenient_int(F.col("raw_fatalities"))
    pct = AF.severity_pct(fatalities, aboard)
    pairs = raw.select(F.col("Aboard").alias("raw_aboard"), F.col("Fatalities").alias("raw_fatalities")).distinct()
    return pairs.select(
        "raw_aboard",
        "raw_fatalities",
        aboard.alias("aboard"),
        fatalities.alias("fatalities"),
        AF.survivors(aboard, fatalities).alias("survivors"),
        pct.alias("severity_pct"),
        AF.crash_severity(fatalities, pct).alias("crash_severity"),
        AF.is_fatal(fatalities).alias("is_fatal"),
    )


def survival_rate_values(raw: DataFrame) -> DataFrame:
    """Each distinct (Aboard, Fatalities) text pair with its unrounded survival rate."""
    aboard, fatalities = AF.lenient_int(F.col("Aboard")), AF.lenient_int(F.col("Fatalities"))
    rate = AF.survival_rate(AF.survivors(aboard, fatalities), aboard)
    return raw.select("Aboard", "Fatalities").distinct().select(
        "Aboard", "Fatalities", rate.alias("survival_rate")
    )
