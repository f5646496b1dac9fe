"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw accident columns in the order of the landed header.
RAW_COLUMNS = (
    "Date",
    "Time",
    "Location",
    "Operator",
    "Flight",
    "Route",
    "Type",
    "Registration",
    "Aboard",
    "Fatalities",
    "Ground",
    "Summary",
)

# The raw columns the curation reads.
USED_RAW_COLUMNS = ("Date", "Location", "Operator", "Type", "Aboard", "Fatalities", "Ground")

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

# The curated lake, in stored order; year is the partition column.
CURATED_FIELDS = (
    ("crash_date", T.DateType()),
    ("location", T.StringType()),
    ("operator", T.StringType()),
    ("type", T.StringType()),
    ("aircraft_maker", T.StringType()),
    ("aboard", T.IntegerType()),
    ("fatalities", T.IntegerType()),
    ("ground", T.IntegerType()),
    ("survivors", T.IntegerType()),
    ("is_fatal", T.BooleanType()),
    ("crash_severity", T.StringType()),
    ("year", T.IntegerType()),
)
CURATED_COLUMNS = tuple(name for name, _ in CURATED_FIELDS)
CURATED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CURATED_FIELDS])

# What the older nested layout stores in each file: the curated columns without year.
LEGACY_SCHEMA = T.StructType([f for f in CURATED_SCHEMA.fields if f.name != "year"])
LEGACY_COLUMNS = tuple(f.name for f in LEGACY_SCHEMA.fields)

STAGING_COLUMNS = (
    "crash_date",
    "location",
    "operator",
    "aircraft_type_full",
    "aircraft_maker",
    "aboard",
    "fatalities",
    "ground",
    "survivors",
    "is_fatal",
    "crash_severity",
    "year",
)

FACT_COLUMNS = (
    "crash_date",
    "location",
    "country",
    "operator",
    "aircraft_type",
    "aboard",
    "fatalities",
    "ground",
    "survivors",
    "is_fatal",
    "crash_severity",
    "year",
)


def ddl_columns(schema: T.StructType) -> str:
    """``name type, ...`` text for CREATE TABLE, with quoted identifiers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
