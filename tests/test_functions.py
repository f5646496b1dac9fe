"""The typing rules on hand-written edge rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.operators.curate import curate_crashes
from aerostar.operators.models import dim_aircraft, dim_date, dim_operator, fact_crashes, stg_crashes
from aerostar.schemas import RAW_SCHEMA

# Invented accident rows: (Date, Location, Operator, Type, Aboard, Fatalities, Ground).
EDGE_ROWS = [
    ("09/17/1908", "Port Alder, Virginia", "Army Air", "Wright Flyer III", "2.0", "1.0", "0.0"),
    ("03/05/1972", "Near Oakby, North Shire,  England ", "Blue Air", "de Havilland Comet", "100", "0", "2"),
    ("03/05/1972", "Lyon, France", "Blue Air", "Boeing 707", "100", "4", "0"),
    ("03/05/1972", "Lyon, France", "Blue Air", "Boeing 707", "100", "4", "0"),
    ("07/01/1985", "Atlantic Ocean", "Blue Air", "Boeing 707", "101", "5", None),
    ("07/02/1985", "Oslo,", None, " Fokker F27", "100", "29", "0"),
    ("07/03/1985", None, "Red Air", None, "207", "62", "0"),
    ("01/01/2008", "Lima, Peru", "Red Air", "Zeppelin", "0", "3", "0"),
    ("12/31/2009", "Lima, Peru", "Red Air", "Zeppelin", "10", None, "1.9"),
    ("12/31/2009", "Lima, Peru", "Red Air", "Zeppelin", "n/a", "0", "0"),
    ("02/30/1990", "Rome, Italy", "Grey Air", "Fiat G.212", "5", "5", "0"),
    ("1/5/1990", "Rome, Italy", "Grey Air", "Fiat G.212", "5", "5", "0"),
]

# Expected (year, maker, country, ground, survivors, crash_severity, is_fatal) per row.
EXPECTED = [
    (1908, "Wright", "Virginia", 0, 1, "High", True),
    (1972, "de", "England", 2, 100, "None", False),
    (1972, "Boeing", "France", 0, 96, "Low", True),
    (1972, "Boeing", "France", 0, 96, "Low", True),
    (1985, "Boeing", None, None, 96, "Medium", True),
    (1985, "", "", 0, 71, "Medium", True),
    (1985, None, None, 0, 145, "High", True),
    (2008, "Zeppelin", "Peru", 0, -3, "High", True),
    (2009, "Zeppelin", "Peru", 1, None, "High", None),
    (2009, "Zeppelin", "Peru", 0, None, "None", False),
    (None, "Fiat", "Italy", 0, 0, "High", True),
    (None, "Fiat", "Italy", 0, 0, "High", True),
]


def edge_frame(spark):
    rows = []
    for i, (d, loc, op, typ, ab, fa, gr) in enumerate(EDGE_ROWS):
        rows.append((d, f"{i:02d}", loc, op, None, None, typ, None, ab, fa, gr, None))
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_edge_rows_curate(spark, ansi):
    raw = edge_frame(spark)
    out = curate_crashes(raw, keep=("Time",)).orderBy("Time").collect()
    assert len(out) == len(EDGE_ROWS)
    for row, (year, maker, _country, ground, surv, sev, fatal) in zip(out, EXPECTED):
        assert (row.year, row.aircraft_maker, row.ground, row.survivors, row.crash_severity, row.is_fatal) == (
            year, maker, ground, surv, sev, fatal,
        ), row


def test_edge_rows_models(spark, ansi):
    stg = stg_crashes(curate_crashes(edge_frame(spark)))
    fact = fact_crashes(stg)
    assert stg.count() == 10
    assert fact.count() == 10
    assert dim_aircraft(stg).count() == 5
    assert dim_date(stg).count() == 7
    assert dim_operator(stg).count() == 6
    countries = sorted((r.country is None, r.country or "") for r in fact.collect())
    want = sorted((c is None, c or "") for (y, _m, c, *_rest) in EXPECTED if y is not None)
    assert countries == want


def test_first_date_parts(spark):
    row = dim_date(stg_crashes(curate_crashes(edge_frame(spark)))).where("year = 1908").first()
    assert (row.date, row.month, row.day) == (dt.date(1908, 9, 17), 9, 17)


def test_percentage_thresholds_use_rounded_value(spark):
    # 5 of 101 is 4.95..., rounded to 5.0, so it is Medium, not Low.
    out = curate_crashes(edge_frame(spark)).where("aboard = 101").first()
    assert out.crash_severity == "Medium"


def test_only_ascii_space_may_follow_a_count(spark):
    texts = ["12", "12 ", "12\n", "12\u0085", "12\u2028"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(AF.lenient_int(F.col("text"))).collect()
    assert [r[0] for r in rows] == [12, 12, 12, None, None]
