"""Reports on a skewed made-up fact table agree with pandas.

One operator and one year each hold a third of the rows, and a third of the
rows are copies of one accident.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from aerostar.operators import analytics as A
from aerostar.operators.landing import redelivered_files
from aerostar.operators.quality import duplicate_raw_records
from aerostar.schemas import FACT_COLUMNS, RAW_COLUMNS

N = 3000


def skewed_fact(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        year = 1970 if i % 3 == 1 else 1950 + rnd.randrange(60)
        fat = None if i % 17 == 0 else rnd.randrange(300)
        aboard = None if i % 19 == 0 else (fat or 0) + rnd.randrange(50)
        rows.append((
            dt.date(year, 1 + rnd.randrange(12), 1 + rnd.randrange(28)),
            "Town, Land",
            None if i % 23 == 0 else ("Land" if i % 5 else f"Country {rnd.randrange(40)}"),
            "Hot Air Corps" if hot else f"Operator {rnd.randrange(200)}",
            f"Maker{rnd.randrange(9)} M{rnd.randrange(30)}",
            aboard, fat, 0, None if aboard is None or fat is None else aboard - fat,
            None if fat is None else fat > 0, "High", year,
        ))
    schema = (
        "crash_date date, location string, country string, operator string, aircraft_type string, "
        "aboard int, fatalities int, ground int, survivors int, is_fatal boolean, crash_severity string, year int"
    )
    df = spark.createDataFrame(rows, schema)
    return df, pd.DataFrame(rows, columns=list(FACT_COLUMNS))


def test_top_operators_and_deadliest_under_skew(spark):
    df, pdf = skewed_fact(spark)
    totals = pdf.dropna(subset=["operator"]).groupby("operator").agg(f=("fatalities", "sum"), n=("fatalities", "count"))
    totals = totals[totals.n > 0]
    rank = totals.f.rank(method="min", ascending=False).astype(int)
    want = {(o, int(totals.f[o]), int(rank[o])) for o in totals.index if rank[o] <= 10}
    got = {(r.operator, r.fatalities, r.rank) for r in A.top_operators_by_fatalities(df).collect()}
    assert got == want

    known = pdf.dropna(subset=["fatalities"]).copy()
    known["rank"] = known.groupby("year").fatalities.rank(method="min", ascending=False).astype(int)
    want_top = sorted((int(r.year), int(r.rank), int(r.fatalities)) for r in known[known["rank"] <= 3].itertuples())
    got_top = sorted((r.year, r.rank, r.fatalities) for r in A.deadliest_crashes_by_year(df).collect())
    assert got_top == want_top


def test_operator_totals_under_skew(spark):
    df, pdf = skewed_fact(spark)
    dims = df.where("operator IS NOT NULL").select("country", "operator").distinct()
    got = {(r.operator, r.country): (r.crashes, r.fatalities) for r in A.operator_crash_totals(df, dims).collect()}
    keyed = pdf.dropna(subset=["operator"]).fillna({"country": "<no country>"})
    grouped = keyed.groupby(["operator", "country"]).agg(n=("year", "size"), f=("fatalities", "sum"), k=("fatalities", "count"))
    want = {
        (o, None if c == "<no country>" else c): (int(g.n), int(g.f) if g.k else None)
        for (o, c), g in grouped.iterrows()
    }
    assert got == want


def test_duplicates_under_skew(spark):
    # Made-up raw rows: a third are copies of one accident.
    rows = [tuple(f"v{i % 500}-{c}" if i % 3 else "same" for c in RAW_COLUMNS) for i in range(N)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {r.copies for r in duplicate_raw_records(df).where("Date = 'same'").collect()}
    assert got == {N // 3}
    pdf = pd.DataFrame(rows, columns=list(RAW_COLUMNS))
    sizes = pdf.groupby(list(RAW_COLUMNS)).size()
    assert duplicate_raw_records(df).count() == int((sizes > 1).sum())


def test_redelivered_files_under_skew(spark):
    # Made-up files: a third have the same content, the others each their own.
    files = spark.range(N).selectExpr(
        "id AS file_id", "concat('f', id) AS file_name", "timestamp_seconds(id) AS landed_at",
        "IF(id % 3 = 0, 'same', string(id)) AS content",
    )
    found = redelivered_files(files).collect()
    assert {r.file_name for r in found} == {f"f{i}" for i in range(3, N, 3)}
    assert {r.first_file for r in found} == {"f0"}


def test_top_operators_all_tied(spark):
    fact = spark.range(N).selectExpr("concat('Operator ', id) AS operator", "IF(id = 0, 9, 5) AS fatalities")
    ranks = [r["rank"] for r in A.top_operators_by_fatalities(fact).collect()]
    assert sorted(ranks) == [1] + [2] * (N - 1)
