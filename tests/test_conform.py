"""One spelling for each operator, words of narratives and counts of landed batches, on made-up rows."""

from __future__ import annotations

import datetime as dt

from aerostar.operators.landing import landing_record_counts
from aerostar.operators.models import conform_operators
from aerostar.operators.narratives import words_by_outcome


def test_each_operator_gets_its_most_frequent_spelling(spark):
    names = ["Red Air"] * 3 + ["RED  AIR", " red air "] * 2 + ["blue", "Blue"] + [None, "", " ", "Solo"]
    fact = spark.createDataFrame(list(enumerate(names)), "id int, operator string")
    got = conform_operators(fact)
    want = ["Red Air"] * 7 + ["Blue"] * 2 + [None, "", "", "Solo"]
    assert [r.operator for r in got.orderBy("id").collect()] == want
    assert got.columns == fact.columns
    assert sorted(conform_operators(got).collect()) == sorted(got.collect())


def test_words_count_once_per_narrative(spark):
    rows = [("Fire, fire! \u00c9t\u00e9 don't", "3"), ("FIRE2fog", "0"), ("fog", " 1.0 "), ("12", "4"), ("fog", "?"), (None, "9")]
    raw = spark.createDataFrame(rows, "Summary string, Fatalities string")
    got = {r.word: tuple(r)[1:] for r in words_by_outcome(raw).collect()}
    assert got == {
        "fire": (2, 1, 0.5 / 0.75),
        "fog": (2, 1, 0.5 / 0.75),
        **{w: (1, 1, 1 / 0.75) for w in ("\u00e9t\u00e9", "don", "t")},
    }
    assert {r.fatal_lift for r in words_by_outcome(raw.where("Fatalities = '0'")).collect()} == {None}
    assert words_by_outcome(raw.limit(0)).isEmpty()


def test_batches_add_up_to_the_lake(spark):
    days = ["2026-01-05", "2026-01-05", "2026-02-30", None]
    names = [f"landing/batch_date={d}/a.csv" if d else "landing/a.csv" for d in days]
    dates = ["01/02/1990", "01/02/1990", "bad", "01/02/1990"]
    records = spark.createDataFrame(list(zip(names, dates)), "file_name string, Date string")
    lake = spark.createDataFrame([(1990,)] * 3 + [(None,), (1991,)], "year int")
    got = {tuple(r) for r in landing_record_counts(records, lake).collect()}
    assert got == {(dt.date(2026, 1, 5), 1990, 2, 3), (None, None, 1, 1), (None, 1990, 1, 3)}
