"""The column rules against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostar import functions as AF

INT32 = (-(2**31), 2**31 - 1)


def py_lenient_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t\n\r\x0b\x0c]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if INT32[0] <= v <= INT32[1] else None


def py_parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    month, day, year = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def py_first_token(text):
    return None if text is None else text.split(" ", 1)[0]


def py_last_segment(text):
    if text is None or "," not in text:
        return None
    return text.rsplit(",", 1)[1].strip(" ")


counts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,11}(\.[0-9]{0,3})?[ \t]?\Z"),
    st.text(alphabet="0123456789+-. \tne/a?", max_size=8),
)
dates = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\Z"),
    st.from_regex(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}\Z"),
    st.text(alphabet="0123456789/- ", max_size=11),
)
texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab, \t Zé\n")), max_size=12))

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@SETTINGS
@given(st.lists(counts, min_size=50, max_size=120))
def test_lenient_int_matches(spark, values):
    got = {r.i: r.x for r in _column(spark, values).select("i", AF.lenient_int(F.col("v")).alias("x")).collect()}
    assert got == {i: py_lenient_int(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(dates, min_size=50, max_size=120))
def test_parse_date_matches(spark, values):
    got = {r.i: r.x for r in _column(spark, values).select("i", AF.parse_date(F.col("v")).alias("x")).collect()}
    assert got == {i: py_parse_date(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=120))
def test_tokens_match(spark, values):
    df = _column(spark, values).select(
        "i", AF.first_token(F.col("v")).alias("a"), AF.last_segment(F.col("v")).alias("b")
    )
    got = {r.i: (r.a, r.b) for r in df.collect()}
    assert got == {i: (py_first_token(v), py_last_segment(v)) for i, v in enumerate(values)}
