"""Reports checked against exact brute-force answers where no SQL states them."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd

from aerostar.plans import landing, quality, reports
from aerostar.schemas import RAW_COLUMNS


def exact_fact(duck):
    from aerostar.plans.common import FACT_CTE

    return duck.execute("WITH " + FACT_CTE + " SELECT * FROM fact").df()


def test_distinct_operator_estimate_within_bounds(spark, small_dir, duck_small):
    fact = exact_fact(duck_small)
    exact = fact.dropna(subset=["operator"]).groupby("year")["operator"].nunique()
    got = {r.year: r.approx_operators for r in reports.approx_distinct_operators_by_year(spark, small_dir).collect()}
    for year, n in exact.items():
        if n <= 20:
            assert got[year] == n, (year, n, got[year])
        else:
            assert abs(got[year] - n) <= 0.1 * n, (year, n, got[year])


def test_fatality_quantiles_within_rank_error(spark, small_dir, duck_small):
    fact = exact_fact(duck_small).dropna(subset=["fatalities"])
    got = {r.year: (r.p50, r.p90) for r in reports.approx_fatality_quantiles(spark, small_dir).collect()}
    assert set(got) == set(fact["year"].unique())
    for year, group in fact.groupby("year"):
        values = group["fatalities"].to_numpy()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[year]):
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values < v).sum() <= (q + 0.01) * n


def test_operator_name_variants_brute_force(spark, small_dir):
    raw = pd.read_parquet(f"{small_dir}/crash_records.parquet")
    ops = raw["Operator"].dropna()
    normal = ops.map(lambda s: re.sub(r"\s+", " ", s.lower().strip()))
    counts = ops.groupby([normal, ops]).size()
    spellings = counts.groupby(level=0).size()
    want = {(n, o, int(c)) for (n, o), c in counts.items() if spellings[n] > 1}
    got = {(r.normal_name, r.operator, r.crashes) for r in quality.operator_name_variants(spark, small_dir).collect()}
    assert got == want


def test_header_check_brute_force(spark, small_dir):
    files = pd.read_parquet(f"{small_dir}/landing_files.parquet")
    got = {r.file_name: r for r in landing.landing_header_check(spark, small_dir).collect()}
    for _, f in files.iterrows():
        header = next(csv.reader(io.StringIO(f.content, newline="")))
        r = got[f.file_name]
        assert r.n_columns == len(header)
        assert list(r.missing) == [c for c in RAW_COLUMNS if c not in header]
        assert list(r.unexpected) == [c for c in header if c not in RAW_COLUMNS]
        assert r.same_order == (header == list(RAW_COLUMNS))


def test_top_operators_keep_ties(spark):
    from aerostar.operators.analytics import top_operators_by_fatalities

    # Made-up operators and fatality counts, with ties at first and third place.
    rows = [("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1), ("e", None), ("f", None)]
    fact = spark.createDataFrame(rows, "operator string, fatalities int")
    got = {r.operator: r.rank for r in top_operators_by_fatalities(fact, k=3).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 3}
