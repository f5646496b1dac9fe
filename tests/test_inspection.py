"""Literal tables, their row count, a preview and the survival rate column."""

from __future__ import annotations

from aerostar.operators.inspection import inline_table, row_count, with_survival_rate
from aerostar.sources.lake import preview


def test_survival_rates_of_literal_rows(spark):
    rows = [("ferry flight", 3, 3), ("cargo", 8, 0), ("charter", 16, 4), ("empty", 0, 0), ("unknown", None, 1)]
    flights = inline_table(spark, rows, ["flight", "aboard", "survivors"])
    rates = {r.flight: r.survival_pct for r in with_survival_rate(flights).collect()}
    assert rates == {"ferry flight": 100.0, "cargo": 0.0, "charter": 25.0, "empty": None, "unknown": None}
    assert row_count(flights).first().row_count == len(rows)
    assert [r.flight for r in preview(flights, 2, order_by=["flight"]).collect()] == ["cargo", "charter"]
