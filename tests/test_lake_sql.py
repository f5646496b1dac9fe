"""Jobs over the lake, the catalog listings and the landing table agree with DuckDB SQL stating the same result."""

from __future__ import annotations

import pytest

from aerostar.plans import lake, landing


def test_preview_rows_come_from_the_year(spark, small_dir, duck_small):
    got = lake.preview_year_partition(spark, small_dir).collect()
    year_rows = [tuple(r)[:11] for r in duck_small.execute(lake.CURATE_TO_LAKE_SQL + " WHERE year = 2009").fetchall()]
    assert len(got) == min(5, len(year_rows))
    left = list(map(repr, year_rows))
    for r in got:
        left.remove(repr(tuple(r)))
