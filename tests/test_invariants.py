"""Laws that hold between the warehouse tables, and the shape of their plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerostar.operators import models as M
from aerostar.plans import lake, models
from aerostar.plans.common import curated
from aerostar.sources.tables import raw_crashes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_and_unique_dimensions(spark, small_dir):
    rows = curated(spark, small_dir)
    stg = M.stg_crashes(rows)
    assert rows.count() == raw_crashes(spark, small_dir).count()
    assert M.fact_crashes(stg).count() == stg.count() == rows.where("year IS NOT NULL").count()
    for dim, key in ((M.dim_aircraft(stg), ["full_type"]), (M.dim_date(stg), ["date"]), (M.dim_operator(stg), ["operator", "country"])):
        assert dim.count() == dim.select(*key).distinct().count()
    assert M.dim_aircraft(stg).where(F.col("aircraft_maker") != F.col("model_prefix")).count() == 0


def test_rebuilds_give_the_same_counts(spark, tiny_dir):
    first = sorted(map(tuple, models.build_models(spark, tiny_dir).collect()))
    assert sorted(map(tuple, models.build_models(spark, tiny_dir).collect())) == first
    whole = {r.table_name: r.row_count for r in lake.build_warehouse(spark, tiny_dir).collect()}
    again = {r.table_name: r.row_count for r in lake.build_warehouse(spark, tiny_dir).collect()}
    assert whole == again
    assert whole["airplane_crashes_parquet"] == whole["stg_airplane_crashes"] == whole["fact_plane_crashes"]
    assert whole["raw_crashes"] == raw_crashes(spark, tiny_dir).count()


def test_fact_plan_has_no_shuffle_and_no_python(spark, tiny_dir):
    plan = _plan(M.fact_crashes(M.stg_crashes(curated(spark, tiny_dir))))
    assert "Exchange" not in plan and "Python" not in plan


def test_year_filter_prunes_fact_partitions(spark, tiny_dir):
    plan = _plan(models.fact_since_year(spark, tiny_dir))
    assert "PartitionFilters: [isnotnull(year" in plan and ">= 1999)" in plan


def test_reports_over_saved_tables_equal_reports_from_raw(spark, tiny_dir):
    from aerostar.operators import analytics as A
    from aerostar.plans import reports
    from aerostar.plans.common import staging_from_lake

    db, stg = staging_from_lake(spark, tiny_dir)
    models.build_core_models(spark, db, stg).collect()
    star = models.read_star_schema(spark, db)
    pairs = [
        (A.operator_crash_totals(star.fact, star.dim_operator), reports.operator_crash_totals(spark, tiny_dir)),
        (A.monthly_crash_counts(star.fact, star.dim_date), reports.monthly_crash_counts(spark, tiny_dir)),
        (A.maker_safety_summary(star.fact, star.dim_aircraft), reports.maker_safety_summary(spark, tiny_dir)),
    ]
    for saved, raw in pairs:
        assert sorted(map(repr, saved.collect())) == sorted(map(repr, raw.collect()))


def test_fact_saved_by_year_prunes(spark, tiny_dir):
    from aerostar.plans.common import staging_from_lake

    db, stg = staging_from_lake(spark, tiny_dir)
    counts = {r.table_name: r.row_count for r in models.build_core_models(spark, db, stg, fact_by_year=True).collect()}
    fact = spark.table(f"{db}.fact_plane_crashes")
    assert counts["fact_plane_crashes"] == counts["stg_airplane_crashes"] == fact.count()
    assert fact.columns[-1] == "year"
    plan = _plan(fact.where("year >= 1999"))
    assert "PartitionFilters: [isnotnull(year" in plan
