"""The tests of the model tables find every kind of fault that is planted."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerostar.operators import models as M
from aerostar.operators.model_checks import check_models
from aerostar.plans.common import curated


def tables(spark, source_dir):
    stg = M.stg_crashes(curated(spark, source_dir)).limit(300).cache()
    built = {"dim_aircraft": M.dim_aircraft, "dim_date": M.dim_date, "dim_operator": M.dim_operator, "fact_plane_crashes": M.fact_crashes}
    return {"stg_airplane_crashes": stg} | {name: build(stg) for name, build in built.items()}


def failures(results):
    return {tuple(r)[:3]: r.failed_rows for r in results.collect()}


def test_checks_find_planted_faults(spark, tiny_dir):
    good = tables(spark, tiny_dir)
    found = failures(check_models(good))
    assert len(found) == 40 and not any(n for (_, check, _), n in found.items() if check != "not_null")
    fact = good["fact_plane_crashes"]
    for (name, check, column), n in found.items():
        if check == "not_null":
            assert n == good[name].where(F.col(column).isNull()).count()

    first = fact.where("aircraft_type IS NOT NULL").first()
    of_type = fact.where(F.col("aircraft_type") == first.aircraft_type).count()
    of_day = fact.where(F.col("crash_date") == first.crash_date).count()
    no_country = good["dim_operator"].where("country IS NULL")
    bad = good | {
        "dim_aircraft": good["dim_aircraft"].where(F.col("full_type") != first.aircraft_type),
        "dim_date": good["dim_date"].where(F.col("date") != first.crash_date),
        "dim_operator": good["dim_operator"].unionByName(no_country),
        "fact_plane_crashes": fact.unionByName(fact.limit(1).withColumns({"crash_severity": F.lit("Worse"), "operator": F.lit("Nobody")})),
    }
    spoilt = {k: n for k, n in failures(check_models(bad)).items() if k[1] != "not_null" and n}
    added = fact.limit(1).first()
    assert spoilt == {
        ("dim_operator", "unique", "country,operator"): 2 * no_country.count(),
        ("fact_plane_crashes", "accepted_values", "crash_severity"): 1,
        ("fact_plane_crashes", "relationships", "crash_date"): of_day + (added.crash_date == first.crash_date),
        ("fact_plane_crashes", "relationships", "aircraft_type"): of_type + (added.aircraft_type == first.aircraft_type),
        ("fact_plane_crashes", "relationships", "country,operator"): 1,
    }
