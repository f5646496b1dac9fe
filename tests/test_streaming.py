"""Streams over invented landed files: a stop midway and restarts lose and repeat nothing."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from aerostar.operators.curate import curate_crashes
from aerostar.sources.raw_csv import scan_landed_csv
from aerostar.streaming import landing as S


def _land(base: str, i: int) -> None:
    # Made-up landed file; every other file puts the columns in another order.
    path = os.path.join(base, "landing", f"batch_date=2026-01-0{1 + i % 3}", f"crashes-{i:03d}.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if i % 2:
        body = f'Type,Date,Fatalities,Aboard,Location\n"Boeing 707",03/0{1 + i % 9}/19{70 + i},{i},{i + 5},"Lima, Peru"\n'
    else:
        body = f'Date,Location,Aboard,Fatalities,Type\n01/1{i % 10}/19{80 + i},"Oslo, Norway",{i + 2},0,Fokker F27\nunknown,,3,1,\n'
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body)


def _batch(spark, base):
    return curate_crashes(scan_landed_csv(spark, os.path.join(base, "landing"), relative_to=base), keep=("file_name", "record_no"))


def test_stop_midway_and_restart(spark):
    base = tempfile.mkdtemp(prefix="aerostar-watch-")
    out = tempfile.mkdtemp(prefix="aerostar-stream-")
    lake, checkpoint = os.path.join(out, "lake"), os.path.join(out, "ck")
    for i in range(6):
        _land(base, i)
    records = S.landed_stream(spark, os.path.join(base, "landing"), relative_to=base, max_files_per_trigger=2)
    query = (
        S._curate_keeping_ids(records)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .trigger(processingTime="1 second")
        .start(lake)
    )
    deadline = time.time() + 120
    while not query.recentProgress or query.recentProgress[-1]["numInputRows"] == 0:
        assert time.time() < deadline
        time.sleep(0.2)
    query.stop()
    partial = spark.read.parquet(lake).count()
    assert 0 < partial < _batch(spark, base).count()
    for i in range(6, 9):
        _land(base, i)
    S.stream_to_lake(S.landed_stream(spark, os.path.join(base, "landing"), relative_to=base), lake, checkpoint).awaitTermination()
    S.stream_to_lake(S.landed_stream(spark, os.path.join(base, "landing"), relative_to=base), lake, checkpoint).awaitTermination()
    want = _batch(spark, base)
    got = spark.read.parquet(lake).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_year_totals_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="aerostar-watch-")
    out = tempfile.mkdtemp(prefix="aerostar-stream-")
    result, checkpoint = os.path.join(out, "totals"), os.path.join(out, "ck")
    for i in range(4):
        _land(base, i)
    S.stream_year_totals(S.landed_stream(spark, os.path.join(base, "landing"), relative_to=base), result, checkpoint).awaitTermination()
    for i in range(4, 7):
        _land(base, i)
    S.stream_year_totals(S.landed_stream(spark, os.path.join(base, "landing"), relative_to=base), result, checkpoint).awaitTermination()
    totals = _batch(spark, base).groupBy("year").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("fatalities").cast("bigint").alias("fatalities")
    )
    want = {(r.year, r.crashes, r.fatalities) for r in totals.collect()}
    got = {(r.year, r.crashes, r.fatalities) for r in spark.read.parquet(result).collect()}
    assert got == want
