"""Repeatable loads into a standing lake, on made-up files; some runs are stopped midway on purpose."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from aerostar.plans import loading
from aerostar.schemas import CURATED_SCHEMA, RAW_COLUMNS
from aerostar.sources import lake as L
from aerostar.sources import legacy as LG
from aerostar.sources import loads
from tests.test_legacy import build as build_legacy

HEADER = ",".join(RAW_COLUMNS)
GOOD = "01/02/1995,,\"Lima, Peru\",Red Air,,,Boeing 707,,10,1,0,\"two\nlines\""
OTHER = "03/04/1996,,Oslo,Blue Air,,,Fokker F27,,5.0,,,"
BAD = "1995-01-02,,Lima,Red Air,,,Boeing 707,,many,1,0,"


class Folders:
    def __init__(self):
        base = tempfile.mkdtemp(prefix="aerostar-loading-")
        self.base, self.landing = base, f"{base}/landing"
        self.lake, self.quarantine, self.log = f"{base}/lake", f"{base}/quarantine", f"{base}/log"
        os.makedirs(self.landing)

    def land(self, name: str, *records: str, at: int = 0):
        with open(f"{self.landing}/{name}", "w", newline="") as f:
            f.write("\n".join([HEADER, *records]) + "\n")
        os.utime(f"{self.landing}/{name}", (at, at))

    def ingest(self, spark):
        return loading.ingest_landing(spark, self.landing, self.lake, self.quarantine, self.log, relative_to=self.base)

    def rows(self, spark):
        """Everything in both tables: (file, record, year or failing fields)."""
        lake = spark.read.parquet(self.lake).select("file_name", "record_no", "year", "aboard").collect()
        bad = spark.read.parquet(self.quarantine).select("file_name", "record_no", "Date", "bad_fields").collect()
        return sorted(map(tuple, lake)), sorted(map(tuple, bad))


@pytest.fixture
def landed():
    folders = Folders()
    folders.land("b.csv", GOOD, BAD, GOOD, at=100)
    folders.land("a.csv", GOOD, BAD, GOOD, at=200)  # the same bytes, later
    folders.land("c.CSV", OTHER, at=300)
    folders.land("empty.csv", at=400)
    return folders


WANT = (
    [("landing/b.csv", 1, 1995, 10), ("landing/b.csv", 3, 1995, 10), ("landing/c.CSV", 1, 1996, 5)],
    [("landing/b.csv", 2, "1995-01-02", ["Date", "Aboard"])],
)


def test_each_content_is_loaded_once_and_bad_records_are_set_aside(spark, landed):
    report = {r.file_name: (r.outcome, r.same_as, r.records, r.quarantined) for r in landed.ingest(spark).collect()}
    assert report == {
        "landing/b.csv": ("loaded", None, 3, 1),
        "landing/a.csv": ("repeat", "landing/b.csv", None, None),
        "landing/c.CSV": ("loaded", None, 1, 0),
        "landing/empty.csv": ("loaded", None, 0, 0),
    }
    assert landed.rows(spark) == WANT
    files = sorted(os.listdir(f"{landed.lake}/year=1995"))
    landed.ingest(spark)
    assert landed.rows(spark) == WANT and sorted(os.listdir(f"{landed.lake}/year=1995")) == files


def test_later_files_join_the_tables(spark, landed):
    landed.ingest(spark)
    landed.land("d.csv", OTHER, at=1)  # earlier than the file that holds the same, but that one is loaded
    landed.land("e.csv", OTHER, GOOD)
    report = {r.file_name: (r.outcome, r.same_as) for r in landed.ingest(spark).collect()}
    assert report["landing/d.csv"] == ("repeat", "landing/c.CSV") and report["landing/e.csv"] == ("loaded", None)
    lake, bad = landed.rows(spark)
    assert lake == sorted([*WANT[0], ("landing/e.csv", 1, 1996, 5), ("landing/e.csv", 2, 1995, 10)]) and bad == WANT[1]


@pytest.mark.parametrize("moves", [None, 0, 1])
def test_a_stopped_load_is_made_good_by_the_next(spark, landed, monkeypatch, moves):
    """Stopped before the ledger is written (None), or after that many of the two tables were moved."""
    done = []

    def stop(*_):
        if moves is None or len(done) == moves:
            raise KeyboardInterrupt
        done.append(1)
        return move(*_)

    move = loads.move_files
    with monkeypatch.context() as patch:
        if moves is None:
            patch.setattr(loads.Loads, "commit", stop)
        else:
            patch.setattr(loads, "move_files", stop)
        with pytest.raises(KeyboardInterrupt):
            landed.ingest(spark)
    landed.ingest(spark)
    assert landed.rows(spark) == WANT
    landed.ingest(spark)
    assert landed.rows(spark) == WANT


def test_names_that_spark_leaves_out_are_reported(spark, landed):
    landed.land("_late.csv", GOOD)
    with pytest.raises(ValueError, match="_late.csv"):
        landed.ingest(spark)


def test_backfill_adds_rows_once_beside_those_of_the_lake(spark, monkeypatch):
    base, root = build_legacy(spark)
    lake, log = f"{base}/lake", f"{base}/log"
    stored = spark.read.schema(CURATED_SCHEMA).parquet(f"{root}/Year=1995/other").selectExpr("*").drop("year")
    L.write_partitioned_parquet(stored.selectExpr("*", "1995 AS year").unionByName(stored.selectExpr("*", "CAST(NULL AS INT) AS year")), lake)
    before = L.read_lake(spark, lake).count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(loads, "move_files", stop)
        with pytest.raises(KeyboardInterrupt):
            loading.backfill_from_legacy(spark, root, lake, log, relative_to=base)
    for _ in range(3):
        skipped = loading.backfill_from_legacy(spark, root, lake, log, relative_to=base)
        assert [r.file_path for r in skipped.collect()] == ["legacy/Year=1996/data.parquet/bad.parquet"]
        rows = L.read_lake(spark, lake)
        assert rows.count() == before + 2 and rows.where("year = 1995").count() == 4
    good = next(f for f in os.listdir(f"{root}/Year=1995/data.parquet") if f.endswith(".parquet"))
    shutil.copy(f"{root}/Year=1995/data.parquet/{good}", f"{root}/Year=1996/data.parquet/bad.parquet")  # repaired
    assert loading.backfill_from_legacy(spark, root, lake, log, relative_to=base).isEmpty()
    assert L.read_lake(spark, lake).where("year = 1996").count() == 2
    assert sorted(os.listdir(root)) == ["Year=1981", "Year=1995", "Year=1996", "year=1996"]


def test_a_passing_read_error_leaves_the_old_years(spark, monkeypatch):
    base, root = build_legacy(spark)
    target = f"{base}/lake"
    LG.relayout_by_year(spark, root, target, relative_to=base)
    old = sorted(os.listdir(f"{target}/year=1995"))
    (name,) = (f for f in os.listdir(f"{root}/Year=1995/data.parquet") if f.endswith(".parquet"))
    path = f"{root}/Year=1995/data.parquet/{name}"
    with open(path, "rb") as f:
        content = f.read()
    shutil.copy(path, f"{root}/Year=1995/data.parquet/an+other é.parquet")
    os.remove(path)
    with open(path, "wb") as f:
        f.write(b"unreadable at first, made up for the test")
    read_again = LG._parquet_files

    def readable_now(*args):
        with open(path, "wb") as f:
            f.write(content)
        return read_again(*args)

    monkeypatch.setattr(LG, "_parquet_files", readable_now)
    with pytest.raises(OSError, match=name):
        LG.relayout_by_year(spark, root, target, relative_to=base)
    assert sorted(os.listdir(f"{target}/year=1995")) == old
    LG.relayout_by_year(spark, root, target, relative_to=base)
    assert L.read_lake(spark, target).count() == 4
