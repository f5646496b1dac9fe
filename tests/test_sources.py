"""Round trips through CSV and the lake, and the landed-file reader on invented files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerostar.operators.curate import curate_crashes
from aerostar.operators.landing import landing_header_check
from aerostar.schemas import CURATED_COLUMNS, RAW_COLUMNS
from aerostar.sources import lake as L
from aerostar.sources.raw_csv import land_raw_csv, read_raw_csv, scan_landed_csv
from tests.test_functions import edge_frame

TRICKY = ["a", "", None, " lead", "trail ", 'q"uote', "com,ma", "line\nbreak", "crlf\r\nin", "ünï", "  "]


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"aerostar-{name}-")


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(TRICKY)], "v string, i string")
    path = os.path.join(fresh("csv"), "raw")
    land_raw_csv(df, path)
    got = {r.i: r.v for r in read_raw_csv(spark, path, ("v", "i")).collect()}
    for i, v in enumerate(TRICKY):
        assert got[str(i)] == (None if v == "" else v)


def test_csv_landing_replaces_folder(spark):
    path = os.path.join(fresh("csv"), "raw")
    land_raw_csv(spark.range(5).selectExpr("CAST(id AS STRING) AS v"), path)
    land_raw_csv(spark.range(2).selectExpr("CAST(id AS STRING) AS v"), path)
    assert read_raw_csv(spark, path, ("v",)).count() == 2


def test_lake_static_overwrite_replaces_missing_years(spark):
    path = os.path.join(fresh("lake"), "lake")
    curated = curate_crashes(edge_frame(spark))
    L.write_partitioned_parquet(curated, path)
    assert os.path.isdir(os.path.join(path, "year=__HIVE_DEFAULT_PARTITION__"))
    L.write_partitioned_parquet(curated.where("year = 1972"), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=1972"]


def test_lake_refresh_replaces_only_touched_years(spark):
    path = os.path.join(fresh("lake"), "lake")
    curated = curate_crashes(edge_frame(spark))
    L.write_partitioned_parquet(curated, path)
    batch = curated.where("year = 1972").limit(1)
    L.refresh_years(batch, path)
    L.refresh_years(batch, path)
    back = L.read_lake(spark, path)
    assert back.where("year = 1972").count() == 1
    assert back.where("year = 1985").count() == 3
    assert back.where("year IS NULL").count() == 2


def test_year_filter_prunes_partitions(spark):
    path = os.path.join(fresh("lake"), "lake")
    L.write_partitioned_parquet(curate_crashes(edge_frame(spark)), path)
    plan = L.scan_partition(spark, path, 1972)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 1972)" in plan


def test_compaction_keeps_rows_and_reduces_files(spark):
    path = os.path.join(fresh("lake"), "lake")
    curated = curate_crashes(edge_frame(spark))
    curated.repartition(6).write.partitionBy("year").parquet(path)
    before = sorted(map(repr, L.read_lake(spark, path).collect()))
    staging = os.path.join(fresh("stage"), "copy")
    L.compact_year_partitions(spark, path, staging)
    after = sorted(map(repr, L.read_lake(spark, path).collect()))
    assert before == after
    files = [f for f in os.listdir(os.path.join(path, "year=1972")) if f.endswith(".parquet")]
    assert len(files) == 1


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_landed_files_map_columns_by_each_header(spark):
    base = fresh("landing")
    # Invented landed files: reordered header, CRLF line ends, a header-only file,
    # missing columns, quoted commas and doubled quotes.
    _write(os.path.join(base, "landing/b1/a.csv"), b'Type,Date,Aboard\r\nBoeing 707,"01/02/1990",3\r\n"x, ""y""",,\r\n')
    _write(os.path.join(base, "landing/b1/b.csv"), ",".join(RAW_COLUMNS).encode() + b"\n")
    _write(os.path.join(base, "landing/b2/c.csv"), "\ufeffDate,Summary\n02/03/1991,\"two\nlines\"\n".encode())
    got = scan_landed_csv(spark, os.path.join(base, "landing"), relative_to=base).orderBy("file_name", "record_no")
    rows = [(r.file_name, r.record_no, r.Date, r.Type, r.Aboard, r.Summary) for r in got.collect()]
    assert rows == [
        ("landing/b1/a.csv", 1, "01/02/1990", "Boeing 707", "3", None),
        ("landing/b1/a.csv", 2, None, 'x, "y"', None, None),
        ("landing/b2/c.csv", 1, "02/03/1991", None, None, "two\nlines"),
    ]
    assert got.columns == ["file_name", "record_no", *RAW_COLUMNS]


def test_curated_columns_in_order(spark):
    assert curate_crashes(edge_frame(spark)).columns == list(CURATED_COLUMNS)


def test_curation_has_no_shuffle_and_no_python(spark):
    plan = curate_crashes(edge_frame(spark).where(F.lit(True)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("width", [64, 65, 300])
def test_wide_files_are_read_to_the_last_column(spark, width):
    base = fresh("landing")
    # A made-up file with the wanted column last and an unnamed one in 64th place.
    header = ["" if i == 63 else f"Note{i}" for i in range(width - 1)] + ["Date"]
    text = ",".join(header) + "\n" + "x," * (width - 1) + "01/02/1990\n"
    _write(os.path.join(base, "landing/wide.CSV"), text.encode())
    (row,) = scan_landed_csv(spark, os.path.join(base, "landing"), relative_to=base).collect()
    assert (row.file_name, row.record_no, row.Date) == ("landing/wide.CSV", 1, "01/02/1990")


def test_landing_caps_records_per_file(spark):
    path = os.path.join(fresh("csv"), "raw")
    df = spark.range(10).selectExpr("CAST(id AS STRING) AS v").coalesce(1)
    land_raw_csv(df, path, max_records_per_file=3)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 4
    assert sorted(r.v for r in read_raw_csv(spark, path, ("v",)).collect()) == sorted(str(i) for i in range(10))


def test_landed_text_is_exact(spark):
    base = fresh("landing")
    # A made-up file with an LF header, CRLF and LF records, quoted line breaks and empty last fields.
    data = b'Date,Summary\n1,"one\r\ntwo\nthree"\r\n2,plain\r\n\r\n3,\r\n4,"ends in\r"\r\n5," a ""b"" "\n"6\r",\n7,\xff\r\n8,'
    _write(os.path.join(base, "landing/mixed.csv"), data)
    rows = scan_landed_csv(spark, os.path.join(base, "landing"), relative_to=base).orderBy("record_no").collect()
    want = ["one\r\ntwo\nthree", "plain", None, "ends in\r", ' a "b" ', None, "\ufffd", None]
    dates = ["1", "2", "3", "4", "5", "6\r", "7", "8"]
    assert [(r.record_no, r.Date, r.Summary) for r in rows] == [(i, d, x) for i, (d, x) in enumerate(zip(dates, want), 1)]


def test_landed_names_may_hold_anything_but_a_hidden_start(spark):
    base = fresh("landing")
    for name in ("a b%20é.csv", "x=1/_SUCCESS", "plain"):
        _write(os.path.join(base, "landing", name), b"" if name.endswith("S") else b"Date\n1\n")
    names = {r.file_name for r in scan_landed_csv(spark, os.path.join(base, "landing"), relative_to=base).collect()}
    assert names == {"landing/a b%20é.csv", "landing/plain"}
    _write(os.path.join(base, "landing/x=1/.late.csv"), b"Date\n1\n")
    with pytest.raises(ValueError, match="late.csv"):
        scan_landed_csv(spark, os.path.join(base, "landing"))


def test_header_check_reads_names_with_line_breaks(spark):
    files = [("a", 'Date,"Two\nlines, ""x""",Type\r\n1,2,3\r\n'), ("b", "Date"), ("c", "")]
    rows = landing_header_check(spark.createDataFrame(files, "file_name string, content string"), ("Date", "Type")).collect()
    assert [(r.n_columns, r.missing, r.unexpected) for r in rows[:2]] == [(3, [], ['Two\nlines, "x"']), (1, ["Type"], [])]
