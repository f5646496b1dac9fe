"""Reading the older nested layout on invented files: decoys, damage and re-layout."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from aerostar.schemas import CURATED_SCHEMA, LEGACY_SCHEMA
from aerostar.sources import lake as L
from aerostar.sources import legacy as LG


def row(day: int, n: int):
    """A made-up stored accident row."""
    return (dt.date(1995, 1, day), "Lima, Peru", "Red Air", "Boeing 707", "Boeing", n, 1, 0, n - 1, True, "Low")


def build(spark):
    """A made-up legacy tree: data files, decoy folders, a damaged file and a monthly layout."""
    base = tempfile.mkdtemp(prefix="aerostar-legacy-")
    root = os.path.join(base, "legacy")
    good = spark.createDataFrame([row(1, 10), row(2, 20)], LEGACY_SCHEMA).coalesce(1)
    good.write.parquet(os.path.join(root, "Year=1995", "data.parquet"))
    good.write.parquet(os.path.join(root, "Year=1995", "other"))
    good.write.parquet(os.path.join(root, "Year=1995", "data.parquet.bak"))
    good.write.parquet(os.path.join(root, "year=1996", "data.parquet"))
    bad_dir = os.path.join(root, "Year=1996", "data.parquet")
    os.makedirs(bad_dir)
    with open(os.path.join(bad_dir, "bad.parquet"), "wb") as fh:
        fh.write(b"junk bytes, made up for the test")
    good.write.parquet(os.path.join(root, "Year=1981", "Month=1"))
    good.write.parquet(os.path.join(root, "Year=1981", "Month=10"))
    return base, root


def test_nested_scan_skips_decoys_and_damage(spark):
    base, root = build(spark)
    rows = LG.scan_nested_parquet(spark, root, relative_to=base).collect()
    assert len(rows) == 2
    assert all(r.file_path.startswith("legacy/Year=1995/data.parquet/") for r in rows)
    skipped = [r.file_path for r in LG.skipped_nested_files(spark, root, relative_to=base).collect()]
    assert skipped == ["legacy/Year=1996/data.parquet/bad.parquet"]


def test_relayout_twice_gives_same_rows(spark):
    base, root = build(spark)
    target = os.path.join(tempfile.mkdtemp(prefix="aerostar-relaid-"), "lake")
    LG.relayout_by_year(spark, root, target, relative_to=base)
    skipped = LG.relayout_by_year(spark, root, target, relative_to=base)
    assert [r.file_path for r in skipped.collect()] == ["legacy/Year=1996/data.parquet/bad.parquet"]
    back = L.read_lake(spark, target, CURATED_SCHEMA).collect()
    assert len(back) == 2 and {r.year for r in back} == {1995}
    assert os.path.isdir(os.path.join(target, "year=1995"))
    assert LG.scan_nested_parquet(spark, root, relative_to=base).count() == 2


def test_monthly_layout_reads_one_month(spark):
    _, root = build(spark)
    rows = LG.scan_monthly_layout(spark, root, 1981, 1).collect()
    assert len(rows) == 2 and {(r.year, r.month) for r in rows} == {(1981, 1)}
    schema = LG.first_file_schema(spark, os.path.join(root, "Year=1981", "Month=1"))
    assert [f.name for f in schema.fields] == [f.name for f in LEGACY_SCHEMA.fields]


def test_file_damaged_behind_its_first_rows_is_skipped_whole(spark):
    root = tempfile.mkdtemp(prefix="aerostar-damaged-")
    folder = os.path.join(root, "Year=1995", "data.parquet")
    rows = spark.range(0, 60_000, 1, 1).selectExpr(
        "date'1995-01-01' AS crash_date", "sha2(string(id), 256) AS location", "'Red Air' AS operator", "'B' AS type",
        "'B' AS aircraft_maker", "1 AS aboard", "1 AS fatalities", "0 AS ground", "0 AS survivors", "true AS is_fatal",
        "'High' AS crash_severity",
    )
    rows.write.option("parquet.block.size", 1 << 20).parquet(folder)
    whole = LG.scan_nested_parquet(spark, root)
    assert whole.count() == 60_000 and LG.skipped_nested_files(spark, root).count() == 0
    (name,) = (n for n in os.listdir(folder) if n.endswith(".parquet"))
    groups = pq.ParquetFile(os.path.join(folder, name)).metadata
    assert groups.num_row_groups > 1
    start = groups.row_group(groups.num_row_groups - 1).column(1).data_page_offset
    with open(os.path.join(folder, name), "r+b") as f:  # damage made for the test, in the last row group
        f.seek(start)
        f.write(b"\xff" * 2000)
    os.remove(os.path.join(folder, f".{name}.crc"))
    assert LG.scan_nested_parquet(spark, root).count() == 0
    assert LG.skipped_nested_files(spark, root).count() == 1
