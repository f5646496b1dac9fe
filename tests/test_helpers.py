"""Small helpers: renaming, distinct rows and the work-folder guard."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerostar.operators.models import distinct_rows, rename_columns
from aerostar.session import new_work_dir, remove_own_dir


def test_rename_keeps_positions(spark):
    df = spark.createDataFrame([(1, "a", None)], "type int, crash_date string, z string")
    out = rename_columns(df, {"type": "aircraft_type_full", "crash_date": "date"})
    assert out.columns == ["aircraft_type_full", "date", "z"]


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), ("a", None), ("a", None)], "c string, o string")
    assert distinct_rows(df, ["c", "o"]).count() == 2


def test_remove_own_dir_refuses_other_paths(spark):
    other = tempfile.mkdtemp(prefix="aerostar-keep-")
    with pytest.raises(ValueError):
        remove_own_dir(spark, other)
    assert os.path.isdir(other)


def test_remove_own_dir_removes_a_work_folder(spark):
    path = new_work_dir(spark, "helper")
    spark.range(3).write.parquet(path)
    remove_own_dir(spark, path)
    assert not os.path.exists(path.replace("file:", ""))
