"""Changes between two pulls of the raw dataset, on made-up records."""

from __future__ import annotations

from collections import Counter

from aerostar import catalog
from aerostar.operators.curate import curate_crashes
from aerostar.operators.revisions import ACCIDENT, merge_pull, revised_casualties, snapshot_changes
from aerostar.schemas import RAW_COLUMNS, RAW_SCHEMA
from aerostar.session import new_work_dir, unique_name


def table(spark, *records):
    """Raw rows from ``(Operator, Location, Aboard, Fatalities)``; the rest is alike."""
    rows = []
    for operator, location, aboard, fatalities in records:
        values = {"Date": "01/02/1995", "Type": "Fokker F27", "Operator": operator, "Location": location}
        values |= {"Aboard": aboard, "Fatalities": fatalities}
        rows.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def sides(spark):
    same = ("Red Air", "Lima, Peru", "10", "1")
    old = table(spark, same, same, ("Blue", "Oslo", "12", "2"), ("Blue", "", "12", "2"), ("Gone", "x", "1", "1"), ("Two", "a", "1", "0"), ("Two", "b", "2", "0"), (None, "n", "5", "?"))
    new = table(spark, same, ("Blue", None, "12.0", "3"), ("New", "x", "1", "1"), ("Two", "a", "3", "0"), (None, "m", "5", "5"), (None, "m", "5", "5"))
    return old, new


def test_changes_are_a_difference_of_multisets(spark):
    old, new = sides(spark)
    rows = [Counter(map(tuple, curate_crashes(t.replace("", None)).collect())) for t in (old, new)]
    want = {(*r, rows[0][r], rows[1][r]) for r in rows[0] | rows[1] if rows[0][r] != rows[1][r]}
    got = snapshot_changes(old, new).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sum(r.new_copies - r.old_copies for r in got) == new.count() - old.count()
    assert snapshot_changes(old, old).isEmpty()


def test_revised_counts_leave_out_ambiguous_accidents(spark):
    old, new = sides(spark)
    got = {(r.Operator, r.old_aboard, r.new_aboard, r.old_fatalities, r.new_fatalities) for r in revised_casualties(old, new).collect()}
    assert got == {("Blue", 12, 12, 2, 3), (None, 5, 5, None, 5)}
    swapped = {(r.Operator, r.new_aboard, r.old_aboard, r.new_fatalities, r.old_fatalities) for r in revised_casualties(new, old).collect()}
    assert swapped == got


def merged_by_hand(old, new):
    """The same merge in plain Python, over lists of records."""
    old, new = ([{c: r[c] or None for c in RAW_COLUMNS} for r in rows] for rows in (old, new))
    accident = lambda r: tuple(r[c] for c in ACCIDENT)
    pulled = {accident(r) for r in new}
    texts = {}
    for r in old:
        texts.setdefault(accident(r), set()).add((r["Route"], r["Summary"]))
    merged = [r for r in old if accident(r) not in pulled]
    for r in new:
        told = texts.get(accident(r), set())
        route, summary = next(iter(told)) if len(told) == 1 else (None, None)
        merged.append({**r, "Route": route, "Summary": summary})
    return Counter(tuple(r[c] for c in RAW_COLUMNS) for r in merged)


def test_merged_pull_keeps_texts_and_withdrawn_accidents(spark):
    def told(rows, texts):
        return spark.createDataFrame([(*r[:5], route, *r[6:11], text) for r, (route, text) in zip(rows, texts)], RAW_SCHEMA)

    old, new = (t.collect() for t in sides(spark))
    texts = [("A - B", "one"), ("A - B", "one"), ("", "two"), (None, "two"), ("C", None), ("D", "x"), ("D", "y"), (None, None)]
    old, new = told(old, texts), told(new, [("not", "taken")] * len(new))
    want = merged_by_hand(old.collect(), new.collect())
    merged = merge_pull(old, new)
    assert merged.columns == list(RAW_COLUMNS)
    assert Counter(map(tuple, merged.collect())) == want
    assert Counter(map(tuple, merge_pull(merged, new).collect())) == want
    assert merge_pull(old, new.limit(0)).count() == old.count()

    database = unique_name("raw")
    catalog.create_schema(spark, database, new_work_dir(spark, database))
    table = f"{database}.records"
    catalog.materialize_table(old, table, path=new_work_dir(spark, "raw"))
    for _ in range(2):
        catalog.switch_table(merge_pull(spark.table(table), new), table, new_work_dir(spark, "raw"))
        assert Counter(map(tuple, spark.table(table).collect())) == want
