"""What a newer pull of the raw dataset changes.

The two reports put both sides into one table and fold them in a single aggregate, so neither
joins all rows of one side with those of the other.  Files cannot tell an empty text from a
missing one, so an empty raw value counts as null on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF
from aerostar.operators.curate import curate_crashes
from aerostar.schemas import CURATED_COLUMNS, RAW_COLUMNS

#: The raw columns that together identify an accident.
ACCIDENT = ("Date", "Time", "Operator", "Flight", "Type", "Registration")
COUNTS = ("Aboard", "Fatalities", "Ground")


def _sides(old: DataFrame, new: DataFrame) -> DataFrame:
    """The raw rows of both sides, empty texts as null, with the flag ``is_new``."""
    values = [F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS]
    return old.select(*values, F.lit(False).alias("is_new")).unionByName(new.select(*values, F.lit(True).alias("is_new")))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Curated rows that the old and the new raw table hold in different numbers.

    One row for each distinct curated row, with ``old_copies`` and ``new_copies``.  Rows are equal
    when all curated columns are, null equal to null; texts are compared exactly.
    """
    curated = curate_crashes(_sides(old, new), keep=("is_new",))
    copies = curated.groupBy(*CURATED_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("old_copies"), F.count_if("is_new").alias("new_copies")
    )
    return copies.where("old_copies <> new_copies")


def revised_casualties(old: DataFrame, new: DataFrame) -> DataFrame:
    """Accidents whose people counts differ between the old and the new raw table.

    An accident is identified by the columns in ``ACCIDENT``, null equal to null.  It is compared
    if each side has it with exactly one distinct set of counts; repeated records do no
    harm, and accidents that are ambiguous or on one side only are left out.
    """
    counts = F.struct(*(AF.lenient_int(F.col(c)).alias(c.lower()) for c in COUNTS))
    folded = []
    for side, of_side in (("old", ~F.col("is_new")), ("new", F.col("is_new"))):
        own = F.when(of_side, counts)
        folded += [F.min(own).alias(side), F.max(own).alias(f"{side}_most")]
    accidents = _sides(old, new).groupBy(*ACCIDENT).agg(*folded)
    single = [F.col(s).isNotNull() & (F.col(s) == F.col(f"{s}_most")) for s in ("old", "new")]
    compared = accidents.where(single[0] & single[1] & (F.col("old") != F.col("new")))
    values = [F.col(f"{side}.{c.lower()}").alias(f"{side}_{c.lower()}") for c in COUNTS for side in ("old", "new")]
    return compared.select(*ACCIDENT, *values)


def merge_pull(old: DataFrame, new: DataFrame) -> DataFrame:
    """The old raw table brought up to date with a newer pull, which has no ``Route`` and ``Summary``.

    Accidents are told apart by the columns in ``ACCIDENT``, null equal to null.  Records of the pull replace all old
    ones of their accident and take over the route and narrative that these agree on; old records of
    other accidents stay.  Repeated records are kept as each side has them.
    """
    sides = _sides(old, new)
    before, after = sides.where(~F.col("is_new")), sides.where("is_new")

    def same_accident(keys: DataFrame):
        """Renames the key columns of ``keys`` and matches the renamed ones with those of another table."""
        renamed = keys.withColumnsRenamed({c: f"known_{c}" for c in ACCIDENT})
        return renamed, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in ACCIDENT]

    pulled, matches = same_accident(after.select(*ACCIDENT).distinct())
    kept = before.join(pulled, matches, "left_anti")
    told = F.struct("Route", "Summary")
    texts = before.groupBy(*ACCIDENT).agg(F.min(told).alias("told"), F.max(told).alias("told_last"))
    texts, matches = same_accident(texts.where(F.col("told") == F.col("told_last")).drop("told_last"))
    updated = after.drop("Route", "Summary").join(texts, matches, "left").select("*", "told.Route", "told.Summary")
    return kept.select(*RAW_COLUMNS).unionByName(updated.select(*RAW_COLUMNS))
