"""What accident narratives say, word by word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import functions as AF


def words_by_outcome(raw: DataFrame) -> DataFrame:
    """How often each word of the narratives goes with a fatal accident.

    Reads raw rows with a ``Summary`` and a readable ``Fatalities``.  A word is a run of letters, in lower
    case, and counts once per narrative.  ``fatal_lift`` is the share of fatal accidents among those whose narrative has
    the word, divided by the share among all; above 1 the word goes with deaths.  It is null if no accident is fatal.
    """
    fatalities = AF.lenient_int(F.col("Fatalities"))
    told = raw.where(F.col("Summary").isNotNull() & fatalities.isNotNull()).select("Summary", (fatalities > 0).alias("fatal"))
    overall = told.agg(F.try_divide(F.count_if("fatal"), F.count(F.lit(1)))).scalar()
    runs = F.regexp_extract_all("Summary", F.lit(r"(\p{L}+)"), 1)
    words = told.select(F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"), "fatal")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("accidents"), F.count_if("fatal").alias("fatal_accidents"))
    return counts.withColumn("fatal_lift", F.try_divide(F.col("fatal_accidents") / F.col("accidents"), overall))
