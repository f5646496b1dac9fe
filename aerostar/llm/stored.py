"""Intermediate tables of a job, written to the cluster's shared folder.

A written table cuts the lineage, survives lost executors, and has a known size,
from which Spark decides whether to broadcast or to split a join.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.session import new_work_dir, remove_own_dir

#: Bits of the fixed-size filter in :func:`likely_members` (a megabyte).
FILTER_BITS = 1 << 23


class Stored:
    """Tables of one run, in a folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self._numbers = itertools.count()
        self._paths: dict[int, str] = {}

    def __call__(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.folder}/{next(self._numbers)}"
        table.write.parquet(path)
        stored = self.spark.read.schema(table.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        for table in tables:
            remove_own_dir(self.spark, self._paths.pop(id(table)))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose edges are the rows ``(a, b)`` of ``links``.

    Returns ``node`` and ``component``, its smallest node, for every node with an
    edge to another.  Alternates two steps until all hang on roots: every node ties
    its larger neighbours to the smallest one it knows, then its smaller ones.
    Distances halve each time, so the number of rounds grows with the logarithm
    of the longest path; each round moves the edges once, folded per task.
    """
    store = Stored(links.sparkSession, "components")
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = store(links.select(high, low).where("high <> low").distinct())
    ends = lambda edges: edges.select(F.col("high").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("tied")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("ties"), F.lit(1).alias("tied"))
    )
    # Done when every node is either a root or tied once, to a root.
    unfinished = F.expr("sum(ties) > 1 OR (sum(ties) = 1 AND max(tied) = 1)")
    while not ends(edges).groupBy("node").agg(unfinished.alias("open")).where("open").isEmpty():
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = store(both.groupBy("node").agg(F.min("other").alias("least")))
        tied = store(
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct()
        )
        smallest = store(tied.groupBy("high").agg(F.min("low").alias("least")))
        moved = tied.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = store(moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct())
        store.drop(edges, least, tied, smallest)
        edges = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def free_name(table: DataFrame, name: str) -> str:
    """The name, with as many underscores as it takes not to clash with a column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def likely_members(table: DataFrame, key: str, members: DataFrame, others: bool = False) -> DataFrame:
    """Drop most rows of ``table`` whose key is not among the ``members``, without a shuffle.

    ``members`` has the column ``key``.  A bit filter of a fixed size is broadcast;
    no member is lost, and an exact join has to follow.  With far more members
    than bits it drops little, and the join moves more rows.  With ``others`` the
    rows that it drops are returned instead, those without a key among them.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS))
    slot_name, word_name, bits_name = (free_name(table, f"filter_{part}") for part in ("slot", "word", "bits"))
    words = (
        members.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias(word_name))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias(bits_name))
    )
    placed = table.withColumn(slot_name, slot).withColumn(word_name, F.shiftright(slot_name, 6))
    found = placed.join(F.broadcast(words), word_name, "left" if others else "inner")
    hit = F.expr(f"{bits_name} & shiftleft(1L, CAST({slot_name} & 63 AS INT)) <> 0")
    return found.where(~F.coalesce(hit, F.lit(False)) if others else hit).select(*table.columns)
