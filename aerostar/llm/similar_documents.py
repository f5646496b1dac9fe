"""Documents that share nearly all their word n-grams: an exact similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
bound.  Put both sets in one global order: if they are similar enough, they share
a shingle within a short prefix.  The first order puts shingles that few texts
have in front, so that common passages make no candidates; candidates must share
a prefix shingle under other orders too before their sets are compared.  A sketch
of each set, a bit or two for a shingle, bounds how much two sets can share, so
that the sets of most candidates are never moved.

Only groups are wanted, not all pairs, so documents with equal sets are one from
the start, and of a long list of documents with a prefix shingle in common,
first only pairs with one leader are compared.  What that leaves apart is then
compared completely.  So a thousand near copies take about a thousand
comparisons, and yet no link between different groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import Stored, connected_components, likely_members
from aerostar.llm.texts import binaries_of, map_texts
from aerostar.llm.words import NOT_SPACE, mix, runs_of_words, split_words, text_slices
from aerostar.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles, copies included, that share one counter of how common they are, about.
SHINGLES_A_COUNTER = 512
#: Most counters, as a power of two; they are sent to every task (64 MB).  On more than about
#: 50 GB of text more shingles share one, which makes more candidates but changes no result.
MOST_COUNTER_BITS = 24
#: Counters in one row, so that tasks hand on few rows.
ROW_COUNTERS = 64
#: Other orders under which candidates must share a prefix shingle.
OTHER_ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Shingles of the sets of one side that are compared in one group of a task (4 MB).
GROUP_SHINGLES = 500_000


@dataclass
class Commonness:
    """About how many texts have a shingle: one counter for all whose hashes begin alike."""

    counts: np.ndarray

    def __post_init__(self):
        self.shift = np.uint64(64 - (len(self.counts) - 1).bit_length())
        self.typical = np.uint32(2 * self.counts.mean() + 1)

    @staticmethod
    def size_for(n_shingles: int) -> int:
        return 1 << min(max((n_shingles // SHINGLES_A_COUNTER).bit_length(), 16), MOST_COUNTER_BITS)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.counts[(shingles >> self.shift).astype(np.int64)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of n words.

    A text of fewer words has its whole sequence as the only one, or none.
    """
    words = split_words(data, offsets, NOT_SPACE)
    runs = dict(runs_of_words(words, n))
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        own = min(n, last - first)
        sets.append(np.unique(runs[own][first : last - own + 1]) if own else np.zeros(0, np.uint64))
    return sets


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit digest that stands for a set; none for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for all shingles that end alike, with at least as many bits as shingles."""
    n_bits = max(64, 1 << len(shingles).bit_length())
    bits = np.zeros(n_bits, np.uint8)
    bits[shingles & np.uint64(n_bits - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def most_shared(x: np.ndarray, y: np.ndarray, size_x: int, size_y: int) -> int:
    """How many shingles two sets of these sketches and sizes have in common at most."""
    length = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(z.reshape(-1, length)) if len(z) > length else z for z in (x, y))
    both = int(np.bitwise_count(x & y).sum())
    only_x, only_y = int(np.bitwise_count(x).sum()) - both, int(np.bitwise_count(y).sum()) - both
    return min(size_x - only_x, size_y - only_y)


def prefix(shingles: np.ndarray, common: Commonness, salt: int, percent: int) -> np.ndarray:
    """The shingles in front under one order that a similar set must share one of.

    Orders differ by ``salt`` among shingles that are about equally common.
    """
    if not len(shingles):
        return shingles
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if salt:
        level = common.of(shingles) // common.typical
        return shingles[np.lexsort((mix(shingles ^ np.uint64(salt)), level))[:length]]
    return shingles[np.lexsort((shingles, common.of(shingles)))[:length]]


def _packed_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of counters as two binary values a batch, so that the driver reads few rows."""
    for batch in batches:
        counts = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
        packed = batch.column(0).to_numpy().tobytes(), np.minimum(counts, 2**32 - 1).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([p]) for p in packed], ["rows", "counts"])


def _of_sets(docs: DataFrame, n: int, make_rows, fields: str) -> DataFrame:
    """Apply a function to the keys and shingle sets of runs of documents."""

    def make():
        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                yield from make_rows(keys.slice(first, len(offsets) - 1), shingle_sets(data, offsets, n))

        return of_batch

    return map_texts(docs, "doc", "body", make, fields)


def _matching(pairs: DataFrame, values_of, load, match, group_shingles: int, store: Stored) -> DataFrame:
    """Those of the stored ``pairs`` of ids whose values match; ``pairs`` is deleted.

    ``values_of`` gives the binary ``value`` of the ids it gets, ``load`` reads one, and ``match`` takes two with
    the sizes of their sets.  ``pairs`` has ``a``, ``b``, their sizes, ``hub`` and ``spread``: pairs with one hub share a set or
    a group, so they go to the same task and each value is sent there once.  ``spread`` is the one of a pair that
    belongs to the hub's group.
    """
    spread_is_a = F.col("spread") == F.col("a")
    sided = pairs.select(
        "*",
        F.when(spread_is_a, F.col("b")).otherwise(F.col("a")).alias("other"),
        F.when(spread_is_a, F.col("size_a")).otherwise(F.col("size_b")).alias("spread_size"),
        F.when(spread_is_a, F.col("size_b")).otherwise(F.col("size_a")).alias("other_size"),
    )
    # Both sides of a hub are cut into blocks by the size of their sets, and every two blocks meet.
    blocks = lambda side: (
        sided.select("hub", side, f"{side}_size")
        .distinct()
        .groupBy("hub")
        .agg((F.sum(f"{side}_size") / group_shingles + 1).cast("int").alias(f"{side}_blocks"))
    )
    hubs = store(blocks("spread").join(blocks("other"), "hub"))
    n_groups = hubs.agg(F.sum(F.col("spread_blocks") * F.col("other_blocks"))).first()[0] or 1
    block = lambda side: F.pmod(F.xxhash64(side), F.col(f"{side}_blocks"))
    sent_once = sided.agg(F.sum(F.col("spread_size") + F.col("other_size"))).first()[0] or 0
    n_groups = min(n_groups, sent_once // group_shingles + 1)  # small hubs share a group
    place = F.pmod(F.xxhash64("hub", block("spread"), block("other")), F.lit(n_groups))
    placed = store(sided.join(hubs, "hub").select(*pairs.columns, place.alias("place")))
    store.drop(pairs, hubs)
    needed = placed.select("place", F.col("a").alias("id")).unionByName(placed.select("place", F.col("b").alias("id")))
    needed = store(needed.distinct())
    sent = needed.join(values_of(needed.select("id").distinct()), "id").select(F.col("place").alias("group_place"), "id", "value")

    def matching(pairs: pa.Table, values: pa.Table) -> pa.Table:
        known = {i: load(v.as_buffer()) for i, v in zip(values["id"].to_pylist(), values["value"].combine_chunks())}
        columns = (pairs[c].to_pylist() for c in ("a", "b", "size_a", "size_b"))
        kept = [match(known[a], known[b], size_a, size_b) for a, b, size_a, size_b in zip(*columns)]
        return pairs.drop_columns("place").filter(pa.array(kept, pa.bool_()))

    found = store(placed.groupBy("place").cogroup(sent.groupBy("group_place")).applyInArrow(matching, pairs.schema))
    store.drop(placed, needed)
    return found


def _similar(pairs: DataFrame, sketches: DataFrame, sets_of, common, percent: int, store: Stored) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar: first by their sketches, then by the sets."""

    def enough(shared: int, size_x: int, size_y: int) -> bool:
        return 100 * shared >= percent * (size_x + size_y - shared)

    def may_be_similar(x, y, size_x, size_y):
        return enough(most_shared(x, y, size_x, size_y), size_x, size_y)

    def load_set(value):
        shingles = np.frombuffer(value, np.uint64)
        return shingles, [np.sort(prefix(shingles, common.value, salt, percent)) for salt in OTHER_ORDERS]

    def are_similar(x, y, size_x, size_y):
        if not all(len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(x[1], y[1])):
            return False
        return enough(len(np.intersect1d(x[0], y[0], assume_unique=True)), size_x, size_y)

    sketches_of = lambda ids: sketches.join(ids, "id", "left_semi")
    load_sketch = lambda value: np.frombuffer(value, np.uint64)
    likely = _matching(pairs, sketches_of, load_sketch, may_be_similar, 16 * GROUP_SHINGLES, store)
    return _matching(likely, sets_of, load_set, are_similar, GROUP_SHINGLES, store).select("a", "b")


def similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Groups of documents that are linked by similarity, directly or through others.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key of the
    group, for every row.  Words are split at white space and A-Z are lower-cased.
    Documents without words, null or empty, link with nothing.
    """
    spark = docs.sparkSession
    store = Stored(spark, "similar")
    plain = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))

    sets_of_docs = store(
        _of_sets(
            plain,
            shingle_words,
            lambda keys, sets: [
                [
                    keys,
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(map(set_id, sets), pa.int64()),
                    pa.array(map(sketch, sets), pa.binary()),
                ]
            ],
            "n_shingles bigint, id bigint, sketch binary",
        )
    )

    n_counters = Commonness.size_for(sets_of_docs.agg(F.sum("n_shingles")).first()[0] or 0)
    shift = np.uint64(64 - (n_counters - 1).bit_length())

    def count(batches):
        total = np.zeros(n_counters, np.uint32)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = np.concatenate(shingle_sets(data, offsets, shingle_words))
                counter, n = np.unique((found >> shift).astype(np.int64), return_counts=True)
                total[counter] += n.astype(np.uint32)
        rows = total.reshape(-1, ROW_COUNTERS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *map(pa.array, rows.T.copy())], ["row", *names])

    names = [f"n{i}" for i in range(ROW_COUNTERS)]
    counted = plain.select("body").mapInArrow(count, ", ".join(f"{name} bigint" for name in ["row", *names]))
    blocks = counted.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).mapInArrow(_packed_counters, "rows binary, counts binary")
    table = np.zeros(n_counters, np.uint32)
    for row in blocks.toLocalIterator():
        table.reshape(-1, ROW_COUNTERS)[np.frombuffer(row.rows, np.int64)] = np.frombuffer(row.counts, np.uint32).reshape(-1, ROW_COUNTERS)
    common = spark.sparkContext.broadcast(Commonness(table))

    def prefixes(sets):
        fronts = [prefix(s, common.value, 0, percent) for s in sets]
        sizes = [len(f) for f in fronts]
        front = np.concatenate(fronts)
        before = np.zeros((2, len(front)), np.uint64)  # the one and the two shingles in front of each
        before[0, 1:], before[1, 2:] = front[:-1], front[:-2]
        begins = np.cumsum(sizes) - sizes
        heads = begins[np.array(sizes) > 0]
        before[0, heads] = before[1, heads] = 0
        before[1, heads[heads + 1 < len(front)] + 1] = 0
        short = [pa.array((b >> np.uint64(32)).astype(np.uint32).view(np.int32)) for b in before]
        ids = np.repeat(np.array([set_id(s) or 0 for s in sets], np.int64), sizes)
        size = np.repeat([len(s) for s in sets], sizes).astype(np.int32)
        place = (np.arange(len(front)) - np.repeat(begins, sizes)).astype(np.int32)
        return [pa.array(ids), pa.array(front.view(np.int64)), pa.array(size), pa.array(place), *short]

    def postings(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                columns = prefixes(shingle_sets(data, offsets, shingle_words))
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingle", "size", "place", "before", "before_2"])

    listed = store(
        plain.select("body").mapInArrow(postings, "id bigint, shingle bigint, size int, place int, before int, before_2 int")
    )
    shared = listed.groupBy("shingle").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = store(shared.where("first <> last").select("shingle"))
    lists = store(likely_members(listed, "shingle", shared).join(shared, "shingle").distinct())
    store.drop(listed, shared)
    # A text that others were copied from has the most shingles in common with them, so it leads.
    often = store(lists.groupBy("id").agg(F.count("*").alias("n_lists")))
    leader = F.max(F.struct("n_lists", "id", "size", "place")).alias("leader")
    leaders = store(lists.join(often, "id").groupBy("shingle").agg(leader))

    # Where x and y have their first shingle in common, what follows bounds their overlap.
    near = lambda x, y: F.expr(
        f"{100 + percent} * least({x}.size - {x}.place, {y}.size - {y}.place) >= {percent} * ({x}.size + {y}.size)"
    )
    led = (
        lists.alias("x")
        .join(leaders, "shingle")
        .where("id <> leader.id")
        .where(near("x", "leader"))
        .select(
            F.col("leader.id").alias("a"),
            F.col("x.id").alias("b"),
            F.col("leader.size").alias("size_a"),
            F.col("x.size").alias("size_b"),
        )
        .distinct()
    )
    led = store(led.withColumns({"hub": F.col("a"), "spread": F.col("b")}))

    store.drop(often)
    with_words = sets_of_docs.where("id IS NOT NULL").groupBy("id")
    representative = store(with_words.agg(F.min("doc").alias("doc")))
    sketches = store(with_words.agg(F.first("sketch").alias("value")))

    def sets_of(ids: DataFrame) -> DataFrame:
        """The shingle sets of these ids, and perhaps of a few more, from one text each."""
        texts = likely_members(plain, "doc", store(representative.join(ids, "id", "left_semi")))
        return _of_sets(
            texts,
            shingle_words,
            lambda keys, sets: [
                [
                    keys,
                    pa.array(map(set_id, sets), pa.int64()),
                    binaries_of(b"".join(s.tobytes() for s in sets), [8 * len(s) for s in sets]),
                ]
            ],
            "id bigint, value binary",
        ).select("id", "value")

    links = _similar(led, sketches, sets_of, common, percent, store)
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    labels = store(groups.join(sizes, "component").withColumnRenamed("node", "id"))
    labelled = lists.join(labels, "id", "left").select(
        *lists.columns, F.coalesce("component", "id").alias("group"), F.coalesce("members", F.lit(1)).alias("members")
    )
    labelled = store(labelled)
    store.drop(lists, leaders, labels)
    mixed = labelled.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    apart = store(labelled.join(mixed.select("shingle"), "shingle", "left_semi"))
    store.drop(labelled)
    x, y = apart.alias("x"), apart.alias("y")
    earlier = F.expr(  # an earlier shingle is common too, so the pair comes from that one
        "(x.before <> 0 AND x.before IN (y.before, y.before_2)) OR (y.before <> 0 AND y.before = x.before_2)"
        " OR (x.before_2 <> 0 AND x.before_2 = y.before_2)"
    )
    larger = F.expr("x.members >= y.members")
    crossing = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & F.expr("x.group < y.group") & near("x", "y") & ~earlier)
        .select(
            F.col("x.id").alias("a"),
            F.col("y.id").alias("b"),
            F.col("x.size").alias("size_a"),
            F.col("y.size").alias("size_b"),
            F.when(larger, F.col("x.group")).otherwise(F.col("y.group")).alias("hub"),
            F.when(larger, F.col("x.id")).otherwise(F.col("y.id")).alias("spread"),
        )
        .distinct()
    )
    crossing = store(crossing)
    store.drop(apart)
    more = _similar(crossing, sketches, sets_of, common, percent, store)

    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")
    grouped = store(sets_of_docs.drop("sketch").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")))
    first = store(grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc").alias("first")))
    return grouped.join(first, "group", "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("first", "doc").alias("component_id")
    )


def nearly_equal_documents(spark, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_documents(read_table(spark, source_dir, "documents"), shingle_words=3, percent=90)
