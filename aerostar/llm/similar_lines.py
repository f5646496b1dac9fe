"""Remove lines that repeat, exactly or nearly, anywhere in the documents.

A line's character shingles are hashed, and sixteen minima of the hashes are its
signature: for two lines each minimum agrees with the probability of their
Jaccard similarity.  The minima stand in a square of four by four.  Lines that
agree on a whole row, column or diagonal of it are candidates, which finds a
pair at similarity 0.8 with a probability of about 0.99.  The shingle sets of
candidates are compared, links are joined to groups, and of each group only the
first line stays.

Everything is DataFrame functions.  Copies of a line are folded before anything
else moves, and candidates are compared with the most copied line they share a
band with first, so a line with a thousand variants takes about a thousand
comparisons; groups that this leaves apart are then compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import Stored, connected_components, free_name, likely_members
from aerostar.sources.tables import read_table

SHINGLE_CHARS = 8
SIMILARITY = 0.8
_SIDE = 4
#: Shingles hashed in one row; their minima are taken before rows are grouped.
_SHINGLES_A_ROW = 8
#: Shingles hashed in one row where a line's whole set is wanted.
_SHINGLES_A_RUN = 16
#: 64-bit words of the bit map that rules out candidates before their sets are compared.
_SKETCH_WORDS = 32
#: One mask per minimum: the least hash under a mask is a random shingle.
_MASKS = [(i * 0x9E3779B1 + 0x7F4A7C15) % (1 << 32) - (1 << 31) for i in range(_SIDE * _SIDE)]
#: Rows, columns and diagonals of the square: every minimum is in three bands, no two share more than one.
_BANDS = [
    [i for i in range(_SIDE * _SIDE) if line(i // _SIDE, i % _SIDE) == n]
    for line in (lambda r, c: r, lambda r, c: c, lambda r, c: r ^ c)
    for n in range(_SIDE)
]


def _last_shingle(units: str) -> Column:
    """The start of a line's last shingle; a line shorter than a shingle has one."""
    return F.greatest(F.octet_length(units) / 2 - SHINGLE_CHARS, F.lit(0)).cast("int")


def _shingle(units: str, start: Column) -> Column:
    """A shingle of a line in UTF-16, where a character's place is known without a search."""
    return F.substring(F.col(units), 2 * start + 1, F.lit(2 * SHINGLE_CHARS))


def _runs(lines: DataFrame, keys: list[str], length: int) -> tuple[DataFrame, list[Column]]:
    """One row per run of ``length`` shingles of a line, and the shingles of a row.

    Past the last shingle, a row takes that one again.
    """
    last = lines.select(*keys, "units", _last_shingle("units").alias("last"))
    starts = F.explode(F.sequence(F.lit(0), "last", F.lit(length))).alias("start")
    place = lambda i: F.least(F.col("start") + i, F.col("last"))
    return last.select(*keys, "units", "last", starts), [_shingle("units", place(i)) for i in range(length)]


def _hashed_runs(lines: DataFrame, *keys: str) -> DataFrame:
    """The shingles of lines as 64-bit hashes, ``run`` by run, in rows that keep the ``keys``."""
    runs, shingles = _runs(lines, list(keys), _SHINGLES_A_RUN)
    return runs.select(*keys, F.array(*map(F.xxhash64, shingles)).alias("run"))


def _shingle_set(run: Column) -> Column:
    """Aggregates the runs of a line to the set of its hashed shingles; null runs are left out.

    Runs are hashed in compiled code.  A function over an array would be
    interpreted for each shingle and takes about three times as long.
    """
    return F.array_distinct(F.flatten(F.collect_list(run)))


def _signatures(lines: DataFrame) -> DataFrame:
    """The minima ``m0``, ``m1`` and so on of each line's hashed shingles, one per mask."""
    runs, shingles = _runs(lines, ["line"], _SHINGLES_A_ROW)
    hashed = runs.select("line", *(F.hash(shingle).alias(f"h{i}") for i, shingle in enumerate(shingles)))
    least = lambda mask: F.least(*(F.col(f"h{i}").bitwiseXOR(F.lit(mask)) for i in range(_SHINGLES_A_ROW)))
    return hashed.groupBy("line").agg(*(F.min(least(mask)).alias(f"m{i}") for i, mask in enumerate(_MASKS)))


def _sketches(texts: DataFrame) -> DataFrame:
    """Per line ``size``, its number of distinct shingles, and ``sketch``, their places in a bit map.

    Each bit that only one of two maps has stands for a shingle that only this line has.
    ``hidden`` is the number of shingles that share their bit with another of the line.
    """
    sets = _hashed_runs(texts.repartition("line"), "line").groupBy("line").agg(_shingle_set(F.col("run")).alias("shingles"))
    shingle = sets.select("line", F.explode("shingles").alias("shingle"))
    bit = shingle.select("line", F.pmod("shingle", F.lit(64 * _SKETCH_WORDS)).cast("int").alias("bit"))
    words = bit.groupBy("line", F.shiftright("bit", 6).alias("word")).agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits")
    )
    sketch = [F.coalesce(F.max(F.when(F.col("word") == n, F.col("bits"))), F.lit(0)) for n in range(_SKETCH_WORDS)]
    hidden = F.sum(F.col("n") - F.bit_count("bits"))
    return words.groupBy("line").agg(F.sum("n").alias("size"), hidden.alias("hidden"), F.array(*sketch).alias("sketch"))


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """False only where the sizes or the bit maps show that too few shingles can be shared."""
    needed = f"{similarity / (1 + similarity) - 1e-9!r}D * ({x}.size + {y}.size)"
    common = " + ".join(f"bit_count({x}.sketch[{n}] & {y}.sketch[{n}])" for n in range(_SKETCH_WORDS))
    return F.expr(f"least({x}.size, {y}.size) >= {needed} AND least({x}.hidden, {y}.hidden) + {common} >= {needed}")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines whose shingle sets are similar enough; no pair may repeat.

    The texts are moved to the pairs and hashed there: a set of hashes is several times as large.
    """
    members = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("line")).join(texts, "line")
    runs = _hashed_runs(members.repartition("a", "b"), "a", "b", "line")
    of = lambda name: _shingle_set(F.when(F.col("line") == F.col(name), F.col("run"))).alias(f"of_{name}")
    both = runs.groupBy("a", "b").agg(of("a"), of("b")).withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(F.col("shared") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def line_groups(lines: DataFrame, places: DataFrame, store: Stored, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of similar lines among the rows ``(line, spot, content)``.

    ``line`` is an id of the text ``content``, and ``spot`` one of the place where
    it stands.  ``places`` has ``line`` and ``spot`` of the same rows.

    Returns ``node`` and ``component`` for lines that are similar to another.
    """
    units = F.encode("content", "UTF-16BE").alias("units")
    signed = store(_signatures(lines.select("line", units)))
    keys = F.array(*(F.xxhash64(F.lit(n), *(f"m{i}" for i in band)) for n, band in enumerate(_BANDS)))
    banded = signed.select("line", F.explode(keys).alias("band"))
    shared = store(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"))
    lists = store(likely_members(banded, "band", shared).join(shared, "band").select("band", "line"))
    store.drop(signed, shared)

    # One place stands for all copies of a line, so that its text moves once.
    candidates = store(lists.select("line").distinct())
    copies = likely_members(places, "line", candidates).groupBy("line")
    copies = store(copies.agg(F.count("*").alias("n_copies"), F.min("spot").alias("spot")).join(candidates, "line", "left_semi"))
    texts = likely_members(lines, "spot", copies).join(copies, ["line", "spot"])  # a semi join would move below the filter
    texts = store(texts.dropDuplicates(["line"]).select("line", units))
    sketches = store(_sketches(texts))

    leaders = store(lists.join(copies, "line").groupBy("band").agg(F.max(F.struct("n_copies", "line")).alias("leader")))
    led = lists.join(leaders, "band").where("line <> leader.line")
    led = led.select(F.col("leader.line").alias("a"), F.col("line").alias("b")).distinct()
    led = led.join(sketches.alias("x"), F.expr("a = x.line")).join(sketches.alias("y"), F.expr("b = y.line"))
    led = store(led.where(_may_be_similar("x", "y", similarity)).select("a", "b"))
    links = store(_similar(led, texts, similarity))
    groups = store(connected_components(links))
    grouped = lists.join(groups, F.col("line") == F.col("node"), "left").select(
        "band", "line", F.coalesce("component", "line").alias("group")
    )
    grouped = store(grouped)
    mixed = grouped.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    apart = store(grouped.join(mixed.select("band"), "band", "left_semi").join(sketches, "line"))
    met = F.expr("x.band = y.band AND x.group < y.group")
    crossing = apart.alias("x").join(apart.alias("y"), met & _may_be_similar("x", "y", similarity))
    crossing = store(crossing.select(F.col("x.line").alias("a"), F.col("y.line").alias("b")).distinct())
    return connected_components(links.unionByName(store(_similar(crossing, texts, similarity))))


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The documents with only the first of each group of similar lines left in their texts.

    Returns all columns with the shorter text, and ``n_lines`` and
    ``n_removed_lines``.  First means the smallest key, then the earliest line.
    Lines end at line feeds; blank lines, those of white space only, stay where they are.  A null text stays
    null, and a text whose lines are all gone is empty.  Keys must be unique;
    a document without a key stays as it is.
    """
    store = Stored(docs.sparkSession, "lines")
    split = F.split(F.col(text), "\n", -1)
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(split).alias("number", "content"))
    plain = plain.where(F.ltrim("content", F.lit(" \t\r\v\f")) != "")
    placed = store(plain.select("doc", "number", F.xxhash64("content").alias("line")))
    spot = F.xxhash64("doc", "number").alias("spot")
    lines = plain.select(F.xxhash64("content").alias("line"), spot, "content")

    groups = store(line_groups(lines, placed.select("line", spot), store, similarity))
    again = store(placed.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line"))
    repeated = store(
        again.join(groups, F.col("line") == F.col("node"), "full").select(
            F.coalesce("node", "line").alias("line"), F.coalesce("component", "line").alias("group")
        )
    )
    found = store(likely_members(placed, "line", repeated).join(repeated, "line").select("doc", "number", "group"))
    place = F.struct("doc", "number")
    first = store(found.groupBy("group").agg(F.min(place).alias("first")))
    removed = found.join(first, "group").where(place != F.col("first"))
    gone = free_name(docs, "gone")
    removed = store(removed.groupBy("doc").agg(F.collect_list("number").alias(gone)).withColumnRenamed("doc", key))

    kept = F.filter(split, lambda line, number: ~F.array_contains(gone, number.cast("int")))
    n_lines = F.coalesce(F.size(split), F.lit(0)).cast("long")
    shorter = {text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))}
    counts = {"n_lines": n_lines, "n_removed_lines": F.coalesce(F.size(gone), F.lit(0)).cast("long")}
    names = [c for c in docs.columns if c not in counts] + list(counts)
    touched = likely_members(docs, key, removed).join(removed, key, "left").withColumns(counts).withColumns(shorter)
    untouched = likely_members(docs, key, removed, others=True).withColumn(gone, F.lit(None).cast("array<int>"))
    return touched.select(names).unionByName(untouched.withColumns(counts).select(names))


def deduplicated_lines(spark, source_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
