"""Find benchmark passages in training documents, and remove them or the documents.

A benchmark item is cut into windows of ten consecutive words; an item of fewer
words is one window.  The windows are a hash set that every task holds, each
task runs over the words of its documents, and every hit is verified on the
words themselves.  The set is made from at most ``BLOCK_BYTES`` of benchmark
text: a larger benchmark is searched block by block, and the hits are put
together per document, so what is broadcast has a bound and nothing is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import free_name
from aerostar.llm.texts import lists_of, map_texts
from aerostar.llm.words import LETTERS_AND_DIGITS, PhraseTable, LOWER, split_words, text_slices
from aerostar.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text whose windows are broadcast at once.
BLOCK_BYTES = 32 << 20


def _windows(rows: list, window: int) -> PhraseTable:
    """The windows of benchmark rows ``(item, text)``, each mapped to its items."""
    phrases: dict[str, set[str]] = {}
    for item, text in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        found = split_words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS)
        folded = LOWER[data].tobytes()
        words = [folded[s:e].decode() for s, e in zip(found.start, found.end)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(" ".join(words[i : i + window]), set()).add(item)
    return PhraseTable(phrases, LETTERS_AND_DIGITS)


def _search(docs: DataFrame, key: str, text: str, table) -> DataFrame:
    def make():
        windows = table.value

        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                hit = np.zeros(len(words.start), bool)
                items: dict[int, set] = {}
                for at, n, found in windows.find(data, words):
                    hit[at : at + n] = True
                    items.setdefault(int(words.text[at]), set()).update(found)
                n_docs = len(offsets) - 1
                at = np.flatnonzero(hit)
                in_doc = at - words.bounds[words.text[at]]
                listed = [sorted(items.get(i, ()), key=lambda x: (x is None, x)) for i in range(n_docs)]
                yield [
                    keys.slice(first, n_docs),
                    np.diff(words.bounds),
                    lists_of(pa.array(in_doc, pa.int64()), np.bincount(words.text[at], minlength=n_docs)),
                    pa.array(listed, pa.list_(pa.string())),
                ]

        return of_batch

    return map_texts(docs, key, text, make, "n_words bigint, hit_words array<bigint>, items array<string>")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The words of each document that stand in a benchmark window.

    Returns the key, ``n_words``, ``hit_words`` (their positions, ascending) and
    ``items`` (as strings, sorted).  A null or empty text has no words, a null or
    empty item no windows; items that share an id count as one, and an item
    without an id hits but is not listed.  Each document row gives one row.
    Where the benchmark takes several blocks, rows that repeat a key are put
    together.
    """
    spark = docs.sparkSession
    rows = benchmark.select(
        F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("string").alias("body")
    ).where("body IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    found = []
    for block in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("body"), F.lit(n_blocks)) == block) if n_blocks > 1 else rows
        table = _windows([tuple(r) for r in part.toLocalIterator()], window)
        found.append(_search(docs, key, text, spark.sparkContext.broadcast(table)))
    if n_blocks == 1:
        hits = found[0]
    else:
        hits = found[0]
        for other in found[1:]:
            hits = hits.unionByName(other)
        hits = hits.groupBy(key).agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return hits.withColumn("items", F.array_compact("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without any benchmark window, all columns kept.

    Documents without a key stay.  The hits are few and hold keys only.
    """
    hits = benchmark_hits(docs, benchmark, key, **options).where(F.size("hit_words") > 0)
    return docs.join(hits.select(key).distinct(), key, "left_anti").select(docs.columns)


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Every document with the benchmark passages cut out of its text.

    From the first to the last byte of each run of hit words is removed.  Keys
    must be unique.
    """
    hits = benchmark_hits(docs, benchmark, key, text, **options).where(F.size("hit_words") > 0)
    found = free_name(docs, "hit_words")
    joined = docs.join(hits.select(key, F.col("hit_words").alias(found)), key, "left").select(*docs.columns, found)
    schema = docs.schema
    place = schema.names.index(text)

    def cut(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, hit in enumerate(batch.column(len(schema.names)).to_pylist()):
                if hit:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    words = split_words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS)
                    keep = np.ones(len(data), bool)
                    at = np.array(hit)
                    for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                        keep[words.start[run[0]] : words.end[run[-1]]] = False
                    texts[i] = data[keep].tobytes().decode()
            columns = list(batch.columns[: len(schema.names)])
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(cut, schema)


def contamination_report(spark, source_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark windows, and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "items",
    )
