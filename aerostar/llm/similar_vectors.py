"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

A table's hash of a vector is a group of random projections, each cut into cells
of a fixed width; close vectors often fall into the same cells, distant ones
rarely.  Vectors that share a bucket in any of several tables are compared
exactly.  With the default settings a pair at cosine 0.9 is found with a
probability of 0.99, one at 0.95 or more practically always.

Copies of one vector are compared once.  A bucket is compared in blocks of
``BLOCK_ROWS`` rows, so that no task gets a large one whole, and sends back only
counts and a spanning forest of its links, never the pairs.  A pair that met in
an earlier table is not counted again.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.stored import Stored, connected_components
from aerostar.sources.tables import read_table

LEAST_COSINE = 0.9
TABLES = 28
PROJECTIONS = 12
CELL_WIDTH = 2.5
BLOCK_ROWS = 2000


@cache
def _projections(dimensions: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dimensions)
    n = tables * projections
    return rng.standard_normal((dimensions, n)), rng.random(n), rng.integers(1, 2**62, projections) | 1


def bucket_hashes(unit: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """The bucket of each unit vector in each table, as 64-bit integers."""
    directions, shift, weights = _projections(unit.shape[1], tables, projections)
    cells = np.floor(unit @ directions / width + shift).astype(np.int64)
    return (cells.reshape(len(unit), tables, projections) * weights).sum(axis=2)


def unit_vectors(raw: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision; scaled first, so that no square overflows."""
    raw = raw.astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that each reaches by the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    least_cosine: float = LEAST_COSINE,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    width: float = CELL_WIDTH,
) -> DataFrame:
    """Links between vectors with a cosine of at least ``least_cosine``.

    Returns for every row the key (a long), ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest key reachable by links, its own
    included) and ``kept`` (whether that is its own key).  Vectors that are null,
    empty or zero, or have a null or non-finite component, link with nothing, nor
    do rows without a key.  Vectors of different lengths are not compared.
    """
    spark = vectors.sparkSession
    store = Stored(spark, "vectors")
    single = isinstance(vectors.schema[vector].dataType.elementType, T.FloatType)
    kind = np.float32 if single else np.float64
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"))

    def packed(batches):
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            values = lists.values.to_numpy(zero_copy_only=False).astype(kind, copy=False)
            ends = lists.offsets.to_numpy()
            present = lists.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
            raw, copies = [], []
            for ok, start, end in zip(present.tolist(), ends[:-1].tolist(), ends[1:].tolist()):
                own = values[start:end]
                data = own.tobytes() if ok and np.isfinite(own).all() and own.any() else None
                raw.append(data)
                copies.append(hashlib.blake2b(data, digest_size=16).digest() if data else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(copies, pa.binary()), pa.array(raw, pa.binary())], ["id", "copy", "vector"]
            )

    rows = store(given.mapInArrow(packed, "id bigint, copy binary, vector binary"))
    copies = store(
        rows.where("copy IS NOT NULL").groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    )
    distinct = rows.join(copies, "copy").where("id = first").dropDuplicates(["copy"]).select("id", "n_copies", "vector")
    distinct = store(distinct)

    def hashed(batches):
        for batch in batches:
            raw = batch.column(2).to_pylist()
            sizes = np.array(list(map(len, raw)))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = unit_vectors(np.frombuffer(b"".join(raw[i] for i in at), kind).reshape(len(at), -1))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in batch.columns), pa.array(list(bucket_hashes(unit, tables, projections, width)))],
                    ["id", "n_copies", "vector", "buckets"],
                )

    placed = distinct.mapInArrow(hashed, "id bigint, n_copies bigint, vector binary, buckets array<bigint>")
    placed = store(placed)
    width_of = F.octet_length("vector").alias("bytes")
    spots = placed.select("id", width_of, F.posexplode("buckets").alias("table", "bucket"))
    crowded = spots.groupBy("bytes", "table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = store(crowded.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")))
    # A row of block i meets all blocks: it goes to the cells (i, j) and (j, i) that have the smaller one first.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (
        spots.join(crowded, ["bytes", "table", "bucket"])
        .select("id", "bytes", "table", "bucket", own.alias("block"), other.alias("other"))
        .withColumn("cell", F.struct(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    )
    n_groups = (met.count() // (2 * BLOCK_ROWS)) + 1
    group = F.pmod(F.xxhash64("bytes", "table", "bucket", "cell"), F.lit(n_groups)).alias("group")
    met = met.select(
        group, "id", "table", F.xxhash64("bytes", "bucket", "cell").alias("cell"), (F.expr("cell.i <> cell.j")).alias("mixed"), "block"
    ).join(placed, "id")

    def compare(cells: pa.Table) -> pa.Table:
        ids = cells["id"].to_numpy()
        table, cell = cells["table"].to_numpy(), cells["cell"].to_numpy()
        block, mixed = cells["block"].to_numpy(), cells["mixed"].to_numpy()
        copies, raw = cells["n_copies"].to_numpy(), cells["vector"].to_pylist()
        buckets = np.array(cells["buckets"].combine_chunks().flatten()).reshape(len(ids), tables)
        order = np.lexsort((ids, cell, table))
        starts = np.flatnonzero(np.r_[True, (np.diff(cell[order]) != 0) | (np.diff(table[order]) != 0)])
        found = []
        for at in np.split(order, starts[1:]):
            t = table[at[0]]
            unit = unit_vectors(np.frombuffer(b"".join(raw[i] for i in at), kind).reshape(len(at), -1))
            a, b = np.nonzero(np.triu(unit @ unit.T >= least_cosine, 1))
            if mixed[at[0]]:
                across = block[at[a]] != block[at[b]]
                a, b = a[across], b[across]
            for earlier in range(t):
                new = buckets[at[a], earlier] != buckets[at[b], earlier]
                a, b = a[new], b[new]
            if len(a):
                links = np.bincount(a, copies[at[b]], len(at)) + np.bincount(b, copies[at[a]], len(at))
                linked = np.flatnonzero(links)
                root = local_roots(len(at), a, b)
                found.append((ids[at[linked]], ids[at[root[linked]]], links[linked].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "n"), columns)))

    found = store(met.groupBy("group").applyInArrow(compare, "a bigint, b bigint, n bigint"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(found.select("a", "b"))
    of_copies = copies.join(counts, F.col("first") == F.col("a"), "left").join(
        components, F.col("first") == F.col("node"), "left"
    )
    of_copies = store(of_copies.select("copy", "first", "n_copies", "n", "component"))
    return (
        rows.select("id", "copy")
        .join(of_copies, "copy", "left")
        .select(
            F.col("id").alias(key),
            (F.coalesce("n", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def embedding_links(spark, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"))
