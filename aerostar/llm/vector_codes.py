"""Vectors in a few bytes: each part of a vector is named by an entry of a codebook.

Components become whole numbers, vectors are cut into parts, and every part position
gets its own codebook by k-means, in whole numbers throughout, so that results do not
depend on how rows are spread over tasks.

Only the first assignment compares a part with all entries.  It is stored with the
part's closest other entries, a lower bound of the distance to each of them in
ascending order, and one outer bound for all further entries.  When the entries move,
the bounds shrink by as much.  A part stays where it is if its own entry is nearer than
every bound; otherwise the entries in doubt are measured exactly, and only where the
outer bound is in doubt too, all of them.  How many entries are kept adapts to how many
the last round had to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.stored import Stored
from aerostar.llm.texts import binaries_of
from aerostar.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Whole numbers beyond this size count as this size, so that no sum of squares overflows.
LARGEST = 1 << 26
#: Other entries kept with each part: at first, and at least.
MOST_NEAR, LEAST_NEAR = 8, 2
#: Share of parts whose doubtful entries must all be among those kept.
ENOUGH = 0.95
#: Rows worked on at once.
CHUNK_ROWS = 4096
#: Tasks that the rows of one label are spread over in a join.
LABEL_SHARES = 32


@dataclass
class Codebooks:
    """The entries of every part position, one array of whole numbers each."""

    books: list[np.ndarray]  # entries x components

    def text(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(str(c) for book in self.books for c in book.ravel().tolist())

    def part_bounds(self) -> np.ndarray:
        return np.cumsum([0, *(book.shape[1] for book in self.books)])


def _below(distance: np.ndarray) -> np.ndarray:
    """A 16-bit number at most as large as each distance."""
    with np.errstate(over="ignore"):
        low = distance.astype(np.float16)
    return np.where(low > distance, np.nextafter(low, np.float16(-np.inf)), low)


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` to its row of ``entries`` (or to all of one book)."""
    difference = x[:, None, :] - entries
    return np.einsum("nkw,nkw->nk", difference, difference)


@dataclass
class Assignment:
    """Where the parts of one position stand, for some rows."""

    own: np.ndarray  # the nearest entry
    near: np.ndarray  # rows x b: the closest others, nearest first
    low: np.ndarray  # rows x (b + 1): a lower bound for each of them, then one for all the rest

    @classmethod
    def search(cls, x: np.ndarray, book: np.ndarray, b: int) -> Assignment:
        """Measure all entries.  Ties go to the lower index."""
        b = min(b, len(book) - 1)
        square = _squares(x, book)
        own = square.argmin(axis=1)
        distance = np.sqrt(square) * (1 - 1e-12)
        distance[np.arange(len(x)), own] = np.inf
        order = np.argpartition(distance, b, axis=1)[:, : b + 1]
        low = np.take_along_axis(distance, order, axis=1)
        by_distance = low.argsort(axis=1)
        near = np.take_along_axis(order, by_distance, axis=1)[:, :b]
        return cls(own.astype(np.uint8), near.astype(np.uint8), _below(np.take_along_axis(low, by_distance, axis=1)))

    def moved(self, x: np.ndarray, book: np.ndarray, shift: np.ndarray) -> tuple[Assignment, int]:
        """The assignment to entries that have each moved by ``shift``, and the b that would do."""
        b = self.near.shape[1]
        square = _squares(x, book[self.own][:, None, :])[:, 0]
        reach = np.sqrt(square) * (1 + 1e-12)
        low = self.low.astype(np.float64) - np.column_stack((shift[self.near], np.full(len(x), shift.max()))) - 1e-9
        doubtful = low <= reach[:, None]
        own, near = self.own.copy(), self.near.copy()
        some = np.flatnonzero(doubtful[:, :b].any(axis=1) & ~doubtful[:, b])
        if len(some):  # measure the kept entries
            entries = np.column_stack((own[some], near[some]))
            measured = _squares(x[some], book[entries])
            best = np.where(measured == measured.min(axis=1)[:, None], entries, len(book)).argmin(axis=1)
            others = np.arange(b + 1) != best[:, None]
            own[some] = entries[np.arange(len(some)), best]
            near[some] = entries[others].reshape(-1, b)
            low[some, :b] = np.sqrt(measured[others].reshape(-1, b)) * (1 - 1e-12)
        by_bound = low[:, :b].argsort(axis=1)
        near = np.take_along_axis(near, by_bound, axis=1)
        low[:, :b] = np.take_along_axis(low[:, :b], by_bound, axis=1)
        low = _below(low)
        every = np.flatnonzero(doubtful[:, b])
        if len(every):
            found = Assignment.search(x[every], book, b)
            own[every], near[every], low[every] = found.own, found.near, found.low
        enough = int(np.quantile(doubtful[:, :b].sum(axis=1), ENOUGH, method="higher"))
        return Assignment(own, near, low), enough

    def keep(self, b: int) -> Assignment:
        """The same with ``b`` entries; the outer bound then holds for the dropped ones too."""
        if b >= self.near.shape[1]:
            return self
        outer = self.low[:, b:].min(axis=1)
        return Assignment(self.own, self.near[:, :b], np.column_stack((self.low[:, :b], outer)))


_STATE = "own binary, near binary, low binary"


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _packed(parts: list[Assignment]) -> list[pa.Array]:
    """One binary value a row for each field of the state."""
    return [
        binaries_of(np.ascontiguousarray(a).tobytes(), np.full(len(a), a.nbytes // max(len(a), 1)))
        for a in (
            np.stack([p.own for p in parts], axis=1),
            np.stack([p.near for p in parts], axis=1),
            np.stack([p.low for p in parts], axis=1),
        )
    ]


def _unpacked(columns: list[pa.Array], n_parts: int) -> Iterator[tuple[np.ndarray, list[Assignment]]]:
    """Rows that keep the same number of entries, with the assignment of each part."""
    own, near, low = columns
    width = np.array([len(v) for v in near.to_pylist()], np.int64)
    for size in np.unique(width):
        rows = np.flatnonzero(width == size)
        b = int(size) // n_parts
        take = lambda column, kind, shape: np.frombuffer(
            b"".join(column.take(pa.array(rows)).to_pylist()), kind
        ).reshape(len(rows), n_parts, *shape)
        owns, nears, lows = take(own, np.uint8, ()), take(near, np.uint8, (b,)), take(low, np.float16, (b + 1,))
        yield rows, [Assignment(owns[:, p], nears[:, p], lows[:, p]) for p in range(n_parts)]


def _map_rows(table: DataFrame, of_chunk: Callable[[pa.RecordBatch], Iterator[list]], schema: T.StructType) -> DataFrame:
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_ROWS):
                for columns in of_chunk(batch.slice(first, CHUNK_ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema.names)

    return table.mapInArrow(run, schema)


def _assign_first(table: DataFrame, codes: Codebooks) -> DataFrame:
    bounds = codes.part_bounds()

    def of_chunk(batch: pa.RecordBatch):
        x = _vectors(batch.column("vector"))
        parts = [Assignment.search(x[:, s:e], book, MOST_NEAR) for s, e, book in zip(bounds, bounds[1:], codes.books)]
        yield [*batch.columns, *_packed(parts)]

    return _map_rows(table, of_chunk, T.StructType([*table.schema, *T.StructType.fromDDL(_STATE)]))


def _assign_again(table: DataFrame, codes: Codebooks, shifts: list[np.ndarray], last: bool) -> DataFrame:
    """Update the state; the last time, give each row's code and error instead of vector and state."""
    bounds = codes.part_bounds()
    kept = [f for f in table.schema if f.name not in ("vector", "own", "near", "low")]
    fields = T.StructType.fromDDL("code binary, error bigint" if last else "vector array<int>, " + _STATE)

    def of_chunk(batch: pa.RecordBatch):
        state = [batch.column(c) for c in ("own", "near", "low")]
        for rows, before in _unpacked(state, len(codes.books)):
            part_rows = batch.take(pa.array(rows))
            x = _vectors(part_rows.column("vector"))
            slices = [x[:, s:e] for s, e in zip(bounds, bounds[1:])]
            moved = [a.moved(v, book, shift) for a, v, book, shift in zip(before, slices, codes.books, shifts)]
            parts = [a for a, _ in moved]
            own_columns = [part_rows.column(f.name) for f in kept]
            if last:
                error = sum(_squares(v, book[a.own][:, None, :])[:, 0] for a, v, book in zip(parts, slices, codes.books))
                yield [*own_columns, _packed(parts)[0], error]
            else:
                b = max(LEAST_NEAR, max(enough for _, enough in moved))
                yield [*own_columns, part_rows.column("vector"), *_packed([a.keep(b) for a in parts])]

    return _map_rows(table, of_chunk, T.StructType([*kept, *fields]))


def _new_entries(table: DataFrame, codes: Codebooks) -> Codebooks:
    """Each entry becomes the mean of its parts, rounded down; an unused one stays.

    Every task adds up its rows; what reaches the driver has the size of the codebooks.
    """
    bounds = codes.part_bounds()
    n_parts, k = len(codes.books), len(codes.books[0])

    def run(batches):
        total = np.zeros((k, bounds[-1]), np.int64)
        count = np.zeros((k, n_parts), np.int64)
        for batch in batches:
            x = _vectors(batch.column(0))
            own = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(x), n_parts)
            for p, (s, e) in enumerate(zip(bounds, bounds[1:])):
                np.add.at(total[:, s:e], own[:, p], x[:, s:e])
                count[:, p] += np.bincount(own[:, p], minlength=k)
        sums = np.concatenate((total.ravel(), count.ravel()))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "total"])

    sums = np.zeros(k * (bounds[-1] + n_parts), np.int64)
    partial = table.select("vector", "own").mapInArrow(run, "place bigint, total bigint")
    for place, total in partial.groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    total, count = sums[: k * bounds[-1]].reshape(k, -1), sums[k * bounds[-1] :].reshape(k, n_parts)
    books = []
    for p, (s, e) in enumerate(zip(bounds, bounds[1:])):
        used = count[:, p, None] > 0
        books.append(np.where(used, total[:, s:e] // np.maximum(count[:, p, None], 1), codes.books[p]))
    return Codebooks(books)


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    The table has the key, the ``keep`` columns, ``code`` (one byte for each part) and
    ``error``, the squared distance in whole numbers between a vector and what its code
    stands for.  The codebooks start as the vectors with the smallest keys, ``entries`` of
    them (at most 256; fewer if there are fewer vectors), and are refined ``rounds`` times,
    at least once.

    Vectors that are null or hold a null or non-finite component are left out, and so are
    those of another length than the vector with the smallest key, and those with a null
    key.  Equal vectors get equal codes; a repeated key gives a row each time.
    """
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        value, lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    )
    names = [f"keep_{i}" for i in range(len(keep))]
    numbers = vectors.where(F.col(key).isNotNull() & value.isNotNull() & finite).select(
        F.col(key).alias("key"), *(F.col(c).alias(n) for c, n in zip(keep, names)), whole.alias("vector")
    )
    smallest = numbers.orderBy("key", "vector").select("vector")
    width = max((len(r[0]) for r in smallest.limit(1).collect()), default=0)
    first = [r[0] for r in smallest.where(F.size("vector") == width).limit(entries).collect()]
    if not first:
        empty = numbers.drop("vector").select("*", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return empty.toDF(key, *keep, "code", "error"), Codebooks([])
    numbers = numbers.where(F.size("vector") == width)
    start = np.array(first, np.int64)
    cut = [width * p // parts for p in range(parts + 1)]
    codes = Codebooks([start[:, s:e] for s, e in zip(cut, cut[1:])])
    store = Stored(vectors.sparkSession, "vector-codes")
    state = store(_assign_first(numbers, codes))
    for i in range(rounds):
        refined = _new_entries(state, codes)
        shifts = [
            np.sqrt(((new - old) ** 2).sum(axis=1)) * (1 + 1e-12) for new, old in zip(refined.books, codes.books)
        ]
        codes = refined
        now = store(_assign_again(state, codes, shifts, last=i == rounds - 1))
        store.drop(state)
        state = now
    return state.toDF(key, *keep, "code", "error"), codes


def embedding_codes(spark, source_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    coded, codes = compress_vectors(read_table(spark, source_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(codes.text().encode()).hexdigest()
    # A label can have any number of rows, so they meet its total in several tasks.
    shares = F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))).alias("share")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).select("*", shares)
    spread = coded.withColumn("spread", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_SHARES)).cast("int"))
    same = F.col("label").eqNullSafe(F.col("of")) & (F.col("spread") == F.col("share"))
    return spread.join(totals, same).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
