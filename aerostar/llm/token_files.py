"""Token ids in compact binary files: frequent ids take one byte.

Ids are replaced by their rank in the corpus, the most frequent first.  A rank
below 256 is one byte, any other ``wide`` bytes (two, for up to 65,536 ids).  The
choice is one bit per id, in control bytes that stand apart from the data, so a
table turns a control byte into the places of eight ids at once.

A folder holds ``ids.order`` (the ids by rank) and files of whole documents in
ascending key order.  A file is: magic, number of documents, ``wide`` (8 bytes
each); keys, id counts and byte sizes of the documents (8 bytes each); then per
document its control bytes and its data bytes.  All numbers are little-endian.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.texts import binaries_of, map_texts, tokenizer_file
from aerostar.llm.words import LOWER, hash_ranges, text_slices
from aerostar.session import new_work_dir
from aerostar.sources.tables import read_table

MAGIC = 0x3153444954524541
#: Data bytes of a file, about.
FILE_BYTES = 32 << 20
#: Distinct text pieces whose ids a task remembers.
KNOWN_PIECES = 2_000_000
NO_KEY = -(2**63)  # stands for a null key in the files

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
_ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
_PUNCT = (_BYTE > 32) & (_BYTE < 127) & ~_ALNUM
#: For each control byte, whether each of eight ids is wide; lowest bit first.
_WIDE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


class AddedTokens:
    """Finds the strings that a tokenizer turns into one id before it splits a text into words."""

    def __init__(self, tokens):
        texts = sorted((t.content.encode() for t in tokens), key=len, reverse=True)  # the longest wins
        self.pattern = re.compile(b"|".join(map(re.escape, texts))) if texts else None
        #: Whether a token depends on nothing but its own string.
        self.alone = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in tokens)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts that must be encoded in one piece: the tokens, or the whole texts that hold one."""
        raw = data.tobytes()
        found = self.pattern.search(raw) if self.pattern else None
        while found:
            start = found.start()
            text = int(np.searchsorted(offsets, start, "right"))
            begin, end = int(offsets[text - 1]), int(offsets[text])
            found = self.pattern.match(raw, start, end)  # none if it ran on into the next text
            if found:
                yield (start, found.end()) if self.alone else (begin, end)
            found = self.pattern.search(raw, (found.end() if self.alone else end) if found else start + 1)


def piece_bounds(data: np.ndarray, offsets: np.ndarray, added: AddedTokens) -> np.ndarray:
    """Places where a byte-level tokenizer is sure to begin a new word.

    Such tokenizers split a text into words before they merge bytes, and no word
    runs from a letter or sign into white space, or from a letter into a sign.
    Cutting only there, each piece has the same ids alone as in its text.  Where
    the byte before is neither ASCII nor a plain accented letter, nothing is cut.
    An added token is a piece of its own.
    """
    before, lead = np.full(len(data), 32, np.uint8), np.zeros(len(data), np.uint8)
    before[1:], lead[2:] = data[:-1], data[:-2]
    letter = _ALNUM[before] | ((lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7))
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (_SPACE[data] & (letter | _PUNCT[before])) | (_PUNCT[data] & letter)
    for start, end in added.spans(data, offsets):
        cut[start:end] = False
        cut[[start, end]] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes each distinct piece of text once and looks the others up."""

    def __init__(self, encode, added: AddedTokens):
        self.encode = encode  # from a list of texts to a list of id lists
        self.added = added
        self._forget()

    def _forget(self):
        self.hash = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        coded = self.encode(texts)
        count = np.fromiter(map(len, coded), np.int64, len(coded))
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.hash, hashes)
        self.hash = np.insert(self.hash, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(count.sum()))
        self.ids = np.concatenate((self.ids, flat))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each."""
        bounds = piece_bounds(data, offsets, self.added)
        start, end = bounds[:-1], bounds[1:]
        distinct, example, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        if len(self.hash) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hash, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hash)
        new[inside] = self.hash[at[inside]] != distinct[inside]
        raw = data.tobytes()
        begin, stop = start[example[new]].tolist(), end[example[new]].tolist()
        self._learn(distinct[new], [raw[b:e].decode() for b, e in zip(begin, stop)])
        at = np.searchsorted(self.hash, distinct)[which]
        count = self.count[at]
        total = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=total[1:])
        ids = self.ids[np.repeat(self.first[at] - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(bounds, offsets)])


@functools.lru_cache(maxsize=1)
def piece_encoder(model: str) -> PieceEncoder:
    """The encoder of a tokenizer, given as JSON; tasks that share a Python worker share what it has learned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(encode, AddedTokens(tokenizer.get_added_tokens_decoder().values()))


def encode_texts(
    docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key and ``ids`` (packed unsigned 32-bit integers) of each text, ``end_id`` last.

    A null text counts as empty.  A string that names an added token, such as
    ``<|endoftext|>``, gives that token's id, as it does in the tokenizer's own library.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder = piece_encoder(model.value)

        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts, 8 << 20):
                ids, count = encoder(data, offsets)
                ids = np.insert(ids, np.cumsum(count), end_id).astype(np.uint32)
                yield [keys.slice(first, len(count)), binaries_of(ids.tobytes(), 4 * (count + 1))]

        return of_batch

    return map_texts(docs, key, text, make, "ids binary")


def pack(ranks: np.ndarray, wide: int) -> bytes:
    """Control bytes, then data bytes, of a document's ranks."""
    is_wide = ranks >= 256
    width = np.where(is_wide, wide, 1)
    at = np.cumsum(width) - width
    data = np.zeros(int(width.sum()), np.uint8)
    data[at] = ranks & 0xFF
    for byte in range(1, wide):
        data[at[is_wide] + byte] = (ranks[is_wide] >> (8 * byte)) & 0xFF
    return np.packbits(is_wide, bitorder="little").tobytes() + data.tobytes()


def unpack(coded: np.ndarray, n: int, wide: int) -> np.ndarray:
    """The ``n`` ranks that :func:`pack` wrote, by a table from control bytes to places."""
    n_control = (n + 7) // 8
    control, data = coded[:n_control], coded[n_control:]
    width = 1 + _WIDE * (wide - 1)
    within, taken = np.cumsum(width, axis=1) - width, width.sum(axis=1)
    begin = np.cumsum(taken[control]) - taken[control]
    at = (begin[:, None] + within[control]).ravel()[:n]
    is_wide = _WIDE[control].ravel()[:n].astype(bool)
    ranks = data[at].astype(np.uint32)
    for byte in range(1, wide):
        ranks[is_wide] |= data[at[is_wide] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; at most as many as the vocabulary has."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(own) > len(total):
                    total = np.concatenate((total, np.zeros(len(own) - len(total), np.int64)))
                total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)


def write_token_files(
    encoded: DataFrame, folder: str, key: str = "doc_id", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write encoded documents (key and ``ids``) into ``folder``, in ascending key order.

    ``encoded`` is read several times, so give a stored table.  The key is an
    integer; rows with equal keys all stay, a null key comes first.  Returns the
    manifest, also stored in the folder: file name, documents, ids, and ``start``,
    the number of ids in all files before.  A file counts only if the manifest
    names it, so a task that is run again does no harm.
    """
    spark = encoded.sparkSession
    order = _ids_by_frequency(encoded)
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/ids.order") as out:
        out.write(order.astype("<u4").tobytes())
    wide = max(2, (max(len(order) - 1, 1).bit_length() + 7) // 8)
    rank = np.zeros(int(order.max()) + 1 if len(order) else 1, np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    ranks = spark.sparkContext.broadcast(rank)

    size = encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    n_files = size // 3 // file_bytes + 1  # an id takes about a third of its four bytes
    cuts = encoded.stat.approxQuantile(key, [i / n_files for i in range(1, n_files)], 0.1 / n_files) if n_files > 1 else []
    keyed = encoded.withColumn(key, F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)))

    def code(batches):
        for batch in batches:
            coded, count = [], []
            for ids in batch.column(1):
                own = np.frombuffer(ids.as_buffer(), "<u4")
                coded.append(pack(ranks.value[own], wide))
                count.append(len(own))
            keys = batch.column(0)
            part = np.searchsorted(np.array(cuts), keys.to_numpy(), "left") if cuts else np.zeros(len(keys), int)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), keys, pa.array(count, pa.int64()), pa.array(coded, pa.binary())],
                ["part", "key", "n", "coded"],
            )

    def write(batches):
        at, rows = None, []

        def close():
            name = f"part-{at:07d}-{uuid.uuid4().hex[:12]}.ids"
            keys, counts, blocks = zip(*rows)
            target, base = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
            with target.open_output_stream(f"{base}/{name}") as out:
                out.write(np.array([MAGIC, len(rows), wide], "<i8").tobytes())
                out.write(np.array([keys, counts, list(map(len, blocks))], "<i8").tobytes())
                for block in blocks:
                    out.write(block)
            return pa.RecordBatch.from_pylist(
                [{"part": at, "file": name, "n_docs": len(rows), "n_ids": sum(counts)}]
            )

        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at and rows:
                    yield close()
                    rows = []
                at = part
                rows.append(row)
        if rows:
            yield close()

    coded = keyed.select(key, "ids").mapInArrow(code, "part bigint, key bigint, n bigint, coded binary")
    written = (
        coded.repartition(n_files, "part")
        .sortWithinPartitions("part", "key")
        .mapInArrow(write, "part bigint, file string, n_docs bigint, n_ids bigint")
    )
    written.write.parquet(f"{folder}/manifest.parquet")
    return read_manifest(spark, folder)


def read_manifest(spark, folder: str) -> DataFrame:
    """One row per file of a folder of token files, with the number of ids before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest.parquet")
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(spark, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_ids`` and
    ``ids`` (packed unsigned 32-bit integers).
    """
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    with store.open_input_stream(f"{root}/ids.order") as f:
        order = spark.sparkContext.broadcast(np.frombuffer(f.read(), "<u4"))

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                magic, n, wide = data[:24].view("<i8").tolist()
                if magic != MAGIC:
                    raise ValueError(f"not a file of token ids: {path}")
                keys, counts, sizes = data[24 : 24 + 24 * n].view("<i8").reshape(3, n)
                place, start = 24 + 24 * n, np.cumsum(counts) - counts
                ends = place + np.cumsum(sizes)
                for first in range(0, n, 200):
                    own = slice(first, min(first + 200, n))
                    ids = [
                        order.value[unpack(data[e - s : e], c, wide)].tobytes()
                        for s, e, c in zip(sizes[own].tolist(), ends[own].tolist(), counts[own].tolist())
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path.rpartition("/")[2]] * len(ids)),
                            pa.array(keys[own], mask=keys[own] == NO_KEY),
                            pa.array(start[own]),
                            pa.array(counts[own]),
                            pa.array(ids, pa.binary()),
                        ],
                        ["file", "key", "within", "n_ids", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder)
    found = files.select("path", "content").mapInArrow(
        read, "file string, key bigint, within bigint, n_ids bigint, ids binary"
    )
    placed = read_manifest(spark, folder).select("file", F.col("start").alias("before"))
    return found.join(placed, "file").select("key", (F.col("before") + F.col("within")).alias("start"), "n_ids", "ids")


def token_file_digests(
    spark, source_dir: str, tokenizer_path: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as token files, read them back, and return place and checksum of each."""
    tokenizer_path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    work = new_work_dir(spark, "token-ids")
    encode_texts(read_table(spark, source_dir, "documents"), tokenizer_path, end_id).write.option(
        "compression", "zstd"
    ).parquet(f"{work}/encoded")
    write_token_files(spark.read.parquet(f"{work}/encoded"), f"{work}/files")
    return read_token_files(spark, f"{work}/files").select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
