"""Remove passages that already stand in an earlier document.

A byte goes if it is covered by a string of fifty bytes that also starts in a
document with a smaller key.  The strings are not all sorted: of every fifty
bytes, the 20-byte gram with the least hash is an anchor, so equal strings have
equal anchors.  A first pass moves, for each anchor, a hash of the eighty bytes that
its strings lie in.  Where an earlier document has the same eighty bytes, all these
strings are repeated.

Every string also has the twenty bytes before its anchor, the twenty after it or ten on
each side.  With them the anchor is a core of 40 bytes, and few cores stand in two
documents, however often the anchors do.  A bit map marks those that do, and only the bytes
around them are moved.  The strings around equal cores are suffix-sorted: by their
first words to a shallow depth, then, within what is still equal, word by word to the end.

A core with very many surroundings would make one group too large.  The
strings around such cores are hashed instead, and each string's smallest key is
aggregated: that document keeps the string, all others lose it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import Stored, likely_members
from aerostar.llm.texts import map_texts
from aerostar.llm.words import hash_ranges, mix, text_slices
from aerostar.sources.tables import read_table

PASSAGE_BYTES = 50
GRAM_BYTES = 20
#: An anchor with the bytes beside it that a third of the passages around it have.
CORE_BYTES = 40
#: The map of cores to compare has about a bit for each anchor, and at most so many (64 MB).
MOST_MAP_BITS = 29
#: Anchors whose surroundings are folded in one group of a task, about.
PART_ANCHORS = 1 << 18
#: Eight-byte words sorted on before the long common prefixes are.
SHALLOW_WORDS = 2
#: A core with more places than this, copies left out, is common: its strings are hashed and not sorted.
COMMON_PLACES = 1000
#: Anchors of the texts for each group that a task sorts; few of them need it.
GROUP_ANCHORS = 200_000
#: Bytes of text whose hashed anchors a task holds before it hands them on; it bounds the task's memory.
HELD_BYTES = 1 << 23
#: Bytes of text in which anchors are chosen at once; small, so that the work stays in the cache.
SLICE_BYTES = 1 << 18

_REACH = PASSAGE_BYTES - GRAM_BYTES  # bytes before and after an anchor that a passage with it can have
_CORE_REACH = PASSAGE_BYTES - CORE_BYTES  # the same for a core
_CORE_STARTS = np.arange(0, _REACH, _CORE_REACH)[:, None]  # bytes of an anchor's cores before it
_OTHER_VALUE = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)  # for a second hash of a string


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the texts: their place, hash and text.  Every passage of a text has one."""
    nothing = np.zeros(0, np.int64)
    if len(data) < PASSAGE_BYTES:
        return nothing, nothing.astype(np.uint64), nothing
    start = np.arange(len(data) - GRAM_BYTES + 1)
    hashes = hash_ranges(data, start, start + GRAM_BYTES)
    least = _slide(hashes, _REACH + 1, np.minimum)
    edge = np.zeros(_REACH, np.uint64)
    chosen = _slide(np.concatenate((edge, least, edge)), _REACH + 1, np.maximum) == hashes
    at = np.flatnonzero(chosen)
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + GRAM_BYTES <= offsets[text + 1]
    at = at[whole]
    # The least hashes were chosen, so most are small; mixed again, they fill all ranges evenly.
    return at, mix(hashes[at]), text[whole]


def equal_strings(rows: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a byte matrix by a deep-shallow sort; equal rows get equal numbers."""
    n, width = rows.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = rows
    words = words.view(">u8")
    order = np.lexsort(tuple(words[:, i] for i in reversed(range(SHALLOW_WORDS))))
    new = np.r_[True, (words[order[1:], :SHALLOW_WORDS] != words[order[:-1], :SHALLOW_WORDS]).any(axis=1)]
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(new)
    for depth in range(SHALLOW_WORDS, words.shape[1]):
        size = np.bincount(group)
        open_rows = np.flatnonzero(size[group] > 1)  # only strings with a long common prefix go on
        order = open_rows[np.lexsort((words[open_rows, depth], group[open_rows]))]
        parts = (group[order[1:]] == group[order[:-1]]) & (words[order[1:], depth] != words[order[:-1], depth])
        if parts.any():
            # a part that leaves its group takes a number of its own
            starts = np.r_[0, np.flatnonzero(parts | (group[order[1:]] != group[order[:-1]])) + 1]
            begins_group = np.r_[True, group[order[starts[1:]]] != group[order[starts[1:] - 1]]]
            number = np.where(begins_group, group[order[starts]], size.size + np.arange(len(starts)))
            group[order] = np.repeat(number, np.diff(np.r_[starts, len(order)]))
    return group


def repeated_around(context: np.ndarray, doc: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """For each core and each passage around it, whether the passage also starts in an earlier document.

    ``context`` has the bytes around the cores; passages from ``lowest`` to
    ``highest`` lie within their documents.
    """
    offset = np.arange(_CORE_REACH + 1)
    inside = (offset >= lowest[:, None]) & (offset <= highest[:, None])
    which = equal_strings(context)
    first = np.full(which.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, which, doc)
    repeated = np.repeat((doc > first[which])[:, None], _CORE_REACH + 1, axis=1)
    own = np.flatnonzero(doc == first[which])  # one of each context: their passages are compared,
    core = equal_strings(context[own, _CORE_REACH : PASSAGE_BYTES])
    own = own[np.bincount(core)[core] > 1]  # where other contexts have the same core
    for i in offset:
        at = own[inside[own, i]]
        if len(at) > 1:
            number = equal_strings(context[at, i : i + PASSAGE_BYTES])
            least = np.full(number.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, number, doc[at])
            repeated[at, i] = doc[at] > least[number]
    return repeated & inside


def _surroundings(
    data: np.ndarray, offsets: np.ndarray, at: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what is around each anchor.

    The first is of all the bytes that passages around it can have, and of its place in them; the others,
    a row for each of ``_CORE_STARTS``, are of its cores.
    """
    core = at - _CORE_STARTS
    begin = np.maximum(np.vstack((at - _REACH, core)), offsets[text])
    end = np.minimum(np.vstack((at + PASSAGE_BYTES, core + CORE_BYTES)), offsets[text + 1])
    hashes = hash_ranges(data, begin, end, _OTHER_VALUE)
    return mix(hashes[0] + (at - begin[0]).astype(np.uint64)), hashes[1:]


def _core_keys(hashes: np.ndarray, core: np.ndarray) -> np.ndarray:
    """A core's key: 40 bits of its anchor's hash, then 24 of its own."""
    return hashes >> np.uint64(24) << np.uint64(24) | core >> np.uint64(40)


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each core in a bit map with two to the power of ``bits`` cells."""
    return (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)


def _in_earlier(doc: np.ndarray, order: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Whether a row's values also stand in a row with a smaller document; ``order`` sorts the rows by them."""
    if not len(doc):
        return np.zeros(0, bool)
    new = np.r_[True, np.any([v[order[1:]] != v[order[:-1]] for v in values], axis=0)]
    least = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    earlier = np.empty(len(doc), bool)
    earlier[order] = doc[order] > least[np.cumsum(new) - 1]
    return earlier


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of integers, all first bytes before all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The integers of a column of packed runs."""
    runs = [np.frombuffer(run, np.uint8).reshape(width, -1) for run in column.to_pylist()]
    values = np.zeros((sum(run.shape[1] for run in runs), 8), np.uint8)
    values[:, :width] = np.concatenate(runs, axis=1).T
    return values.view("<i8")[:, 0]


def folded_surroundings(docs: DataFrame, n_bytes: int, common_places: int = COMMON_PLACES) -> DataFrame:
    """Compare the surroundings of all anchors by their hashes.

    Returns a row for each range of anchors.  ``doc`` and ``place`` have, packed, the anchors whose
    surroundings also stand in an earlier document.  The bit maps ``repeated`` and ``common`` mark
    cores that several documents have in different surroundings, and those of them with more than
    ``common_places``.
    """
    n_anchors = n_bytes // 16
    part_bits = min((n_anchors // PART_ANCHORS).bit_length(), 16)
    map_bits = min(max(n_anchors.bit_length(), part_bits + 3, 20), MOST_MAP_BITS)
    # An anchor is known by 40 bits, its surroundings by 48 more and its cores by 24; cores taken for equal are told apart later.
    core_names = [f"core{i}" for i in range(len(_CORE_STARTS))]
    packed = {"anchor": 5, "around": 6, **dict.fromkeys(core_names, 3), "doc": 8, "place": 4}

    def hash_slice(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        at, hashes, text = anchors(data, offsets)
        around, cores = _surroundings(data, offsets, at, text)
        cores = (cores >> np.uint64(40)).astype(np.uint32)
        return [hashes >> np.uint64(24), around, *cores, ids[text], (at - offsets[text]).astype(np.int32)]

    def pack(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        # Each column is let go as soon as it is joined or packed.
        columns = {name: np.concatenate([f.pop(0) for f in found]) for name in packed}
        earlier = _in_earlier(columns["doc"], np.argsort(columns["around"]), columns["around"])
        known = {name: columns[name][earlier] for name in ("doc", "place")}  # settled here: any part can take them
        columns["around"] >>= np.uint64(16)
        order = np.flatnonzero(~earlier)
        order = order[np.argsort(columns["anchor"][order])]
        edges = np.arange((1 << part_bits) + 1)
        bounds = np.searchsorted(columns["anchor"][order], edges.astype(np.uint64) << np.uint64(40 - part_bits))
        shares = edges * len(known["doc"]) >> part_bits
        cut = lambda values, bounds, width: pa.array(
            [_pack(values[s:e], width) for s, e in zip(bounds[:-1], bounds[1:])], pa.binary()
        )
        runs = [cut(columns.pop(name)[order], bounds, width) for name, width in packed.items()]
        runs += [cut(values, shares, packed[name]) for name, values in known.items()]
        return pa.RecordBatch.from_arrays([pa.array(edges[:-1]), *runs], ["part", *packed, "known_doc", "known_place"])

    def hashed(batches):
        found, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                found.append(hash_slice(ids[first:], data, offsets))
                held += len(data)
                if held >= HELD_BYTES:
                    yield pack(found)
                    found, held = [], 0
        if found:
            yield pack(found)

    def fold(rows: pa.Table) -> pa.Table:
        anchor, around, *cores, doc, place = (_unpack(rows[name], width) for name, width in packed.items())
        earlier = _in_earlier(doc, np.lexsort((around, anchor)), anchor, around)
        cell_bits = map_bits - part_bits
        repeated, n_places = np.zeros(1 << cell_bits, bool), np.zeros(1 << cell_bits, np.int64)
        for core in cores:
            keys = (anchor << 24 | core).view(np.uint64)
            n_places += np.bincount(_cells(keys, cell_bits), minlength=len(n_places))
            keys, of = keys[~earlier], doc[~earlier]
            if len(keys):
                order = np.argsort(keys)
                keys, of = keys[order], of[order]
                begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                several = np.minimum.reduceat(of, begins) < np.maximum.reduceat(of, begins)
                repeated[_cells(keys[begins[several]], cell_bits)] = True
        common = repeated & (n_places > common_places)
        known = [
            _pack(np.r_[_unpack(rows[f"known_{name}"], packed[name]), own[earlier]], packed[name])
            for name, own in (("doc", doc), ("place", place))
        ]
        values = known + [np.packbits(m).tobytes() for m in (repeated, common)]
        return pa.table([rows["part"].slice(0, 1), *(pa.array([v], pa.binary()) for v in values)], names)

    names = ["part", "doc", "place", "repeated", "common"]
    binary = lambda names: ", ".join(f"{name} binary" for name in names)
    parts = docs.select("doc", "body").mapInArrow(hashed, f"part bigint, {binary([*packed, 'known_doc', 'known_place'])}")
    return parts.groupBy("part").applyInArrow(fold, f"part bigint, {binary(names[1:])}")


def anchor_maps(
    docs: DataFrame, common_places: int = COMMON_PLACES, folded: DataFrame | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Bit maps of the cores that documents have in different surroundings, and of those in more than ``common_places``.

    A map has a row for each range of anchors.
    ``folded`` has the :func:`folded_surroundings` of ``docs``, if they are there already.
    """
    if folded is None:
        folded = folded_surroundings(docs, _n_bytes(docs), common_places)
    maps = sorted(folded.select("part", "repeated", "common").collect())
    joined = (b"".join(m[i] for m in maps) or bytes(1) for i in (1, 2))
    return tuple(np.frombuffer(bits, np.uint8).reshape(max(len(maps), 1), -1) for bits in joined)


def _n_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0


def _known_spans(folded: DataFrame) -> DataFrame:
    """The spans around anchors whose surroundings stand in an earlier document; they can end after the text."""

    def spans(batches):
        for batch in batches:
            for i in range(len(batch)):
                doc, place = (_unpack(column.slice(i, 1), width) for column, width in zip(batch.columns, (8, 4)))
                columns = [doc, np.maximum(place - _REACH, 0), place + PASSAGE_BYTES]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "end"])

    return folded.select("doc", "place").mapInArrow(spans, "doc bigint, start bigint, `end` bigint")


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a bit map has each of the cores."""
    n_parts, n_bytes = bits.shape
    part = (keys >> np.uint64(24) >> np.uint64(41 - n_parts.bit_length())).astype(np.int64)
    cell = _cells(keys, (8 * n_bytes).bit_length() - 1)
    return (bits[part, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def _marked_cores(keys: pa.Array, texts: pa.Array, marked):
    """The marked cores in each slice of a batch of texts, in order: place, key, text and document.

    Those whose anchor's surroundings stand in an earlier text of the batch are left out.
    """
    ids, found = keys.to_numpy(), []
    for first, data, offsets in text_slices(texts, SLICE_BYTES):
        at, hashes, text = anchors(data, offsets)
        around, cores = _surroundings(data, offsets, at, text)
        cores, at = _core_keys(hashes, cores).ravel(), (at - _CORE_STARTS).ravel()
        text, around = (np.tile(column, len(_CORE_STARTS)) for column in (text, around))
        chosen = marked(cores) & (at >= offsets[text]) & (at + CORE_BYTES <= offsets[text + 1])
        if chosen.any():
            chosen = np.flatnonzero(chosen)
            chosen = chosen[np.argsort(at[chosen])]
            text = text[chosen]
            found.append((data, offsets, around[chosen], at[chosen], cores[chosen], text, ids[first + text]))
    if found:
        around, doc = (np.concatenate([f[i] for f in found]) for i in (2, 6))
        new = ~_in_earlier(doc, np.argsort(around), around)
        for (data, offsets, _, *columns), new in zip(found, np.split(new, np.cumsum([len(f[2]) for f in found])[:-1])):
            yield data, offsets, *(c[new] for c in columns)


def anchor_contexts(keyed: DataFrame, repeated, common) -> DataFrame:
    """The bytes around each core that the first map has and the second, of common ones, has not; the maps are broadcast.

    ``anchor`` is the core's key.  Places outside the text are filled with 255, which no text has.
    """

    def make():
        marked = lambda cores: _marked(repeated.value, cores) & ~_marked(common.value, cores)

        def of_batch(keys: pa.Array, texts: pa.Array):
            for data, offsets, at, cores, text, doc in _marked_cores(keys, texts, marked):
                wide = np.concatenate((np.zeros(_CORE_REACH, np.uint8), data, np.zeros(_CORE_REACH, np.uint8)))
                begin, end = offsets[text], offsets[text + 1]
                where = at[:, None] - _CORE_REACH + np.arange(PASSAGE_BYTES + _CORE_REACH)
                context = np.where((where >= begin[:, None]) & (where < end[:, None]), wide[where + _CORE_REACH], 255)
                whole = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(PASSAGE_BYTES + _CORE_REACH), len(at), [None, pa.py_buffer(context.astype(np.uint8).tobytes())]
                )
                yield [pa.array(doc), cores.view(np.int64), at - begin, whole.cast(pa.binary())]

        return of_batch

    return map_texts(keyed, "doc", "body", make, "anchor bigint, place bigint, context binary")


def _common_passages(keyed: DataFrame, common) -> DataFrame:
    """Place and 128-bit hash of each passage around a common core."""

    def make():
        def of_batch(keys: pa.Array, texts: pa.Array):
            for data, offsets, at, _, text, doc in _marked_cores(keys, texts, lambda cores: _marked(common.value, cores)):
                lowest = np.maximum(at - _CORE_REACH, offsets[text])
                highest = np.minimum(at, offsets[text + 1] - PASSAGE_BYTES)
                some = lowest <= highest
                edge = np.zeros(len(data) + 2, np.int32)
                np.add.at(edge, lowest[some], 1)
                np.add.at(edge, highest[some] + 1, -1)
                start = np.flatnonzero(np.cumsum(edge))
                if len(start):
                    of = np.searchsorted(text, np.searchsorted(offsets, start, "right") - 1)
                    high, low = hash_ranges(data, start, start + PASSAGE_BYTES), hash_ranges(data, start, start + PASSAGE_BYTES, _OTHER_VALUE)
                    yield [pa.array(doc[of]), start - offsets[text[of]], high.view(np.int64), low.view(np.int64)]

        return of_batch

    return map_texts(keyed, "doc", "body", make, "start bigint, high bigint, low bigint")


def _spans_not_kept(rows: pa.Table) -> pa.Table:
    """Join a group's passages to spans, without those that their document keeps (rows with start -1)."""
    doc, start, high, low = (rows[name].to_numpy() for name in ("doc", "start", "high", "low"))
    order = np.lexsort((start, low, high, doc))
    doc, start, high, low = doc[order], start[order], high[order], low[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
    gone = (start[new] >= 0)[np.cumsum(new) - 1]
    doc, start = doc[gone], start[gone]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begins = np.ones(len(doc) + 1, bool)
    begins[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + PASSAGE_BYTES)
    first = begins[:-1] if len(doc) else np.zeros(0, bool)
    last = begins[1:] if len(doc) else first
    return pa.table({"doc": doc[first], "start": start[first], "end": start[last] + PASSAGE_BYTES})


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", common_places: int = COMMON_PLACES
) -> DataFrame:
    """What is left of each text without the passages of documents with smaller keys.

    Returns the key, ``n_bytes`` of the text, ``n_removed`` bytes, ``n_spans`` (runs
    of removed bytes) and ``kept``, the other bytes; a cut can fall inside a
    character.  A null text counts as empty.  Keys are integers and unique;
    a document without a key stays whole.
    """
    spark = docs.sparkSession
    store = Stored(spark, "passages")
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    # Copies of a whole text are known by a digest: all their passages are in the first one.
    digest = F.sha2("body", 256).alias("digest")
    long_texts = plain.where((F.octet_length("body") >= PASSAGE_BYTES) & F.col("doc").isNotNull())
    digests = store(long_texts.select("doc", digest))
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = store(digests.join(firsts, "digest").where("doc <> first").select("doc"))
    keyed = likely_members(long_texts, "doc", copies, others=True).unionByName(
        likely_members(long_texts, "doc", copies).join(copies, "doc", "left_anti")
    )
    size = _n_bytes(plain)
    folded = store(folded_surroundings(keyed, size, common_places))
    repeated, common = map(spark.sparkContext.broadcast, anchor_maps(keyed, common_places, folded))
    n_groups = size // (16 * GROUP_ANCHORS) + 1

    def sort(rows: pa.Table) -> pa.Table:
        context = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint8).reshape(len(rows), -1)
        doc, place = rows["doc"].to_numpy(), rows["place"].to_numpy()
        outside = context == 255
        lowest, highest = outside[:, :_CORE_REACH].sum(axis=1), _CORE_REACH - outside[:, PASSAGE_BYTES:].sum(axis=1)
        again = repeated_around(context, doc, lowest, highest)
        edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1] - 1 + PASSAGE_BYTES
        base = place[row] - _CORE_REACH
        return pa.table({"doc": doc[row], "start": base + start, "end": base + end})

    group = F.pmod("anchor", F.lit(n_groups)).alias("group")
    contexts = anchor_contexts(keyed, repeated, common).select(group, "doc", "place", "context")
    spans = contexts.groupBy("group").applyInArrow(sort, "doc bigint, start bigint, `end` bigint")
    spans = spans.unionByName(_known_spans(folded))
    if common.value.any():
        passages = store(_common_passages(keyed, common))
        keepers = passages.groupBy("high", "low").agg(F.min("doc").alias("doc")).withColumn("start", F.lit(-1).cast("long"))
        by_doc = passages.unionByName(keepers).groupBy(F.pmod(F.xxhash64("doc"), F.lit(n_groups)).alias("group"))
        spans = spans.unionByName(by_doc.applyInArrow(_spans_not_kept, "doc bigint, start bigint, `end` bigint"))
    whole = copies.select("doc", F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end"))
    spans = spans.unionByName(whole)
    removed = store(spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        for batch in batches:
            out = []
            for doc, body, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(body.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, [s["start"] for s in spans or ()], 1)
                np.add.at(edge, [min(s["end"], len(data)) for s in spans or ()], -1)
                gone = np.cumsum(edge)[:-1] > 0
                n_spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0
                out.append((doc, len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            columns = zip(*out) if out else [[]] * 5
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    touched = likely_members(plain, "doc", removed).join(removed, "doc", "left")
    touched = touched.select("doc", "body", "spans").mapInArrow(
        cut, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    nothing = F.lit(0).cast("long")
    untouched = likely_members(plain, "doc", removed, others=True).select(
        "doc", F.octet_length("body").cast("long").alias("n_bytes"), nothing.alias("n_removed"),
        nothing.alias("n_spans"), F.col("body").cast("binary").alias("kept"),
    )
    return touched.unionByName(untouched).withColumnRenamed("doc", key)


def passage_report(spark, source_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is left."""
    left = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
