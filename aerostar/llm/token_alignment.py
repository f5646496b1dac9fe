"""How the tokens of two tokenizers lie over the same texts.

Both tokenizers, one byte-level and one of sentence pieces, cut a text into tokens that
cover its bytes.  Where tokens of both end at the same byte, a group ends.  In every group
each token is linked with those of the other tokenizer that share a byte with it.

Most groups are one token on either side with the same bytes.  A table made from the two
vocabularies names that partner, so these groups are counted in a vector with one place
for each token of the vocabulary; only links of other groups are shuffled as pairs.
Neither tokenizer joins a word to the white space behind it, so a text is cut there, and
each distinct part is aligned once in a task.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import Stored
from aerostar.llm.texts import lists_of, map_texts, tokenizer_file
from aerostar.llm.token_files import AddedTokens, piece_bounds
from aerostar.llm.words import hash_ranges, text_slices
from aerostar.sources.tables import read_table

MARK = "▁"  # how sentence pieces write a space
#: Bytes of text aligned at once; a longer text is still taken whole.
SLICE_BYTES = 1 << 18
#: Bytes of aligned parts that a task remembers.
KNOWN_BYTES = 24 << 20
#: Parts encoded at once.
ENCODED_PARTS = 8192
#: Pairs of links that a task adds up before it hands them on.
HELD_PAIRS = 4_000_000
#: Pairs with more than this share of all links (at most its inverse, so) are looked up without a shuffle.
FREQUENT_SHARE = 1e-5

_B_MASK = (1 << 32) - 1
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Growing:
    """An array of lists that grows at its end."""

    def __init__(self, kind):
        self.values = np.zeros(1 << 16, kind)
        self.bounds = np.zeros(1 << 12, np.int64)
        self.n = 0

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        used, n = self.bounds[self.n], self.n + len(sizes)
        if used + len(values) > len(self.values):
            self.values = np.resize(self.values, 2 * (used + len(values)))
        if n >= len(self.bounds):
            self.bounds = np.resize(self.bounds, 2 * n)
        self.values[used : used + len(values)] = values
        self.bounds[self.n + 1 : n + 1] = used + np.cumsum(sizes)
        self.n = n

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists ``which``, one after the other, and the size of each list."""
        first = self.bounds[which]
        size = self.bounds[which + 1] - first
        before = np.cumsum(size) - size
        return self.values[np.repeat(first - before, size) + np.arange(size.sum())], size


class Aligner:
    """Aligns the distinct parts of texts; each part begins with a space and is remembered."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(piece_model)
        alphabet = byte_level_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.b_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == byte else p.piece.replace(MARK, " ").encode() for p in proto.pieces
        ]
        b_ids = {text: i for i, text in reversed(list(enumerate(self.b_bytes))) if proto.pieces[i].type == byte}
        b_ids |= {text: i for i, text in enumerate(self.b_bytes) if proto.pieces[i].type != byte}
        #: For each A token, the B token with the same bytes, or -1.
        self.same = np.array([b_ids.get(text, -1) for text in self.a_bytes])
        self.a_size = np.array(list(map(len, self.a_bytes)))
        self.b_size = np.array(list(map(len, self.b_bytes)))
        rules = proto.normalizer_spec
        #: Whether a part between spaces has the same pieces alone as in its text.
        self.cuts = (
            rules.add_dummy_prefix
            and not rules.precompiled_charsmap
            and not rules.remove_extra_whitespaces
            and proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces)
        )
        texts = [str(i).encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.zeros((len(texts), len(texts[-1]) + 1), np.uint8)
        for i, text in enumerate(texts):
            self.digits[i, : len(text)] = list(text)
        self.n_digits = np.array(list(map(len, texts)))
        self.forget()

    def forget(self) -> None:
        """Drop all remembered parts."""
        self.place: dict[int, int] = {}
        self.known_bytes = 0
        self.counts = Growing(np.int64)  # n_a, n_b, n_groups, n_links, and 1 if the bytes agree
        self.groups = Growing(np.uint8)  # as text, each group with its semicolon
        self.alike = Growing(np.int64)  # A tokens of groups that are one token twice
        self.pairs = Growing(np.int64)  # links of the other groups, as A id << 32 | B id

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The place, in what is remembered, of the parts that ``bounds`` cut ``data`` into."""
        start, end = bounds[:-1], bounds[1:]
        distinct, example, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        if self.known_bytes > KNOWN_BYTES:
            self.forget()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.place]
        if new:
            raw, at = data.tobytes(), example[new]
            parts = [raw[s:e] for s, e in zip(start[at].tolist(), end[at].tolist())]
            for first in range(0, len(parts), ENCODED_PARTS):
                self._align(parts[first : first + ENCODED_PARTS])
            self.place.update(zip([keys[i] for i in new], range(len(self.place), len(self.place) + len(new))))
        return np.array([self.place[key] for key in keys], np.int64)[which]

    def _align(self, parts: list[bytes]) -> None:
        texts = [p.decode() for p in parts]
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)  # it puts a space in front itself
        joined = lambda ids, table: b"".join(map(table.__getitem__, ids))
        agree = np.array([joined(x, self.a_bytes) == p == joined(y, self.b_bytes) for p, x, y in zip(parts, a, b)])
        a = [x if ok else [] for x, ok in zip(a, agree)]
        b = [y if ok else [] for y, ok in zip(b, agree)]
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a_id = np.fromiter(itertools.chain.from_iterable(a), np.int64, n_a.sum())
        b_id = np.fromiter(itertools.chain.from_iterable(b), np.int64, n_b.sum())
        a_end, b_end = np.cumsum(self.a_size[a_id]), np.cumsum(self.b_size[b_id])
        a_start, b_start = a_end - self.a_size[a_id], b_end - self.b_size[b_id]
        part = np.repeat(np.arange(len(parts)), n_a)

        # Both sides cover the same bytes, so a flag for each byte tells where both end.
        ends = np.zeros((2, self.a_size[a_id].sum() + 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        ends = ends.all(axis=0)
        before = np.cumsum(ends) - ends
        a_group, b_group = before[a_end], before[b_end]
        a_in, b_in = np.bincount(a_group, minlength=ends.sum()), np.bincount(b_group, minlength=ends.sum())
        first_a = np.cumsum(a_in) - a_in
        n_groups = np.bincount(part[first_a], minlength=len(parts))

        low, high = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
        n = high - low
        of_a = np.repeat(np.arange(len(a_id)), n)
        of_b = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        alike = (a_in == 1)[a_group[of_a]] & (b_in == 1)[a_group[of_a]] & (self.same[a_id[of_a]] == b_id[of_b])
        links = part[of_a]

        # All ids in the order in which they are written: a group's A tokens, then its B tokens.
        order_a = np.arange(len(a_id)) + (np.cumsum(b_in) - b_in)[a_group]
        order_b = np.arange(len(b_id)) + np.cumsum(a_in)[b_group]
        ids, after = np.zeros((2, len(a_id) + len(b_id)), np.int64)
        ids[order_a], ids[order_b] = a_id, b_id
        after[:] = ord(",")
        after[order_a[np.cumsum(a_in) - 1]], after[order_b[np.cumsum(b_in) - 1]] = ord("|"), ord(";")
        written = self.digits[ids]
        written[np.arange(len(ids)), self.n_digits[ids]] = after
        size = self.n_digits[ids] + 1
        text = written[np.arange(written.shape[1]) < size[:, None]]
        owner = np.zeros(len(ids), np.int64)
        owner[order_a], owner[order_b] = part, np.repeat(np.arange(len(parts)), n_b)

        per_part = lambda rows, weights=None: np.bincount(rows, weights, len(parts)).astype(np.int64)
        counts = np.column_stack((n_a, n_b, n_groups, per_part(links), agree)).astype(np.int64)
        self.counts.extend(counts.ravel(), np.full(len(parts), counts.shape[1]))
        self.groups.extend(text, per_part(owner, size))
        self.alike.extend(a_id[of_a[alike]], per_part(links[alike]))
        self.pairs.extend((a_id[of_a] << 32 | b_id[of_b])[~alike], per_part(links[~alike]))
        self.known_bytes += sum(map(len, parts)) + 100 * len(parts)


@functools.lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of two tokenizers; tasks that share a Python worker load the vocabularies once."""
    return Aligner(tokenizer_json, piece_model)


def _counted(doc: np.ndarray, values: np.ndarray, n_docs: int) -> list[pa.Array]:
    """The distinct values of each document, and how often it has them."""
    known, which = np.unique(values, return_inverse=True)
    both, count = np.unique(doc * max(len(known), 1) + which, return_counts=True)
    size = np.bincount(both // max(len(known), 1), minlength=n_docs)
    return [lists_of(pa.array(known[both % max(len(known), 1)]), size), lists_of(pa.array(count), size)]


def align_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Align the tokens of whole texts; A is the byte-level tokenizer, B the one of sentence pieces.

    A encodes the text with a space in front, as B puts one there itself; neither adds
    special tokens, and their strings in a text are ordinary text.  Returns the key and

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    - ``groups``: ids in order, such as ``12,7|9;3|4``: the A ids of a group, then its B ids;
    - ``alike``, ``alike_links``: the distinct A tokens of groups that are one token on both
      sides with the same bytes, and how many such groups they make;
    - ``pairs``, ``pair_links``: the other links in the same way, as A id << 32 | B id.

    A text has no tokens if it is null or empty, or if the bytes of the tokens of either
    tokenizer are not those of the text.  Each row gives one row.  Both model files are read on
    the driver and sent to the tasks (a few MB).
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = context.broadcast((a.read(), b.read()))

    def make():
        aligner = _aligner(*models.value)
        aligner.forget()  # what earlier tasks remembered does not add to the memory of this one
        nothing_added = AddedTokens([])

        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts, SLICE_BYTES):
                data = np.insert(data, offsets[:-1], 32)
                offsets = offsets + np.arange(len(offsets))
                bounds = offsets
                if aligner.cuts:  # at spaces behind words, unless nothing follows
                    bounds = piece_bounds(data, offsets, nothing_added)[:-1]
                    last = np.isin(bounds + 1, offsets) & ~np.isin(bounds, offsets)
                    bounds = np.append(bounds[((data[bounds] == 32) & ~last) | np.isin(bounds, offsets)], len(data))
                at = aligner(data, bounds)
                n = len(offsets) - 1
                begins = np.searchsorted(bounds, offsets)
                counts = np.add.reduceat(aligner.counts.take(at)[0].reshape(len(at), -1), begins[:-1])
                agree = counts[:, -1] == np.diff(begins)
                doc = np.repeat(np.arange(n), np.diff(begins))
                at, doc = at[agree[doc]], doc[agree[doc]]

                groups, size = aligner.groups.take(at)
                ends = np.cumsum(np.bincount(doc, size, n).astype(np.int64))
                written, begin = groups.tobytes(), ends - np.diff(ends, prepend=0)
                alike, n_alike = aligner.alike.take(at)
                pairs, n_pairs = aligner.pairs.take(at)
                yield [
                    keys.slice(first, n),
                    *(counts[:, :-1] * agree[:, None]).T.copy(),
                    pa.array([written[b : max(e - 1, b)].decode() for b, e in zip(begin.tolist(), ends.tolist())], pa.string()),
                    *_counted(np.repeat(doc, n_alike), alike, n),
                    *_counted(np.repeat(doc, n_pairs), pairs, n),
                ]

        return of_batch

    lists = ("alike", "alike_links", "pairs", "pair_links")
    fields = [*(f"{c} bigint" for c in COUNTS), "groups string", *(f"{c} array<bigint>" for c in lists)]
    return map_texts(docs, key, text, make, ", ".join(fields))


def _added_up(pairs: list[np.ndarray], links: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    known, which = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, which, np.concatenate(links))
    return known, total


def count_links(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How many links of all documents hold each ``pair`` linked (``total``).

    ``aligned`` comes from :func:`align_tokens`, ``same`` names the B token with the bytes of
    each A token.  Tasks add up groups of one token twice in a vector, and the other pairs in
    batches.  ``alike`` says whether a pair was in such a vector.
    """

    def run(batches):
        vector = np.zeros(len(same), np.int64)
        pairs, links, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        rows = lambda pairs, totals, alike: pa.RecordBatch.from_arrays(
            [pa.array(pairs), pa.array(totals), pa.array(np.full(len(pairs), alike))], ["pair", "total", "alike"]
        )
        for batch in batches:
            a, n, more, more_links = (column.flatten().to_numpy() for column in batch.columns)
            np.add.at(vector, a, n)
            pairs.append(more)
            links.append(more_links)
            held += len(more)
            if held > HELD_PAIRS:
                pair, total = _added_up(pairs, links)
                pairs, links, held = [pair], [total], len(pair)
                if held > HELD_PAIRS // 2:
                    yield rows(pair, total, False)
                    pairs, links, held = [pair[:0]], [total[:0]], 0
        used = np.flatnonzero(vector)
        yield rows(used << 32 | same[used], vector[used], True)
        yield rows(*_added_up(pairs, links), False)

    partial = aligned.select("alike", "alike_links", "pairs", "pair_links").mapInArrow(
        run, "pair bigint, total bigint, alike boolean"
    )
    return partial.groupBy("pair").agg(F.sum("total").alias("total"), F.max("alike").alias("alike"))


def weigh_links(aligned: DataFrame, counted: DataFrame, same: np.ndarray, key: str) -> DataFrame:
    """Set each document's links against how common they are in all documents.

    ``key`` has to be unique in ``aligned``.  Returns it with ``count_sum``, the totals of all
    its links added up, and ``n_best``, how many of them are the most common one of their B
    token (ties count).  Totals of groups of one token twice and of frequent pairs, which are
    bounded by the vocabulary and by ``FREQUENT_SHARE``, go to every task; the other
    pairs are joined, and none of those has more than that share of the rows.
    """
    of_b = F.col("pair").bitwiseAND(F.lit(_B_MASK))
    best_rows = counted.groupBy(of_b.alias("b")).agg(F.max("total").alias("best")).collect()  # one for each B token
    best = np.zeros(max((r.b for r in best_rows), default=0) + 1, np.int64)
    for b, most in best_rows:
        best[b] = most
    everything = counted.agg(F.sum("total")).first()[0] or 0
    frequent = F.col("alike") | (F.col("total") > FREQUENT_SHARE * everything)
    known = sorted(tuple(r) for r in counted.where(frequent).select("pair", "total").collect())
    shared = aligned.sparkSession.sparkContext.broadcast((np.array(known, np.int64).reshape(-1, 2), best))

    def run(batches):
        known, best = shared.value
        for batch in batches:
            n, sums = batch.num_rows, []
            rest = None
            for values, links, is_pair in ((1, 2, False), (3, 4, True)):
                size = batch.column(values).value_lengths().to_numpy()
                doc = np.repeat(np.arange(n), size)
                pair, count = batch.column(values).flatten().to_numpy(), batch.column(links).flatten().to_numpy()
                pair = pair if is_pair else pair << 32 | same[pair]
                at = np.minimum(np.searchsorted(known[:, 0], pair), max(len(known) - 1, 0))
                found = known[at, 0] == pair if len(known) else np.zeros(len(pair), bool)
                total = np.zeros(len(pair), np.int64)
                total[found] = known[at[found], 1]
                is_best = found & (total == best[pair & _B_MASK])
                added = np.zeros((2, n), np.int64)
                np.add.at(added[0], doc, total * count)
                np.add.at(added[1], doc, is_best * count)
                sums.append(added)
                rest = [
                    lists_of(pa.array(column[~found]), np.bincount(doc[~found], minlength=n)) for column in (pair, count)
                ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sum(sums)), *rest], names)

    names = [key, "count_sum", "n_best", "rest", "rest_links"]
    fields = f"`{key}` {aligned.schema[key].dataType.simpleString()}, count_sum bigint, n_best bigint, rest array<bigint>, rest_links array<bigint>"
    weighed = aligned.select(key, "alike", "alike_links", "pairs", "pair_links").mapInArrow(run, fields)
    rest = weighed.select(key, F.explode(F.arrays_zip("rest", "rest_links")).alias("link"))
    rare = counted.where(~frequent).select("pair", "total", of_b.alias("b"))
    rare = rare.join(F.broadcast(aligned.sparkSession.createDataFrame(best_rows, "b bigint, best bigint")), "b")
    joined = rest.select(key, F.col("link.rest").alias("pair"), F.col("link.rest_links").alias("links")).join(rare, "pair")
    rare_sums = joined.groupBy(key).agg(
        F.sum(F.col("total") * F.col("links")).alias("rare_sum"),
        F.sum(F.when(F.col("total") == F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
    )
    added = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return weighed.join(rare_sums, key, "left").select(key, added("n_best", "rare_best"), added("count_sum", "rare_sum"))


def same_tokens(byte_tokenizer: str, piece_model: str) -> np.ndarray:
    """For each token of the byte-level tokenizer, the piece with the same bytes, or -1."""
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        return Aligner(a.read(), b.read()).same


def alignment_report(
    spark, source_dir: str, byte_tokenizer: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """Per document: tokens, groups and links of two tokenizers, and how common the links are."""
    byte_tokenizer = byte_tokenizer or tokenizer_file("byte_bpe_50k.json")
    piece_model = piece_model or tokenizer_file("piece_bpe_32k.model")
    store = Stored(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(read_table(spark, source_dir, "documents"), byte_tokenizer, piece_model)
    aligned = store(aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest).drop("groups"))
    same = same_tokens(byte_tokenizer, piece_model)
    weighed = weigh_links(aligned, store(count_links(aligned, same)), same, "row")
    return aligned.join(weighed, "row").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
