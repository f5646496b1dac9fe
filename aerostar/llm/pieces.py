"""SentencePiece encoding that keeps the byte span of every piece, and decoding.

Before it encodes, SentencePiece rewrites a text: at each place the longest
entry of the model's compiled character map that fits is replaced, spaces become
a visible mark, and a mark may be put in front.  :class:`Normaliser` does the
same and records for every byte of the rewritten text where it came from.  The
pieces are laid over the rewritten text and carried back through that record to
bytes of the original.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.texts import binaries_of, map_texts, tokenizer_file
from aerostar.sources.tables import read_table

MARK = "▁"  # how SentencePiece writes a space
#: Texts encoded at once, in characters; a longer text is still taken whole.
BATCH_CHARS = 1 << 20


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map.

    The map is a double-array trie (its size in bytes, then units of 32 bits)
    followed by the replacement texts, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    texts = compiled[4 + size :]
    byte = np.arange(1, 256, dtype=np.uint32)
    found, nodes, prefixes = {}, np.zeros(1, np.uint32), [b""]
    while len(nodes):  # all entries of one length at a time
        unit = units[nodes]
        base = nodes ^ ((unit >> 10) << ((unit & 0x200) >> 6))
        for i in np.flatnonzero(unit >> 8 & 1):
            at = int(units[base[i]] & 0x7FFFFFFF)
            found[prefixes[i]] = texts[at : texts.index(b"\0", at)]
        child = base[:, None] ^ byte
        real = units[np.minimum(child, len(units) - 1)] & 0x800000FF == byte
        parent, step = np.nonzero(real & (child < len(units)))
        nodes = child[parent, step]
        prefixes = [prefixes[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), step.tolist())]
    return found


class Normaliser:
    """Rewrites texts as a model does before encoding, and records where each byte came from."""

    def __init__(self, spec, user_pieces: tuple[str, ...] = ()):
        self.map = {k.decode(): v.decode() for k, v in character_map(spec.precompiled_charsmap).items()}
        self.map.update({p: p for p in user_pieces})
        self.longest: dict[str, int] = {}  # entry length by first character
        for entry in self.map:
            self.longest[entry[0]] = max(len(entry), self.longest.get(entry[0], 0))
        self.starts = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if self.map else None
        self.prefix = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces

    def _replaced(self, text: str):
        """``(start, end, new text)`` of the replacements, longest entry first at each place."""
        found = self.starts.search(text)
        while found:
            start = end = found.start()
            for n in range(self.longest[text[start]], 0, -1):
                if text[start : start + n] in self.map:
                    end = min(start + n, len(text))
                    yield start, end, self.map[text[start:end]]
                    break
            found = self.starts.search(text, max(end, start + 1))

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes and its end the byte of ``text``."""
        source = text.encode()
        if self.starts is None:
            data, origin = np.frombuffer(source, np.uint8), np.arange(len(source) + 1)
        else:
            parts, places, at, last = [], [], 0, 0
            for start, end, new in self._replaced(text):
                plain = text[last:start].encode()
                new = new.encode()
                old = len(text[start:end].encode())
                parts += [plain, new]
                places += [np.arange(at, at + len(plain)), np.full(len(new), at + len(plain))]
                at += len(plain) + old
                last = end
            parts.append(text[last:].encode())
            places.append(np.arange(at, len(source) + 1))
            data, origin = np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)
        space = data == 32
        if self.trim:
            keep = ~(space & np.concatenate(([True], space[:-1])))
            if len(data) and space[-1] and keep.any():
                keep[np.flatnonzero(~space)[-1] + 1 :] = False
            data, space = data[keep], space[keep]
            origin = np.append(origin[:-1][keep], origin[-1])
        width = np.where(space, 3, 1)
        first = self.prefix and len(data) > 0
        out = np.repeat(data, width)
        begins = np.cumsum(width) - width
        for i, byte in enumerate(MARK.encode()):
            out[begins[space] + i] = byte
        origin = np.append(np.repeat(origin[:-1], width), origin[-1])
        if first:
            return MARK.encode() + out.tobytes(), np.concatenate((np.full(3, origin[0]), origin))
        return out.tobytes(), origin


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, with begin and end ids, and decode them again.

    Returns the key and

    - ``ids``: the piece ids as little-endian unsigned 32-bit integers, which
      ``numpy.frombuffer(ids, "<u4")`` reads;
    - ``offsets``: as many of these plus one; piece i stands at bytes
      ``offsets[i]`` to ``offsets[i + 1]`` of the text (begin and end are empty);
    - ``decoded``: the text that the ids decode to.

    A null text counts as empty; each row gives one row.  The model is read from
    ``model_path`` on the driver and sent to the tasks (a model is a few MB).
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model.value)
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rewrite = Normaliser(
            proto.normalizer_spec, tuple(p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED)
        )
        width = np.array(
            [
                0 if p.type == kinds.CONTROL else 1 if p.type == kinds.BYTE else len(p.piece.encode())
                for p in proto.pieces
            ]
        )
        unknown = library.unk_id()

        def spans(text: str, ids: np.ndarray) -> np.ndarray:
            rewritten, origin = rewrite(text)
            ends = np.zeros(len(ids) + 1, np.int64)
            lengths = width[ids]
            for at in np.flatnonzero(ids == unknown):  # a run of characters without a piece
                begin = int(lengths[:at].sum())
                rest = rewritten[begin:]
                following = [library.id_to_piece(int(i)).encode() for i in ids[at + 1 : at + 2] if width[i]]
                lengths[at] = rest.index(following[0], 1) if following else len(rest)
            np.cumsum(lengths, out=ends[1:])
            return origin[np.minimum(ends, len(rewritten))]

        def of_batch(keys: pa.Array, texts: pa.Array):
            values = texts.fill_null("").to_pylist()
            first = 0
            while first < len(values):
                last, chars = first, 0
                while last < len(values) and (last == first or chars + len(values[last]) <= BATCH_CHARS):
                    chars += len(values[last])
                    last += 1
                part = values[first:last]
                coded = library.encode(part, add_bos=True, add_eos=True, num_threads=1)
                decoded = library.decode(coded, num_threads=1)
                ids = [np.array(x, np.uint32) for x in coded]
                placed = [spans(t, i).astype(np.uint32) for t, i in zip(part, ids)]
                yield [
                    keys.slice(first, last - first),
                    binaries_of(np.concatenate(ids).tobytes(), [4 * len(i) for i in ids]),
                    binaries_of(np.concatenate(placed).tobytes(), [4 * len(p) for p in placed]),
                    pa.array(decoded, pa.string()),
                ]
                first = last

        return of_batch

    return map_texts(docs, key, text, make, "ids binary, offsets binary, decoded string")


def piece_digests(spark, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: the number of pieces and digests of the ids and of the decoded text."""
    model_path = model_path or tokenizer_file("piece_bpe_32k.model")
    return encode_pieces(read_table(spark, source_dir, "documents"), model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("offsets", 256).alias("offsets_sha256"),
    )
