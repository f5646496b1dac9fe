"""Language identification with one filter for all languages.

Each language learns the byte n-grams that make up a fair share of its texts.
They go into a bit-sliced Bloom filter: every slot holds one bit per language,
so one look-up of an n-gram returns all languages that have it.  A text's
n-grams are looked up, the bits of each language are counted, the share that a
filled filter returns by chance is taken off, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.texts import map_texts
from aerostar.llm.words import LOWER, mix, text_slices
from aerostar.sources.tables import read_table

GRAM_BYTES = 4
#: Smallest share of a language's n-grams that one must have to be learned; a
#: language so has at most 1 / LEAST_SHARE of them, whatever it is learned from.
LEAST_SHARE = 2e-5
#: Labelled documents to learn each language from, about; more would not change
#: which n-grams are common.
SAMPLE_DOCS = 4000
SLOTS = 1 << 20
PROBES = 2
#: What is returned for a text without letters.
UNKNOWN = "und"

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 128) | ((LOWER >= 97) & (LOWER <= 122))
_PLAIN = np.where(_LETTER, LOWER, 32).astype(np.uint8)


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte n-grams of the texts, and the text of each.

    Letters are lower-cased (also those of Latin-1); any other run of characters
    is one space, and a text begins and ends with a space.
    """
    plain = _PLAIN[data]
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    plain[after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)] += 32
    before = np.full(len(data), 255, np.uint8)
    before[1:] = plain[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    before[inner] = 32  # the space in front of a text is put there below
    keep = (plain != 32) | (before != 32)
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    bounds = kept[offsets]
    plain = np.insert(plain[keep], np.repeat(bounds, 2), 32)  # one ends a text, one begins the next
    bounds = bounds + 2 * np.arange(len(bounds)) + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    plain = plain[bounds[0] : bounds[-1]].astype(np.uint64)
    n = max(len(plain) - GRAM_BYTES + 1, 0)
    code = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        code = (code << np.uint64(8)) | plain[i : i + n]
    whole = text[:n] == text[len(text) - n :]
    return code[whole], text[:n][whole]


@dataclass
class LanguageFilter:
    """The learned filter: ``slots[i]`` has bit l set if language l uses the slot."""

    languages: list[str]
    slots: np.ndarray  # one column per 64 languages
    by_chance: np.ndarray  # per language, the share of unknown n-grams that it claims

    @classmethod
    def of(cls, grams: dict[str, list[int]]) -> LanguageFilter:
        languages = list(grams)
        slots = np.zeros((SLOTS, len(languages) // 64 + 1), np.uint64)
        by_chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            used = np.unique(np.concatenate([places(np.array(grams[language], np.uint64), p) for p in range(PROBES)]))
            slots[used, i // 64] |= np.uint64(1 << i % 64)
            by_chance[i] = (len(used) / SLOTS) ** PROBES
        return cls(languages, slots, by_chance)

    def shares(self, codes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has."""
        total = np.maximum(np.bincount(text, minlength=n_texts), 1)
        shares = np.zeros((n_texts, len(self.languages)))
        for column in range(self.slots.shape[1]):
            bits = self.slots[places(codes, 0), column]
            for p in range(1, PROBES):
                bits &= self.slots[places(codes, p), column]
            for i in range(64 * column, min(64 * column + 64, len(self.languages))):
                has = (bits >> np.uint64(i % 64)) & np.uint64(1)
                found = np.bincount(text[has.astype(bool)], minlength=n_texts) / total
                shares[:, i] = (found - self.by_chance[i]) / (1 - self.by_chance[i])
        return np.clip(shares, 0, 1)


def places(codes: np.ndarray, probe: int) -> np.ndarray:
    """The slot of each n-gram for one of the filter's hash functions."""
    return (mix(codes + np.uint64(probe * 0x51ED270B)) % np.uint64(SLOTS)).astype(np.int64)


def learn_languages(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> LanguageFilter:
    """Learn the filter from documents with a language; rows without one are left out.

    Learns from about ``sample_docs`` documents of each language, taken by a hash
    of the key, or all where there are fewer.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not sizes:
        return LanguageFilter.of({})
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))))
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(place < share[F.col(language)]).select(F.col(language).alias("of"), F.col(text).alias("body"))

    def make():
        def of_batch(languages: pa.Array, texts: pa.Array):
            names = np.array(languages.to_pylist())
            for first, data, offsets in text_slices(texts):
                codes, doc = text_grams(data, offsets)
                for name in np.unique(names[first : first + len(offsets) - 1]):
                    gram, n = np.unique(codes[names[first + doc] == name], return_counts=True)
                    yield [pa.array([str(name)] * len(gram)), gram.astype(np.int64), n]

        return of_batch

    counts = map_texts(sample, "of", "body", make, "gram bigint, n bigint").groupBy("of", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("of").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "of").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    grams: dict[str, list[int]] = {name: [] for name in sorted(sizes, key=lambda name: (-sizes[name], name))}
    for row in common.select("of", "gram").collect():
        grams[row[0]].append(row[1])
    return LanguageFilter.of(grams)


def identify_language(
    docs: DataFrame, learned: LanguageFilter, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The language of each text: the key, ``lang_pred`` and ``score``.

    ``score`` is the share of the text's n-grams that are common in the language,
    from 0 to 1.  A text that is null or has no letter is ``und`` with score 0, and
    so is any text if no language was learned.  Ties go to the
    language with the most labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def make():
        model = shared.value
        names = np.array([*model.languages, UNKNOWN])

        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                n = len(offsets) - 1
                codes, doc = text_grams(data, offsets)
                shares = model.shares(codes, doc, n)
                best = shares.argmax(axis=1) if model.languages else np.zeros(n, int)
                score = shares[np.arange(n), best] if model.languages else np.zeros(n)
                letters = np.zeros(len(data) + 1, np.int64)
                np.cumsum(_LETTER[data] & (data < 128), out=letters[1:])
                for i in np.flatnonzero(np.diff(letters[offsets]) == 0):
                    if not any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode())):
                        best[i], score[i] = len(names) - 1, 0
                yield [keys.slice(first, n), pa.array(names[best].tolist(), pa.string()), score]

        return of_batch

    return map_texts(docs, key, text, make, "lang_pred string, score double")


def language_report(spark, source_dir: str) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = learn_languages(docs.where(~held_out))
    return identify_language(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
