"""Words of many texts at once, found and hashed with numpy on Arrow's own text buffers.

A word is a maximal run of word bytes, with A-Z read as a-z.  Which bytes are
word bytes is a table of 256 flags: :data:`LETTERS_AND_DIGITS` (ASCII letters,
digits and every non-ASCII character) or :data:`NOT_SPACE` (anything but ASCII
white space).  UTF-8 keeps the bytes of non-ASCII characters above 0x7F, so both
tables give the same words on bytes as the matching pattern gives on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256)
#: Lower-case form of each byte: only A-Z change.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
LETTERS_AND_DIGITS = (
    (_BYTE >= 128)
    | ((_BYTE >= 48) & (_BYTE <= 57))
    | ((LOWER >= 97) & (LOWER <= 122))
)
NOT_SPACE = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))

#: Bytes worked on at once; a longer text is still taken whole.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE[LOWER]
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash step and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        inverse = pow(int(_STEP), -1, 1 << 64)
        size = max(n, SLICE_BYTES)
        _powers[:] = [
            np.concatenate(([np.uint64(1)], np.full(size - 1, s, np.uint64))).cumprod(dtype=np.uint64)
            for s in (_STEP, np.uint64(inverse))
        ]
    return _powers[0], _powers[1]


def hash_ranges(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUE
) -> np.ndarray:
    """64-bit hashes of the byte strings from ``start`` to ``end``, equal where the strings are."""
    power, inverse = byte_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the row of the first text, the bytes of the run, and the offset of
    each text in them (one more than there are texts).  A null text is empty.
    """
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of a run of texts, in order."""

    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after its last
    hash: np.ndarray  # 64-bit hash of the lower-cased word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    text: np.ndarray  # the text of each word


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``offsets`` mark in ``data``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # no word runs on into the next text
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    hashed = hash_ranges(data, start, end, _FOLDED_VALUE)
    bounds = np.searchsorted(start, offsets)
    return Words(start, end, hashed, bounds, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)))


def runs_of_words(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of every n consecutive words, for n from 1 to ``longest``.

    Yields n and an array with the hash of the run that starts at each word, up
    to the last place where n words are left; runs over a text's end are among
    them, see :func:`whole_runs`.
    """
    h = words.hash
    yield 1, h
    for n in range(2, longest + 1):
        h = mix(h[:-1] * _STEP + words.hash[n - 1 :]) if len(h) else h
        yield n, h


def whole_runs(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Those of the run starts ``at`` whose n words lie in one text."""
    return at[words.text[at] == words.text[at + n - 1]]


class PhraseTable:
    """A set of phrases, to be found as runs of consecutive words in texts.

    ``phrases`` maps each phrase, given as its lower-cased words joined by a
    space, to anything.  A bit table drops nearly all runs, a sorted hash array
    drops the others, and the words themselves are compared at the end.
    """

    def __init__(self, phrases: dict[str, object], is_word: np.ndarray):
        self.is_word = is_word
        self.phrases = {k.encode(): v for k, v in phrases.items()}
        by_length: dict[int, list[bytes]] = {}
        for phrase in self.phrases:
            by_length.setdefault(phrase.count(b" ") + 1, []).append(phrase)
        self.hashes = {n: self._hashes(p, n) for n, p in by_length.items()}
        self.bits = max(16, int(max(map(len, by_length.values()), default=1)).bit_length() + 6)
        self.maybe = {}
        for n, h in self.hashes.items():
            self.maybe[n] = np.zeros(1 << self.bits, bool)
            self.maybe[n][h >> np.uint64(64 - self.bits)] = True

    def _hashes(self, phrases: list[bytes], n: int) -> np.ndarray:
        data = np.frombuffer(b"".join(phrases), np.uint8)
        words = split_words(data, np.cumsum([0, *map(len, phrases)]), self.is_word)
        for k, h in runs_of_words(words, n):
            if k == n:
                return np.unique(h[words.bounds[:-1]])
        raise AssertionError("not reached")

    def find(self, data: np.ndarray, words: Words) -> Iterator[tuple[int, int, object]]:
        """``(first word, number of words, what the phrase maps to)`` of every occurrence."""
        folded = None
        for n, h in runs_of_words(words, max(self.hashes, default=0)):
            if n not in self.hashes or not len(h):
                continue
            at = np.flatnonzero(self.maybe[n][h >> np.uint64(64 - self.bits)])
            known = self.hashes[n]
            at = at[known[np.minimum(np.searchsorted(known, h[at]), len(known) - 1)] == h[at]]
            at = whole_runs(words, at, n)
            if len(at) and folded is None:
                folded = LOWER[data].tobytes()
            for i in at.tolist():
                found = b" ".join(
                    folded[s:e]
                    for s, e in zip(words.start[i : i + n].tolist(), words.end[i : i + n].tolist())
                )
                if found in self.phrases:
                    yield i, n, self.phrases[found]
