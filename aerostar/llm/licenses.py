"""Find license statements in texts by an ordered list of signature rules.

A rule is a label, a keyword and a pattern.  A document is searched with a rule
only if it holds the rule's keyword.  Where detections overlap, the rule that
stands earlier in the list wins: a later one whose place lies within an earlier
one's is dropped, so "GNU Lesser General Public License" is not also reported as
the General Public License.  Three fixed phrases are always reported, wherever
their words stand in a row.

Rules are matched on lower-cased text in which each run of white space is one
space, so a statement may be wrapped over lines.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.texts import map_texts
from aerostar.llm.words import LETTERS_AND_DIGITS, LOWER, NOT_SPACE, PhraseTable, split_words, text_slices
from aerostar.sources.tables import read_table

#: Phrases that are reported at every place, also inside other detections.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Per license family: label, keyword, name as a pattern, versions that exist ("" where it has none).
_FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e", "2.1 3.0"),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[cs]e", "2.0"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", "1.0 2.0"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[cs]e", "1.0"),
    ("eupl", "european union", r"european union public licen[cs]e", "1.0 1.1 1.2"),
    ("osl", "open software", r"open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", r"academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", r"artistic licen[cs]e", "1.0 2.0"),
    ("bsl", "boost", r"boost software licen[cs]e", "1.0"),
    ("busl", "business source", r"business source licen[cs]e", "1.1"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("python", "python", r"python(?: software foundation)? licen[cs]e", "2.0"),
    ("php", "php", r"php licen[cs]e", "3.0 3.01"),
    ("zpl", "zope", r"zope public licen[cs]e", "1.1 2.0 2.1"),
    ("lppl", "latex", r"latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("odbl", "open database", r"open (?:data commons )?open database licen[cs]e|open database licen[cs]e", "1.0"),
    ("mspl", "microsoft", r"microsoft public licen[cs]e", ""),
    ("msrl", "microsoft", r"microsoft reciprocal licen[cs]e", ""),
    ("bsd-4-clause", "bsd", r"(?:4|four).clause bsd(?: licen[cs]e)?|bsd.4.clause", ""),
    ("bsd-3-clause", "bsd", r"(?:3|three).clause bsd(?: licen[cs]e)?|(?:new|modified|revised) bsd licen[cs]e|bsd.3.clause", ""),
    ("bsd-2-clause", "bsd", r"(?:2|two).clause bsd(?: licen[cs]e)?|simplified bsd licen[cs]e|bsd.2.clause", ""),
    ("0bsd", "bsd", r"(?:0|zero).clause bsd(?: licen[cs]e)?|\b0bsd\b", ""),
    ("bsd", "bsd", r"bsd.style licen[cs]e|bsd licen[cs]e", ""),
    ("mit-0", "mit", r"mit no attribution|\bmit-0\b", ""),
    ("mit", "mit", r"\bmit licen[cs]e|licen[cs]ed under (?:the )?mit\b", ""),
    ("isc", "isc", r"\bisc licen[cs]e", ""),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", ""),
    ("unlicense", "unlicense", r"\bunlicense\b", ""),
    ("wtfpl", "wtfpl", r"\bwtfpl\b", "1.0 2.0"),
    ("x11", "x11", r"\bx11 licen[cs]e", ""),
    ("ncsa", "ncsa", r"ncsa open source licen[cs]e", ""),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ""),
    ("openssl", "openssl", r"openssl licen[cs]e", ""),
    ("curl", "curl", r"\bcurl licen[cs]e", ""),
    ("ruby", "ruby", r"\bruby licen[cs]e", ""),
]
# Creative Commons terms: label part, words.
_COMMONS = [
    ("by-nc-nd", r"attribution.non.?commercial.no.?deriv\w*"),
    ("by-nc-sa", r"attribution.non.?commercial.share.?alike"),
    ("by-nc", r"attribution.non.?commercial"),
    ("by-nd", r"attribution.no.?deriv\w*"),
    ("by-sa", r"attribution.share.?alike"),
    ("by", r"attribution"),
]
_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
# Sentences that stand in the license texts themselves, and plain notices.
_SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("gpl", "free software foundation", r"published by the free software foundation"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("bsl", "boost", r"distributed under the boost software"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain|public domain dedication"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
    ("proprietary", "without permission", r"(?:may not|not) be (?:reproduced|copied|distributed)[^.]{0,80}without permission"),
    ("copyright", "copyright", r"copyright (?:\(c\) |© )?(?:19|20)\d\d"),
    ("copyright", "©", r"© ?(?:19|20)\d\d"),
]

_WIDE_SPACE = re.compile(  # white space outside ASCII, in UTF-8
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)


def fold_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts and make each run of white space one space.

    Returns the new bytes, the new offsets, and where each new byte stood.
    """
    space = ~NOT_SPACE[data]
    for found in _WIDE_SPACE.finditer(data.tobytes()):
        space[found.start() : found.end()] = True
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = space
    follows[offsets] = False  # a text's first space stays
    origin = np.flatnonzero(~(space & follows[:-1]))
    return np.where(space, 32, LOWER[data])[origin].astype(np.uint8), np.searchsorted(origin, offsets), origin


@dataclass(frozen=True)
class Rule:
    """One signature: what it reports, the keyword that must be present, its pattern and how sure it is."""

    label: str
    keyword: str
    pattern: str
    weight: float


def license_rules() -> list[Rule]:
    """The rules in order: identifiers, names with a version, names, sentences of license texts."""
    tag = r"spdx-license-identifier:\s{0,9}"
    rules = []
    for label, keyword, name, versions in _FAMILIES:
        for v in versions.split():
            number = re.escape(v.removesuffix(".0")) + (r"(?:\.0)?" if v.endswith(".0") else "")
            named = label if label[-1].isdigit() and not versions else f"{label}-{v}"
            rules.append(Rule(named, "spdx", rf"{tag}{label}-{re.escape(v)}\b", 1.0))
            rules.append(Rule(named, keyword, rf"(?:{name})[\s,(]{{1,4}}(?:version |v\.? ?)?{number}(?![\d.]*\d)", 0.95))
        if not versions:
            rules.append(Rule(label, "spdx", rf"{tag}{re.escape(label)}\b", 1.0))
    for terms, words in _COMMONS:
        for v in _COMMONS_VERSIONS.split():
            end = re.escape(v)
            rules.append(Rule(f"cc-{terms}-{v}", "cc", rf"\bcc[ -]{terms}[ -]{end}", 1.0))
            rules.append(Rule(f"cc-{terms}-{v}", "creativecommons", rf"creativecommons\.org/licenses/{terms}/{end}", 1.0))
            rules.append(Rule(f"cc-{terms}-{v}", "creative commons", rf"creative commons {words} {end}", 0.95))
        rules.append(Rule(f"cc-{terms}", "creative commons", rf"creative commons {words}", 0.9))
        rules.append(Rule(f"cc-{terms}", "cc", rf"\bcc[ -]{terms}\b", 0.8))
    rules.append(Rule("cc0-1.0", "cc0", r"\bcc0(?:[ -]1\.0)?\b", 0.9))
    rules += [Rule(label, keyword, name, 0.8) for label, keyword, name, _ in _FAMILIES]
    rules.append(Rule("mit", "expat", r"expat licen[cs]e", 0.8))
    rules += [Rule(label, keyword, sentence, 0.7) for label, keyword, sentence in _SENTENCES]
    return rules


def detect(text: str, rules: list[tuple[int, Rule, re.Pattern]]) -> list[tuple[int, int, Rule]]:
    """Detections in a folded text, without those inside one of an earlier rule."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []  # of the detections so far, in order
    furthest: list[int] = []  # the largest end among those up to each
    for _, rule, pattern in rules:
        found = []
        for start, end in (m.span() for m in pattern.finditer(text)):
            earlier = bisect_right(starts, start)
            if not earlier or furthest[earlier - 1] < end:
                found.append((start, end, rule))
        if found:
            kept = sorted(kept + found, key=lambda x: x[:2])
            starts = [x[0] for x in kept]
            furthest = list(accumulate((x[1] for x in kept), max))
    return kept


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License statements of each document.

    Returns the key, ``n_words``, ``phrases`` (first word and label of every
    fixed phrase, in order), ``detections`` (label, and start and end in
    characters, of the rules' finds) and ``score``: how sure the surest find is,
    0 without any.  A null text counts as empty; each row gives one row.
    """

    def make():
        phrases = PhraseTable(PHRASES, LETTERS_AND_DIGITS)
        rules = [(i, r, re.compile(r.pattern)) for i, r in enumerate(license_rules())]
        by_keyword: dict[bytes, list] = {}
        for rule in rules:
            by_keyword.setdefault(rule[1].keyword.encode(), []).append(rule)

        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                n_docs = len(offsets) - 1
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                places: list[list] = [[] for _ in range(n_docs)]
                for at, _, label in phrases.find(data, words):
                    doc = int(words.text[at])
                    places[doc].append({"word": at - int(words.bounds[doc]), "label": label})
                plain, bounds, origin = fold_text(data, offsets)
                folded = plain.tobytes()
                wanted: dict[int, list] = {}
                for keyword, gated in by_keyword.items():
                    at = folded.find(keyword)
                    while at >= 0:
                        doc = int(np.searchsorted(bounds, at, "right")) - 1
                        if at + len(keyword) <= bounds[doc + 1]:
                            wanted.setdefault(doc, []).extend(gated)
                        at = folded.find(keyword, int(bounds[doc + 1]))
                found: list[list] = [[] for _ in range(n_docs)]
                score = np.zeros(n_docs)
                for doc, gated in wanted.items():
                    body = folded[bounds[doc] : bounds[doc + 1]].decode()
                    finds = detect(body, sorted(gated, key=lambda r: r[0]))
                    if finds:  # characters of the folded text become characters of the original
                        begins = (data[offsets[doc] : offsets[doc + 1]] & 0xC0) != 0x80
                        own = origin[bounds[doc] : bounds[doc + 1]] - offsets[doc]
                        char = (np.cumsum(begins) - 1)[own[begins[own]]]
                    for start, end, rule in finds:
                        found[doc].append({"label": rule.label, "start": int(char[start]), "end": int(char[end - 1]) + 1})
                        score[doc] = max(score[doc], rule.weight)
                for doc, own in enumerate(places):
                    own.sort(key=lambda p: (p["word"], p["label"]))
                    if own:
                        score[doc] = max(score[doc], 0.6)
                yield [
                    keys.slice(first, n_docs),
                    np.diff(words.bounds),
                    pa.array(places, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                    pa.array(
                        found,
                        pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
                    ),
                    score,
                ]

        return of_batch

    fields = (
        "n_words bigint, phrases array<struct<word: bigint, label: string>>, "
        "detections array<struct<label: string, start: bigint, `end`: bigint>>, score double"
    )
    return map_texts(docs, key, text, make, fields)


def license_report(spark, source_dir: str) -> DataFrame:
    """Per document: places of the fixed phrases, and all labels found."""
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "detections.label")).alias("labels"),
        "score",
    )
