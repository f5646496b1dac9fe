"""Find personal data by anchors: cheap cues are located first, then expanded and validated.

An Aho-Corasick automaton finds at-signs, plus signs, URL schemes and words such
as "iban" or "password" in one run over a text; digits are anchors of their own.
From an anchor a small parser expands to the boundaries of the address or number
and checks it.  All patterns are linear in the text, also for very long runs.

E-mail addresses, IP addresses, payment cards and phone numbers are always
reported as their definition says.  Around the other cues the method adds bank
accounts, social security numbers, URLs that hold a login, and secrets.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.texts import map_texts
from aerostar.llm.words import LOWER
from aerostar.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "ssn", "url_login", "secret")
#: Cues of the added kinds, in lower case.
CUES = {
    "://": "url_login",
    "iban": "iban",
    "ssn": "ssn",
    "social security": "ssn",
    "password": "secret",
    "passwd": "secret",
    "secret": "secret",
    "token": "secret",
    "api key": "secret",
    "api_key": "secret",
    "apikey": "secret",
}

_LOWER = LOWER.tobytes()  # changes A-Z only, so that all places stay
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters of a bank account number by country.
_IBAN_LENGTHS = {
    x[:2]: int(x[2:])
    for x in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 "
        "EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 "
        "KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 "
        "PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 "
        "UA29 VA22 VG24 XK20 YE30"
    ).split()
}
_SECRET_REST = re.compile(r"[^\s\"']*+")
_AFTER_CUE = {
    "iban": re.compile(r"\W{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"),
    "ssn": re.compile(r"(?: number)?(?: is)?\W{0,5}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])"),
    "secret": re.compile(r"(?: is)?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"']{8})"),
    "url_login": re.compile(r"([^\s/@:]{1,100}:[^\s/@]{1,100})@"),
}


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether a bank account number's check digits fit."""
    plain = text.replace(" ", "").upper()
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def iban_size(text: str) -> int:
    """Length of the bank account number that ``text`` begins with, 0 without one.

    Words after the number may follow.  It ends at its country's length; for a
    country that is not listed, at the last place where the check digits fit.
    """
    ends = [i + 1 for i, c in enumerate(text) if c != " "]
    known = _IBAN_LENGTHS.get(text[:2])
    sizes = [known] if known else range(len(ends), 14, -1)
    return next((ends[n - 1] for n in sizes if n <= len(ends) and is_iban(text[: ends[n - 1]])), 0)


def cue_automaton():
    """The automaton that finds all anchors but digits."""
    import ahocorasick

    cues = ahocorasick.Automaton()
    for cue, kind in {"@": "@", "+": "+", **CUES}.items():
        cues.add_word(cue, kind)
    cues.make_automaton()
    return cues


def _emails(text: str, at_signs: list[int]):
    """Expand each at-sign to the left over the local part and to the right over the domain."""
    free = 0  # end of the last address: no address starts before it
    for at in at_signs:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"


def find_personal_data(text: str, cues) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every find, in characters; ``cues`` is the automaton."""
    anchors: dict[str, list[int]] = {}
    for end, kind in cues.iter(text.encode().translate(_LOWER).decode()):
        anchors.setdefault(kind, []).append(end)
    found = list(_emails(text, anchors.get("@", [])))
    parts = lambda m: (p.lstrip("0") or "0" for p in m.groups())
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p) < 4 and int(p) <= 255 for p in parts(m))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in anchors:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    for kind, pattern in _AFTER_CUE.items():
        free = 0
        for end in anchors.get(kind, []):
            m = pattern.match(text, end + 1)
            if m and m.start(1) >= free:
                size = iban_size(m[1]) if kind == "iban" else len(m[1])
                if kind == "secret":  # only now read to its end, so that cues within it cost nothing
                    size = _SECRET_REST.match(text, m.end(1)).end() - m.start(1)
                if size:
                    free = m.start(1) + size
                    found.append((m.start(1), free, kind))
    order = {kind: i for i, kind in enumerate(BASE_KINDS + ADDED_KINDS)}
    return sorted(found, key=lambda x: (x[0], order[x[2]]))


def scan_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each document.

    Returns the key and ``spans``: kind, start and end (exclusive) in characters,
    by start, then in the order of the kinds.  A null text has none; each row
    gives one row.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make():
        cues = cue_automaton()

        def of_batch(keys: pa.Array, texts: pa.Array):
            spans = [
                [{"kind": k, "start": s, "end": e} for s, e, k in find_personal_data(value, cues)]
                if (value := item.as_py())
                else []
                for item in texts
            ]
            yield [keys, pa.array(spans, pa.list_(span))]

        return of_batch

    return map_texts(docs, key, text, make, "spans array<struct<kind: string, start: bigint, `end`: bigint>>")


def personal_data_report(spark, source_dir: str) -> DataFrame:
    """Per document: counts by kind, a digest of the fixed kinds' spans, and all spans."""
    found = scan_personal_data(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
