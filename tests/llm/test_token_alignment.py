"""Token alignment against a plain search for overlapping tokens in whole texts."""

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from aerostar.llm import token_alignment
from aerostar.llm.texts import tokenizer_file
from tests.llm.rows import PROSE, documents

A_PATH, B_PATH = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts):
    """Per key: groups as ``[(A ids, B ids), ...]`` and links as ``[(A id, B id), ...]``."""
    a_tokenizer = Tokenizer.from_file(A_PATH)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    alphabet = token_alignment.byte_level_alphabet()
    found = {}
    for key, text in texts.items():
        found[key] = [], []
        if not text:
            continue
        a = [(i, len(bytes(alphabet[c] for c in a_tokenizer.id_to_token(i)))) for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids]
        ids = b_tokenizer.encode(text)
        pieces = [b"." if b_tokenizer.is_byte(i) else b_tokenizer.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        if len((" " + text).encode()) != sum(map(len, pieces)):
            continue
        spans = []
        for tokens in (a, list(zip(ids, map(len, pieces)))):
            at, placed = 0, []
            for i, size in tokens:
                placed.append((i, at, at + size))
                at += size
            spans.append(placed)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        for start, end in zip([0, *ends], ends):
            group = [[t for t in side if start <= t[1] and t[2] <= end] for side in spans]
            found[key][0].append(tuple([t[0] for t in side] for side in group))
            found[key][1].extend((x[0], y[0]) for x in group[0] for y in group[1] if x[1] < y[2] and y[1] < x[2])
    return found


def plain_report(texts):
    aligned = plain_alignment(texts)
    total = Counter(link for _, links in aligned.values() for link in links)
    best = Counter()
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    rows = {}
    for key, (groups, links) in aligned.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows[key] = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(total[link] == best[link[1]] for link in links),
            sum(total[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )
    return rows


ODD = [
    "trailing space ", "  two before", "a  b   c ", "tab \t and\n line \r\n end\n", "　 wide  space  x", "naïve  café à la",
    "▁mark", "a ▁ b", "<0x41> <unk> <s>", "don't  won't 'll", "x\x00 y \x7f z", " ", "  ", "😀 😀😀", "한국어 텍스트  예", "$$$ !!! a.b,c 3.14",
    "antidisestablishmentarianism supercalifragilistic " * 3, PROSE.replace(" ", "  "), "zz9 " * 50,
]


def test_report_equals_plain_alignment(spark, tmp_path, monkeypatch):
    documents(spark, ODD).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    want = plain_report({r.doc_id: r.text for r in docs.collect()})
    for share in (1e-5, 0.01, 2.0):  # from nearly all pairs looked up to all of them joined
        monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
        got = {r[0]: tuple(r)[1:] for r in token_alignment.alignment_report(spark, str(tmp_path)).collect()}
        assert got == want


def test_whole_tables_and_repeats(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    twice = docs.unionByName(docs).withColumnRenamed("lang", "n_a").withColumnRenamed("source", "pairs")
    rows = token_alignment.align_tokens(twice, A_PATH, B_PATH).collect()
    want = plain_alignment({r.doc_id: r.text for r in docs.collect()})
    assert len(rows) == 120
    for r in rows:
        groups, links = want[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert r.n_links == len(links) == sum(r.alike_links) + sum(r.pair_links)
    assert token_alignment.align_tokens(docs.limit(0), A_PATH, B_PATH).isEmpty()


def test_tasks_of_one_worker_load_the_vocabularies_once():
    with open(A_PATH, encoding="utf-8") as a, open(B_PATH, "rb") as b:
        models = a.read(), b.read()
    aligner = token_alignment._aligner(*models)
    assert aligner is token_alignment._aligner(*models)
    aligner._align([b" one part"])
    aligner.forget()
    assert (aligner.counts.n, aligner.known_bytes, aligner.place) == (0, 0, {})
