"""Scans of single texts against plain Python on whole texts."""

import hashlib
import re

import numpy as np
import pytest

from aerostar.llm import decontaminate, language, licenses, personal_data, pieces, token_files
from aerostar.llm.texts import tokenizer_file
from tests.llm.rows import PROSE, documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORDS.findall((text or "").translate(FOLD))


def texts_by_id(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_benchmark_hits_equal_a_search_of_every_window(spark):
    passage = " ".join(PROSE.split()[2:14])
    docs = documents(spark, [f"before {passage.upper()} after", "seven wizards", passage + ". " + passage])
    items = [(1, PROSE), (2, "Seven  wizards!"), (3, None), (4, ""), (10, PROSE), (None, "jugs of"), (5, "é"), (6, "x " * 30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {}
    for doc, text in texts_by_id(docs).items():
        words, hit, found = words_of(text), set(), set()
        for item, body in items:
            own = words_of(body)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        want[doc] = (len(words), sorted(hit), sorted(str(i) for i in found if i is not None))
    for block_bytes in (1 << 20, 60):  # in one block and in several
        hits = decontaminate.benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in hits} == want
    clean = {doc for doc, (_, hit, _) in want.items() if not hit}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean
    cut = texts_by_id(decontaminate.cut_contaminated(docs, benchmark))
    clashing = decontaminate.cut_contaminated(docs.withColumnRenamed("lang", "hit_words"), benchmark)
    assert texts_by_id(clashing) == cut and "hit_words" in clashing.columns
    for doc, text in texts_by_id(docs).items():
        hit = set(want[doc][1])
        assert words_of(cut[doc]) == [w for i, w in enumerate(words_of(text)) if i not in hit]
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.drop_contaminated(docs, empty).count() == docs.count()
    assert decontaminate.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_pieces_are_those_of_the_library_and_spans_cover_the_text(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    docs = documents(spark)
    texts = texts_by_id(docs)
    rows = pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert r.decoded == library.decode(ids)
        offsets = np.frombuffer(r.offsets, "<u4").tolist()
        source = text.encode()
        assert offsets[0] == 0 and offsets[-1] == len(source) and offsets == sorted(offsets)
        for piece, start, end in zip(ids, offsets, offsets[1:]):
            if not library.is_control(piece) and not library.is_byte(piece):
                name = library.id_to_piece(piece)
                assert source[start:end].decode().replace(" ", "▁") in (name, name[1:])


def test_rewriting_follows_a_compiled_character_map():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True
    )
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    rewrite = pieces.Normaliser(spec)
    for text in ["", "  ", " ＡＢ  ① ﬁne ", "ｶﾞ㌔ é é", "a\tb　c", PROSE]:
        got, origin = rewrite(text)
        assert got.decode() == library.normalize(text)
        assert len(origin) == len(got) + 1 and (np.diff(origin) >= 0).all()


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    # made-up texts that name the token whole, in parts and across the edge of two texts
    named = ["a <|endoftext|> b<|endoftext|><|endoftext|>  c", "x <|endof", "text|> y", "<|endoftext|", "<<|endoftext|>>  <|endoftext|>"]
    docs = documents(spark, named, n_random=150).coalesce(1).sortWithinPartitions("n_words")
    encoded = token_files.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), 2)
    folder = token_files.new_work_dir(spark, "test-ids")
    manifest = token_files.write_token_files(encoded, folder, file_bytes=2000)
    assert manifest.count() > 3
    rows = {r.key: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for doc, text in sorted(texts_by_id(docs).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[doc].ids, "<u4").tolist() == ids
        assert (rows[doc].start, rows[doc].n_ids) == (start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("flags", [{"normalized": False}, {"lstrip": True}, {"rstrip": True}, {"single_word": True}])
def test_added_tokens_of_any_kind_are_encoded_as_in_the_library(flags):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken("<|end", **flags), AddedToken("<|end of it|>", **flags)])
    encode = lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = token_files.PieceEncoder(encode, token_files.AddedTokens(tokenizer.get_added_tokens_decoder().values()))
    # made-up texts; the fourth ends in a short token that the fifth would make a long one
    texts = ["plain text, no token", "a  <|end of it|>  b", "x<|endy <|end  of it", "so <|end", " of it|> <|endoftext|> z", ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, count = encoder(data, np.cumsum([0, *map(len, texts)]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == encode(texts)


@pytest.mark.parametrize("keys", [[], [None, 5, 5, -3]])
def test_token_files_with_odd_keys(spark, keys):
    ids = np.array([7, 70000, 7], "<u4").tobytes()
    rows = spark.createDataFrame([(k, bytearray(ids)) for k in keys], "doc_id bigint, ids binary")
    folder = token_files.new_work_dir(spark, "test-ids")
    token_files.write_token_files(rows, folder)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect() if keys else []
    assert [(r.key, r.start, bytes(r.ids)) for r in got] == [
        (k, 3 * i, ids) for i, k in enumerate(sorted(keys, key=lambda k: (k is not None, k or 0)))
    ]


def test_packing_any_ranks():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 8, 9, 1000):
        for wide, most in ((2, 1 << 16), (3, 1 << 24)):
            ranks = np.where(rng.random(n) < 0.5, rng.integers(0, 256, n), rng.integers(0, most, n)).astype(np.uint32)
            coded = np.frombuffer(token_files.pack(ranks, wide), np.uint8)
            assert (token_files.unpack(coded, n, wide) == ranks).all()


def test_license_phrases_and_rules(spark):
    notices = [
        "Released under the GNU General Public License, version 3.",
        "GNU Lesser General Public License v2.1",
        "CC BY 4.0. All rights reserved. cc by-nc 4.0; CC. By the way",
        "SPDX-License-Identifier: MIT",
        "Licensed under the Apache License, Version 2.0",
    ]
    docs = documents(spark, notices)
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    labels = {}
    for doc, text in texts_by_id(docs).items():
        words = words_of(text)
        want = [
            (i, label)
            for i in range(len(words))
            for phrase, label in licenses.PHRASES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert [(p.word, p.label) for p in rows[doc].phrases] == want
        assert rows[doc].n_words == len(words) and 0 <= rows[doc].score <= 1
        labels[text] = [d.label for d in rows[doc].detections]
    assert [labels[n] for n in notices] == [["gpl-3.0"], ["lgpl-2.1"], ["cc-by-4.0", "cc-by-nc-4.0"], ["mit"], ["apache-2.0"]]


def test_license_statements_wrapped_over_lines(spark):
    wrapped = {
        "é  under the\n\n GNU  Lesser General\r\n\tPublic License,\n version 2.1.": [("lgpl-2.1", "GNU  Lesser General\r\n\tPublic License,\n version 2.1")],
        "Permission to use, copy, modify, and distribute this software for any\npurpose with": [
            ("isc", "Permission to use, copy, modify, and distribute this software for any\npurpose")
        ],
        "中文　the Expat\u00a0\u2003License": [("mit", "Expat\u00a0\u2003License")],
        " the Mozilla Public": [],
        " License": [],
    }
    docs = spark.createDataFrame(list(enumerate(wrapped)), "doc_id bigint, text string").coalesce(1)
    rows = {r.doc_id: r.detections for r in licenses.scan_licenses(docs).collect()}
    for doc, (text, want) in enumerate(wrapped.items()):
        assert [(d.label, text[d.start : d.end]) for d in rows[doc]] == want


def brute_force_personal_data(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))] if len(digits) < 20 else [1]
        if 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], personal_data.BASE_KINDS.index(s[2])))


def test_personal_data_equals_the_plain_patterns(spark):
    # all addresses and numbers are made up for this test
    rng = np.random.default_rng(5)
    noisy = ["".join(rng.choice(list("a1.@+- 2(%é\n5"), 60)) for _ in range(400)]
    extra = [
        "é mail bob.x+y@mail.example.org, a@b@c.de and @x.y",
        "ip 10.0.0.255 999.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
        "call +1 (555) 010-9999. or +44",
        "IBAN: GB82 WEST 1234 5698 7654 32 and token = 'abcdef123456'",
    ]
    docs = documents(spark, [*extra, *noisy])
    rows = {r.doc_id: r.spans for r in personal_data.scan_personal_data(docs).collect()}
    kinds = set()
    for doc, text in texts_by_id(docs).items():
        spans = [(s.start, s.end, s.kind) for s in rows[doc]]
        kinds |= {k for *_, k in spans}
        assert [s for s in spans if s[2] in personal_data.BASE_KINDS] == brute_force_personal_data(text or "")
    assert {"iban", "secret", *personal_data.BASE_KINDS} <= kinds


def added_finds(text):
    found = personal_data.find_personal_data(text, personal_data.cue_automaton())
    return [(kind, text[start:end]) for start, end, kind in found if kind in personal_data.ADDED_KINDS]


def test_bank_accounts_end_where_the_number_does():
    # textbook and made-up account numbers
    for account in ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "NO9386011117947", "DE89 3704 0044 0532 0130 00"):
        for after in ("", ".", " BIC ABCD", " Please pay", " 12 EUR", "\nNEXT"):
            assert added_finds(f"IBAN: {account}{after}") == [("iban", account)]
    assert added_finds("IBAN: GB83 WEST 1234 5698 7654 32 BIC ABCD") == []
    digits = next(f"{n:02}" for n in range(2, 99) if personal_data.is_iban(f"ZZ{n:02}12345678901234"))
    assert added_finds(f"IBAN: ZZ{digits}12345678901234") == [("iban", f"ZZ{digits}12345678901234")]


def test_a_secret_is_covered_to_its_end():
    # made-up secrets
    for secret in ("abcd1234", "eyJh." * 300, "token=" * 50_000):
        assert added_finds(f"Token: '{secret}' and more") == [("secret", secret)]
    assert added_finds("token=abcdefpassword= hunter22222") == [("secret", "abcdefpassword="), ("secret", "hunter22222")]
    assert added_finds("token: abc1234") == []


def test_cues_are_found_in_any_case_beside_any_letter():
    # made-up number and secret
    text = "İstanbul ẞ: SSN 123-45-6789, Password: correct-horse"
    assert added_finds(text) == [("ssn", "123-45-6789"), ("secret", "correct-horse")]


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language.language_report(spark, small_dir).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert len(rows) > 100 and right >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    docs = documents(spark)
    learned = language.learn_languages(docs)
    rows = {r.doc_id: r for r in language.identify_language(docs, learned).collect()}
    for doc, text in texts_by_id(docs).items():
        assert (rows[doc].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= rows[doc].score <= 1
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_digests_are_of_the_scans(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in pieces.piece_digests(spark, small_dir).limit(50).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    rows = token_files.token_file_digests(spark, small_dir).collect()
    assert len(rows) == len(texts) and max(r.start + r.n_tokens for r in rows) == sum(r.n_tokens for r in rows)
