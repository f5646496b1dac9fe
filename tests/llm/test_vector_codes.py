"""Vector codes against k-means that compares every part with every entry, in plain Python integers."""

import math
import random

from aerostar.llm import vector_codes
from aerostar.llm.vector_codes import compress_vectors, embedding_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes and errors by key, and the codebooks, from (key, vector) rows."""
    kept = sorted((k, [math.floor(256 * x) for x in v]) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda i: (square(part, book[i]), i))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in kept:
                members.setdefault(nearest(cut(v)[p], books[p]), []).append(cut(v)[p])
            books[p] = [
                tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else entry
                for i, entry in enumerate(books[p])
            ]
    codes = {}
    for k, v in kept:
        own = [nearest(part, book) for part, book in zip(cut(v), books)]
        codes[k] = (bytes(own), sum(square(part, book[i]) for part, book, i in zip(cut(v), books, own)))
    return codes, ",".join(str(c) for book in books for entry in book for c in entry)


def odd_vectors(n=300, width=32, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(9)]
    rows = [(i * 7 % 1009, [c + rng.gauss(0, 0.03) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(2000, None), (2001, [math.nan] * width), (2002, [0.0] * width), (2003, [math.inf] + [0.0] * (width - 1))]
    rows += [(2004, [None] + [0.5] * (width - 1)), (2005, rows[0][1]), (-3, rows[0][1]), (2006, [0.01 * (i % 3) for i in range(width)])]
    return rows


def test_codes_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 50)
    rows = odd_vectors()
    table = spark.createDataFrame([(k, v, k % 3, "x") for k, v in rows], "vec_id bigint, embedding array<double>, label int, code string")
    want, books = plain_codes(rows)
    coded, codes = compress_vectors(table.repartition(5), keep=("label", "code"))
    assert coded.columns == ["vec_id", "label", "code", "code", "error"]
    assert {r[0]: (bytes(r[3]), r[4]) for r in coded.collect()} == want
    assert codes.text() == books


def test_other_shapes(spark):
    rows = odd_vectors(40, 16, seed=4)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    want, books = plain_codes(rows, parts=4, entries=256, rounds=3)  # fewer vectors than entries
    coded, codes = compress_vectors(table, parts=4, entries=256, rounds=3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want and codes.text() == books
    one, _ = compress_vectors(table.where("vec_id = -3"))
    assert [(bytes(r.code), r.error) for r in one.collect()] == [(bytes(16), 0)]
    none, _ = compress_vectors(table.where("embedding IS NULL"))
    assert none.columns == ["vec_id", "code", "error"] and none.isEmpty()


def test_embedding_codes_add_up_errors_by_label(spark, tmp_path):
    rows = [(k, v, None if k % 4 == 0 else k % 4) for k, v in odd_vectors(200, 32, seed=2)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain_codes([r[:2] for r in rows])
    label = {k: of for k, _, of in rows}
    total = {}
    for k, (_, error) in want.items():
        total[label[k]] = total.get(label[k], 0) + error
    import hashlib

    digest = hashlib.sha256(books.encode()).hexdigest()
    got = {tuple(r) for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert got == {(k, code.hex(), error, total[label[k]], digest) for k, (code, error) in want.items()}
