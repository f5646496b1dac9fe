"""Line removal against a comparison of all pairs of lines."""

import random

from pyspark.sql import functions as F

from aerostar.llm.similar_lines import SHINGLE_CHARS, _may_be_similar, _similar, _sketches, drop_repeated_lines
from tests.llm.rows import documents
from tests.llm.test_similar_documents import groups


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(4)
    words = [f"{a}{b}n" for a in "bdfgklm" for b in ("a", "e", "io", "ou", "é")]
    base = [" ".join(rng.choices(words, k=40)) for _ in range(30)]
    lines = base + [line.replace(" ", "  ", 1) for line in base[:20]] + ["short", "Short", "", "  "]
    lines += [base[0] + f" {n}" for n in range(30)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)] + ["a\r\nb\r\n\r\n\n", "c\r\n\r\nd\r\n\t\r\n"]
    docs = documents(spark, texts, n_random=5)
    before = {r.doc_id: r.text for r in docs.collect()}
    places = [
        (doc, i, line) for doc, text in sorted(before.items()) for i, line in enumerate((text or "").split("\n")) if line.strip()
    ]
    sets = {}
    for *_, line in places:
        sets[line] = {line[i : i + SHINGLE_CHARS] for i in range(max(len(line) - SHINGLE_CHARS, 0) + 1)}
    known = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(known)
        for b in known[i + 1 :]
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    assert len(links) > 100
    group = groups(known, links)
    seen, gone = set(), set()
    for doc, i, line in places:
        if group[line] in seen:
            gone.add((doc, i))
        seen.add(group[line])
    rows = drop_repeated_lines(docs)
    assert rows.columns == ["doc_id", "text", "lang", "n_words", "n_lines", "n_removed_lines"]
    after = {r.doc_id: r for r in rows.collect()}
    assert after.keys() == before.keys()
    removed = lambda doc: {i for d, i in gone if d == doc}
    wrong = [(doc, sorted(removed(doc)), after[doc].n_removed_lines) for doc in before if len(removed(doc)) != after[doc].n_removed_lines]
    assert not wrong
    for doc, text in before.items():
        want = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)
        assert after[doc].text == want
        assert after[doc].n_removed_lines == sum(d == doc for d, _ in gone)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "1 AS gone", "2 AS filter_word", "3 AS Filter_Slot")
    assert {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(clashing).collect()} == {d: (r.text, 1) for d, r in after.items()}


def test_lines_that_cannot_be_similar_are_not_compared(spark):
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghijklmnop", k=9000))
    short, copied = text[:400], text[:6000]
    lines = [text, copied, text[:7300], short, short[:330], short[:300], copied[:3000] + "-" + copied[3000:]]
    sketches = _sketches(spark.createDataFrame(enumerate(lines), "line long, text string").select("line", F.encode("text", "UTF-16BE").alias("units")))
    pairs = sketches.alias("x").join(sketches.alias("y"), (F.col("x.line") < F.col("y.line")) & _may_be_similar("x", "y", 0.8))
    assert {tuple(r) for r in pairs.select("x.line", "y.line").collect()} == {(0, 2), (1, 2), (1, 6), (2, 6), (3, 4), (4, 5)}


def test_pairs_are_compared_by_whole_sets_in_compiled_code(spark):
    rng = random.Random(3)
    base = "".join(rng.choices("abcdefgh é😀", k=300))
    lines = [base[:n] for n in (3, 7, 8, 9, 22, 23, 24, 25, 38, 39, 40, 240, 250, 300)] + ["ab" * 40, "ab" * 90, base[:150] + "-" + base[150:]]
    units = [line.encode("utf-16-be") for line in lines]
    sets = [{u[i : i + 2 * SHINGLE_CHARS] for i in range(0, max(len(u) - 2 * SHINGLE_CHARS, 0) + 1, 2)} for u in units]
    texts = spark.createDataFrame(list(enumerate(map(bytearray, units))), "line long, units binary")
    pairs = [(a, b) for a in range(len(lines)) for b in range(a)]
    similar = _similar(spark.createDataFrame(pairs, "a long, b long"), texts, 0.8)
    want = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(want) > 5
    assert {tuple(r) for r in similar.collect()} == want
    sketches = _sketches(texts)
    assert {r.line: r.size for r in sketches.collect()} == {i: len(s) for i, s in enumerate(sets)}
    for table in (similar, sketches):
        assert "lambda" not in table._jdf.queryExecution().optimizedPlan().toString()
