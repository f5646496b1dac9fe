"""The similarity join against a comparison of all pairs, and its building blocks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostar.llm.similar_documents import most_shared, similar_documents, sketch
from aerostar.llm.stored import connected_components, likely_members
from tests.llm.rows import documents


def groups(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def all_pairs(texts, n, percent):
    sets = {}
    for doc, text in texts.items():
        words = [w.lower() for w in (text or "").translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
        size = min(n, len(words))
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
    ids = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return sets, groups(ids, links)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    rng = random.Random(n)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):  # families of texts with a few words changed, also copies of copies
        text = rng.choices(words, k=rng.choice([4, 12, 80, 150, 200]))
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(" ".join(text))
            text = list(text) if rng.random() < 0.5 else text
            text[rng.randrange(len(text))] = rng.choice(words)
    common = " ".join(rng.choices(words, k=40))
    texts += [common + " " + " ".join(rng.choices(words, k=k)) for k in range(1, 15)]  # one passage in many
    docs = documents(spark, texts)
    sets, want = all_pairs({r.doc_id: r.text for r in docs.collect()}, n, percent)
    assert len(set(want.values())) < len(want) - 5
    rows = similar_documents(docs, shingle_words=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(sets[d]), want[d]) for d in want}
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(groups(nodes, [x for x in links if x[0] != x[1]]).items())
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_filter_keeps_all_members(spark):
    table = spark.range(20000).withColumn("other", F.lit("x"))
    members = spark.range(0, 20000, 100)
    kept = likely_members(table, "id", members)
    assert kept.columns == table.columns and kept.join(members, "id").count() == 200 and kept.count() < 300


def test_sketches_never_bound_the_overlap_too_low():
    rng = np.random.default_rng(5)
    for size in (1, 40, 64, 500, 3000):
        x = np.unique(rng.integers(0, 2**64, size, np.uint64))
        for kept in (0.0, 0.5, 0.95, 1.0):
            own = np.unique(rng.integers(0, 2**64, rng.integers(1, 2 * size + 1), np.uint64))
            y = np.union1d(x[rng.random(len(x)) < kept], own)
            bound = most_shared(*(np.frombuffer(sketch(s), np.uint64) for s in (x, y)), len(x), len(y))
            assert len(np.intersect1d(x, y)) <= bound <= min(len(x), len(y))
    far = [np.frombuffer(sketch(np.unique(rng.integers(0, 2**64, 900, np.uint64))), np.uint64) for _ in range(2)]
    assert most_shared(*far, 900, 900) < 750
