"""Passage removal against a search for every string of fifty bytes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostar.llm.repeated_passages import (
    COMMON_PLACES,
    anchor_contexts,
    anchor_maps,
    anchors,
    drop_repeated_passages,
    equal_strings,
)
from tests.llm.rows import PROSE, documents


@pytest.mark.parametrize("common_places", [COMMON_PLACES, 20, 1])
def test_exactly_the_bytes_of_earlier_passages_go(spark, common_places):
    rng = random.Random(6)
    words = PROSE.split() + ["é", "naïve", "中文"]
    passage = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(40)]
    texts += [t[: rng.randint(0, len(t))] + passage[rng.randint(0, 40) :] + t[rng.randint(0, len(t)) :] for t in texts]
    texts += texts[:10] + ["ab" * 200, "b" + "ab" * 90, passage[:49], passage[:50]]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in drop_repeated_passages(docs, common_places=common_places).collect()}
    seen, n_cut = set(), 0
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = [False] * len(data)
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = [True] * 50
        seen.update(own)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        got = rows[r.doc_id]
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(data), sum(gone), runs)
        assert bytes(got.kept) == bytes(b for b, g in zip(data, gone) if not g)
        n_cut += any(gone)
    assert n_cut > 30 and len(rows) == docs.count()
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_of_many_documents_does_not_fill_one_group(spark):
    number = F.sha2(F.col("id").cast("string"), 256)
    docs = spark.range(3000).select(F.col("id").alias("doc"), F.concat(number, F.lit(" " + PROSE + " "), number).alias("body"))
    maps = map(spark.sparkContext.broadcast, anchor_maps(docs))
    sizes = anchor_contexts(docs, *maps).groupBy("anchor").count()
    assert (sizes.agg(F.max("count")).first()[0] or 0) <= COMMON_PLACES
    rows = drop_repeated_passages(docs, "doc", "body").where(F.col("n_removed") < len(PROSE) + 2).collect()
    assert [r.doc for r in rows] == [0]


def test_bytes_are_moved_only_where_equal_anchors_have_different_surroundings(spark):
    rng = random.Random(9)
    shared = "".join(rng.choices("abcdefgh ", k=4000))
    number = F.sha2(F.col("id").cast("string"), 256)
    docs = spark.range(400).select(F.col("id").alias("doc"), F.concat(number, F.lit(shared), number).alias("body"))
    contexts = anchor_contexts(docs, *map(spark.sparkContext.broadcast, anchor_maps(docs)))
    assert 0 < contexts.count() < 400 * 10  # of about 250 anchors in each text


def test_a_common_phrase_too_short_for_a_passage_moves_no_bytes(spark):
    number = F.sha2(F.col("id").cast("string"), 256)
    phrase = F.lit(" " + PROSE[:30] + " ")
    docs = spark.range(3000).select(F.col("id").alias("doc"), F.concat(number, phrase, F.reverse(number)).alias("body"))
    repeated, common = anchor_maps(docs)
    assert not common.any()
    assert anchor_contexts(docs, *map(spark.sparkContext.broadcast, (repeated, common))).count() < 100
    assert drop_repeated_passages(docs, "doc", "body").where("n_removed > 0").count() == 0


def test_anchors_fill_all_ranges_of_hashes_evenly():
    data = np.random.default_rng(4).integers(97, 123, 1 << 18).astype(np.uint8)
    _, hashes, _ = anchors(data, np.array([0, len(data)]))
    sizes = np.bincount((hashes >> np.uint64(60)).astype(np.int64), minlength=16)
    assert sizes.max() < 1.2 * sizes.mean()


def test_equal_strings_get_equal_numbers():
    rng = np.random.default_rng(3)
    rows = np.repeat(rng.integers(0, 2, (40, 50)), 3, axis=0).astype(np.uint8)
    rows[::5, 17:] = 1
    rows[::7, 40] ^= 1
    number = equal_strings(rows)
    strings = [r.tobytes() for r in rows]
    assert all((number[i] == number[j]) == (strings[i] == strings[j]) for i in range(120) for j in range(120))
