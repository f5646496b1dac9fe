"""Quality scores: statistics against plain Python, the isotonic fit, and accuracy on texts it has not seen."""

import random

import numpy as np
import pyarrow as pa

from aerostar.llm import text_quality as quality
from aerostar.llm.words import text_slices
from tests.llm.rows import ODD_TEXTS, PROSE, documents


def plain_statistics(text):
    if not text:
        return [0.0] * quality.N_STATISTICS
    fold = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    words = [fold(w) for w in text.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    n = max(len(words), 1)
    share = lambda test: sum(map(test, text)) / len(text)
    signs = set("!#$%&*+/<=>@[\\]^_`{|}~") | {chr(i) for i in range(9)}
    return [
        share(lambda c: "A" <= c <= "Z"),
        share(lambda c: "0" <= c <= "9"),
        share(lambda c: not c.isascii()),
        share(lambda c: c in ".,;:'\"-?()"),
        share(lambda c: c in signs),
        share(lambda c: c == "\n"),
        sum(a == b and a.isascii() for a, b in zip(text, text[1:])) / len(text),
        np.log1p(len(words)),
        np.log(len(text) / n),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(words)) / n,
        max((words.count(w) for w in set(words)), default=0) / n,
        sum(len(w.encode()) == 1 for w in words) / n,
    ]


def test_statistics_equal_plain_python():
    texts = [*ODD_TEXTS, "a a\na", "AAA!!", "été été  Été"]
    (_, data, offsets), = text_slices(pa.array(texts))
    want = np.array([plain_statistics(t) for t in texts])
    assert np.allclose(quality.text_statistics(data, offsets), want)
    for text in texts:  # a text's neighbours do not matter
        for _, data, offsets in text_slices(pa.array([text], pa.string())):
            assert np.allclose(quality.text_statistics(data, offsets), plain_statistics(text))


def test_isotonic_fit_is_the_closest_ascending_one():
    rng = np.random.default_rng(3)
    for _ in range(50):
        total = rng.integers(1, 6, 7)
        good = rng.integers(0, total + 1)
        fit = np.repeat(*zip(*[(share, end - first) for first, end, share in quality.isotonic(good, total)]))
        share = lambda a, b: good[a:b].sum() / total[a:b].sum()
        # The fit at i is the largest, over starts up to i, of the smallest share of a run from there.
        want = [max(min(share(a, b) for b in range(i + 1, 8)) for a in range(i + 1)) for i in range(7)]
        assert np.allclose(fit, want)


def made_up_texts(n, seed):
    """Plain prose (good), and shouted, sign-ridden or repeated words (bad)."""
    rng = random.Random(seed)
    words = PROSE.lower().split()
    spoil = [lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: " ".join([w] * 9), lambda w: w + " |"]
    texts = []
    for i in range(n):
        body = rng.choices(words, k=rng.randint(8, 90))
        bad = i % 4 == 0
        texts.append((i, " ".join(map(rng.choice(spoil), body) if bad else body), 0 if bad else 1))
    return texts


def test_learned_scores_hold_on_unseen_texts(spark):
    seen, unseen = made_up_texts(400, 1), made_up_texts(200, 2)
    docs = spark.createDataFrame([r[:2] for r in seen], "id bigint, body string")
    odd = [(1, None), (2, 7), (99999, 1), (None, 0)]  # unusable labels, and keys without a document
    labels = spark.createDataFrame([(r[0], r[2]) for r in seen] + odd, "id bigint, good int")
    model = quality.learn_quality(docs, labels, "id", "body", "good")
    new = spark.createDataFrame([(r[0], r[1], 0.5) for r in unseen], "id bigint, body string, score double")
    score = {r.id: r.score for r in quality.score_quality(new, model, "id", "body").collect()}
    right = sum((score[i] >= quality.GOOD) == (good == 1) for i, _, good in unseen)
    assert right >= 190 and all(0 <= s <= 1 for s in score.values())
    half = quality.learn_quality(docs, labels, "id", "body", "good", sample_docs=200)
    assert np.mean((quality.score_quality(new, half, "id", "body").toPandas().score >= 0.7) == [g == 1 for *_, g in unseen]) > 0.9


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    unknown = quality.learn_quality(docs, labels)
    scores = quality.score_quality(docs.unionByName(docs), unknown)
    assert scores.count() == 2 * docs.count() and scores.where("score <> 0.5").isEmpty()
    one_kind = quality.learn_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert quality.score_quality(docs, one_kind).where("score <> 1").isEmpty()
    assert quality.score_quality(docs.limit(0), one_kind).isEmpty()


def test_report_predicts_held_out_documents(spark, small_dir):
    rows = quality.quality_report(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    held_out = rows.where("held_out AND quality IS NOT NULL").toPandas()
    assert len(held_out) > 50 and (held_out.predicted == held_out.quality).mean() > 0.95
    assert ((held_out.score >= 0.7) == held_out.predicted).all()
