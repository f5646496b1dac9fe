"""Quality scores of texts, learned from labelled ones.

A text is described by a few statistics, such as the shares of capitals, of signs and
of repeated words.  Random Fourier features of these approximate a Gaussian kernel, so
that a linear model of them can follow any smooth rule.  Its ridge weights come from
normal equations that every task adds up over its own rows.  An isotonic fit turns
the model's output into the share of good texts among those that score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.stored import Stored
from aerostar.llm.texts import lists_of, map_texts
from aerostar.llm.words import NOT_SPACE, mix, split_words, text_slices
from aerostar.sources.tables import read_table

#: Labelled documents to learn from, about.
SAMPLE_DOCS = 40_000
#: Random features; more follow the kernel more closely.
FEATURES = 160
#: Width of the kernel, in standard deviations of the statistics.
WIDTH = 4.0
#: Added to the diagonal of the normal equations, per row.
PENALTY = 1e-5
#: Parts of the sample that are scored by a model learned from the others, for the isotonic fit.
FOLDS = 4
#: Steps of the model's output, per unit, at which texts are counted for the isotonic fit.
OUTPUT_STEPS = 500
#: Tasks that add up the sample.
SUM_TASKS = 32
#: From this score on, a text is predicted to be good.
GOOD = 0.7

_BYTE = np.arange(256)
#: Kinds of bytes whose shares describe a text.
KINDS = {
    "capitals": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "beyond ASCII": _BYTE >= 0xC0,  # the first byte of each such character
    "stops": np.isin(_BYTE, list(b".,;:'\"-?()")),
    "signs": np.isin(_BYTE, list(b"!#$%&*+/<=>@[\\]^_`{|}~")) | (_BYTE < 9),
    "line ends": _BYTE == 10,
}
N_STATISTICS = len(KINDS) + 7


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; an empty text has zeros."""
    n = len(offsets) - 1
    total = np.zeros(len(data) + 1, np.int64)

    def count(flags: np.ndarray) -> np.ndarray:
        np.cumsum(flags, out=total[1:])
        return np.diff(total[offsets])

    chars = np.maximum(count((data < 0x80) | (data >= 0xC0)), 1)
    columns = [count(kind[data]) / chars for kind in KINDS.values()]
    again = np.zeros(len(data), bool)
    again[1:] = (data[1:] == data[:-1]) & (data[1:] < 0x80)
    again[offsets[:-1][offsets[:-1] < len(data)]] = False
    columns.append(count(again) / chars)
    words = split_words(data, offsets, NOT_SPACE)
    n_words = np.maximum(np.diff(words.bounds), 1)
    columns.append(np.log1p(np.diff(words.bounds)))
    columns.append(np.log(chars / n_words))
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    columns.append(np.bincount(words.text[same], minlength=n) / n_words)
    _, example, copies = np.unique(mix(words.hash + words.text.astype(np.uint64)), return_index=True, return_counts=True)
    owner = words.text[example]
    columns.append(np.bincount(owner, minlength=n) / n_words)
    most = np.zeros(n)
    np.maximum.at(most, owner, copies)
    columns.append(most / n_words)
    short = words.end - words.start == 1
    columns.append(np.bincount(words.text[short], minlength=n) / n_words)
    return np.where(np.diff(offsets)[:, None] > 0, np.column_stack(columns), 0.0)


@dataclass
class QualityModel:
    """Everything needed to score a text from its statistics."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # of the random features and a constant
    outputs: np.ndarray  # model outputs, ascending, and the score that each stands for
    scores: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, a row for each text."""
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((statistics - self.centre) / self.spread @ directions + phases)
        return np.column_stack((waves * np.sqrt(2 / FEATURES), np.ones(len(waves))))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.outputs, self.scores)


def isotonic(good: np.ndarray, total: np.ndarray) -> list[tuple[int, int, float]]:
    """The closest non-descending shares: ``(first, end, share)`` of runs of counts."""
    runs: list[list] = []
    for i, (g, n) in enumerate(zip(good.tolist(), total.tolist())):
        runs.append([i, i + 1, g, n])
        while len(runs) > 1 and runs[-2][2] * runs[-1][3] >= runs[-1][2] * runs[-2][3]:
            _, end, g, n = runs.pop()
            runs[-1][1:] = [end, runs[-1][2] + g, runs[-1][3] + n]
    return [(first, end, g / n) for first, end, g, n in runs]


def _sample_statistics(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample_docs: int) -> DataFrame:
    """``group`` (twice the fold, plus the label) and ``statistics`` of the labelled sample."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("of"), F.col(label).alias("good"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.col("of").cast("string")), F.lit(1 << 20))
    fold = F.pmod(F.xxhash64(F.col("of").cast("string"), F.lit("fold")), F.lit(FOLDS))
    chosen = known.where(place < share * (1 << 20)).select("of", (2 * fold + F.col("good")).cast("int").alias("group"))
    bodies = docs.select(F.col(key).alias("of"), F.col(text).alias("body"))
    sample = bodies.join(F.broadcast(chosen), "of")  # about sample_docs rows of two numbers

    def make():
        def of_batch(groups: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                statistics = text_statistics(data, offsets)
                yield [groups.slice(first, len(statistics)), lists_of(pa.array(statistics.ravel()), [N_STATISTICS] * len(statistics))]

        return of_batch

    return map_texts(sample, "group", "body", make, "statistics array<double>")


def _over_sample(sample: DataFrame, of_rows) -> dict[int, float]:
    """Add up ``(places, values)`` that a function of the groups and statistics returns."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                statistics = batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)
                places, values = of_rows(batch.column(0).to_numpy(), statistics)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values)], ["place", "value"])

    sums = sample.coalesce(SUM_TASKS).mapInArrow(run, "place bigint, value double")
    return dict(sums.groupBy("place").agg(F.sum("value")).collect())


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Learn from the documents that ``labels`` marks as good (1) or bad (0).

    Other labels and keys without a document are left out; a null text counts as empty.
    Learns from about ``sample_docs`` labelled documents, taken by a hash of the key, or
    from all where there are fewer.  If there is none, every text will score 0.5.
    """
    store = Stored(docs.sparkSession, "quality")
    sample = store(_sample_statistics(docs, labels, key, text, label, sample_docs))
    column = lambda i: F.col("statistics")[i]
    moments = sample.agg(
        F.count(F.lit(1)),
        *(F.avg(column(i)) for i in range(N_STATISTICS)),
        *(F.stddev_pop(column(i)) for i in range(N_STATISTICS)),
    ).first()
    if not moments[0]:
        zeros, ones = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
        return QualityModel(zeros, ones, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre = np.array(moments[1 : 1 + N_STATISTICS])
    spread = np.maximum(np.array(moments[1 + N_STATISTICS :]), 1e-6)
    model = QualityModel(centre, spread, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    size = FEATURES + 2  # features, constant, label
    upper = np.triu_indices(size)

    def products(groups: np.ndarray, statistics: np.ndarray):
        rows = np.column_stack((model.features(statistics), groups % 2))
        folds = np.unique(groups // 2)
        sums = [(rows[groups // 2 == f].T @ rows[groups // 2 == f])[upper] for f in folds]
        return (folds[:, None] * size**2 + upper[0] * size + upper[1]).ravel(), np.concatenate(sums)

    equations = np.zeros((FOLDS, size, size))
    for place, value in _over_sample(sample, products).items():
        fold, i, j = place // size**2, place // size % size, place % size
        equations[fold, i, j] = equations[fold, j, i] = value

    def solve(sums: np.ndarray) -> np.ndarray:
        rows = sums[-2, -2]
        return np.linalg.solve(sums[:-1, :-1] + np.eye(size - 1) * (PENALTY * rows + 1e-3), sums[:-1, -1])

    every = equations.sum(axis=0)
    by_fold = np.stack([solve(every - fold) for fold in equations])  # each from the other folds
    model.weights = solve(every)

    def outputs(groups: np.ndarray, statistics: np.ndarray):
        output = (model.features(statistics) * by_fold[groups // 2]).sum(axis=1)
        step = np.clip(np.rint(output * OUTPUT_STEPS), -10 * OUTPUT_STEPS, 10 * OUTPUT_STEPS).astype(np.int64)
        return 2 * step + groups % 2, np.ones(len(groups))

    counts = _over_sample(sample, outputs)
    steps = np.array(sorted({place // 2 for place in counts}))
    good = np.array([counts.get(2 * s + 1, 0) for s in steps])
    total = good + np.array([counts.get(2 * s, 0) for s in steps])
    runs = isotonic(good, total)
    model.outputs = np.array([steps[i] / OUTPUT_STEPS for first, end, _ in runs for i in (first, end - 1)])
    model.scores = np.repeat([share for _, _, share in runs], 2)
    store.drop(sample)
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` of each text, from 0 (bad) to 1 (good).

    Whole texts are read, each row gives one row, and a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def of_batch(keys: pa.Array, texts: pa.Array):
            for first, data, offsets in text_slices(texts):
                yield [keys.slice(first, len(offsets) - 1), shared.value.score(text_statistics(data, offsets))]

        return of_batch

    return map_texts(docs, key, text, make, "score double")


def quality_report(spark, source_dir: str) -> DataFrame:
    """Learn from three quarters of the labelled documents and score all documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_quality(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
