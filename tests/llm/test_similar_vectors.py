"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from aerostar.llm import similar_vectors as sv
from tests.llm.test_similar_documents import groups


@pytest.mark.parametrize("block_rows", [2000, 20])
def test_links_equal_all_cosines(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sv, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 8, 150)] + 0.05 * rng.standard_normal((150, 16))  # large groups
    rows = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist(), (base[1] * 1e200).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15, base[0].tolist()[:8]]
    ids = [int(i) * 3 for i in rng.permutation(len(rows) + len(odd))]
    data = list(zip(ids, [*rows, *odd], range(len(ids))))
    vectors = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, n_links int").repartition(4)
    unit = sv.unit_vectors(np.array(rows))
    linked = np.triu(unit @ unit.T >= 0.9, 1)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))]
    want_groups = groups(ids, links)
    got = {r.vec_id: r for r in sv.similar_vectors(vectors).collect()}
    degree = dict(zip(ids, (linked | linked.T).sum(axis=1).tolist() + [0] * len(odd)))
    found = sum(r.n_links for r in got.values())
    assert len(got) == len(ids) and all(r.n_links <= degree[i] for i, r in got.items())
    assert found >= 0.98 * sum(degree.values())
    assert {i: r.component_id for i, r in got.items()} == want_groups
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert sv.similar_vectors(vectors.limit(0)).count() == 0
