"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from classbins.llm.neighbours import nearest_neighbours


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16)) * 0.4).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact, found = vectors.astype(float), 0
    assert set(got) == set(range(0, 1500, 20))
    for query, ranks in got.items():
        assert sorted(ranks) == list(range(1, 21))
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        found += len(set(order) & {v for v, _ in ranks.values()})
        assert all(abs(scores[v] - s) < 1e-9 and v != query for v, s in ranks.values())
    assert found >= 0.9 * 20 * len(got)
    assert nearest_neighbours(table.where("vec_id > 1999"), "vec_id % 20 = 0").count() == 0
