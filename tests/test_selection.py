"""Feature selection against mutual information counted row by row, and prediction of held-out rows from bins."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from classbins import fit_sparse, transform_sparse
from classbins.operators.selection import select_features


def information(a: list, b: list) -> float:
    n, pairs, left, right = len(a), Counter(zip(a, b)), Counter(a), Counter(b)
    return sum(c / n * math.log(c * n / (left[x] * right[y])) for (x, y), c in pairs.items())


def picked(columns: dict[int, list], labels: list, n_picks: int) -> list[tuple]:
    picks: list[tuple] = []
    while len(picks) < min(n_picks, len(columns)):
        options = []
        for feature in sorted(columns.keys() - {p[1] for p in picks}):
            relevance = information(columns[feature], labels)
            redundancy = sum(information(columns[feature], columns[p[1]]) for p in picks) / max(len(picks), 1)
            options.append((-round(relevance - redundancy, 9), feature, relevance, redundancy))
        _, *best = min(options)
        picks.append((len(picks) + 1, *best))
    return picks


@pytest.mark.parametrize("size,n_picks", [(9, 5), (3, 10)])
def test_picks_equal_a_search_over_all_rows(spark, size, n_picks):
    """Features that follow the label, copy each other, are constant, or are never stored."""
    rnd = random.Random(size)
    rows = []
    for _ in range(300):
        y = rnd.randint(0, 2)
        dense = [y + rnd.choice([0, 0, 1]), rnd.randint(0, 3), 0, 5, y * rnd.randint(0, 1), rnd.randint(-2, 2), -y, 0, rnd.randint(0, 1)][:size]
        dense[1 % size] = dense[0] if rnd.random() < 0.9 else 7
        entries = [(i, float(x)) for i, x in enumerate(dense) if x or rnd.random() < 0.1]
        rows.append((f"class {y}", size, [i for i, _ in entries], [x for _, x in entries]))
    table = spark.createDataFrame(rows, "label string, size int, indices array<int>, values array<double>")
    cuts = fit_sparse(table).cut_points
    bounds: dict[int, list] = {}
    for r in cuts.orderBy("id").collect():
        bounds.setdefault(r.feature, []).append(r.cut_point)
    columns = {f: [1 + sum(c < dict(zip(i, v)).get(f, 0.0) for c in bounds[f][1:]) for _, _, i, v in rows] for f in range(size)}
    expected = picked(columns, [r[0] for r in rows], n_picks)
    found = [tuple(r) for r in select_features(transform_sparse(table, cuts), cuts, n_picks).orderBy("pick").collect()]
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert all(abs(a - b) < 1e-9 for f, e in zip(found, expected) for a, b in zip(f[2:], e[2:]))


def test_a_stored_model_predicts_held_out_rows(spark, scratch):
    """Labels are 2, 5 and 9; values are missing, above the fitted range, or never present."""
    from pyspark.ml import PipelineModel

    from classbins.ml import fit_bin_classifier

    rnd = random.Random(6)
    rows = []
    for i in range(900):
        y = rnd.choice([0, 1, 2, 2])
        vector = [y + rnd.gauss(0, 0.4), -y + rnd.gauss(0, 0.8), rnd.random(), float("nan") if rnd.random() < 0.7 else 1.0, float("nan")]
        rows.append((i, [2.0, 5.0, 9.0][y], vector if i % 3 else vector[:4] + [rnd.random()] if i % 2 else [9e9, *vector[1:]]))
    table = spark.createDataFrame(rows, "id int, label double, features array<double>")
    fit_bin_classifier(table.where("id < 600").select("features", "label")).write().save(f"{scratch}/model")
    found = PipelineModel.load(f"{scratch}/model").transform(table.where("id >= 600")).collect()
    assert {r.predicted for r in found} <= {"2.0", "5.0", "9.0"}
    right = sum(float(r.predicted) == r.label for r in found) / len(found)
    assert len(found) == 300 and right >= sum(r.label == 9.0 for r in found) / 300 + 0.15
    by_bins: dict = {}
    for r in found:
        by_bins.setdefault(tuple(r.bins), set()).add(r.predicted)
        assert len(r.bins) == 5
    assert all(len(p) == 1 for p in by_bins.values())
