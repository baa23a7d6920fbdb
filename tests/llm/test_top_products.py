"""The largest inner products against brute force."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from classbins.llm import top_products
from classbins.llm.top_products import largest_embedding_products, largest_products


def expected(ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for place in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[place]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[place]][:k]
        rows += [(int(ids[place]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    return sorted(rows)


@pytest.mark.parametrize("scale", [20, 3_000_000_000 // 64])
def test_equals_brute_force(spark, monkeypatch, scale):
    """Lengths of all sizes, groups of equal and of close vectors, ties and zeros, over many small buckets."""
    monkeypatch.setattr(top_products, "BUCKET_VALUES", 8 * 120)
    monkeypatch.setattr(top_products, "PACK", 10)
    monkeypatch.setattr(top_products, "SHARE", 2)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1000, 8)) * rng.lognormal(0, 1, (1000, 1)) * scale).astype(np.int64)
    vectors[200:320] = vectors[200]
    vectors[400:440] = vectors[400] + rng.integers(-1, 2, (40, 8))
    vectors[500:505] = 0
    ids = rng.permutation(1000)
    rows = [(int(i), v.tolist(), 0.5) for i, v in zip(ids, vectors)]
    odd = [(2000, None, 0.5), (2020, [1, None], 0.5), (None, [9] * 8, 0.5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<bigint>, length double").repartition(3)
    for k in (20, 3):
        assert sorted(tuple(r) for r in largest_products(table, "vec_id % 20 = 0", k=k).collect()) == expected(ids, vectors, k)


def test_few_rows_short_vectors_and_repeated_ids(spark):
    table = spark.createDataFrame([(0, [2]), (0, [2]), (1, [3, 5]), (20, [1, 1]), (2, [])], "vec_id long, vector array<int>")
    found = sorted(tuple(r) for r in largest_products(table, "vec_id % 20 = 0").collect())
    own = [(0, 1, 1, 6), (0, 2, 20, 2), (0, 3, 2, 0)]
    assert found == sorted(own + own + [(20, 1, 1, 8), (20, 2, 0, 2), (20, 3, 0, 2), (20, 4, 2, 0)])
    assert largest_products(table.where("vec_id > 90"), "vec_id % 20 = 0").count() == 0
    assert largest_products(table, "vec_id > 90").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_embeddings_equal_sql(spark, data_root, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{os.path.join(data_root, size, 'embeddings.parquet')}'")
    found = [tuple(r) for r in largest_embedding_products(spark, os.path.join(data_root, size)).collect()]
    assert sorted(found) == sorted(con.execute(top_products.TOP_PRODUCTS_SQL).fetchall())
