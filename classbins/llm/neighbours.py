"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample. Each distinct vector lies in one leaf. A query visits
leaves best bin first through a priority queue; the number of leaves is widened on sample queries
until the wanted recall is reached. Leaves and their queries meet in slices of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import materialize

SAMPLE = 10_000
BRANCHES = 8
LEAF = 200
RECALL = 0.97
NEIGHBOURS = 20
SLICE = 4_000


@dataclass
class Node:
    """A node's child centres, or its leaf number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def grow(vectors: np.ndarray, rng: np.random.Generator, leaves: list[int]) -> Node:
    """Split the vectors by k-means until a node holds few, or only equal, ones."""
    if len(vectors) > LEAF:
        centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(8):
            near = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)
            centres = np.stack([vectors[near == i].mean(0) if (near == i).any() else centres[i] for i in range(BRANCHES)])
        near = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)
        used = np.unique(near)
        if len(used) > 1:
            return Node(centres=centres[used], children=[grow(vectors[near == i], rng, leaves) for i in used])
    leaves.append(len(vectors))
    return Node(leaf=len(leaves) - 1)


def leaf_of(tree: Node, vector: np.ndarray) -> int:
    """The leaf whose centres are nearest at every level."""
    while tree.leaf < 0:
        tree = tree.children[int(np.argmax(tree.centres @ vector - (tree.centres**2).sum(1) / 2))]
    return tree.leaf


def best_bins(tree: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves in order of the inner product with their centre."""
    queue, order, found = [(0.0, 0, tree)], 0, []
    while queue and len(found) < visits:
        _, _, node = heapq.heappop(queue)
        if node.leaf >= 0:
            found.append(node.leaf)
            continue
        for near, child in zip((node.centres @ query).tolist(), node.children, strict=True):
            order += 1
            heapq.heappush(queue, (-near, order, child))
    return found


def fit_tree(vectors: np.ndarray, k: int, recall: float) -> tuple[Node, int]:
    """The tree, and the number of leaves to visit for the wanted recall on the sample."""
    leaves: list[int] = []
    if len(vectors) == 0:
        return Node(leaf=0), 1
    tree = grow(vectors, np.random.default_rng(0), leaves)
    own = np.array([leaf_of(tree, v) for v in vectors])
    ranks = []
    for query in vectors[:: max(len(vectors) // 200, 1)]:
        place = {leaf: i for i, leaf in enumerate(best_bins(tree, query, len(leaves)))}
        ranks += [place[leaf] for leaf in own[np.argsort(-(vectors @ query), kind="stable")[: k + 1]].tolist()]
    return tree, min(int(np.quantile(ranks, recall, method="higher")) + 1, len(leaves)) if ranks else 1


def _placed(batches: Iterable[pa.RecordBatch], tree: Node, visits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_bins(tree, np.array(v), visits) if visits else [leaf_of(tree, np.array(v))] for v in batch["vector"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])


def _nearest(key: tuple, queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best distinct vectors of one slice for each of its queries."""
    out_query, out_row, out_score = [], [], []
    if queries.num_rows and rows.num_rows:
        matrix = np.array(rows["vector"].to_pylist())
        ids, wanted = rows["key"].to_numpy(), queries["key"].to_numpy()
        vectors = np.array(queries["vector"].to_pylist())
        order = np.argsort(ids)
        matrix, ids = matrix[order], ids[order]
        for query, vector in zip(wanted.tolist(), vectors, strict=True):
            scores = (matrix * vector).sum(1)
            best = np.argsort(-scores, kind="stable")[: k + 1]
            out_query.append(np.full(len(best), query))
            out_row.append(ids[best])
            out_score.append(scores[best])
    columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in ((out_query, np.int64), (out_row, np.int64), (out_score, float))]
    return pa.table(columns, ["query", "key", "score"])


def nearest_neighbours(
    vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector_column: str = "embedding", k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest rows of each row that satisfies the SQL condition ``is_query`` on ``vec_id``.

    Nearness is the inner product in double precision; ties go to the smaller id, and a row is
    not its own neighbour. Vectors that are NULL, zero, or hold NULL or non-finite components take
    no part, nor do rows without id. All vectors must have one length. Equal vectors are compared
    once, by their smallest id, and the ``k + 1`` smallest ids of each stand for it in the result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = materialize(rows.where(F.col("vec_id").isNotNull() & sound).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("key")))
    sample = distinct.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toPandas()["vector"]
    tree, visits = fit_tree(np.array(sample.tolist(), float), k, recall)
    schema = "vector array<double>, key long, leaves array<int>"
    stored = distinct.mapInArrow(lambda b: _placed(b, tree, 0), schema).select("key", "vector", F.col("leaves")[0].alias("leaf"))
    stored = materialize(stored)
    sizes = stored.groupBy("leaf").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    stored = stored.join(F.broadcast(sizes), "leaf").withColumn("slice", F.pmod(F.xxhash64("key"), F.col("slices")).cast("int")).select("key", "vector", "leaf", "slice")
    asked = rows.where(is_query).select("vector", F.col("vec_id").alias("query_id")).join(distinct, "vector").select("key", "query_id")
    wanted = distinct.join(asked.select("key").distinct(), "key").select("vector", "key").mapInArrow(lambda b: _placed(b, tree, visits), schema)
    wanted = wanted.select("key", "vector", F.explode("leaves").alias("leaf")).join(F.broadcast(sizes), "leaf")
    wanted = wanted.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    wanted = wanted.select(*[F.col(c).alias(c) for c in ("key", "vector", "leaf", "slice")])  # columns apart from those of stored
    found = wanted.groupBy("leaf", "slice").cogroup(stored.groupBy("leaf", "slice")).applyInArrow(
        lambda key, a, b: _nearest(key, a, b, k), "query long, key long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    smallest = rows.join(distinct, "vector").select("key", "vec_id").withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = found.join(smallest.drop("n"), "key").withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    answers = asked.withColumnRenamed("key", "query").join(listed.select("query", "vec_id", "score"), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
