"""Exact search for the rows with the largest inner products, over vectors of whole numbers.

Vectors are dealt into buckets by length, longest first. Each query is compared with the longest
vectors at once, which gives a score that its answers must reach. Divided by the query's length and a
bucket's longest one, that score is the least cosine an answer in that bucket can have. Above 1, the
bucket is not visited. A high one leaves few vectors whose largest coordinates fit (coordinate
pruning); for a low one, the vectors long enough are a prefix of the bucket (length pruning). What
is left is multiplied out. Queries travel in packs, so a task holds one bucket and one pack at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import materialize

NEIGHBOURS = 20
BUCKET_VALUES = 1 << 20  # vector components in a bucket: 8 MB while it is searched
PACK = 1_024  # queries that travel together
SHARE = 64  # packs that meet a bucket in one task
COORDINATES = 4  # largest coordinates of a query compared by coordinate pruning
HIGH_COSINE = 0.8  # from here on coordinates tell more than lengths
SLACK = 1e-9  # kept on the safe side of rounding

BUCKET = "longest double, ids binary, vectors binary, width int"
FOUND_COLUMNS = ["pack", "place", "query_id", "vec_id", "score"]
FOUND = "pack long, place int, query_id long, vec_id long, score long"
STARTED = """pack long, ids binary, vectors binary, width int, least binary, visits array<bigint>,
hits array<struct<pack: bigint, place: int, query_id: bigint, vec_id: bigint, score: bigint>>"""

HIT = pa.struct([("pack", pa.int64()), ("place", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
STARTED_ARROW = pa.schema(
    [("pack", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()), ("least", pa.binary()), ("visits", pa.list_(pa.int64())), ("hits", pa.list_(HIT))]
)

TOP_PRODUCTS_SQL = """
WITH sound AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE vec_id IS NOT NULL AND len(embedding) = len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
), whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS v FROM sound
), pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
  FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20
"""


def _packed(batches: Iterable[pa.RecordBatch], rows_each: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows gathered into packs of ``rows_each``; vectors in the smallest type that holds them."""

    def pack(ids: np.ndarray, lengths: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        kind = np.result_type(np.min_scalar_type(vectors.min(initial=-1)), np.min_scalar_type(-vectors.max(initial=0) - 1))
        columns = {"longest": [lengths.max()], "ids": [ids.tobytes()], "vectors": [vectors.astype(kind).tobytes()], "width": pa.array([kind.itemsize], pa.int32())}
        return pa.RecordBatch.from_pydict(columns)

    ids, lengths, vectors = [], [], []
    for batch in batches:
        ids.append(batch["vec_id"].to_numpy())
        lengths.append(batch["length"].to_numpy())
        vectors.append(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, vectors[0].shape[1] if vectors else 0), np.int64))
        if sum(map(len, ids)) >= rows_each:
            joined = np.concatenate(ids), np.concatenate(lengths), np.concatenate([v for v in vectors if len(v)])
            whole = len(joined[0]) // rows_each * rows_each
            for i in range(0, whole, rows_each):
                yield pack(*(c[i : i + rows_each] for c in joined))
            ids, lengths, vectors = ([c[whole:]] for c in joined)
    if sum(map(len, ids)):
        yield pack(np.concatenate(ids), np.concatenate(lengths), np.concatenate([v for v in vectors if len(v)]))


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a pack, and one row of whole numbers for each."""
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], f"<i{row['width']}").reshape(len(ids), -1).astype(np.int64)


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _best(scores: np.ndarray, ids: np.ndarray, own: int, least: float, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of ``least`` or more, ties to the smaller id; rows with the query's id left out."""
    others = ids != own
    if k < others.sum():
        least = max(least, np.partition(scores[others], -k)[-k])
    near = np.flatnonzero(others & (scores >= least))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_bucket(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the bucket's rows that may be among the best ``k``; ``least`` is each query's score to reach."""
    lengths, sizes = lengths_of(vectors), lengths_of(queries)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least > 0, least / sizes, 0)  # the length that an answer in the query's direction needs
        cosines = np.where(needed > 0, needed / lengths[0], -1)
    if float(np.abs(vectors).max()) * float(np.abs(queries).max(initial=0)) * vectors.shape[1] < 2.0**53:
        vectors, queries = vectors.astype(float), queries.astype(float)  # which hold all sums exactly
    high = np.flatnonzero((cosines >= HIGH_COSINE) & (cosines <= 1 + SLACK))
    units = vectors / np.maximum(lengths, 1)[:, None] if len(high) else vectors
    for i in high.tolist():
        cosine, fits = min(cosines[i], 1), np.ones(len(ids), bool)
        for c in np.argsort(-np.abs(queries[i]))[:COORDINATES]:
            q = queries[i, c] / sizes[i]
            centre, reach = q * cosine, np.sqrt(max(1 - q * q, 0) * (1 - cosine * cosine)) + 1e-6
            fits &= (np.abs(units[:, c] - centre) <= reach) if abs(q) <= cosine else (units[:, c] - centre) * np.sign(q) >= -reach
        left = np.flatnonzero(fits)
        scores = (vectors[left] @ queries[i]).astype(np.int64)
        best = _best(scores, ids[left], own[i], least[i], k)
        yield i, ids[left][best], scores[best]
    low = np.flatnonzero(cosines < HIGH_COSINE)
    for at in range(0, len(low), 64):
        part = low[at : at + 64]
        long = int(np.searchsorted(-lengths, -needed[part].min() * (1 - SLACK), side="right"))
        for i, scores in zip(part.tolist(), (queries[part] @ vectors[:long].T).astype(np.int64), strict=True):
            best = _best(scores, ids[:long], own[i], least[i], k)
            yield i, ids[best], scores[best]


def _first_scores(batches: Iterable[pa.RecordBatch], longest: list[dict], buckets: list[tuple[int, float]], k: int) -> Iterator[pa.RecordBatch]:
    """Each pack with its best rows among the longest, the scores to reach, and the buckets that may hold better ones."""
    ids, vectors = (np.concatenate(c) for c in zip(*map(unpacked, longest), strict=True))
    for batch in batches:
        for row in batch.to_pylist():
            own, queries = unpacked(row)
            least, hits = np.full(len(own), -np.inf), []
            for i, best, scores in search_bucket(ids, vectors, own, queries, least.copy(), k):
                least[i] = scores[-1] if len(best) == k else -np.inf
                hits += [{"pack": row["pack"], "place": i, "query_id": own[i], "vec_id": b, "score": s} for b, s in zip(best.tolist(), scores.tolist(), strict=True)]
            sizes = lengths_of(queries)
            visits = [number for number, length in buckets if (least <= sizes * length * (1 + SLACK)).any()]
            yield pa.RecordBatch.from_pylist([row | {"least": least.tobytes(), "visits": visits, "hits": hits}], STARTED_ARROW)


def _searched(packs: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """The best rows of one bucket for each query of the packs."""
    found = [(np.zeros(0, np.int32),) * 5]
    for row in bucket.to_pylist():
        ids, vectors = unpacked(row)
        for pack in packs.to_pylist():
            own, queries = unpacked(pack)
            for i, best, scores in search_bucket(ids, vectors, own, queries, np.frombuffer(pack["least"]), k):
                found.append((np.full(len(best), pack["pack"]), np.full(len(best), i, np.int32), np.full(len(best), own[i]), best, scores))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table([pa.array(c, pa.int32() if name == "place" else pa.int64()) for c, name in zip(columns, FOUND_COLUMNS, strict=True)], FOUND_COLUMNS)


def largest_products(vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector_column: str = "vector", k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each row that satisfies the SQL condition ``is_query`` on ``vec_id``.

    Vectors hold whole numbers; the result is exact while sums fit 64 bits. Ties go to the smaller id.
    A vector shorter than the longest one counts as followed by zeros. Rows whose id or vector is NULL,
    or whose vector holds a NULL, take no part. A row is never its own answer, nor is one with the same
    id; repeated rows are otherwise rows of their own. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    width, asked = rows.agg(F.max(F.size("vector")), F.count_if(F.expr(is_query))).first()
    if not width or not asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector"), length.alias("length"))
    rows_each = max(BUCKET_VALUES // width, 1)
    dealt = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    buckets = materialize(dealt.mapInArrow(lambda b: _packed(b, rows_each), BUCKET).withColumn("bucket", F.monotonically_increasing_id()))
    # one small row for each bucket comes to the driver, and at most a bucket's worth of vectors
    summary = buckets.select("bucket", "longest", (F.length("ids") / 8).alias("n")).orderBy(F.desc("longest"), "bucket").collect()
    first = [r.bucket for i, r in enumerate(summary) if i == 0 or sum(s.n for s in summary[: i + 1]) <= rows_each]
    longest = [r.asDict() for r in buckets.where(F.col("bucket").isin(first)).select("ids", "vectors", "width").collect()]
    others = [(r.bucket, r.longest) for r in summary if r.bucket not in first]

    packs = rows.where(is_query).repartition(-(-asked // PACK)).mapInArrow(lambda b: _packed(b, PACK), BUCKET)
    packs = materialize(packs.select(F.monotonically_increasing_id().alias("pack"), "ids", "vectors", "width"))
    started = materialize(packs.mapInArrow(lambda b: _first_scores(b, longest, others, k), STARTED))
    shares = -(-asked // (PACK * SHARE))
    visiting = started.select("pack", "ids", "vectors", "width", "least", F.explode("visits").alias("bucket"), F.pmod(F.xxhash64("pack"), F.lit(shares)).cast("int").alias("share"))
    visited = buckets.where(~F.col("bucket").isin(first)).select("bucket", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "ids", "vectors", "width")
    found = visiting.groupBy("bucket", "share").cogroup(visited.groupBy("bucket", "share")).applyInArrow(lambda a, b: _searched(a, b, k), FOUND)
    found = started.select(F.inline("hits")).unionByName(found)
    rank = F.row_number().over(Window.partitionBy("pack", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest products of every twentieth embedding, in steps of 1/64; vectors with missing or non-finite components take no part."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return largest_products(table.where(sound).select("vec_id", steps.alias("vector")), "vec_id % 20 = 0")
