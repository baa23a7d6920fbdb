"""Groups near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Documents with equal shingle sets are one node. Its signature has 128 minima; bands of four
   bring nodes together that may be alike.
2. In every band bucket, nodes are compared with one leader instead of with each other, and links
   join nodes to components. The nodes of buckets that still hold several components are then
   paired by their rarest shingles, which every two sets alike enough have in common, so no link
   between components is lost.
3. A comparison reads the signatures in batches, and stops once the posterior probability that
   the similarity reaches the threshold falls below the chosen miss probability. Survivors are
   verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import materialize
from classbins.llm.components import components
from classbins.llm.rows import keyed
from classbins.llm.words import LOWER, SPACED, mixed, run_hashes, text_blocks, word_hashes, word_spans

SHINGLE = 5
PERCENT = 75
HASHES = 128
BAND = 4
BATCH = 32
MISS = 1e-6
SLICE = 500
_SEEDS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words, or of its whole words if fewer."""
    for _, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, SPACED)
        words = word_hashes(data, starts, ends)
        runs = run_hashes(words, SHINGLE)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            else:
                yield run_hashes(words[a:b], b - a, b - a) if b > a else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, in 32 bits."""
    short = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(lowest, (_SEEDS[:, None] * short[at : at + 512]).min(1), out=lowest)
    return lowest


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signatures = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            with np.errstate(over="ignore"):
                prints.append([int(shingles.sum().view(np.int64)), int(mixed(shingles).sum().view(np.int64))] if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_key", "doc_id", "n_shingles", "content", "signature"],
        )


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(batch.num_rows, -1, BAND)
            keys = np.full(signatures.shape[:2], np.arange(1, signatures.shape[1] + 1), np.uint64)
            for i in range(BAND):
                keys = mixed(keys ^ signatures[:, :, i])
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys.ravel().view(np.int64))], ["node", "band"])


@cache
def fewest_matches(percent: int, miss: float) -> tuple[int, ...]:
    """For each batch end, the fewest equal minima that keep a pair.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1)
    posterior; its upper tail at the threshold is a binomial sum.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _likely(leader: bytes, member: bytes, percent: int) -> bool:
    same = np.frombuffer(leader, np.uint32) == np.frombuffer(member, np.uint32)
    matches = 0
    for i, fewest in enumerate(fewest_matches(percent, MISS)):
        matches += int(np.count_nonzero(same[i * BATCH : (i + 1) * BATCH]))
        if matches < fewest:
            return False
    return True


def _similar(leader: np.ndarray, member: np.ndarray, percent: int) -> bool:
    if min(len(leader), len(member)) * 100 < percent * max(len(leader), len(member)):
        return False
    common = len(np.intersect1d(leader, member, assume_unique=True))
    return 100 * common >= percent * (len(leader) + len(member) - common)


def _against_leader(batches: Iterable[pa.RecordBatch], percent: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """Pairs that agree; a leader's own row comes before those of its members."""
    leader = content = None
    for batch in batches:
        found: list[tuple[int, int]] = []
        contents = shingle_sets(batch["content"]) if exact else batch["content"].to_pylist()
        for a, b, own in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), contents, strict=True):
            if b is None:
                leader, content = a, own
            elif leader == a and (_similar(content, own, percent) if exact else _likely(content, own, percent)):
                found.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _compared(pairs: DataFrame, contents: DataFrame, percent: int, exact: bool) -> DataFrame:
    """The pairs (a, b) whose contents agree. A leader's members are cut into slices, each with one copy of the leader."""
    leaders = pairs.groupBy("a").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    members = pairs.join(leaders, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("slices")).cast("int").alias("slice"))
    copies = leaders.select("a", F.lit(None).cast("long").alias("b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    wanted = members.select(F.col("b").alias("node"), "a", "b", "slice").unionAll(copies.select(F.col("a").alias("node"), "a", "b", "slice"))
    return (
        contents.join(wanted, "node")
        .select("a", "b", "slice", "content")
        .repartition("a", "slice")
        .sortWithinPartitions("a", "slice", F.col("b").asc_nulls_first())
        .mapInArrow(lambda rows: _against_leader(rows, percent, exact), "a long, b long")
    )


def _with_leader(buckets: DataFrame) -> DataFrame:
    """Each bucket's leader paired with its other nodes.

    The leader meets the most nodes over all its buckets: of many edited copies, the one most like the others.
    """
    met = buckets.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = buckets.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("leader"))
    pairs = buckets.join(leaders, "band").select(F.col("leader.node").alias("a"), F.col("node").alias("b"))
    return pairs.where("a != b").distinct()


def _whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in shingle_sets(batch["content"])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["node"], batch["component"], sets], ["node", "component", "shingles"])


def _by_rare_shingles(nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that may share ``percent`` of their union, and few others.

    Every set is put in one order, rarest shingles first. What two sets share starts at the first
    shingle they have in common, so its place in each set bounds how much that can be. A passage
    that many texts hold comes last in them and brings together only those that hold little else.
    """
    own = texts.join(nodes, "node").dropDuplicates(["node"])
    sets = materialize(own.select("node", "component", "content").mapInArrow(_whole_sets, "node long, component long, shingles array<long>"))
    each = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.join(each.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1"), "shingle")
    own_set = Window.partitionBy("node")
    single = F.col("size") - F.count("*").over(own_set)
    place = single + F.row_number().over(own_set.orderBy("n_sets", "shingle")) - 1
    early = shared.select("shingle", "node", "component", "size", (F.col("size") - place).alias("rest"))
    early = materialize(early.where(F.col("rest") * 100 >= F.col("size") * percent))
    # Of two components that meet in a shingle, one is not its most frequent one: only those rows look for partners.
    held = early.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    held = held.agg(F.max_by("component", "n").alias("main"), F.count("*").alias("n")).where("n > 1").select("shingle", "main")
    met = early.join(held, "shingle")
    others = met.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "rest")])
    once = "component < other_component or (component != other_component and other_component = main)"
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    pairs = met.where("component != main").join(others, "shingle").where(once).where(enough)
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: doc_key, doc_id, n_shingles, component_id and kept, which is true for one id of each group.

    Words are separated by ASCII white space, with A-Z lowered. Documents are linked if their sets
    of five-word shingles share at least ``percent`` of their union; a group is what links reach,
    and component_id its smallest id. NULL, empty and blank texts are linked with nothing. Rows
    with a NULL id have no group and are kept; rows with one id are one document in the groups,
    linked by any of their texts. Other columns are ignored.
    """
    rows = keyed(docs, id_column, text_column)
    signed = materialize(
        rows.select("doc_key", "doc_id", "text").mapInArrow(_signed, "doc_key long, doc_id long, n_shingles long, content array<long>, signature binary")
    )
    able = signed.where("doc_id is not null and n_shingles > 0")
    nodes = materialize(able.groupBy("n_shingles", "content").agg(F.min_by(F.struct("doc_key", "signature"), "doc_key").alias("one")).select("n_shingles", "content", "one.*"))
    copies = able.select("n_shingles", "content", F.col("doc_key").alias("a")).join(nodes, ["n_shingles", "content"]).select("a", F.col("doc_key").alias("b"))
    one_id = able.groupBy("doc_id").agg(F.min("doc_key").alias("a"), F.max("doc_key").alias("b"), F.count("*").alias("n")).where("a != b")
    one_id = able.join(one_id.select("doc_id", "a"), "doc_id").select("a", F.col("doc_key").alias("b"))
    found = copies.unionAll(one_id).where("a != b").distinct()
    bands = nodes.select(F.col("doc_key").alias("node"), "signature").mapInArrow(_bands, "node long, band long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(bands.join(shared, "band").select("band", "node", "n"))
    signatures = nodes.select(F.col("doc_key").alias("node"), F.col("signature").alias("content"))
    texts = rows.select(F.col("doc_key").alias("node"), F.col("text").cast("binary").alias("content"))

    def links(pairs: DataFrame) -> DataFrame:
        likely = materialize(_compared(materialize(pairs), signatures, percent, exact=False))
        return materialize(_compared(likely, texts, percent, exact=True))

    groups = components(found.unionAll(links(_with_leader(buckets))))
    placed = buckets.join(groups, "node", "left").select("band", "node", F.coalesce("component_id", "node").alias("component"))
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    left = materialize(placed.join(several, "band").select("node", "component").distinct())
    if not left.isEmpty():
        joined = groups.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
        groups = components(joined.unionAll(links(_by_rare_shingles(left, texts, percent))))
    grouped = signed.select("doc_key", "doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_key"), "doc_key", "left")
    grouped = grouped.withColumn("group", F.coalesce("component_id", "doc_key")).drop("component_id")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select(
        "doc_key", "doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("doc_key")
