"""The trie of conversation beginnings: which first turns conversations share, and what sharing them saves.

Conversations are sorted by their turns, so those that begin alike stand side by side. Each slice of
the order keeps the number of turns that neighbours share in a sparse table of range minima. Every
prefix of every conversation then finds how far its members reach to the left and to the right by
binary search, on its own, and counts at its first member. Nodes that reach beyond a slice are few, as
they lie on the path of its first or last conversation; their parts are added up between slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small, materialize

ENDS_EACH = 256  # conversation ids in one row while the ends of a node are gathered
NO_ENDS = hashlib.sha256(b"").hexdigest()

PARTS = pa.schema(
    [("slice", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64())]
    + [("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
    + [("node", pa.string()), ("parent", pa.string()), ("ends", pa.list_(pa.string()))]
)
PARTS_SQL = """slice int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
ends_sha256 string, node string, parent string, ends array<string>"""


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of every 2^k consecutive values."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def range_minimum(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The minimum of values left to right, both included."""
    level = np.frexp((right - left + 1).astype(float))[1] - 1
    out = np.empty(len(left), table[0].dtype)
    for k in np.unique(level).tolist():
        at = level == k
        out[at] = np.minimum(table[k][left[at]], table[k][right[at] - (1 << k) + 1])
    return out


def extents(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that share ``depths`` turns with ``rows``; entry i of the table's base is what rows i - 1 and i share."""
    n = len(table[0])
    left, right = rows.copy(), rows.copy()
    for k in reversed(range(len(table))):
        step = 1 << k
        on = np.flatnonzero(right + step < n)
        right[on[table[k][right[on] + 1] >= depths[on]]] += step
        on = np.flatnonzero(left - step >= 0)
        left[on[table[k][left[on] - step + 1] >= depths[on]]] -= step
    return left, right


def shared_turns(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    turn = np.arange(len(marks)) - offsets[row]
    known = (row > 0) & (turn < sizes[row - 1])
    other = np.where(known, offsets[row - 1] + turn, 0)
    differs = ~known | (marks != marks[other]).any(1)
    shared = np.zeros(len(sizes), np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        shared[full] = np.minimum.reduceat(np.where(differs, turn, sizes[row]), offsets[full])
    return shared


def slice_nodes(ids: np.ndarray, offsets: np.ndarray, marks: np.ndarray, lengths: np.ndarray, before: int, after: int) -> dict[str, list | np.ndarray]:
    """The trie nodes of sorted conversations, each with what this slice adds to it.

    ``before`` and ``after`` are the turns shared with the conversations next to the slice, or -1 where
    there are none.
    """
    n, sizes = len(ids), np.diff(offsets)
    shared = shared_turns(marks, offsets)
    table, smallest = sparse_table(shared), sparse_table(ids)
    rows = np.r_[0, np.repeat(np.arange(n), sizes)]
    depths = np.r_[0, np.arange(len(marks)) - offsets[rows[1:]] + 1]
    left, right = extents(table, rows, depths)
    spans = ((left == 0) & (depths <= before)) | ((right == n - 1) & (depths <= after))
    least = range_minimum(smallest, left, right)

    at = np.flatnonzero(left == rows)  # every node once, at its first member
    above = np.where(depths[at] > 1, at - 1, 0)  # the same conversation's prefix with one turn less
    first, last, depth = left[at], right[at], depths[at]
    previous = np.r_[before, shared[1:]]
    begins = (depth > previous[first]) & (depth > 0)  # in this slice, not in an earlier one

    def between(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(keys, low, side="left"), np.searchsorted(keys, high, side="right")

    low, high = between(np.sort(depth[begins] * n + first[begins]), (depth + 1) * n + first, (depth + 1) * n + last)
    children = high - low
    ending = np.r_[0, np.cumsum(np.r_[shared[1:], after] < sizes)]  # a leaf's last member shares less than itself with the next one
    total = np.r_[0, np.cumsum(lengths)]
    text = total[offsets[last + 1]] - total[offsets[first]] - (last - first + 1) * (total[offsets[first] + np.maximum(depth - 1, 0)] - total[offsets[first]])
    wide = int(sizes.max(initial=0)) + 1
    order = np.flatnonzero(begins)[np.argsort(first[begins] * wide + depth[begins])]
    low, high = between(first[order] * wide + depth[order], first * wide + depth, last * wide + wide - 1)
    once = np.r_[0, np.cumsum(lengths[offsets[first[order]] + depth[order] - 1])]

    changes = np.flatnonzero(np.r_[True, (shared[1:] != sizes[1:]) | (sizes[1:] != sizes[:-1])])  # where another sequence starts
    copies = np.r_[changes, n][np.searchsorted(changes, first, side="right")]
    edge = {i: [hashlib.md5(marks[offsets[i] : offsets[i] + d].tobytes()).hexdigest() for d in range(int(sizes[i]) + 1)] for i in (0, n - 1)}

    def name(i: int) -> str | None:
        """A name for nodes that reach beyond the slice, the same in all slices."""
        return edge[0 if left[i] == 0 else n - 1][depths[i]] if spans[i] else None

    names = [name(i) for i in at.tolist()]
    ends, digests = [], []
    for node, a, b in zip(names, first.tolist(), np.where(sizes[first] == depth, copies, first).tolist(), strict=True):
        own = list(map(str, ids[a:b].tolist()))
        digests.append(hashlib.sha256(",".join(own).encode()).hexdigest() if node is None else None)
        ends.append([",".join(own[i : i + ENDS_EACH]) for i in range(0, len(own), ENDS_EACH)] if node else None)
    return {
        "conv_id": least[at], "depth": depth, "parent_conv_id": pa.array(least[above], mask=depth == 0), "n_convs": last - first + 1,
        "n_children": children, "n_leaves": ending[last + 1] - ending[first], "saved_tokens": text - (once[high] - once[low]),
        "ends_sha256": digests, "node": names, "parent": [name(i) if d else None for i, d in zip(above.tolist(), depth.tolist(), strict=True)], "ends": ends,
    }


def _slices(batches: Iterable[pa.RecordBatch], edges: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    rows = pa.Table.from_batches(table).combine_chunks()
    for number in rows["slice"].unique().to_pylist():
        part = rows.filter(pc.equal(rows["slice"], number))
        marks = part["marks"].combine_chunks()
        sizes = marks.value_lengths().to_numpy().astype(np.int64)
        hashes = np.frombuffer(b"".join(marks.flatten().to_pylist()), np.uint64).reshape(-1, 2)
        lengths = part["lengths"].combine_chunks().flatten().to_numpy().astype(np.int64)
        nodes = slice_nodes(part["conv_id"].to_numpy(), np.r_[0, np.cumsum(sizes)], hashes, lengths, *edges[number])
        nodes["slice"] = np.full(len(nodes["depth"]), number)
        yield from pa.table([pa.array(nodes[f.name], f.type) if not isinstance(nodes[f.name], pa.Array) else nodes[f.name] for f in PARTS], schema=PARTS).to_batches(10_000)


def _joined_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from rows sorted by node and place, which may run on from batch to batch."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                done += [(current, digest.hexdigest())] if current else []
                current, digest = node, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` is an array of (role, text); a NULL role or text counts as empty, and NULL turns as none.
    Columns: conv_id (the smallest member), depth (turns), parent_conv_id (NULL for the root), n_convs
    (members: conversations that begin so), n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (over the subtree, characters of each node's last text times its members less one) and
    ends_sha256 (of the ids of members that end here, ascending, joined by commas). Rows without an id
    take no part; rows with equal ids are conversations of their own. No conversations give no rows.
    """
    turns = F.coalesce(F.col(turns_column), F.array().cast(conversations.schema[turns_column].dataType))
    empty = F.lit("")

    def mark(turn):  # the role's length keeps role and text apart
        role = F.coalesce(turn["role"], empty)
        return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], empty)).cast("binary")))

    rows = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.transform(turns, mark).alias("marks"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], empty))).alias("lengths"),
    )
    dealt = materialize(rows).repartitionByRange("marks", "conv_id").sortWithinPartitions("marks", "conv_id")
    dealt = materialize(dealt.withColumn("slice", F.spark_partition_id()))
    # one row for each slice: the turns shared by its first conversation and the last one before it
    ends = dealt.groupBy("slice").agg(F.min("marks").alias("first"), F.max("marks").alias("last"))
    equal = F.zip_with("last", "following", lambda a, b: F.coalesce(a == b, F.lit(False)))
    apart = F.array_position(equal, False)
    ends = ends.withColumn("following", F.lead("first").over(Window.orderBy("slice")))
    ends = ends.select("slice", F.when(F.col("following").isNull(), -1).when(apart > 0, apart - 1).otherwise(F.size("last")).alias("after")).orderBy("slice").collect()
    edges = {r.slice: (before, r.after) for r, before in zip(ends, [-1, *(r.after for r in ends)])}

    parts = materialize(dealt.mapInArrow(lambda b: _slices(b, edges), PARTS_SQL))
    across = parts.where("node IS NOT NULL")
    pieces = across.select("node", "slice", F.posexplode("ends").alias("place", "ends"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "slice", "place").select("node", "ends").mapInArrow(_joined_digests, "node string, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = across.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = materialize(merged.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    columns = ["conv_id", "depth", "parent_conv_id", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = parts.where("node IS NULL").select(*columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    nodes = nodes.join(broadcast_if_small(parents), "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", "ends_sha256",
    )
