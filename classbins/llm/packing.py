"""Packs tokenised documents into as few sequences of fixed length as it can, by bin completion.

Pieces are dealt over groups of many thousands, and each group is packed by itself, which costs at
most about one sequence a group. Within a group only the number of pieces of each length matters:
the largest piece left is completed with an undominated filling, and a filling is used as often as
the counts allow. Branch and bound looks for fewer sequences than the incumbent has, and stops
once the total length shows that there are none.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.llm.token_ids import default_tokenizer, encoded

SEQUENCE = 2048
END_ID = 0
FILLING_STEPS = 400
SEARCH_STEPS = 4000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Filling = tuple[int, ...]


def _cut(batches: Iterable[pa.RecordBatch], tokenizer: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, ...]] = []
        for doc, ids in zip(batch["doc_id"].to_pylist(), encoded(batch["text"], tokenizer, end_id), strict=True):
            edges = [0, *range((len(ids) - 1) % size + 1, len(ids), size), len(ids)]
            out += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
        if out:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def fillings(lengths: list[int], counts: Counter, room: int, steps: int = FILLING_STEPS) -> list[Filling]:
    """Undominated ways to fill ``room`` from ``lengths`` (ascending), the least waste first.

    The first way tried takes the largest piece that fits, again and again. A filling with room
    for another piece is dominated by the one that holds it, and is never listed.
    """
    found: list[tuple[int, Filling]] = []
    stack: list[tuple[int, int, Filling]] = [(room, len(lengths), ())]
    while stack and steps:
        steps -= 1
        left, top, chosen = stack.pop()
        at = min(bisect_right(lengths, left), top) - 1
        while at >= 0 and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at -= 1
        if at < 0:
            found.append((left, chosen))
            if left == 0:
                break
            continue
        if at > 0 and left - lengths[at]:
            stack.append((left, at, chosen))  # without this length
        stack.append((left - lengths[at], at + 1, (*chosen, lengths[at])))
    return [way for _, way in sorted(found, key=lambda f: f[0])[:3]] or [()]


def completed(lengths: np.ndarray, size: int, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """(lengths in one sequence, number of such sequences) that hold every piece once."""
    counts = Counter(lengths.tolist())
    total = int(lengths.sum())
    lowest = -(-total // size)
    best: list[tuple[Filling, int]] | None = None
    fewest = len(lengths) + 1
    plan: list[tuple[Filling, int]] = []
    branches: list[tuple[int, int, list[Filling]]] = []  # sequences and waste so far, other ways to go on
    used = waste = 0
    while True:
        left = sorted(counts)
        if not left and used < fewest:
            best, fewest = list(plan), used
        steps -= 1
        if left and not (best and waste > (fewest - 1) * size - total):
            largest = left[-1]
            counts[largest] -= 1
            ways = fillings(left, counts, size - largest)
            counts[largest] += 1
            ways = [(largest, *way) for way in ways]
        elif fewest == lowest or (best and steps <= 0):
            return best or []
        else:
            ways = []
            while branches and not ways:  # back to the latest choice with another way
                used, waste, ways = branches.pop()
                filling, times = plan.pop()
                for length in filling:
                    counts[length] += times
            if not ways:
                return best or []
        branches.append((used, waste, ways[1:]))
        need = Counter(ways[0])
        times = min(counts[length] // n for length, n in need.items())
        for length, n in need.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        plan.append((ways[0], times))
        used, waste = used + times, waste + times * (size - sum(ways[0]))


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    lengths = rows["length"].to_numpy()
    order = np.argsort(lengths, kind="stable")
    heads = dict(zip(*(a.tolist() for a in np.unique(lengths[order], return_index=True)), strict=True))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = TaskContext.get().partitionId() << 40
    for filling, times in completed(lengths, size):
        at = 0
        for length in filling:
            taken = order[heads[length] : heads[length] + times]
            sequence[taken], offset[taken] = np.arange(number, number + times), at
            heads[length] += times
            at += length
        number += times
    rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    yield from rows.to_batches(max_chunksize=50_000)


def pack(
    docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE, end_id: int = END_ID
) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, and its sequence_id and offset there.

    A document longer than ``size`` tokens is cut into pieces of ``size``, the first of which may be
    shorter. NULL and empty texts hold the end id alone. Rows with NULL or repeated ids are packed
    like others; other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = rows.mapInArrow(lambda b: _cut(b, tokenizer, size, end_id), PIECES)
    return (
        pieces.repartition("doc_id", "piece")
        .sortWithinPartitions("doc_id", "piece", "ids_crc32")
        .mapInArrow(lambda b: _pack(b, size), PIECES + ", sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
