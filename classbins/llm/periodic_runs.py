"""Find stretches of text that repeat one phrase over and over, and collapse each to its first phrase.

Each text gets a dictionary of basic factors: a name for every stretch of 1, 2, 4, 8 ... words, equal
stretches sharing a name. Where a stretch occurs again no further on than its own length, the distance
is the period of a repetition. Places that propose the same period in a row form a progression; each
is extended to the longest stretch with that period, and what several lengths propose counts once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbins.llm.words import SPACED, mixed, run_hashes, text_blocks, word_hashes, word_spans

SHORTEST = 24
REPEATS = 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def runs_of(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Rows (start, length, period) of every run of a word sequence, by start, then period.

    A run has at least ``shortest`` words and ``repeats`` (3 or more) times its smallest period, and
    cannot grow to either side. ``words`` holds one number for each word, equal for equal words.
    """
    n, width = len(words), 1
    least = 1 << max(shortest // 2, 1).bit_length() - 1  # every run repeats a factor of this many words
    names = np.unique(words, return_inverse=True)[1]
    proposed = []
    while True:
        if width >= least:
            order = np.argsort(names, kind="stable")
            again = names[order[1:]] == names[order[:-1]]
            if not again.any():
                break  # no longer factor occurs twice
            gaps = np.diff(order)
            near = again & (gaps <= width)
            at = np.zeros(len(names), np.int64)  # the period that each place proposes
            at[order[:-1][near]] = gaps[near]
            heads = np.flatnonzero((at > 0) & (at != np.r_[0, at[:-1]]))
            proposed.append(np.stack([heads, at[heads]], 1))
        if repeats * (width + 1) > n and width >= least or 2 * width > n:
            break
        names = np.unique(names[:-width] * (n + 1) + names[width:], return_inverse=True)[1]
        width *= 2
    found = []
    places = np.unique(np.concatenate(proposed), axis=0) if proposed else np.zeros((0, 2), np.int64)
    for period in np.unique(places[:, 1]):
        breaks = np.r_[-1, np.flatnonzero(words[:-period] != words[period:]), n - period]
        after = np.unique(np.searchsorted(breaks, places[places[:, 1] == period, 0]))
        starts = breaks[after - 1] + 1
        lengths = breaks[after] + period - starts
        long = lengths >= max(shortest, repeats * period)
        found.append(np.stack([starts[long], lengths[long], np.full(long.sum(), period)], 1))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(hashes: np.ndarray, firsts: np.ndarray, width: int) -> np.ndarray:
    """The rows in which some ``width`` consecutive words occur twice; all others have no run."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    factors = run_hashes(hashes, width)
    if len(factors) == 0:
        return np.zeros(0, np.int64)
    inside = row[: len(factors)] == row[width - 1 :]
    own, rows = mixed(factors + row[: len(factors)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[inside], row[: len(factors)][inside]
    order = np.argsort(own)
    return np.unique(rows[order[1:]][own[order[1:]] == own[order[:-1]]])


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[kept]
    starts, ends = starts[kept], ends[kept]
    last = np.r_[row[1:] != row[:-1], True][: len(row)]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + ~last] -= 1  # a word and the white space byte after it, unless it is the row's last
    text = data.copy()
    text[ends[~last]] = 0x20
    sizes = np.bincount(row, weights=ends - starts + ~last, minlength=len(firsts) - 1).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text[np.cumsum(edges[:-1]) > 0])).cast(pa.string())


def _described(batches: Iterable[pa.RecordBatch], shortest: int, repeats: int) -> Iterator[pa.RecordBatch]:
    width = 1 << max(shortest // 2, 1).bit_length() - 1
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            starts, ends, firsts = word_spans(data, offsets, SPACED)
            hashes = word_hashes(data, starts, ends)
            runs: list[list[dict]] = [[] for _ in offsets[1:]]
            kept = np.ones(len(starts), bool)
            for i in _repeating(hashes, firsts, width).tolist():
                found = runs_of(hashes[firsts[i] : firsts[i + 1]], shortest, repeats)
                runs[i] = [dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()]
                for start, length, period in found.tolist():
                    kept[firsts[i] + start + period : firsts[i] + start + length] = False
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][row : row + len(runs)], pa.array(np.diff(firsts)), pa.array(runs, kind), _collapsed(data, starts, ends, firsts, kept)],
                ["doc_id", "n_words", "runs", "text"],
            )


def collapse_repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """(doc_id, n_words, runs, text): the periodic runs of every text, and the text with each run cut to its first period.

    Words are separated by spaces, tabs and line breaks, and numbered from 0. A run is a stretch of at
    least ``shortest`` words and ``repeats`` periods that repeats with its smallest period and cannot
    be extended. A word goes if any run holds it after that run's first period; the others are joined
    by one space. A NULL or blank text has no words, no runs and an empty text. Repeated rows are
    treated alike, and other columns are not read.
    """
    if repeats < 3 or shortest < 2:
        raise ValueError("a run needs at least 3 periods and 2 words")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, runs {RUNS}, text string"
    return rows.mapInArrow(lambda batches: _described(batches, shortest, repeats), schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) of collapsed texts.

    The single run shown is the one with the most periods; of equal ones the first, then the shortest period.
    """

    def ahead(a, b):  # compared as whole numbers: length / period is not exact
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(b.isNull() | (more > 0), a).otherwise(b)

    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = collapsed.withColumn("top", F.aggregate("runs", nothing, lambda best, run: ahead(run, best)))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
