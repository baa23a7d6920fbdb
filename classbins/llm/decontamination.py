"""Finds and removes passages of test items in documents, with a generalised suffix automaton.

The automaton holds every run of words of the test items. A document's words stream through it,
and the length of the longest run that ends at each word tells which words lie in an item's
passage. Stretches whose neighbouring words never meet in any item are skipped beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.llm.words import ALNUM, LOWER, mixed, text_blocks, word_hashes, word_spans

WINDOW = 10
BLOCK_BYTES = 2 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, ALNUM)
        yield row, offsets, firsts, starts, ends, word_hashes(data, starts, ends)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * _PAIR + hashes[1:])


def _among(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted if len(sorted_values) else np.zeros(len(wanted), bool)


class PassageAutomaton:
    """Suffix automaton over the word hashes of all items, with the items that hold each passage."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.own: dict[int, set[str]] = {}
        self.holders: dict[int, frozenset[str]] = {}
        words, pairs, short = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
        for item, text in items:
            for _, _, _, _, _, hashes in _hashed(pa.array([text], pa.string())):
                words.append(hashes)
                pairs.append(_pairs(hashes))
                state = 0
                for word in hashes.tolist():
                    state = self._extend(state, word)
                    self.own.setdefault(state, set()).add(item)
                if 0 < len(hashes) < window:
                    short.append((item, hashes.tolist()))
        self.words, self.pairs = np.unique(np.concatenate(words)), np.unique(np.concatenate(pairs))
        self.children: dict[int, list[int]] = {}
        for state, link in enumerate(self.link):
            self.children.setdefault(link, []).append(state)
        self.short: dict[tuple[int, int], set[str]] = {}
        for item, hashes in short:
            state = 0
            for word in hashes:
                state = self.next[state][word]
            self.short.setdefault((state, len(hashes)), set()).add(item)
        self.short_lengths = sorted({n for _, n in self.short}, reverse=True)
        self.shortest = self.short_lengths[-1] if self.short else window

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter runs of ``known``, those that go on from ``last``."""
        state = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _items(self, state: int) -> frozenset[str]:
        if state not in self.holders:
            found, open_states = set(), [state]
            while open_states:
                at = open_states.pop()
                found |= self.own.get(at, set())
                open_states += self.children.get(at, [])
            self.holders[state] = frozenset(found)
        return self.holders[state]

    def matches(self, hashes: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """(first word, end, items) of every window that occurs in the run of words."""
        state = length = 0
        for at, word in enumerate(hashes):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            holder = state
            if length >= self.window:
                while self.length[self.link[holder]] >= self.window:
                    holder = self.link[holder]
                yield at + 1 - self.window, at + 1, self._items(holder)
            for n in self.short_lengths:
                if n <= length:
                    while self.length[self.link[holder]] >= n:
                        holder = self.link[holder]
                    if (holder, n) in self.short:
                        yield at + 1 - n, at + 1, self.short[holder, n]

    def promising(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches, each in one text, that are long enough and whose neighbours meet in items."""
        if len(hashes) == 0 or len(self.words) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = _among(self.words, hashes)
        joined = np.r_[False, known[1:] & known[:-1] & _among(self.pairs, _pairs(hashes))]
        joined[firsts[firsts < len(hashes)]] = False
        starts = np.flatnonzero(~joined)
        ends = np.r_[starts[1:], len(hashes)]
        good = known[starts] & (ends - starts >= self.shortest)
        return starts[good], ends[good]


def _scan(batches: Iterable[pa.RecordBatch], items: list[tuple[str, str | None]], window: int) -> Iterator[pa.RecordBatch]:
    automaton = PassageAutomaton(items, window)
    for batch in batches:
        n_words = np.zeros(batch.num_rows, np.int64)
        spans: list[list[int]] = [[] for _ in range(batch.num_rows)]
        hit = np.zeros(batch.num_rows, np.int64)
        held: list[set[str]] = [set(found) for found in batch["items"].to_pylist()]
        earlier = batch["spans"].to_pylist()
        for row, offsets, firsts, starts, ends, hashes in _hashed(batch["text"]):
            n_words[row : row + len(offsets) - 1] = np.diff(firsts)
            covered = np.zeros(len(hashes) + 1, np.int32)
            for a, b in zip(*(x.tolist() for x in automaton.promising(hashes, firsts)), strict=True):
                doc = row + int(np.searchsorted(firsts, a, side="right")) - 1
                for first, end, found in automaton.matches(hashes[a:b].tolist()):
                    covered[a + first] += 1
                    covered[a + end] -= 1
                    held[doc].update(found)
            marked = np.cumsum(covered)[:-1] > 0
            for doc in range(len(offsets) - 1):
                if earlier[row + doc]:
                    at = starts[firsts[doc] : firsts[doc + 1]] - offsets[doc]
                    for a, b in zip(earlier[row + doc][::2], earlier[row + doc][1::2], strict=True):
                        marked[firsts[doc] : firsts[doc + 1]] |= (at >= a) & (at < b)
            owner = np.searchsorted(firsts, np.flatnonzero(marked), side="right") - 1
            np.add.at(hit, row + owner, 1)
            opens = np.ones(len(marked) + 1, bool)
            opens[1:] = ~marked
            opens[firsts] = True
            heads = np.flatnonzero(marked & opens[:-1])
            tails = np.flatnonzero(marked & (opens[1:] | np.r_[~marked[1:], True][: len(marked)]))
            for a, b in zip(heads.tolist(), tails.tolist(), strict=True):
                doc = int(np.searchsorted(firsts, a, side="right")) - 1
                spans[row + doc] += [int(starts[a] - offsets[doc]), int(ends[b] - offsets[doc])]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["text"], pa.array(n_words), pa.array(hit), pa.array([sorted(found) for found in held], pa.list_(pa.string())), pa.array(spans, pa.list_(pa.int64()))],
            ["row", "text", "n_words", "n_hit", "items", "spans"],
        )


def find_passages(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per document: row (all its columns), text, n_words, n_hit, items and spans.

    Words are runs of ASCII letters (A-Z lowered), digits and all characters beyond ASCII. A word
    is hit if it lies in ``window`` consecutive words of an item, or in a whole item of fewer
    words. ``items`` are the ids, sorted as strings, of the items found; ``spans`` the byte places
    (start, end, start, end, ...) of the runs of hit words. NULL and empty texts have no words.

    Items are held in blocks of at most ``block_bytes`` of text (or one longer item), each with an
    automaton of its own through which all documents stream.
    """
    listed = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    n_blocks = 1 + (listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    schema = docs.select(row.alias("row"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    empty = [F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("spans")]
    found = schema.select("*", *empty)
    for block in range(n_blocks):
        part = [tuple(r) for r in listed.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).sort("item", "text").toLocalIterator()]
        found = found.mapInArrow(lambda b, part=part: _scan(b, part, window), found.schema)
    return found


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            if not spans:
                kept.append(text.as_py())
                continue
            data, edges = text.as_py().encode(), [0, *spans, None]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode())
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.string())], ["row", "kept"])


def decontaminate(docs: DataFrame, items: DataFrame, text_column: str = "text", max_coverage: float = 0.5, **options: object) -> DataFrame:
    """``docs`` without the passages of ``items``; a document with a larger share of hit words than ``max_coverage`` goes."""
    found = find_passages(docs, items, text_column, **options).where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    kept = found.select("row", "text", "spans")
    schema = kept.select("row", F.col("text").alias("kept")).schema
    return kept.mapInArrow(_without, schema).select(
        *[(F.col("kept") if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns]
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which items."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
