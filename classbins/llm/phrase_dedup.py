"""Removes passages of many words that an earlier document already holds, with phrase automata.

1. Every passage of ``window`` words holds one sample phrase: the eight words with the lowest
   hash. Equal passages have equal samples, so phrases sampled from a single document only
   cannot lie in a recurring passage and are dropped.
2. The confirmed phrases of a shard of documents are compiled into one Aho-Corasick automaton,
   which streams over the shard's texts and locates every occurrence. A shard is a few megabytes
   of text, so automata stay small however many phrases recur in the corpus.
3. The passages around the occurrences meet by phrase, in order of document id. Those that an
   earlier document holds are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.llm.rows import keyed, merged, with_spans
from classbins.llm.words import SPACED, lowest_in_window, run_hashes, text_blocks, word_hashes, word_spans

WINDOW = 50
PHRASE = 8


def _sampled(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Hashes of all passages and phrases, the sampled phrase of each passage, each word's row, and which passages lie in one row."""
    starts, ends, firsts = word_spans(data, offsets, SPACED)
    hashes = word_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    passages, phrases = run_hashes(hashes, window), run_hashes(hashes, PHRASE)
    samples = lowest_in_window(phrases, window - PHRASE + 1)[: len(passages)]
    return passages, phrases, samples, owner, firsts, owner[: len(passages)] == owner[len(owner) - len(passages) :]


def _phrases(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids = batch["doc_key"].to_numpy(), batch["doc_id"]
        for row, data, offsets in text_blocks(batch["text"]):
            _, phrases, samples, owner, firsts, inside = _sampled(data, offsets, window)
            at = np.unique(samples[inside])
            docs = owner[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases[at].view(np.int64)), pa.array(keys[row + docs]), ids.take(pa.array(row + docs)), pa.array((at - firsts[docs]).astype(np.int32))],
                ["phrase", "doc_key", "doc_id", "place"],
            )


def _occurrences(texts: list[bytes], places: list[np.ndarray]) -> np.ndarray:
    """Word positions, counted over all texts, where any text's confirmed phrases occur in any of them."""
    automaton, split = ahocorasick.Automaton(), [text.split() for text in texts]
    for words, at in zip(split, places, strict=True):
        for p in at.tolist():
            automaton.add_word((b" %b " % b" ".join(words[p : p + PHRASE])).decode("latin-1"), 0)
    automaton.make_automaton()
    found, before = [np.zeros(0, np.int64)], 0
    for words in split:
        closes = np.cumsum([len(w) + 1 for w in words])  # place of the space behind each word
        ends = [end for end, _ in automaton.iter((b" %b " % b" ".join(words)).decode("latin-1"))]
        found.append(np.searchsorted(closes, np.array(ends, np.int64)) - PHRASE + 1 + before)
        before += len(words)
    return np.concatenate(found)


def _passages(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hashes of consecutive passages that share a located phrase, one row for each such run."""
    for batch in batches:
        keys, ids, places, texts = batch["doc_key"].to_numpy(), batch["doc_id"], batch["places"], batch["text"].cast(pa.large_binary())
        for row, data, offsets in text_blocks(batch["text"]):
            passages, phrases, samples, owner, firsts, inside = _sampled(data, offsets, window)
            rows = range(row, row + len(offsets) - 1)
            located = np.zeros(len(owner) + 1, bool)
            located[_occurrences([texts[i].as_py() for i in rows], [places[i].values.to_numpy() for i in rows])] = True
            inside &= located[samples]
            new = np.r_[True, (samples[1:] != samples[:-1]) | (owner[1 : len(samples)] != owner[: len(samples) - 1])][: len(samples)]
            at = np.flatnonzero(inside)
            if len(at) == 0:
                continue
            heads = np.flatnonzero(new[at])
            starts = at[heads]
            docs = owner[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(phrases[samples[starts]].view(np.int64)),
                    ids.take(pa.array(row + docs)),
                    pa.array(keys[row + docs]),
                    pa.array((starts - firsts[docs]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.r_[heads, len(at)].astype(np.int32)), pa.array(passages[at].view(np.int64))),
                ],
                ["phrase", "doc_id", "doc_key", "start", "passages"],
            )


def _held_earlier(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word spans of the passages that a smaller doc_id holds too; rows come by phrase, then doc_id.

    Between batches only the last phrase's distinct passages are kept, each with its first document.
    """
    last, seen, seen_in = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        phrases, ids, lists = batch["phrase"].to_numpy(), batch["doc_id"].to_numpy(), batch["passages"]
        sizes = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        carried = len(seen) if phrases[0] == last else 0
        hashes, docs = np.r_[seen[:carried], lists.flatten().to_numpy()], np.r_[seen_in[:carried], ids[row]]
        order = np.lexsort((docs, hashes))
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        first = np.empty(len(docs), np.int64)
        first[order] = docs[order][new][np.cumsum(new) - 1]
        gone = np.flatnonzero((first < docs)[carried:])
        at = batch["start"].to_numpy()[row[gone]].astype(np.int64) + place[gone]
        keys = batch["doc_key"].to_numpy()[row[gone]]
        head = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else np.zeros(0, np.int64)
        tail = np.r_[head[1:] - 1, len(at) - 1] if len(at) else head
        yield pa.RecordBatch.from_arrays([pa.array(keys[head]), pa.array(at[head]), pa.array(at[tail] + window)], ["doc_key", "first", "last"])
        own = np.r_[np.full(carried, phrases[-1] == last), phrases[row] == phrases[-1]]
        seen, at_first = np.unique(hashes[own], return_index=True)
        seen_in, last = first[own][at_first], phrases[-1]


def _cuts(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from the first to the last word of each run; the white space around a run is not part of it."""
    if len(starts) == 0:
        return starts, ends
    spans = np.array([word.span() for word in re.finditer(rb"\S+", text)], np.int64)
    return spans[starts, 0], spans[ends - 1, 1]


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_binary())
        counts, kept, firsts, lasts, cuts = [], [], [], [], []
        for i in range(batch.num_rows):
            text, spans = texts[i].as_py(), batch["spans"][i]
            words = text.split()
            starts, ends = merged(spans.values.to_numpy() if spans.is_valid else None)
            at, parts = 0, []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                parts += words[at:a]
                at = b
            counts.append(len(words))
            kept.append(b" ".join(parts + words[at:]))
            firsts.append(starts)
            lasts.append(ends)
            cuts.append(_cuts(text, starts, ends))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_key"],
                batch["doc_id"],
                pa.array(counts, pa.int64()),
                *[pa.array(places, pa.list_(pa.int64())) for places in (firsts, lasts, [c[0] for c in cuts], [c[1] for c in cuts])],
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            ["doc_key", "doc_id", "n_words", "starts", "ends", "byte_starts", "byte_ends", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row: doc_key, doc_id, n_words, starts and ends of the removed runs in words and in bytes, and kept, the remaining words.

    Words are separated by ASCII white space. A word is removed if ``window`` consecutive words
    around it also occur in a text with a smaller id; passages are judged on the input. NULL and
    empty texts have no words. Rows with a NULL id lose nothing and take nothing from others;
    rows with one id do not count as earlier than each other. Other columns are ignored.
    """
    if window < PHRASE:
        raise ValueError(f"window must be at least {PHRASE} words")
    rows = keyed(docs, id_column, text_column)
    able = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * window - 1)).dropDuplicates(["doc_key"])
    phrases = able.select("doc_key", "doc_id", "text").mapInArrow(lambda b: _phrases(b, window), "phrase long, doc_key long, doc_id long, place int")
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    places = phrases.join(recurring, "phrase").groupBy("doc_key").agg(F.collect_list("place").alias("places"))
    gone = (
        able.join(places, "doc_key")
        .select("doc_key", "doc_id", "text", "places")
        .mapInArrow(lambda b: _passages(b, window), "phrase long, doc_id long, doc_key long, start int, passages array<long>")
        .repartition("phrase")
        .sortWithinPartitions("phrase", "doc_id")
        .mapInArrow(lambda b: _held_earlier(b, window), "doc_key long, first long, last long")
    )
    return with_spans(rows, gone).select("doc_key", "doc_id", "text", "spans").mapInArrow(
        _kept, "doc_key long, doc_id long, n_words long, starts array<long>, ends array<long>, byte_starts array<long>, byte_ends array<long>, kept string"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
