"""Removes every byte that lies in a long string occurring more than once, by sorting sampled suffixes.

1. Every ``window`` bytes of text hold one anchor: the 32-byte gram with the lowest hash. Equal
   windows have equal anchors, so only suffixes that start at anchors are sorted, about one in
   85 positions. Consecutive windows with one anchor form a segment.
2. Segments are brought together by their anchor. Segments with equal content repeat as a whole.
   One of each content goes on if its anchor has other contents too; all other text stays put.
3. These suffixes are range-partitioned by their leading bytes with splitters that Spark samples.
   Every bucket is sorted by multikey quicksort, eight bytes a key, to both sides of the anchor.
   Common prefixes of neighbours then tell which windows are equal.
   A gram's suffixes never straddle two buckets, as the gram is the range key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import materialize
from classbins.llm.rows import keyed, merged, with_spans
from classbins.llm.words import lowest_in_window, mixed, text_blocks

WINDOW = 200
GRAM = 32
BUCKET_ROWS = 20_000


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = max(len(data) - 8 - GRAM + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        hashes = mixed(hashes ^ eight[at : at + n])
    return hashes


def _segments(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["doc_key"].to_numpy()
        for row, data, offsets in text_blocks(batch["text"]):
            n = len(data) - 8 - window + 1
            if n <= 0:
                continue
            hashes = _gram_hashes(data)
            anchors = lowest_in_window(hashes, window - GRAM + 1)[:n]
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            inside = owner[:n] == owner[window - 1 :]
            new = np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:n] != owner[: n - 1])]
            starts = np.flatnonzero(new & inside)
            if len(starts) == 0:
                continue
            # a row's windows end before the next row starts, so its last segment ends with its last window
            closes = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside) + 1
            view = memoryview(data)
            tail = window - 1
            digests = [xxhash.xxh3_64_intdigest(view[a : b + tail]) for a, b in zip(starts.tolist(), closes.tolist(), strict=True)]
            docs = owner[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[anchors[starts]].view(np.int64)),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(keys[row + docs]),
                    pa.array((starts - offsets[docs]).astype(np.int32)),
                    pa.array((closes - starts).astype(np.int32)),
                    pa.array((anchors[starts] - starts).astype(np.int32)),
                ],
                ["gram", "content", "doc_key", "start", "n", "anchor"],
            )


def _cut_out(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The text of the segments to compare; whole: its repeats are known already."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        out: list[tuple] = []
        for i, marks in enumerate(batch["marks"].to_pylist()):
            text, key = memoryview(texts[i].as_buffer()), batch["doc_key"][i].as_py()
            for m in marks:
                part = bytes(text[m["start"] : m["start"] + m["n"] + window - 1])
                out.append((part[m["anchor"] : m["anchor"] + GRAM], part, m["anchor"], m["whole"], key, m["start"]))
        if out:
            lead, part, anchor, whole, key, start = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead, pa.binary()), pa.array(part, pa.binary()), pa.array(anchor, pa.int32()), pa.array(whole), pa.array(key, pa.int64()), pa.array(start, pa.int32())],
                ["lead", "part", "anchor", "whole", "doc_key", "start"],
            )


def multikey_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte rows, and the common prefix of each with the one before it in that order.

    Multikey quicksort with keys of eight bytes: only rows that tie on all earlier keys are
    sorted by the next.
    """
    n, width = strings.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = strings
    words = words.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    ties = np.r_[False, words[order[1:], 0] == words[order[:-1], 0]]
    for level in range(1, words.shape[1]):
        tied = np.flatnonzero(ties | np.r_[ties[1:], False])
        if len(tied) == 0:
            break
        group = np.cumsum(~ties[tied])
        key = words[order[tied], level]
        by = np.lexsort((key, group))
        order[tied] = order[tied][by]
        key = key[by]
        ties[tied[1:]] &= key[1:] == key[:-1]
    common = np.zeros(n, np.int64)
    for at in range(1, n, 4096):
        same = strings[order[at : at + 4096]] == strings[order[at - 1 : at - 1 + len(order[at : at + 4096])]]
        common[at : at + 4096] = np.where(same.all(1), width, same.argmin(1))
    return order, common


def repeated_windows(parts: list[bytes], anchors: np.ndarray, window: int) -> np.ndarray:
    """Matrix (segment, offset of the anchor in the window): True if the window occurs in another segment.

    A window equals another if the bytes before the anchor and those from the anchor on agree.
    Both are read off the sorted suffixes: rows with no shorter common prefix between them.
    """
    n, reach = len(parts), window - GRAM
    right, left = np.zeros((n, window), np.uint8), np.zeros((n, max(reach, 1)), np.uint8)
    counts = np.empty(n, np.int64)
    for i, part in enumerate(parts):
        data, a = np.frombuffer(part, np.uint8), anchors[i]
        ahead, back = data[a : a + window], data[max(a - reach, 0) : a][::-1]
        right[i, : len(ahead)], left[i, : len(back)] = ahead, back
        counts[i] = len(part) - window + 1
    (right_order, right_common), (left_order, left_common) = multikey_order(right), multikey_order(left)
    found = np.zeros((n, reach + 1), bool)
    after, before = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(reach + 1):
        rows = np.flatnonzero((anchors >= offset) & (anchors - offset < counts))
        if len(rows) < 2:
            continue
        after[right_order] = np.cumsum(right_common < window - offset)
        before[left_order] = np.cumsum(left_common < offset)
        both = after[rows] * (n + 1) + before[rows]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        found[rows[order], offset] = np.r_[same, False] | np.r_[False, same]
    return found


def _compare(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the bucket's segments, a run of whole grams at a time."""
    held: list[pa.Table] = []

    def judged(rows: pa.Table) -> pa.RecordBatch:
        anchors = rows["anchor"].to_numpy().astype(np.int64)
        found = repeated_windows(rows["part"].to_pylist(), anchors, window)
        found[rows["whole"].to_numpy(zero_copy_only=False)] = False
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        base = rows["start"].to_numpy().astype(np.int64)[row] + anchors[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_key"].to_numpy()[row]), pa.array(base - high + 1), pa.array(base - low + window)], ["doc_key", "first", "last"]
        )

    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < BUCKET_ROWS:
            continue
        rows = pa.concat_tables(held)
        leads = rows["lead"].to_pylist()
        cut = len(leads)
        while cut and leads[cut - 1] == leads[-1]:
            cut -= 1
        if cut:
            yield judged(rows.slice(0, cut))
        held = [rows.slice(cut)]
    if held:
        yield judged(pa.concat_tables(held))


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_binary())
        kept, firsts, lasts = [], [], []
        for i in range(batch.num_rows):
            text, spans = texts[i].as_buffer(), batch["spans"][i]
            starts, ends = merged(spans.values.to_numpy() if spans.is_valid else None)
            at, parts = 0, []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                parts.append(text[at:a])
                at = b
            kept.append(b"".join([*parts, text[at:]]))
            firsts.append(starts)
            lasts.append(ends)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(texts[i].as_buffer()) for i in range(batch.num_rows)], pa.int64()), pa.array(firsts, pa.list_(pa.int64())), pa.array(lasts, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "starts", "ends", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row: doc_id, n_bytes, starts and ends of the removed runs, and kept, the remaining bytes.

    A byte is removed if a string of ``window`` bytes covering it also starts anywhere else, in the
    same text or another; all strings are judged on the input. NULL and empty texts have no
    bytes; rows with NULL or repeated ids are texts of their own, and repeated rows repeat each
    other. Other columns are ignored.
    """
    if window <= GRAM:
        raise ValueError(f"window must be longer than {GRAM} bytes")
    rows = keyed(docs, id_column, text_column)
    long = F.octet_length("text") >= window
    segments = rows.where(long).select("doc_key", "text").mapInArrow(lambda b: _segments(b, window), "gram long, content long, doc_key long, start int, n int, anchor int")
    by_content = Window.partitionBy("gram").orderBy("content")
    every = by_content.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = F.lag("content").over(by_content), F.lead("content").over(by_content)
    marked = segments.select(
        "*",
        (F.coalesce(before == F.col("content"), F.lit(False)) | F.coalesce(after == F.col("content"), F.lit(False))).alias("whole"),
        F.coalesce(before != F.col("content"), F.lit(True)).alias("one"),
        (F.min("content").over(every) != F.max("content").over(every)).alias("others"),
    ).where("whole or (one and others)")
    gathered = marked.groupBy("doc_key").agg(
        F.collect_list(F.when(F.col("one") & F.col("others"), F.struct("start", "n", "anchor", "whole"))).alias("marks"),
        F.collect_set(F.when(F.col("whole"), F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("n") + (window - 1))).alias("spans"),
    )
    gathered = materialize(gathered)  # each of the two uses below would cut and shuffle all segments anew
    compared = (
        rows.dropDuplicates(["doc_key"]).join(gathered.where(F.size("marks") > 0).select("doc_key", "marks"), "doc_key")
        .select("doc_key", "text", "marks")
        .mapInArrow(lambda b: _cut_out(b, window), "lead binary, part binary, anchor int, whole boolean, doc_key long, start int")
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(lambda b: _compare(b, window), "doc_key long, first long, last long")
    )
    whole = gathered.select("doc_key", F.explode("spans").alias("span")).select("doc_key", F.shiftright("span", 32).alias("first"), F.expr("span & 4294967295").alias("last"))
    return with_spans(rows, whole.unionAll(compared)).select("doc_id", "text", "spans").mapInArrow(_kept, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
