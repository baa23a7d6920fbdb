"""Toxicity by compression distance, with one zstandard dictionary each for toxic and ordinary text.

The dictionaries hold the words that tell toxic from ordinary text, and the words common in
ordinary text. Every word of a document is a window, compressed with both. The window speaks for
toxicity if the toxic dictionary saves enough of its bytes; what share, and what the number of such
windows says about a document, is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.llm.labelled import MAX_LABELLED, held_out, training_rows
from classbins.llm.words import ALNUM, LOWER, text_blocks, word_hashes, word_spans

ORDINARY_WORDS = 500
LEAST_CONTEXTS = 5
LEAST_RATIO = 8
LEAST_EVIDENCE = 15  # log-likelihood ratio of a telling word; chance alone exceeds it once in 10,000 words
MOST_GAIN = 10  # gains are in tenths of a window
PADDING = bytes(128)  # zstandard stores inputs of a few bytes as they are
MOST_WINDOWS = 5
THRESHOLD = 0.5
_UPPER, _LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _compressor(words: tuple[str, ...]) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(f" {' '.join(words)} ".encode().rjust(64, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(9, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


@dataclass(frozen=True)
class ToxicityModel:
    """Words of both dictionaries, the tenths of its bytes a window must save, and the score by number of such windows."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    gain: int = 1
    by_windows: tuple[float, ...] = (0.0,) * (MOST_WINDOWS + 1)

    def gains(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, the number of windows by tenths of their bytes saved with the toxic dictionary (0 to MOST_GAIN)."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        known: dict[int, int] = {}
        for _, data, offsets in text_blocks(texts):
            data = LOWER[data]
            starts, ends, firsts = word_spans(data, offsets, ALNUM)
            distinct, at, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            saved = np.zeros(len(distinct), np.int64)
            if len(known) > 1_000_000:
                known.clear()
            for i, (key, a, b) in enumerate(zip(distinct.tolist(), starts[at].tolist(), ends[at].tolist(), strict=True)):
                if key not in known:
                    window = PADDING + b" %b " % data[a:b].tobytes()
                    bytes_saved = len(ordinary.compress(window)) - len(toxic.compress(window))
                    known[key] = bytes_saved * MOST_GAIN // (b - a + 2)
                saved[i] = known[key]
            saved = np.clip(saved, 0, MOST_GAIN)[which]
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                yield np.bincount(saved[a:b], minlength=MOST_GAIN + 1)

    def scores(self, texts: pa.Array) -> list[float]:
        """The probability of toxicity for each text."""
        return [self.by_windows[min(int(found[self.gain :].sum()), MOST_WINDOWS)] for found in self.gains(texts)]


def _dictionaries(rows: DataFrame) -> ToxicityModel:
    """A word counts by its documents or its contexts (next words), whichever are fewer, so neither copies nor one repetitive text weigh much.

    Telling words are those whose uses are too one-sided for chance. How many toxic documents lack
    a word does not matter, so the words of a rare language or subject are found too.
    """
    words = F.split(F.translate("text", _UPPER, _LOWERED), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    pairs = rows.select("doc_id", "label", F.explode(F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))).alias("pair"))
    pairs = pairs.select("doc_id", "label", "pair.word", F.coalesce("pair.next", F.lit("")).alias("next")).where("word != ''").distinct()
    uses = [F.least(*[F.count_distinct(F.when(F.col("label") == c, F.col(x))) for x in ("doc_id", "next")]) for c in (1, 0)]
    counts = pairs.groupBy("word").agg(uses[0].alias("toxic"), uses[1].alias("ordinary"))
    size = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    ratio = (F.col("toxic") / max(size[0] or 0, 1)) / ((F.col("ordinary") + 0.5) / max(size[1] or 0, 1))
    share = max(size[0] or 0, 1) / max((size[0] or 0) + (size[1] or 0), 1)
    n = F.col("toxic") + F.col("ordinary")
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * p))).otherwise(0.0) for c, p in (("toxic", share), ("ordinary", max(1 - share, 1e-9)))]
    one_sided = (ratio >= LEAST_RATIO) & (2 * (parts[0] + parts[1]) >= LEAST_EVIDENCE)
    telling = counts.where((F.col("toxic") >= LEAST_CONTEXTS) & one_sided).orderBy(F.desc("toxic"), "word")
    common = counts.where(ratio < LEAST_RATIO).orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS)
    # the end of a dictionary is the cheapest to refer to
    return ToxicityModel(tuple(r.word for r in reversed(telling.collect())), tuple(r.word for r in reversed(common.collect())))


def _gains(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array([g.tolist() for g in model.gains(batch["text"])], pa.list_(pa.int64()))], ["label", "gains"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents outside the held-out fold, half of them toxic if there are enough.

    The share of its bytes that a window must save is the one that best tells the classes apart. Without toxic
    rows every score is 0.
    """
    rows = training_rows(docs, labels, label, limit, per_class=True)
    model = _dictionaries(rows)
    found = rows.select("label", "text").mapInArrow(lambda b: _gains(b, model), "label int, gains array<long>").toPandas()
    toxic = found["label"].to_numpy() == 1
    if not toxic.any() or not model.toxic:
        return model
    gains = np.stack(found["gains"].to_numpy())
    windows = np.minimum(gains[:, ::-1].cumsum(1)[:, ::-1], MOST_WINDOWS)  # column g: windows that save g tenths or more
    rates = [
        [(np.mean(windows[toxic, g] == n) * 100 + 0.5) / (np.mean(windows[toxic, g] == n) * 100 + np.mean(windows[~toxic, g] == n) * 100 + 1) for n in range(MOST_WINDOWS + 1)]
        for g in range(1, MOST_GAIN + 1)
    ]
    right = [np.mean(np.array(r)[windows[toxic, g]] >= THRESHOLD) + np.mean(np.array(r)[windows[~toxic, g]] < THRESHOLD) for g, r in enumerate(rates, 1)]
    best = int(np.argmax(right))
    return ToxicityModel(model.toxic, model.ordinary, best + 1, tuple(np.maximum.accumulate(rates[best]).tolist()))


def _scored(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(model.scores(batch["text"]), pa.float64())], ["row", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """(row, score): all columns of each document, and its probability of being toxic.

    NULL and empty texts have no window and get the score of documents without a toxic one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    schema = docs.select(row, F.lit(0.0).alias("score")).schema
    return docs.select(row, F.col(text_column).alias("text")).mapInArrow(lambda b: _scored(b, model), schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("row.doc_id", "score").select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
