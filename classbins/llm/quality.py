"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

Words and runs of punctuation are the tokens. A document is the unit vector of the square roots
of its unigram and bigram frequencies, so long texts weigh no more than short ones, and its score
is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.llm.labelled import MAX_LABELLED, held_out, training_rows
from classbins.llm.words import ALNUM, SPACED, mixed, text_blocks, word_hashes

BITS = 18
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
THRESHOLD = 0.3

_KIND = SPACED.astype(np.uint8)
_KIND[ALNUM] = 2
_KIND[0x41:0x5B] = 3  # upper-case words are told from others, as in "Word" = "W" + "ord"
_AGAIN = np.uint64(0x5BD1E995 << 32)  # any word said twice in a row


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, values) of each text; empty for a text without tokens."""
    for _, data, offsets in text_blocks(texts):
        kind = _KIND[data[:-8]]
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets] = True
        starts = np.flatnonzero(edge)
        starts, ends = starts[:-1], starts[1:]
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
        hashes = word_hashes(data, starts, ends)
        pairs = np.where(hashes[1:] == hashes[:-1], _AGAIN, mixed(hashes[:-1] * np.uint64(3) + hashes[1:]))
        firsts = np.searchsorted(starts, offsets)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            found = np.r_[hashes[a:b], pairs[a : max(b - 1, a)]] >> np.uint64(64 - BITS)
            index, count = np.unique(found, return_counts=True)
            yield index.astype(np.int32), np.sqrt(count / max(len(found), 1)).astype(np.float32)


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index, value = zip(*features(batch["text"]), strict=True) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))], ["doc_id", "label", "index", "value"]
        )


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        sums = [float(self.weights[index] @ value) for index, value in features(texts)]
        return 1 / (1 + np.exp(-(np.array(sums, float) + self.bias)))


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [
        (np.r_[index, 1 << BITS], np.r_[value, np.float32(1)], label)
        for batch in batches
        for index, value, label in zip(
            (x.values.to_numpy() for x in batch["index"]), (x.values.to_numpy() for x in batch["value"]), batch["label"].to_pylist(), strict=True
        )
    ]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        reached = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -reached / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            index, value, label = rows[i]
            w = weights(index)
            gradient = (1 / (1 + np.exp(-(w @ value))) - label) * value
            squared = gradient * gradient
            z[index] += gradient - (np.sqrt(n[index] + squared) - np.sqrt(n[index])) / ALPHA * w
            n[index] += squared
    learnt = weights(slice(None))
    used = np.flatnonzero(learnt)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(learnt[used])], ["index", "weight"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``limit`` labelled documents outside the held-out fold.

    Without any labelled row every score is 0.5.
    """
    vectors = training_rows(docs, labels, label, limit).mapInArrow(_vectors, "doc_id long, label int, index array<int>, value array<float>")
    learnt = vectors.repartition(1).sortWithinPartitions("doc_id", "index").mapInArrow(_learn, "index long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[learnt["index"].to_numpy(np.int64)] = learnt["weight"]
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """(row, score): all columns of each document, and its probability of good quality.

    NULL and empty texts get the score that the model gives to no words. Only the texts go to
    Python and only the scores come back, so other columns take no memory there.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(model.scores(part), pa.float64())

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(F.col(text_column)).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("row.doc_id", "score").select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
