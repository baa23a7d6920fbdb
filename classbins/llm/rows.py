"""Keys for document rows, and spans gathered per row and joined back to the text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text, doc_key): the key depends on the row's content alone, so any rerun of a task gives it again.

    Repeated rows share a key; what is found for one then holds for all of them.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.withColumn("doc_key", F.xxhash64("doc_id", "text"))


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` with ``spans``: every (first, last) of (doc_key, first, last), packed as first * 2^32 + last."""
    packed = spans.groupBy("doc_key").agg(F.collect_set(F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")).alias("spans"))
    return rows.join(packed, "doc_key", "left")


def merged(packed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unions of packed spans; spans that touch become one."""
    if packed is None or len(packed) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = np.sort(np.asarray(packed, np.int64))
    starts, ends = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    heads = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return starts[heads], ends[np.r_[heads[1:] - 1, len(ends) - 1]]
