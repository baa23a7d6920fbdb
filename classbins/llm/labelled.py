"""A bounded sample of labelled documents to fit classifiers on, and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbins.execution import materialize

MAX_LABELLED = 10_000
FOLDS = 5


def held_out(id_column: str) -> Column:
    """True for the ids, about a fifth, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED, per_class: bool = False) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents outside the held-out fold, drawn by a hash of their id.

    With ``per_class``, half of the limit goes to each class. Ids with a NULL, other or
    contradictory label are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("high"))
    known = known.where("label = high").select("doc_id", "label")
    order = F.xxhash64("doc_id")
    if per_class:
        parts = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(limit // 2) for c in (0, 1)]
        drawn = parts[0].unionAll(parts[1])
    else:
        drawn = known.orderBy(order, "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(materialize(drawn)), "doc_id").select("doc_id", "text", "label")
