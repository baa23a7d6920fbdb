"""Value-by-class counts, the input of the fit.

Counts are kept as one row per (keys..., value, label): a single hash
aggregation with map-side partial aggregation, whatever the number of classes.
The fit never looks at raw rows again, and a hot key is pre-combined in every
task before the shuffle. For reports, the rows of a value are gathered into a
``counts`` array with one slot per class, slot ``i`` counting the ``i``-th
smallest label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small
from classbins.functions.scores import n_present
from classbins.operators.pairs import unpivot_sparse


def class_counts(pairs: DataFrame, keys: Sequence[str] = (), *, value: str = "value", label: str = "label") -> DataFrame:
    """Rows per value and class: ``(keys..., value, label, n)``; ``pairs`` holds no NULL values or labels."""
    return pairs.groupBy(*keys, F.col(value).alias("value"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """Distinct non-NULL labels with a dense index from 0 in ascending order.

    Labels are reduced to distinct ones in every task before they are
    numbered, so the one sort sees each class once.
    """
    labels = df.where(F.col(label).isNotNull()).select(F.col(label).alias("label")).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_index"))


def class_labels(df: DataFrame, label: str = "label") -> list:
    """The distinct non-NULL labels in ascending order, for tables with one slot or column per class."""
    return [r.label for r in label_index(df, label).orderBy("label_index").collect()]


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, NULL labels included as their own group."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def count_arrays(counts: DataFrame, keys: Sequence[str], labels: Sequence) -> DataFrame:
    """``(keys..., value, counts)`` from ``(keys..., value, label, n)``: one slot per label, 0 where a value lacks it."""
    spark = counts.sparkSession
    schema = f"label {counts.schema['label'].dataType.simpleString()}, slot int"
    slots = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], schema)
    present = F.sort_array(F.collect_list(F.struct("slot", "n")))
    rows = counts.join(broadcast_if_small(slots), "label").groupBy(*keys, "value").agg(present.alias("present"))

    def with_gap(entry, i):  # the empty slots since the last class that occurs, then its count
        last = F.when(i > 0, F.get(F.col("present"), i - 1)["slot"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(0).cast("long"), entry["slot"] - last - 1), F.array(entry["n"].cast("long")))

    rest = F.array_repeat(F.lit(0).cast("long"), F.lit(len(labels) - 1) - F.element_at("present", -1)["slot"])
    return rows.select(*keys, "value", F.concat(F.flatten(F.transform("present", with_gap)), rest).alias("counts"))


def frequency_table(pairs: DataFrame, keys: Sequence[str] = (), labels: Sequence | None = None, *, value: str = "value", label: str = "label") -> tuple[DataFrame, list]:
    """Count rows per (keys..., value) and class.

    ``pairs`` must already be cleaned (no NULL values or labels). Returns the
    table ``(keys..., value, counts)`` and the label list giving the slots.
    """
    if labels is None:
        labels = class_labels(pairs, label)
    return count_arrays(class_counts(pairs, keys, value=value, label=label), keys, labels), list(labels)


def value_range(freq: DataFrame, n_slots: int, keys: Sequence[str] = ()) -> DataFrame:
    """Minimum, maximum, distinct values, classes present and cut budget per group."""
    total = F.array(*[F.sum(F.col("counts")[i]) for i in range(n_slots)])
    stats = freq.groupBy(*keys).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n_values"),
        total.alias("_total"),
    )
    return stats.select(
        *keys,
        "min_value",
        "max_value",
        "n_values",
        n_present(F.col("_total"), n_slots).cast("int").alias("n_classes"),
        F.greatest(F.col("n_values") - 2, F.lit(0)).cast("long").alias("max_cuts"),
    )


def merge_frequency_tables(df: DataFrame, keys: Sequence[str] = ("feature",), max_slots: int | None = None) -> DataFrame:
    """Add partial count arrays slot by slot per (keys..., value).

    Arrays of one key share a length, but lengths may differ between keys; the
    merged array keeps its key's length. ``max_slots`` is the longest array,
    found with one aggregate when not given.
    """
    if max_slots is None:
        max_slots = df.agg(F.max(F.size("counts"))).first()[0] or 0
    sums = [F.sum(F.coalesce(F.get(F.col("counts"), i), F.lit(0))) for i in range(max_slots)]
    merged = df.groupBy(*keys, "value").agg(F.array(*sums).alias("_sums"), F.max(F.size("counts")).alias("_n"))
    return merged.select(*keys, "value", F.slice("_sums", 1, F.col("_n")).cast("array<bigint>").alias("counts"))


def _feature_rows(sizes: DataFrame) -> DataFrame:
    """``(feature, label, n)``: the rows of ``(size, label, n)`` that have the feature at all, those with size above it."""
    exploded = sizes.where(F.col("size") > 0).select(F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("feature"), "label", "n")
    return exploded.groupBy("feature", "label").agg(F.sum("n").alias("n"))


def implicit_zero_counts(stored: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(feature, label, n)``: the rows that have a feature without storing it, where there are any.

    ``stored`` counts the stored entries as ``(feature, value, label, n)``, and ``sizes`` the vectors as
    ``(size, label, n)``. Both are aggregated, so the vectors themselves are not read again.
    """
    totals = stored.groupBy("feature", "label").agg(F.sum("n").alias("stored"))
    left = _feature_rows(sizes).join(totals, ["feature", "label"], "left")
    return left.select("feature", "label", (F.col("n") - F.coalesce("stored", F.lit(0))).alias("n")).where("n > 0")


def with_implicit_zeros(stored: DataFrame, sizes: DataFrame) -> DataFrame:
    """The stored counts with every feature's unstored entries counted at value 0.0."""
    zeros = implicit_zero_counts(stored, sizes).select("feature", F.lit(0.0).alias("value"), "label", "n")
    return stored.unionByName(zeros).groupBy("feature", "value", "label").agg(F.sum("n").alias("n"))


def stored_counts(sparse: DataFrame, *, indices: str = "indices", values: str = "values", size: str = "size") -> tuple[DataFrame, DataFrame]:
    """Stored entries of sparse vectors as ``(feature, value, label, n)``, and vectors as ``(size, label, n)``; rows without a label left out."""
    rows = sparse.where(F.col("label").isNotNull())
    entries = unpivot_sparse(rows, indices, values, "label")
    value = F.when(F.col("value") == 0.0, F.lit(0.0)).otherwise(F.col("value"))
    stored = class_counts(entries.withColumn("value", value), ["feature"])
    return stored, rows.groupBy(F.col(size).alias("size"), "label").agg(F.count(F.lit(1)).alias("n"))


def fill_implicit_zeros(sparse: DataFrame, labels: Sequence, *, indices: str = "indices", values: str = "values", size: str = "size") -> DataFrame:
    """Per feature, the rows of each class that do not store it: its implicit zeros.

    ``sparse`` has a ``label`` column. The counts are class totals minus rows
    storing the feature; stored zeros are not included. Features stored in
    every row give no row. The work is bounded by features times classes, not
    by the number of vectors.
    """
    stored, sizes = stored_counts(sparse, indices=indices, values=values, size=size)
    zeros = implicit_zero_counts(stored, sizes).withColumn("value", F.lit(0.0))
    return count_arrays(zeros, ["feature"], labels).select("feature", "counts")


def sparse_frequency_table(sparse: DataFrame, labels: Sequence, *, indices: str = "indices", values: str = "values", size: str = "size") -> DataFrame:
    """Counts per (feature, value) over sparse vectors, implicit zeros included.

    Stored entries are counted in one aggregation; each feature's unstored
    entries are then added at value 0.0, where they merge with stored zeros.
    A feature that is never stored gets a single row at 0.0 holding the class
    totals.
    """
    return count_arrays(with_implicit_zeros(*stored_counts(sparse, indices=indices, values=values, size=size)), ["feature"], labels)
