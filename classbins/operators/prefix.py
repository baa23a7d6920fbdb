"""Running class counts over each group's sorted values.

For a group (a feature, a source, a month ...) with sorted distinct values
``v_1 < ... < v_d``, ``below(v_j)`` is the class-count array of all rows with
value ``<= v_j``. Every candidate cut's left and right counts are differences
of two such arrays, so one pass computes what the naive method gets by pairing
every value with every other.

The table is range-partitioned on (group, value), which balances partitions
by sampled bounds even when one group holds most of the values, then running
sums are taken within each (group, partition) slice and shifted by the totals
of the group's earlier slices. No group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import DEFAULT_MAX_BROADCAST_ROWS, join_groups, materialize


@dataclass
class RunningCounts:
    """Running counts of a frequency table.

    ``local`` holds (keys..., value, counts, _part, _local) where ``_local`` is
    the running sum inside the slice; ``offsets`` holds the class counts of the
    group's earlier slices; ``groups`` holds per-group ``n_values``,
    ``min_value``, ``max_value`` and ``total``.
    """

    keys: list[str]
    local: DataFrame
    offsets: DataFrame
    groups: DataFrame
    n_slots: int
    n_slices: int

    @property
    def table(self) -> DataFrame:
        """(keys..., value, counts, below): a map-side join of the slices with their offsets."""
        offsets = self.offsets.select(*self.keys, "_part", "_offset")
        n = self.n_slots
        return join_groups(self.local, offsets, [*self.keys, "_part"], broadcast=self.n_slices <= DEFAULT_MAX_BROADCAST_ROWS).select(
            *self.keys,
            "value",
            "counts",
            F.array(*[(F.col("_local")[i] + F.col("_offset")[i]).cast("long") for i in range(n)]).alias("below"),
        )


def running_class_counts(
    freq: DataFrame,
    keys: Sequence[str],
    n_slots: int,
    *,
    n_partitions: int | None = None,
) -> RunningCounts:
    """Prepare running class counts for a frequency table ``(keys..., value, counts)``."""
    keys = list(keys)
    if n_partitions:
        ranged = freq.repartitionByRange(n_partitions, *keys, "value")
    else:
        ranged = freq.repartitionByRange(*keys, "value")
    ranged = ranged.withColumn("_part", F.spark_partition_id())

    # The slice id comes from the range partitioning, so it is fixed by writing
    # the result before anything else reads it.
    in_slice = Window.partitionBy(*keys, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = materialize(
        ranged.select(
            *keys,
            "value",
            "counts",
            "_part",
            F.array(*[F.sum(F.col("counts")[i]).over(in_slice) for i in range(n_slots)]).alias("_local"),
        )
    )

    slices = local.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        *[F.sum(F.col("counts")[i]).alias(f"_t{i}") for i in range(n_slots)],
    )
    # One row per slice: the counts of the group's earlier slices, and the
    # group's totals repeated on every slice of the group.
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = materialize(
        slices.select(
            *keys,
            "_part",
            F.array(*[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).cast("long") for i in range(n_slots)]).alias("_offset"),
            F.sum("_n").over(whole).alias("n_values"),
            F.min("_min").over(whole).alias("min_value"),
            F.max("_max").over(whole).alias("max_value"),
            F.array(*[F.sum(f"_t{i}").over(whole).cast("long") for i in range(n_slots)]).alias("total"),
        )
    )
    n_slices = offsets.count()
    groups = offsets.groupBy(*keys).agg(
        F.first("n_values").alias("n_values"),
        F.first("min_value").alias("min_value"),
        F.first("max_value").alias("max_value"),
        F.first("total").alias("total"),
    )
    return RunningCounts(keys=keys, local=local, offsets=offsets, groups=groups, n_slots=n_slots, n_slices=n_slices)
