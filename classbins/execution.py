"""Execution helpers shared by the operators: lineage cuts and checked broadcasts.

The greedy fit loops on the driver, one Spark job per round. Each round's small
state tables are written with a reliable checkpoint to the folder the cluster
names in ``spark.checkpoint.dir``, so a lost executor only costs the current
round and the plan never grows with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# Tables built here that are broadcast hold one row per group and bin (or per
# group and range partition), so this bounds their size at a few tens of MB.
DEFAULT_MAX_BROADCAST_ROWS = 200_000

# Spark's setting to remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: the fit writes its intermediate tables there; "
        "set it to a folder every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` with a reliable checkpoint and return the cut-lineage copy.

    Nothing reads the shuffle files of ``df`` again, so they go at once. By default they stay until
    the driver collects its garbage, and operators of many steps would hold those of all steps.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for queries made after it
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is taken first, so a side is only broadcast when its size is
    known; a larger side stays a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", *, broadcast: bool = False) -> DataFrame:
    """Join on group keys, a NULL key matching a NULL key; the keys appear once."""
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(F.broadcast(renamed) if broadcast else renamed, on, how).drop(*[f"_right_{k}" for k in keys])
