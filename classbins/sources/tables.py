"""Stored tables that are updated in place: versioned folders plus a commit log.

A ``VersionedTable`` keeps every state of a table as its own Parquet folder
under one path and a small log naming the current one. A commit writes the
new state completely and only then appends to the log, so a crash leaves the
previous state current and nothing is ever deleted or overwritten. The log
also records which upstream batches have been applied, which makes folding
re-delivered batches idempotent.

Successive states may share a folder. Each of its rows then says from which
state on it holds and which state ended it, so a batch costs only the rows it
changes, not another copy of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.operators.frequencies import merge_frequency_tables

LOG_SCHEMA = "seq long, version string, batch_id long"
# In a folder shared by several states: the first state a row belongs to, and the first it no longer does.
FROM_SEQ, UNTIL_SEQ = "_from_seq", "_until_seq"


class VersionedTable:
    """A table at ``path`` whose current state is named by a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)

    def log(self) -> DataFrame:
        if not self._exists(self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.parquet(self.log_path)

    def _head(self):
        return self.log().orderBy(F.col("seq").desc()).limit(1).collect()

    def read(self, seq: int | None = None) -> DataFrame | None:
        """The current state, or the one after commit ``seq``; None before the first commit."""
        entry = self._head() if seq is None else self.log().where(F.col("seq") == seq).collect()
        if not entry:
            return None
        rows = self.spark.read.parquet(entry[0].version)
        if FROM_SEQ not in rows.columns:
            return rows
        at = F.lit(entry[0].seq)
        holds = (F.col(FROM_SEQ) <= at) & (F.col(UNTIL_SEQ).isNull() | (F.col(UNTIL_SEQ) > at))
        return rows.where(holds).drop(FROM_SEQ, UNTIL_SEQ)

    def applied_batches(self) -> set:
        return {r.batch_id for r in self.log().where(F.col("batch_id").isNotNull()).select("batch_id").distinct().collect()}

    def last_seq(self) -> int:
        """The number of the current state, 0 before the first commit."""
        head = self._head()
        return head[0].seq if head else 0

    def commit(self, df: DataFrame, batch_ids: Sequence[int | None] = (None,)) -> None:
        """Write ``df`` as the next state and make it current.

        With several ``batch_ids``, ``df`` holds one state per batch, its rows marked with the states they belong to.
        """
        seq = self.last_seq() + 1
        version = f"{self.path}/v{seq:08d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        entries = self.spark.createDataFrame([(seq + i, version, b) for i, b in enumerate(batch_ids)], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.log_path)


def fold_batches(store: VersionedTable, updates: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Add every not yet applied batch of ``updates`` to the stored counts, one batch after the other.

    ``updates`` holds ``(batch_id, keys..., value, counts)``. A batch already
    named in the log is skipped, so re-delivered batches and restarts after a
    stop count each batch exactly once. Every batch makes a state of its own,
    which ``store.read(seq)`` returns. A key's counts after each batch that
    changes them are running sums in batch order, so all pending batches take
    one pass over their rows. Returns the stored table.
    """
    keys = list(keys)
    done = store.applied_batches()
    pending = sorted(r.batch_id for r in updates.select("batch_id").distinct().collect() if r.batch_id not in done)
    if not pending:
        return store.read()
    last, current = store.last_seq(), store.read()
    order = store.spark.createDataFrame([(b, last + i) for i, b in enumerate(pending, 1)], f"batch_id long, {FROM_SEQ} long")
    rows = updates.join(F.broadcast(order), "batch_id").select(*keys, "value", FROM_SEQ, "counts")
    if current is not None:
        rows = rows.unionByName(current.select(*keys, "value", F.lit(last).cast("long").alias(FROM_SEQ), "counts"))
    max_slots = rows.agg(F.max(F.size("counts"))).first()[0] or 0
    added = merge_frequency_tables(rows, [*keys, FROM_SEQ], max_slots=max_slots)
    by_batch = Window.partitionBy(*keys, "value").orderBy(FROM_SEQ)
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, 0)
    sums = F.array(*[F.sum(F.coalesce(F.get("counts", F.lit(i)), F.lit(0))).over(so_far) for i in range(max_slots)])
    counts = F.slice(sums, F.lit(1), F.max(F.size("counts")).over(so_far)).cast("array<bigint>")
    states = added.select(*keys, "value", counts.alias("counts"), FROM_SEQ, F.lead(FROM_SEQ).over(by_batch).alias(UNTIL_SEQ))
    store.commit(states, pending)
    return store.read()


def upsert_cut_sets(store: VersionedTable, new_cuts: DataFrame, created_at) -> DataFrame:
    """Replace the sets of every refitted feature by one new set and keep all other sets.

    ``new_cuts`` holds ``(feature, cut_point, id)``. A new set's id is a hash
    of its feature and ``created_at`` is given, so applying the same fit twice
    gives the same table. Returns the stored table after the commit.
    """
    current = store.read()
    fresh = new_cuts.select(
        F.xxhash64(F.lit("fitted"), F.col("feature")).alias("set_id"),
        "feature",
        F.col("cut_point").cast("double"),
        F.col("id").cast("int"),
        F.lit(created_at).cast(current.schema["created_at"].dataType if current is not None else "timestamp").alias("created_at"),
    )
    # The refitted features stay in Spark: an anti join drops their old sets
    # however many features were refitted.
    refitted = new_cuts.select("feature").distinct()
    kept = current.join(refitted, "feature", "left_anti") if current is not None else None
    merged = fresh if kept is None else kept.select(*fresh.columns).unionByName(fresh)
    store.commit(merged)
    return store.read()
