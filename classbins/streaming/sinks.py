"""Exactly-once output for ``foreachBatch`` streams.

Structured Streaming re-runs a micro-batch with the same id and the same data
after a failure. ``write_batch_once`` writes each batch into its own attempt
folder and skips a batch that already has a committed attempt, so a re-run
never duplicates rows and nothing is ever deleted; ``read_committed`` reads
exactly one committed attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _committed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    fs, jpath = _fs(spark, batch_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)):
            out.append(p.toString())
    return sorted(out)


def write_batch_once(batch: DataFrame, batch_id: int, base: str) -> None:
    """Write one micro-batch under ``base/batch_id=N`` unless it is already committed."""
    spark = batch.sparkSession
    batch_dir = f"{base.rstrip('/')}/batch_id={batch_id}"
    if _committed_attempts(spark, batch_dir):
        return
    batch.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def committed_paths(spark: SparkSession, base: str) -> list[str]:
    """One committed attempt folder per batch, in batch order."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    batches = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            attempts = _committed_attempts(spark, status.getPath().toString())
            if attempts:
                batches.append((int(name.split("=", 1)[1]), attempts[0]))
    return [p for _, p in sorted(batches)]


def read_committed(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All committed batches under ``base`` with their ``batch_id`` column."""
    paths = committed_paths(spark, base)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    df = spark.read.option("basePath", base).parquet(*paths)
    return df.drop("attempt")
