"""Table access shared by the named jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from classbins.execution import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for a job's files, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
