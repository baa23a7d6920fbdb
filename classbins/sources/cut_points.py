"""The boundary text file: one line ``cutPoint <value>, ID = <id>`` per boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cut_point_lines(cut_points: DataFrame) -> DataFrame:
    """``(id, line)`` with the value printed as the JVM prints a double (3.0, 1.0E7, Infinity)."""
    line = F.concat(
        F.lit("cutPoint "),
        F.col("cut_point").cast("double").cast("string"),
        F.lit(", ID = "),
        F.col("id").cast("string"),
    )
    return cut_points.select("id", line.alias("line"))


def write_cut_points(cut_points: DataFrame, path: str) -> None:
    """Write the boundaries ``(cut_point, id)`` of one feature as a single text file in id order.

    A fit has at most one boundary more than its classes, so the lines are
    gathered into one task to make exactly one file; an earlier file at
    ``path`` is replaced.
    """
    lines = cut_point_lines(cut_points).coalesce(1).sortWithinPartitions("id").select("line")
    lines.write.mode("overwrite").text(path)


def read_cut_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines with their position from 1, read back as whole files."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_cut_points(spark: SparkSession, path: str) -> DataFrame:
    """The boundaries ``(cut_point, id)`` of a written file, as exact as they were."""
    parts = [F.regexp_extract("value", "^cutPoint (.+), ID = ([0-9]+)$", i) for i in (1, 2)]
    return spark.read.text(path).select(parts[0].cast("double").alias("cut_point"), parts[1].cast("int").alias("id"))
