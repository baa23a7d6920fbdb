"""Prepares a corpus for training: quality, near duplicates, repeated passages, benchmark passages, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.jobs.common import output_path
from classbins.llm.decontamination import decontaminate
from classbins.llm.near_dedup import group_near_duplicates
from classbins.llm.packing import pack
from classbins.llm.phrase_dedup import remove_repeated_passages
from classbins.llm.quality import THRESHOLD, fit_quality, score_quality


def _keyed_rows(docs: DataFrame) -> DataFrame:
    """Each whole row as one column, so that no column name of the documents matters, beside its key."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows with one id are one document: all its different texts stay or go together, each once. Rows
    without id, text or words are like no other and stay.
    """
    kept = group_near_duplicates(docs).where("kept").select("doc_key").distinct()
    rows = _keyed_rows(docs)
    single = rows.where("row.doc_id is not null").dropDuplicates(["doc_key"]).unionAll(rows.where("row.doc_id is null"))
    return single.join(kept, "doc_key", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; all other text stays as it is, line breaks included.

    Documents of which nothing is left go; those that had no text before stay.
    """
    found = remove_repeated_passages(docs).where(F.size("starts") > 0)
    changed = found.select("doc_key", "byte_starts", "byte_ends", (F.col("kept") == "").alias("emptied")).dropDuplicates(["doc_key"])
    whole = F.col("row.text")
    edges = F.concat(F.array(F.lit(0).cast("long")), "byte_ends"), F.concat("byte_starts", F.array(F.octet_length(whole).cast("long")))
    parts = F.zip_with(*edges, lambda a, b: F.substring(whole.cast("binary"), (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(F.col("emptied").isNull(), whole).otherwise(F.array_join(parts, ""))
    rows = _keyed_rows(docs).join(changed, "doc_key", "left").where("emptied is null or not emptied")
    rows = rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of benchmark items; those that are mostly such passages go."""
    clean = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
