"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbins.execution import materialize


def _star(links: DataFrame, sides: DataFrame, larger_only: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest node among them and itself."""
    lowest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = sides.join(lowest, "a")
    linked = joined.where("b > a") if larger_only else joined.select("low", F.explode(F.array("a", "b")).alias("b"))
    return linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) of every linked node; the id is the smallest node reachable.

    ``links`` holds pairs (a, b) in any direction; equal and NULL pairs are ignored. The number of
    passes grows with the logarithm of the longest path. Each pass is written to the checkpoint
    folder, so a lost executor costs one pass.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_star(links, both, True))
        links = materialize(_star(links, links, False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        state = now
