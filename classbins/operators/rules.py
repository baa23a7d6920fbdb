"""Readable rules: short combinations of bins in which one class prevails."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbins.execution import materialize


def class_rules(binned: DataFrame, columns: Sequence[str], label: str, support: int = 100, confidence: tuple[int, int] = (4, 5)) -> DataFrame:
    """(columns..., label, n_rows, n_hits, confidence): combinations of bins that predict a class.

    ``columns`` hold bin ids from 1; a rule's columns hold the bin it asks for, or 0. Missing bins meet no
    condition. A rule holds for at least one in ``support`` rows, its class for at least the fraction
    ``confidence`` of those, and no rule with only some of its conditions does as well for that class.

    Rows are counted once per combination of all bins, and shorter combinations add up those counts. As the
    combinations over one set of columns share no rows, at most ``support`` of them for each set are compared.
    """
    rows = binned.where(F.col(label).isNotNull()).select(*[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in columns], F.col(label).alias("label"))
    cells = materialize(rows.groupBy(*columns, "label").agg(F.count("*").alias("n")))
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    empty = [F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_hits"), F.lit(0.0).alias("confidence")]
    if not total or not columns:
        return cells.select(*columns, F.col("label").alias(label), *empty).limit(0)
    per_class = cells.cube(*columns, "label").agg(F.sum("n").alias("n"), F.grouping("label").alias("all"))
    # a column that was added up is NULL; a missing bin is 0 and makes no condition
    asked = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != 0, F.lit(True)) for c in columns])
    key = F.array(*[F.coalesce(c, F.lit(0)) for c in columns]).alias("key")
    sums = materialize(per_class.where(asked).select(key, "label", "n", "all"))
    often = sums.where((F.col("all") == 1) & (F.col("n") * support >= total)).select("key", F.col("n").alias("n_rows"))
    rules = materialize(sums.where("all = 0").join(often, "key").where(F.exists("key", lambda b: b > 0)).select("key", "label", "n_rows", F.col("n").alias("n_hits")))
    high = rules.where(F.col("n_hits") * confidence[1] >= F.col("n_rows") * confidence[0])
    # every choice of the conditions, as the bits of a number
    kept = F.expr("transform(key, (b, i) -> if((mask & shiftleft(1L, i)) != 0, b, 0))")
    shorter = high.select("key", "label", "n_rows", "n_hits", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(2 ** len(columns) - 2).cast("long"))).alias("mask"))
    shorter = shorter.select("key", "label", "n_rows", "n_hits", kept.alias("part")).where("part != key").distinct()
    parts = rules.select(F.col("key").alias("part"), "label", F.col("n_rows").alias("part_rows"), F.col("n_hits").alias("part_hits"))
    exact = [F.col(c).cast("decimal(19,0)") for c in ("part_hits", "n_rows", "n_hits", "part_rows")]
    beaten = shorter.join(parts, ["part", "label"]).where(exact[0] * exact[1] >= exact[2] * exact[3]).select("key", "label").distinct()
    found = high.join(beaten, ["key", "label"], "left_anti")
    return found.select(*[F.col("key")[i].alias(c) for i, c in enumerate(columns)], F.col("label").alias(label), "n_rows", "n_hits", (F.col("n_hits") / F.col("n_rows")).alias("confidence"))
