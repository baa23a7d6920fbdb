"""Scores of bins and candidate cuts, exposed as DataFrames.

These operators show the pieces the greedy fit is made of: the quanta matrix
(rows per bin and class), bin terms, the split counts and binning score of
every first-round candidate, the best candidate per bin, and the two bins a
cut produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small, join_groups
from classbins.functions.binning import bin_id
from classbins.functions.scores import exact_term, mean_term, n_present, score_key, slot_diff, slot_max, slot_sum, term
from classbins.operators.fit import GreedyFit, best_in_new_bins, scored_cuts
from classbins.operators.prefix import RunningCounts


def values_in_bin(freq: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Tag each frequency row ``(value, counts)`` with the bin that holds it.

    With repeated boundaries the lowest matching bin id wins, so an empty bin
    between equal boundaries never receives a value.
    """
    return freq.select(bin_id(F.col("value"), boundaries, "clamp").alias("bin_id"), "value", "counts")


def bin_class_counts(counts: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Rows of each class in each bin, ``(bin_id, label, n)``, of value-by-class counts ``(value, label, n)``.

    Every bin ``1..len(boundaries)-1`` appears with every label, even when no
    value falls into it.
    """
    sums = counts.select(bin_id(F.col("value"), boundaries, "clamp").alias("bin_id"), "label", "n").groupBy("bin_id", "label").agg(F.sum("n").alias("n"))
    bins = F.explode(F.sequence(F.lit(1), F.lit(len(boundaries) - 1))).alias("bin_id")
    grid = counts.select("label").distinct().select("label", bins)
    return grid.join(broadcast_if_small(sums), ["bin_id", "label"], "left").select("bin_id", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def bin_scores(quanta: DataFrame) -> DataFrame:
    """Per bin: rows, largest class count, term, and the binning's mean term.

    ``quanta`` is a ``(bin_id, label, n)`` table. An empty bin has term NULL
    and is left out of the mean.
    """
    per_bin = quanta.groupBy("bin_id").agg(F.sum("n").cast("long").alias("n_rows"), F.max("n").cast("long").alias("max_count"))
    with_term = per_bin.withColumn(
        "term",
        F.when(F.col("n_rows") > 0, F.col("max_count").cast("double") ** 2 / F.col("n_rows").cast("double")),
    )
    return with_term.withColumn("score", F.avg("term").over(Window.partitionBy()))


def first_round_candidates(counts: RunningCounts, *, allow_min_cut: bool = True) -> DataFrame:
    """All candidates of the single starting bin ``[min, max]`` of every group.

    Columns: keys..., value, left, right (counts per class), score and its exact rounded form ``key``.
    """
    n = counts.n_slots
    groups = counts.groups.select(*counts.keys, "min_value", "max_value", "total")
    rows = join_groups(counts.table, groups, counts.keys, broadcast=counts.n_slices <= DEFAULT_MAX_BROADCAST_ROWS)
    rows = rows.where(F.col("value") < F.col("max_value"))
    if not allow_min_cut:
        rows = rows.where(F.col("value") != F.col("min_value"))
    sides = rows.select(*counts.keys, "value", F.col("below").alias("left"), slot_diff(F.col("total"), F.col("below"), n).alias("right"))
    exact = [exact_term(slot_max(F.col(side), n), slot_sum(F.col(side), n)) for side in ("left", "right")]
    return sides.withColumn("score", (term(F.col("left"), n) + term(F.col("right"), n)) / 2).withColumn("key", score_key((exact[0] + exact[1]).cast("decimal(38,0)"), F.lit(2)))


def best_by_score(cands: DataFrame, by: Sequence[str]) -> DataFrame:
    """The winning candidate per ``by`` group: highest rounded score, then smallest value."""
    winner = F.struct(F.col("value").alias("cut"), "score", "key", "left", "right")
    return cands.groupBy(*by).agg(F.max_by(winner, F.struct("key", -F.col("value"))).alias("best"))


def split_counts(cands: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., value, left, right)`` for first-round candidates."""
    return cands.select(*keys, "value", F.col("left").cast("array<bigint>"), F.col("right").cast("array<bigint>"))


def candidate_scores(cands: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return cands.select(*keys, "value", "score")


def best_cut(counts: RunningCounts, keys: Sequence[str], cands: DataFrame) -> DataFrame:
    """The top first-round candidate per group and whether the fit would accept it."""
    best = best_by_score(cands, keys)
    groups = counts.groups.select(*keys, "n_values", "total")
    n = counts.n_slots
    joined = join_groups(best, groups, keys)
    accepted = (
        (F.col("best.key") > 0)
        & (n_present(F.col("total"), n) >= 2)
        & (F.col("n_values") > 2)
    )
    return joined.select(*keys, F.col("best.cut").alias("cut"), F.col("best.score").alias("score"), accepted.alias("accepted"))


def split_bin(counts: RunningCounts, keys: Sequence[str], cands: DataFrame) -> DataFrame:
    """The two bins the first-round best cut makes: ``bin_id, lo, hi, n_rows, term``."""
    n = counts.n_slots
    top = join_groups(best_by_score(cands, keys), counts.groups.select(*keys, "min_value", "max_value"), keys)
    top = top.select(*keys, "min_value", "max_value", "best.left", "best.right", F.col("best.cut").alias("value"))
    lower = top.select(
        *keys,
        F.lit(1).alias("bin_id"),
        F.col("min_value").alias("lo"),
        F.col("value").alias("hi"),
        slot_sum(F.col("left"), n).cast("long").alias("n_rows"),
        term(F.col("left"), n).alias("term"),
    )
    upper = top.select(
        *keys,
        F.lit(2).alias("bin_id"),
        F.col("value").alias("lo"),
        F.col("max_value").alias("hi"),
        slot_sum(F.col("right"), n).cast("long").alias("n_rows"),
        term(F.col("right"), n).alias("term"),
    )
    return lower.unionByName(upper)


def best_cut_per_bin(fit: GreedyFit) -> DataFrame:
    """Best candidate inside every current bin of a fit's state: ``(keys..., bin_id, cut, score)``.

    The score is the mean term of the binning with only that bin split. A bin
    with a single distinct value has no candidate and gives no row.
    """
    state = scored_cuts(best_in_new_bins(fit.counts, fit.state.withColumn("active", F.lit(True))))
    per_bin = F.transform("bins", lambda b: F.array_max(F.filter("options", lambda o: o["hi"] == b["hi"])))
    best = state.select("group", F.size("bins").alias("n_bins"), F.posexplode(per_bin).alias("at", "best")).where("best IS NOT NULL")
    keys = [F.col("group")[k].alias(k) for k in fit.keys]
    score = mean_term(F.col("best.terms"), F.col("n_bins") + 1)
    return best.select(*keys, (F.col("at") + 1).cast("int").alias("bin_id"), F.col("best.c.cut").alias("cut"), score.alias("score"))


def score_cut(freq: DataFrame, keys: Sequence[str], n_slots: int, cut: float) -> DataFrame:
    """Left and right terms of one fixed cut per group; an empty side has term NULL."""
    left = F.array(*[F.sum(F.when(F.col("value") <= F.lit(cut), F.col("counts")[i]).otherwise(0)) for i in range(n_slots)])
    right = F.array(*[F.sum(F.when(F.col("value") > F.lit(cut), F.col("counts")[i]).otherwise(0)) for i in range(n_slots)])
    sides = freq.groupBy(*keys).agg(left.alias("_l"), right.alias("_r"))
    return sides.select(*keys, term(F.col("_l"), n_slots).alias("left_term"), term(F.col("_r"), n_slots).alias("right_term"))
