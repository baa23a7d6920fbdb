"""Boundaries over time: fit each period on what was known before it, and review boundaries stored earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small, materialize
from classbins.functions.scores import SCORE_DECIMALS
from classbins.operators.fit import GreedyFit, greedy_fit
from classbins.operators.frequencies import class_counts
from classbins.operators.pairs import training_pairs, unpivot_columns
from classbins.operators.transform import apply_boundary_sets, apply_group_cut_points


def fit_before_periods(df: DataFrame, feature: str, label: str, period: str, known_from: str) -> GreedyFit:
    """Fit ``feature`` once for each value of ``period``, on the rows with ``known_from`` below it, whatever their own period.

    Rows are counted once by value, class and ``known_from``; each period then
    adds up the counts that came before it, so no row is copied for a period.
    Rows whose ``known_from`` is NULL are never fitted on. A period with no
    rows to fit on has no boundaries.
    """
    periods = [r[0] for r in df.select(period).where(F.col(period).isNotNull()).distinct().collect()]  # one row for each period
    pairs = training_pairs(df.where(F.col(known_from).isNotNull()), feature, label, keep=[known_from], nulls="skip")
    loads = class_counts(pairs, [known_from]).groupBy("value", "label").agg(F.collect_list(F.struct(F.col(known_from).alias("known"), "n")).alias("loads"))
    targets = F.explode(F.array(*map(F.lit, periods)).cast(f"array<{df.schema[period].dataType.simpleString()}>"))
    rows = loads.select("value", "label", "loads", targets.alias(period))
    earlier = F.filter("loads", lambda load: load["known"] < F.col(period))
    counts = rows.select(period, "value", "label", F.aggregate(earlier, F.lit(0).cast("long"), lambda total, load: total + load["n"]).alias("n"))
    return greedy_fit(counts.where("n > 0"), [period])


def bin_as_known(df: DataFrame, feature: str, label: str, period: str, known_from: str, output: str = "bin_id") -> DataFrame:
    """``df`` with ``output``: each value's bin under the boundaries that were known before its own period.

    A value above the largest boundary gets the last bin; a period without boundaries gives NULL.
    """
    cuts = fit_before_periods(df, feature, label, period, known_from).cut_points
    return apply_group_cut_points(df, feature, cuts, [period], out_of_range="clamp", output=output)


def review_boundary_sets(df: DataFrame, cut_sets: DataFrame, label: str) -> DataFrame:
    """How well stored boundary sets still separate the classes of ``df``, beside boundaries fitted anew.

    ``cut_sets`` holds (set_id, feature, cut_point, id), ``feature`` naming a
    column of ``df``. One row per set: the rows used, those outside the set's
    boundaries, the mean term of the set's bins that hold rows, the final score
    of a new fit, and whether that is higher (at 9 decimals). Every column is
    counted once by value and class; its sets and its new fit share the counts.
    A set whose column is missing or has no rows to use gets NULL scores.
    """
    known = [r.feature for r in cut_sets.select("feature").distinct().collect() if r.feature in df.columns]  # at most one row for each column
    bounds = materialize(cut_sets.groupBy("set_id", "feature").agg(F.min("cut_point").alias("low"), F.max("cut_point").alias("high")))
    if not known:
        nothing = [F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_outside"), *[F.lit(None).cast("double").alias(c) for c in ("score", "fresh_score")]]
        return bounds.select("set_id", "feature", *nothing, F.lit(False).alias("replace"))
    rows = unpivot_columns(df, sorted(known), label).where(F.col("label").isNotNull())
    fit = greedy_fit(class_counts(rows, ["feature"]), ["feature"])
    counts = fit.class_counts
    binned = apply_boundary_sets(counts, cut_sets.join(broadcast_if_small(fit.summary.select("feature")), "feature", "left_semi"), keep=["feature", "value", "label", "n"], out_of_range="clamp")
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    binned = binned.join(broadcast_if_small(bounds.drop("feature")), "set_id")
    per_class = binned.groupBy("set_id", "bin_id", "label").agg(F.sum("n").alias("n"), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outside"))
    per_bin = per_class.groupBy("set_id", "bin_id").agg(F.sum("n").alias("n"), F.max("n").alias("top"), F.sum("outside").alias("outside"))
    # terms are added in bin order, so that every run gives the same last digit
    terms = F.sort_array(F.collect_list(F.struct("bin_id", (F.col("top").cast("double") * F.col("top") / F.col("n")).alias("term"))))
    score = F.aggregate(terms, F.lit(0.0), lambda total, b: total + b["term"]) / F.count("*")
    per_set = per_bin.groupBy("set_id").agg(F.sum("n").alias("n_rows"), F.sum("outside").alias("n_outside"), score.alias("score"))
    fresh = fit.summary.select("feature", F.col("score").alias("fresh_score"))
    better = F.round("fresh_score", SCORE_DECIMALS) > F.round("score", SCORE_DECIMALS)
    return bounds.join(per_set, "set_id", "left").join(fresh, "feature", "left").select(
        "set_id", "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_outside")], "score", "fresh_score", F.coalesce(better, F.lit(False)).alias("replace")
    )
