"""Watch fitted bins at work: on groups left out of the fit, over time, and row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import broadcast_if_small, materialize
from classbins.functions.binning import bin_id
from classbins.operators.fit import greedy_fit, slices_for
from classbins.operators.frequencies import class_counts
from classbins.operators.pairs import unpivot_columns
from classbins.operators.transform import apply_group_cut_points
from classbins.plans.discretize import boundaries_by_feature

LEAST_SHARE = 0.0001


def fitted_boundaries(df: DataFrame, columns: Sequence[str], label: str) -> dict[str, list[float]]:
    """The boundaries of each column; one with no row to fit on is left out."""
    rows = unpivot_columns(df, columns, label).where(F.col("label").isNotNull())
    return boundaries_by_feature(greedy_fit(class_counts(rows, ["feature"]), ["feature"]).cut_points)


def clamped_bins(df: DataFrame, columns: Sequence[str], label: str) -> dict[str, Column]:
    """Per column, its bin id under boundaries fitted on ``df``, values above them in the last bin.

    Missing values have a NULL id; a column with no row to fit on is left out.
    """
    return {c: bin_id(F.col(c), cuts, "clamp") for c, cuts in fitted_boundaries(df, columns, label).items()}


def cross_validate(df: DataFrame, columns: Sequence[str], label: str, fold: str, folds: int) -> DataFrame:
    """How well bins fitted without a fold tell the classes of that fold apart, per fold and column.

    ``fold`` numbers the rows' folds from 0. Each bin predicts the commonest class of its training rows,
    ties to the smallest; ``base_rate`` is the hit rate of always predicting the commonest class of all.
    Rows are counted once by value, class and fold, and all fits and predictions work on these counts.
    """
    rows = unpivot_columns(df, columns, label, keep=[fold]).where(F.col("label").isNotNull())
    counts = class_counts(rows, ["feature", fold])
    own = [F.sum(F.when(F.col(fold) == i, F.col("n")).otherwise(0)) for i in range(folds)]
    spread = counts.groupBy("feature", "value", "label").agg(F.sum("n").alias("total"), F.array(*own).alias("own"))
    spread = spread.select("feature", "value", "label", "total", F.posexplode("own").alias("fold", "n_test"))
    split = materialize(spread.withColumn("n_train", F.col("total") - F.col("n_test")).drop("total"))
    # few groups share all rows, so the slices are made more as the rows do, and a task's memory stays the same
    slices = slices_for(df.sparkSession, split.count())
    training = split.where("n_train > 0").select("fold", "feature", "value", "label", F.col("n_train").alias("n"))
    fit = greedy_fit(training, ["fold", "feature"], n_partitions=slices)
    binned = apply_group_cut_points(split, "value", fit.cut_points, ["fold", "feature"], out_of_range="clamp", output="bin_id")
    sums = [F.sum(c).alias(c) for c in ("n_train", "n_test")]
    per_bin = materialize(binned.groupBy("fold", "feature", "bin_id", "label").agg(*sums))

    def hits(keys: list[str], name: str) -> DataFrame:
        classes = per_bin.groupBy(*keys, "label").agg(*sums)
        common = F.min(F.when(F.col("n_train") > 0, F.struct((-F.col("n_train")).alias("n"), "label"))).over(Window.partitionBy(*keys))
        right = F.sum(F.when(F.col("label") == F.col("common.label"), F.col("n_test")).otherwise(0))
        return classes.withColumn("common", common).groupBy("fold", "feature").agg(right.alias(name))

    totals = per_bin.groupBy("fold", "feature").agg(*sums).where("n_train > 0 and n_test > 0")
    found = totals.join(hits(["fold", "feature", "bin_id"], "hit"), ["fold", "feature"]).join(hits(["fold", "feature"], "base"), ["fold", "feature"])
    return found.select("fold", "feature", "n_train", "n_test", (F.col("hit") / F.col("n_test")).alias("hit_rate"), (F.col("base") / F.col("n_test")).alias("base_rate"))


def bin_drift(df: DataFrame, columns: Sequence[str], label: str, is_base: Column, period: str) -> DataFrame:
    """How far each column's spread over its bins has moved in every period after the base rows it was fitted on.

    Missing values form a bin of their own. With p and q a bin's share of the period's and of the base's
    rows, neither below ``LEAST_SHARE``, drift is the sum of (p - q) * ln(p / q) over the bins. It is NULL
    for a column that the base has no row to fit on.
    """
    bins = clamped_bins(df.where(is_base), columns, label)
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(c in bins).alias("fitted"), F.coalesce(bins.get(c, F.lit(None)), F.lit(0)).alias("bin")) for c in columns]
    rows = df.select(F.when(~is_base, F.col(period)).alias("period"), F.explode(F.array(*entries)).alias("e"))
    counts = materialize(rows.groupBy("period", "e.feature", "e.fitted", "e.bin").agg(F.count("*").alias("n")))
    totals = counts.groupBy("feature", "period", "fitted").agg(F.sum("n").alias("n_rows"))
    base = counts.where("period is null").select("feature", "bin", F.col("n").alias("base_n"))
    base = base.join(totals.where("period is null").select("feature", F.col("n_rows").alias("base_rows")), "feature")
    grid = totals.where("period is not null").join(counts.select("feature", "bin").distinct(), "feature")
    shares = grid.join(counts.select("feature", "period", "bin", "n"), ["feature", "period", "bin"], "left").join(base, ["feature", "bin"], "left")
    p, q = (F.greatest(F.coalesce(F.col(n) / F.col(rows), F.lit(0.0)), F.lit(LEAST_SHARE)) for n, rows in (("n", "n_rows"), ("base_n", "base_rows")))
    # terms are added in bin order, so that every run gives the same last digit
    terms = F.sort_array(F.collect_list(F.struct("bin", ((p - q) * F.log(p / q)).alias("term"))))
    drift = F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["term"])
    found = shares.groupBy("feature", "period", "fitted", "n_rows").agg(drift.alias("drift"))
    return found.select("feature", F.col("period").alias(period), "n_rows", F.when(F.col("fitted"), F.col("drift")).alias("drift"))


def suspect_labels(df: DataFrame, columns: Sequence[str], label: str, key: str, rarer_than: int = 20) -> DataFrame:
    """Rows whose class is held by fewer than 1 in ``rarer_than`` of the rows with the same bins in all columns.

    Missing values agree with each other only. Rows without a label are left out, and rows equal in ``key``
    count once. There are at most (classes + 1) ^ columns cells, so their counts are broadcast if few enough.
    """
    bins = clamped_bins(df, columns, label)
    cell = F.array(*[F.coalesce(bins[c], F.lit(0)) for c in columns if c in bins]).cast("array<int>")
    rows = materialize(df.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"), cell.alias("cell")).dropDuplicates([key]))
    classes = rows.groupBy("cell", "label").agg(F.count("*").alias("n_same"))
    cells = classes.groupBy("cell").agg(F.sum("n_same").alias("n_cell"), F.min(F.struct((-F.col("n_same")).alias("n"), "label"))["label"].alias("expected"))
    rare = materialize(classes.join(cells, "cell").where(F.col("n_same") * rarer_than < F.col("n_cell")))
    return rows.join(broadcast_if_small(rare), ["cell", "label"]).select(key, F.col("label").alias(label), "expected", "n_cell", "n_same")


def bin_episodes(rows: DataFrame, group: str, time: str, key: str, bin_column: str) -> DataFrame:
    """The longest stretches of successive rows of one group that stay in one bin.

    Rows are ordered by ``time``, ties by ``key``. They are dealt in ranges of (group, time, key), so a group
    with many rows is spread over many tasks; what a range needs to know of the one before it is one row.
    """
    order = [F.col(time), F.col(key)]
    sliced = materialize(rows.select(group, time, key, bin_column).repartitionByRange(group, *order).withColumn("slice", F.spark_partition_id()))
    within = Window.partitionBy(group, "slice").orderBy(*order)
    changed = F.coalesce((F.lag(bin_column).over(within) != F.col(bin_column)).cast("long"), F.lit(0))
    marked = sliced.withColumn("changed", changed)
    at = F.struct(*order)
    edges = marked.groupBy(group, "slice").agg(F.min_by(bin_column, at).alias("first"), F.max_by(bin_column, at).alias("last"), F.sum("changed").alias("changes"))
    slices = Window.partitionBy(group).orderBy("slice")
    opens = F.coalesce((F.lag("last").over(slices) != F.col("first")).cast("long"), F.lit(1))
    edges = edges.withColumn("opens", opens).withColumn("before", F.sum(F.col("opens") + F.col("changes")).over(slices) - F.col("changes"))
    numbered = marked.join(broadcast_if_small(materialize(edges.select(group, "slice", "before"))), [group, "slice"])
    numbered = numbered.withColumn("episode", F.col("before") + F.sum("changed").over(within))
    spans = [F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count("*").alias("n_rows")]
    return numbered.groupBy(group, "episode").agg(F.max(bin_column).alias(bin_column), *spans)
