"""Feature selection: which binned features together tell most about the class while repeating each other least.

Features are picked one at a time. A pick's worth is its mutual information with
the label, less its mean mutual information with the features picked before it.
Both come from counts of joint occurrence. For sparse vectors only the stored
entries are read; how often a feature's implicit zero meets a value of the other
column is what the stored entries leave of that value's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classbins.execution import materialize
from classbins.functions.binning import bin_id_from_array
from classbins.functions.scores import SCORE_DECIMALS
from classbins.operators.transform import group_boundaries

# The bin of a stored value that is missing (NaN); real bins start at 1.
MISSING = 0


def joint_counts(rows: DataFrame, other: Column, zero_bins: DataFrame) -> DataFrame:
    """``(feature, bin, other, n)``: rows per pair of values of every feature and of ``other``.

    ``rows`` holds sparse vectors of bin ids (indices, bins), ``zero_bins`` the
    bin ``(feature, zero)`` that an unstored entry falls into.
    """
    tagged = rows.select(other.alias("other"), F.arrays_zip("indices", "bins").alias("entries"))
    # one row for each value of the other column: a class, or a bin of one feature
    totals = [(r.other, r.n) for r in tagged.groupBy("other").agg(F.count("*").alias("n")).collect()]
    entries = tagged.select("other", F.explode("entries").alias("e")).select("other", F.col("e.indices").alias("feature"), F.coalesce("e.bins", F.lit(MISSING)).alias("bin"))
    stored = materialize(entries.groupBy("feature", "bin", "other").agg(F.count("*").alias("n")))
    values = F.explode(F.array(*[F.struct(F.lit(v).cast(tagged.schema["other"].dataType).alias("other"), F.lit(n).cast("long").alias("total")) for v, n in totals])).alias("t")
    held = stored.groupBy("feature", "other").agg(F.sum("n").alias("held"))
    zeros = zero_bins.select("feature", F.col("zero").alias("bin"), values).select("feature", "bin", "t.other", "t.total").join(held, ["feature", "other"], "left")
    zeros = zeros.select("feature", "bin", "other", (F.col("total") - F.coalesce("held", F.lit(0))).alias("n"))
    return stored.unionByName(zeros).groupBy("feature", "bin", "other").agg(F.sum("n").alias("n")).where("n > 0")


def mutual_information(joint: DataFrame) -> DataFrame:
    """``(feature, information)`` in nats, from counts of joint occurrence ``(feature, bin, other, n)``."""

    def total(*columns: str) -> Column:
        return F.sum("n").over(Window.partitionBy("feature", *columns)).cast("double")

    parts = joint.select("feature", "n", total("bin").alias("own"), total("other").alias("others"), total().alias("all"))
    return parts.groupBy("feature").agg(F.sum(F.col("n") / F.col("all") * F.log(F.col("n") * F.col("all") / (F.col("own") * F.col("others")))).alias("information"))


def select_features(rows: DataFrame, cut_points: DataFrame, n_picks: int = 10, label: str = "label") -> DataFrame:
    """``(pick, feature, relevance, redundancy)`` of the ``n_picks`` best features, fewer if there are not as many.

    ``rows`` holds the label and sparse vectors of bin ids (indices, bins), and
    ``cut_points`` the boundaries (feature, cut_point, id) of all features.
    Relevance less redundancy is compared at 9 decimals, ties to the smallest
    feature. Each pick reads the vectors once.
    """
    spark = rows.sparkSession
    rows = materialize(rows.select(F.col(label).alias("label"), "indices", "bins"))
    zero_bins = materialize(group_boundaries(cut_points, ["feature"]).select("feature", bin_id_from_array(F.lit(0.0), F.col("cuts"), "clamp").alias("zero")))
    relevance = mutual_information(joint_counts(rows, F.col("label"), zero_bins)).withColumnRenamed("information", "relevance")
    scores = materialize(relevance.join(zero_bins, "feature").withColumn("repeated", F.lit(0.0)))
    picks: list[tuple] = []
    while len(picks) < n_picks:
        redundancy = F.col("repeated") / max(len(picks), 1)
        worth = F.round(F.col("relevance") - redundancy, SCORE_DECIMALS)
        left = scores.where(~F.col("feature").isin([p[1] for p in picks]))
        best = left.orderBy(worth.desc(), "feature").select("feature", "relevance", redundancy.alias("redundancy"), "zero").first()
        if best is None:
            break
        picks.append((len(picks) + 1, best.feature, best.relevance, best.redundancy))
        if len(picks) < n_picks:
            place = F.array_position("indices", F.lit(best.feature).cast("int"))
            own = F.when(place > 0, F.coalesce(F.get("bins", place.cast("int") - 1), F.lit(MISSING))).otherwise(F.lit(best.zero))
            shared = mutual_information(joint_counts(rows, own, zero_bins))
            scores = materialize(scores.join(shared, "feature").withColumn("repeated", F.col("repeated") + F.col("information")).drop("information"))
    return spark.createDataFrame(picks, "pick int, feature int, relevance double, redundancy double")
