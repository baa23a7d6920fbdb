"""The greedy class-separation fit, keyed by group so one loop fits many features.

Rules (per group):

* Bins are right-closed ``(lo, hi]``; the first bin also holds the minimum.
* A bin's term is ``(largest class count)^2 / rows``; a binning's score is the
  mean of its terms. The fit starts with one bin ``[min, max]`` at score 0.
* Each round, the candidates are the observed values other than a bin's upper
  bound; a candidate's own rows go left. The candidate whose binning scores
  highest over all bins wins (scores rounded to 9 decimals, ties to the
  smallest value). It is accepted only if its rounded score beats the current
  one; otherwise the group is done.
* Rounds run while ``bins < k`` and ``accepted cuts < d - 2``, with ``k`` the
  classes and ``d`` the distinct values of the group.
* The boundaries are the minimum, the accepted cuts and the maximum, sorted
  and numbered from 0 with repeats kept (a cut at the minimum gives the
  minimum twice).

Execution: the input is one row per value and class, so the number of classes
does not matter. It is dealt into slices by range of (group, value). Left of a
cut, the largest class count is a running maximum: a class's count only grows
at its own rows. So one pass over a slice scores all its candidates, given what
lies before and after the slice, which is a row per slice and class.

A bin that is not split keeps its best candidates, so after the first round
only the two bins made by the last cut are read. Their state, bins included as
a short array, is checkpointed after every round, so the plan does not grow.
All groups advance together: a thousand features take as many rounds as the
feature with the most classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.execution import DEFAULT_MAX_BROADCAST_ROWS, materialize
from classbins.functions.scores import PARTS, SCORE_DECIMALS, exact_term, mean_term, score_key

# Most rows in a partition, on average, where their number is chosen by the number of rows.
SLICE_ROWS = 200_000

# Relative room for the rounding of doubles when candidates are preselected.
ROUNDING = 1e-13

# All rows ahead of the current one. What comes after a row is taken in descending
# order, as Spark reads a frame that grows from the start only once.
EARLIER = (Window.unboundedPreceding, -1)

CUTS = "array<struct<gain: decimal(38,0), cut: double, left_n: bigint, left_top: bigint, right_n: bigint, right_top: bigint>>"


@dataclass
class SlicedCounts:
    """Counts ``(group, slice, value, label, n, upto, opens)``: ``upto`` counts the class up to this value within the slice.

    ``opens`` marks one row of every value. ``group`` is a struct of the group keys, in which NULL equals NULL.
    ``n_slices`` is the number of (group, slice). ``spread`` lists the groups with more than one slice, fewer
    than there are slice numbers, and ``n_pieces`` is their number of (group, slice, label).
    """

    rows: DataFrame
    n_groups: int
    n_slices: int
    n_pieces: int
    spread: DataFrame | None
    n_partitions: int | None = None

    def by_slice(self, rows: DataFrame, *keys: str) -> DataFrame:
        """``rows`` dealt by ``keys``, over as many partitions as their number asks for."""
        return rows.repartition(*([self.n_partitions] if self.n_partitions else []), *keys)


def sliced_counts(counts: DataFrame, keys: Sequence[str], n_partitions: int | None = None) -> SlicedCounts:
    """Deal ``(keys..., value, label, n)`` into slices by range of (group, value), so no group is sorted in one task."""
    rows = counts.select(F.struct(*keys).alias("group"), "value", "label", "n")
    ranged = rows.repartitionByRange(*([n_partitions] if n_partitions else []), "group", "value")
    ranged = ranged.withColumn("slice", F.spark_partition_id()).repartition(*([n_partitions] if n_partitions else []), "group", "slice")
    # Both windows keep to that one shuffle by slice.
    ordered = Window.partitionBy("group", "slice").orderBy("value")
    own = Window.partitionBy("group", "slice", "label").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.lag("value").over(ordered) != F.col("value"), F.col("value").isNotNull())
    # the slice number comes from the partitioning, so it is written before anything reads it
    sliced = materialize(ranged.withColumn("opens", opens).withColumn("upto", F.sum("n").over(own)))
    per_piece = sliced.groupBy("group", "slice", "label").agg(F.count("*").alias("rows"))
    sizes = per_piece.groupBy("group").agg(F.count_distinct("slice").alias("slices"), F.count("*").alias("pieces"), F.sum("rows").alias("rows"))
    pieces = F.coalesce(F.sum(F.when(F.col("slices") > 1, F.col("pieces"))), F.lit(0))
    n_groups, n_slices, n_pieces, n_rows = sizes.agg(F.count("*"), F.coalesce(F.sum("slices"), F.lit(0)), pieces, F.coalesce(F.sum("rows"), F.lit(0))).first()
    spread = materialize(sizes.where("slices > 1").select("group")) if n_slices > n_groups else None
    return SlicedCounts(sliced, n_groups, n_slices, n_pieces, spread, n_partitions or slices_for(counts.sparkSession, n_rows))


def slices_for(spark: SparkSession, n_rows: int) -> int | None:
    """How many partitions keep a task at ``SLICE_ROWS`` rows, or None where the session's own number does."""
    n = -(-n_rows // SLICE_ROWS)
    return n if n > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def _bin(lo: Column, hi: Column, n: Column, top: Column) -> Column:
    """A bin whose candidates are not known yet (``cuts`` is NULL)."""
    return F.struct(
        lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), n.alias("n"), top.alias("top"), F.lit(None).cast(CUTS).alias("cuts")
    )


def initial_state(counts: SlicedCounts, keys: Sequence[str], classes: DataFrame | None = None) -> DataFrame:
    """One bin ``[min, max]`` per group at score 0.

    ``k`` is the number of classes with rows in the group, or ``n_classes`` of
    ``classes`` (keys..., n_classes) when given.
    """
    per_class = counts.rows.groupBy("group", "label").agg(F.sum("n").alias("n"))
    totals = per_class.groupBy("group").agg(F.sum("n").alias("n"), F.max("n").alias("top"), F.count("*").alias("k"))
    values = counts.rows.groupBy("group").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum(F.col("opens").cast("int")).alias("n_values"))
    state = totals.join(values, "group")
    if classes is not None:
        given = classes.select(F.struct(*keys).alias("group"), F.col("n_classes").alias("given"))
        state = state.join(given, "group", "left").withColumn("k", F.coalesce("given", "k"))
    state = state.select(
        "group", "n_values", "min_value", F.col("k").cast("int").alias("k"), F.lit(0).alias("n_cuts"), F.lit(0).cast("decimal(28,0)").alias("score"),
        F.array(_bin(F.lit(None), F.col("max_value"), F.col("n"), F.col("top"))).alias("bins"),
    )
    return materialize(state.withColumn("active", _may_split()))


def _may_split() -> Column:
    return (F.size("bins") < F.col("k")) & (F.col("n_cuts") < F.col("n_values") - 2)


def candidates(counts: SlicedCounts, new_bins: DataFrame) -> DataFrame:
    """Every candidate of ``new_bins`` (group, lo, hi, bin_n, ...) with the rows and largest class count on either side.

    ``bin`` numbers the new bins of a group, as Spark would deal the rows anew for every step keyed by a double such as ``hi``.
    Columns: group, bin, slice, value, left_n, left_top, right_n, right_top and the other columns of ``new_bins``.
    """
    columns = [c for c in new_bins.columns if c != "group"]
    new_bins = new_bins.withColumn("bin", F.row_number().over(Window.partitionBy("group").orderBy("hi")))
    inside = (F.col("lo").isNull() | (F.col("value") > F.col("lo"))) & (F.col("value") <= F.col("hi"))
    if counts.n_slices <= DEFAULT_MAX_BROADCAST_ROWS:  # at most two new bins a group, and every group has a slice
        rows = counts.rows.join(F.broadcast(new_bins), "group").where(inside)
        rows = counts.by_slice(rows, "group", "bin", "slice")
    else:
        # joined by slice as well, so that no group meets its bins in one task
        spans = counts.rows.groupBy("group", "slice").agg(F.min("value").alias("from"), F.max("value").alias("to"))
        parts = spans.join(new_bins, "group").where((F.col("lo").isNull() | (F.col("to") > F.col("lo"))) & (F.col("from") <= F.col("hi"))).drop("from", "to")
        rows = counts.by_slice(counts.rows, "group", "slice").join(parts, ["group", "slice"]).where(inside)

    # One shuffle puts every slice in one place; all windows and sums below keep to it.
    own = Window.partitionBy("group", "bin", "slice", "label")
    rows = rows.withColumn("first", F.min(F.col("upto") - F.col("n")).over(own)).withColumn("last", F.max("upto").over(own))
    edges = None
    if counts.spread is None:
        rows = rows.withColumn("before", F.lit(0)).withColumn("after", F.lit(0))
    else:  # only groups that go on in another slice have rows around a slice
        pieces, edges = _around_slices(rows.join(F.broadcast(counts.spread), "group"))
        if 2 * counts.n_pieces <= DEFAULT_MAX_BROADCAST_ROWS:
            pieces, edges = F.broadcast(pieces), F.broadcast(edges)
        rows = rows.join(pieces, ["group", "bin", "slice", "label"], "left").fillna(0, ["before", "after"])
    by_value = rows.groupBy("group", "bin", "slice", "value").agg(
        F.sum("n").alias("own"),
        F.max(F.col("before") + F.col("upto") - F.col("first")).alias("left"),
        F.max(F.col("after") + F.col("last") - F.col("upto") + F.col("n")).alias("right"),
        *[F.first(c).alias(c) for c in columns],
    )
    if edges is None:
        by_value = by_value.withColumns({c: F.lit(0) for c in ("n_before", "top_before", "top_after")})
    else:
        by_value = by_value.join(edges, ["group", "bin", "slice"], "left").fillna(0, ["n_before", "top_before", "top_after"])
    order = Window.partitionBy("group", "bin", "slice")
    upto, beyond = order.orderBy("value").rowsBetween(Window.unboundedPreceding, 0), order.orderBy(F.desc("value")).rowsBetween(*EARLIER)
    left_n = F.col("n_before") + F.sum("own").over(upto)
    sides = by_value.select(
        "group", "bin", "slice", "value", *columns, left_n.alias("left_n"), F.greatest("top_before", F.max("left").over(upto)).alias("left_top"),
        (F.col("bin_n") - left_n).alias("right_n"), F.greatest("top_after", F.max("right").over(beyond)).alias("right_top"),
    )
    return sides.where(F.col("value") < F.col("hi"))


def _around_slices(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a bin holds outside each of its slices.

    Per class the rows ``before`` and ``after`` the slice, and per slice the
    rows ``n_before`` it and the largest class counts on either side.
    """
    pieces = rows.groupBy("group", "bin", "slice", "label").agg(F.max(F.col("last") - F.col("first")).alias("own"))
    per_class = Window.partitionBy("group", "bin", "label")
    before = F.coalesce(F.sum("own").over(per_class.orderBy("slice").rowsBetween(*EARLIER)), F.lit(0))
    pieces = pieces.withColumn("before", before).withColumn("after", F.sum("own").over(per_class) - F.col("before") - F.col("own"))
    edges = pieces.groupBy("group", "bin", "slice").agg(F.sum("own").alias("own"), F.max(F.col("before") + F.col("own")).alias("left"), F.max(F.col("after") + F.col("own")).alias("right"))
    slices = Window.partitionBy("group", "bin")
    earlier, later = slices.orderBy("slice").rowsBetween(*EARLIER), slices.orderBy(F.desc("slice")).rowsBetween(*EARLIER)
    around = {"n_before": F.sum("own").over(earlier), "top_before": F.max("left").over(earlier), "top_after": F.max("right").over(later)}
    return pieces.drop("own"), edges.select("group", "bin", "slice", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in around.items()])


def best_in_new_bins(counts: SlicedCounts, state: DataFrame, allow_min_cut: bool = True) -> DataFrame:
    """``state`` with ``cuts`` filled for the bins that lack them, in groups still running.

    ``cuts`` keeps the candidate with the most gain (left plus right term), and
    those so close that rounding the score of a whole binning could make them
    tie with it; of equal gains only the smallest value.
    """
    new = state.where("active").select("group", "min_value", "k", F.explode(F.filter("bins", lambda b: b["cuts"].isNull())).alias("b"))
    found = candidates(counts, new.select("group", "min_value", "k", "b.lo", "b.hi", F.col("b.n").alias("bin_n")))
    if not allow_min_cut:
        found = found.where(F.col("value") != F.col("min_value"))

    def term(side: str) -> Column:
        return F.col(f"{side}_top").cast("double") * F.col(f"{side}_top") / F.col(f"{side}_n")

    # Doubles find the few candidates near the best of a slice, and only those are scored exactly.
    close = (F.col("k") + 1) / F.lit(10.0**SCORE_DECIMALS)
    most = F.max("rough").over(Window.partitionBy("group", "bin", "slice"))
    near = found.withColumn("rough", term("left") + term("right")).withColumn("most", most).where(F.col("rough") >= F.col("most") * (1 - ROUNDING) - close)
    gain = (exact_term(F.col("left_top"), F.col("left_n")) + exact_term(F.col("right_top"), F.col("right_n"))).cast("decimal(38,0)")
    sides = F.struct("left_n", "left_top", "right_n", "right_top")
    distinct = near.withColumn("gain", gain).groupBy("group", "bin", "slice", "gain").agg(F.first("hi").alias("hi"), F.min("value").alias("cut"), F.min_by(sides, "value").alias("s"))
    known = distinct.groupBy("group").agg(F.collect_list(F.struct("hi", F.struct("gain", "cut", "s.*").alias("c"))).alias("known"))
    joined = state.join(F.broadcast(known) if counts.n_groups <= DEFAULT_MAX_BROADCAST_ROWS else known, "group", "left")
    room = (F.col("k") + 1).cast("decimal(10,0)") * F.lit(PARTS // 10**SCORE_DECIMALS).cast("decimal(7,0)")

    def filled(b: Column) -> Column:
        own = F.transform(F.filter(F.coalesce("known", F.array()), lambda c: c["hi"] == b["hi"]), lambda c: c["c"]).cast(CUTS)
        close = F.filter(own, lambda c: c["gain"] >= F.array_max(own)["gain"] - room)
        return F.when(b["cuts"].isNull() & F.col("active"), b.withField("cuts", close)).otherwise(b)

    return joined.withColumn("bins", F.transform("bins", filled)).drop("known")


def scored_cuts(state: DataFrame) -> DataFrame:
    """``state`` with ``options``: every kept candidate as (rounded score of the whole binning, -cut, bin's hi, sum of terms, candidate)."""
    terms = F.transform("bins", lambda b: exact_term(b["top"], b["n"]))
    total = F.aggregate("own", F.lit(0).cast("decimal(38,0)"), lambda total, term: (total + term).cast("decimal(38,0)"))

    def of_bin(b: Column, i: Column) -> Column:
        def option(c: Column) -> Column:
            terms = (F.col("total") - F.get("own", i) + c["gain"]).cast("decimal(38,0)")
            return F.struct(score_key(terms, F.size("bins") + 1).alias("key"), (-c["cut"]).alias("low"), b["hi"].alias("hi"), terms.alias("terms"), c.alias("c"))

        return F.transform(F.coalesce(b["cuts"], F.array().cast(CUTS)), option)

    scored = state.withColumn("own", terms).withColumn("total", total)
    return scored.withColumn("options", F.flatten(F.transform("bins", of_bin))).drop("own", "total")


def advance(state: DataFrame, round_no: int) -> tuple[DataFrame, DataFrame]:
    """Take the best candidate of every running group; return the new state and its trace rows."""
    s = scored_cuts(state).withColumn("best", F.when(F.col("active"), F.array_max("options")))
    accepted = F.coalesce(F.col("best.key") > F.col("score"), F.lit(False))

    def split(b: Column) -> Column:
        c, cut = F.col("best.c"), F.col("best.c.cut")
        lower, upper = _bin(b["lo"], cut, c["left_n"], c["left_top"]), _bin(cut, b["hi"], c["right_n"], c["right_top"])
        return F.when(F.col("accepted") & (b["hi"] == F.col("best.hi")), F.array(lower, upper)).otherwise(F.array(b))

    s = s.withColumn("accepted", accepted).select(
        "group", "n_values", "min_value", "k", (F.col("n_cuts") + F.col("accepted").cast("int")).alias("n_cuts"),
        F.when(F.col("accepted"), F.col("best.key")).otherwise(F.col("score")).alias("score"),
        F.flatten(F.transform("bins", split)).alias("bins"), F.col("best.c.cut").alias("cut"),
        mean_term(F.col("best.terms"), F.size("bins") + 1).alias("cut_score"), "accepted",
    )
    s = materialize(s.withColumn("active", F.col("accepted") & _may_split()))
    trace = s.where("cut IS NOT NULL").select("group", F.lit(round_no).alias("round"), "cut", F.col("cut_score").alias("score"), "accepted")
    return s.drop("cut", "cut_score", "accepted"), trace


@dataclass
class GreedyFit:
    """Result of a fit: final per-group state, the counts it was fitted on and the round trace."""

    keys: list[str]
    counts: SlicedCounts
    state: DataFrame
    round_tables: list[DataFrame] = field(default_factory=list)

    @property
    def _keys(self) -> list[Column]:
        return [F.col("group")[k].alias(k) for k in self.keys]

    @property
    def class_counts(self) -> DataFrame:
        """The fitted rows counted by value and class: ``(keys..., value, label, n)``."""
        return self.counts.rows.select(*self._keys, "value", "label", "n")

    @property
    def cut_points(self) -> DataFrame:
        """Boundaries ``(keys..., cut_point, id)``, sorted, ids from 0, repeats kept."""
        points = F.concat(F.array(F.col("min_value")), F.transform("bins", lambda b: b["hi"]))
        exploded = self.state.select("group", F.posexplode(points).alias("id", "cut_point"))
        return exploded.select(*self._keys, F.col("cut_point").cast("double"), F.col("id").cast("int"))

    @property
    def rounds(self) -> DataFrame:
        """One row per round that ran per group: ``round, cut, score, accepted``."""
        none = self.state.where(F.lit(False)).select("group", F.lit(0).alias("round"), *[F.lit(None).cast(t).alias(n) for n, t in (("cut", "double"), ("score", "double"), ("accepted", "boolean"))])
        return reduce(DataFrame.unionByName, self.round_tables or [none]).select(*self._keys, "round", "cut", "score", "accepted")

    @property
    def bins(self) -> DataFrame:
        """Final bins ``(keys..., bin_id, lo, hi, n_rows, max_count, term)``; bin 1's ``lo`` is the minimum."""
        exploded = self.state.select("group", "min_value", F.posexplode("bins").alias("at", "b"))
        term = F.col("b.top").cast("double") * F.col("b.top") / F.col("b.n")
        return exploded.select(
            *self._keys, (F.col("at") + 1).cast("int").alias("bin_id"), F.coalesce("b.lo", "min_value").alias("lo"), F.col("b.hi").alias("hi"),
            F.col("b.n").alias("n_rows"), F.col("b.top").alias("max_count"), term.alias("term"),
        )

    @property
    def summary(self) -> DataFrame:
        """Per group: rows, distinct values, classes, bins and final score.

        The score is the mean term of the final bins, summed in value order;
        a group with no accepted cut scores 0.
        """
        terms = F.aggregate("bins", F.lit(0.0), lambda acc, b: acc + b["top"].cast("double") * b["top"] / b["n"])
        rows = F.aggregate("bins", F.lit(0).cast("long"), lambda acc, b: acc + b["n"])
        return self.state.select(
            *self._keys, rows.alias("n_rows"), F.col("n_values").cast("long"), F.col("k").alias("n_classes"), F.size("bins").alias("n_bins"),
            F.when(F.col("n_cuts") == 0, F.lit(0.0)).otherwise(terms / F.size("bins")).alias("score"),
        )


def greedy_fit(
    counts: DataFrame,
    keys: Sequence[str],
    *,
    classes: DataFrame | None = None,
    allow_min_cut: bool = True,
    max_rounds: int | None = None,
    n_partitions: int | None = None,
) -> GreedyFit:
    """Fit every group of value-by-class counts ``(keys..., value, label, n)``, one row per value and class, n above 0.

    ``keys`` must name at least one column; a single feature is fitted under a
    constant key. ``max_rounds`` stops early (used to inspect the state after a
    given round); by default the loop runs until no group is active.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("greedy_fit needs at least one key column")
    sliced = sliced_counts(counts, keys, n_partitions)
    state = initial_state(sliced, keys, classes)
    traces: list[DataFrame] = []
    while (max_rounds is None or len(traces) < max_rounds) and not state.where("active").isEmpty():
        state, trace = advance(best_in_new_bins(sliced, state, allow_min_cut), len(traces) + 1)
        traces.append(trace)
    return GreedyFit(keys=keys, counts=sliced, state=state, round_tables=traces)


def cut_point_table(points: DataFrame, keys: Sequence[str], value: str = "cut_point") -> DataFrame:
    """Sort a multiset of boundaries per group and number them from 0, keeping repeats."""
    order = Window.partitionBy(*keys).orderBy(F.col(value))
    return points.select(
        *keys,
        F.col(value).cast("double").alias("cut_point"),
        (F.row_number().over(order) - 1).cast("int").alias("id"),
    )
