"""Plan shape: built-in expressions only, no cartesian products, pushed-down scans."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from classbins.execution import materialize
from classbins.operators.fit import advance, best_in_new_bins, candidates, initial_state, sliced_counts
from classbins.operators.frequencies import class_counts
from classbins.operators.pairs import training_pairs
from classbins.plans.discretize import discretize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pair_counts(spark, n_values: int, n_classes: int):
    pairs = spark.createDataFrame([(float(x % n_values), x % n_classes) for x in range(500)], "value double, label int")
    return class_counts(pairs.withColumn("feature", F.lit("x")), ["feature"])


def test_round_plan_is_built_in_and_keeps_slices_apart(spark):
    for n_partitions in (1, 4):
        counts = sliced_counts(pair_counts(spark, 37, 3), ["feature"], n_partitions)
        assert counts.n_slices == n_partitions
        plan = plan_of(best_in_new_bins(counts, initial_state(counts, ["feature"])))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert not any(node in plan for node in PYTHON_NODES)
        # candidates are ordered within a slice, never within a whole group
        assert "hashpartitioning(group" in plan and all("slice" in line for line in plan.splitlines() if "REPARTITION_BY_COL" in line)


def test_a_round_shuffles_the_rows_once(spark):
    rows = [(g, float(x), x % 3) for g in range(20) for x in range(30)]
    counts = sliced_counts(class_counts(spark.createDataFrame(rows, "g int, value double, label int"), ["g"]), ["g"])
    assert counts.n_slices == 20
    plan = plan_of(best_in_new_bins(counts, initial_state(counts, ["g"])))
    assert sum("Exchange hashpartitioning" in line and "slice" in line for line in plan.splitlines()) == 1


def test_later_rounds_read_only_the_bins_of_the_last_cut(spark):
    """Four steps of one class each: after the first cut, the bin that was not split keeps its candidates."""
    rows = [(float(x), x // 25) for x in range(100)]
    counts = sliced_counts(class_counts(spark.createDataFrame(rows, "value double, label int").withColumn("feature", F.lit("x")), ["feature"]), ["feature"])
    state = initial_state(counts, ["feature"])
    for round_no in (1, 2):
        state, _ = advance(best_in_new_bins(counts, state), round_no)
    bins = state.first().bins
    assert len(bins) == 3 and [b.cuts is None for b in bins].count(True) == 2
    kept = next(b for b in bins if b.cuts is not None)
    new = state.select("group", F.explode(F.filter("bins", lambda b: b["cuts"].isNull())).alias("b")).select("group", "b.lo", "b.hi", F.col("b.n").alias("bin_n"))
    read = {r.value for r in candidates(counts, new).collect()}
    assert read and all(not ((kept.lo is None or v > kept.lo) and v <= kept.hi) for v in read)


def test_scan_reads_only_the_fitted_columns(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "observations.parquet")
    df = spark.read.parquet(path)
    pairs = training_pairs(df, "reading", "outcome", nulls="skip")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<outcome:int,reading:double>" in plan
    assert "PushedFilters: [IsNotNull(outcome)" in plan


def test_transform_is_a_projection(spark):
    df = spark.createDataFrame([(float(x), x % 2) for x in range(20)], "x double, y int")
    table, _ = discretize(df, "x", "y")
    plan = plan_of(table)
    assert "Exchange" not in plan and "Join" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_materialized_tables_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())

    def shuffled():
        return {f for inner in ("", "spark-*/") for f in glob.glob(f"{folder}/{inner}blockmgr-*/*/shuffle_*")}

    before = shuffled()
    table = materialize(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    until = time.time() + 5
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100
    table.groupBy("count").count().collect()
    assert shuffled() - before  # other queries keep theirs
