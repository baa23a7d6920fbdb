"""Versioned stored tables: folding count batches once, and replacing boundary sets."""

from __future__ import annotations

import datetime

from classbins.operators.frequencies import merge_frequency_tables
from classbins.sources.tables import VersionedTable, fold_batches, upsert_cut_sets


def updates(spark):
    return spark.createDataFrame(
        [
            (1, "a", 1.0, [1, 2]),
            (1, "a", 2.0, [0, 1]),
            (2, "a", 1.0, [3, 0]),
            (2, "b", 5.0, [1, 1, 1]),
            (3, "b", 5.0, [0, 0, 2]),
            (3, "a", 3.0, [0, 0]),
        ],
        "batch_id long, feature string, value double, counts array<bigint>",
    )


def as_dict(df):
    return {(r.feature, r.value): list(r.counts) for r in df.collect()}


def test_fold_applies_each_batch_once_across_restarts(spark, scratch):
    all_rows = updates(spark)
    first = VersionedTable(spark, f"{scratch}/store")
    fold_batches(first, all_rows.where("batch_id < 3"))
    restarted = VersionedTable(spark, f"{scratch}/store")
    fold_batches(restarted, all_rows)
    again = fold_batches(restarted, all_rows)
    assert restarted.applied_batches() == {1, 2, 3}
    assert as_dict(again) == as_dict(merge_frequency_tables(all_rows.drop("batch_id")))
    assert restarted.log().count() == 3


def test_many_batches_share_a_folder_and_keep_the_state_after_each(spark, scratch):
    rows = [(b, "a", float(v), [b, 1]) for b in range(1, 31) for v in (0, b % 4)]
    batches = spark.createDataFrame(rows, updates(spark).schema)
    store = VersionedTable(spark, f"{scratch}/store")
    fold_batches(store, batches.where("batch_id <= 10"))
    fold_batches(store, batches)
    assert store.log().count() == 30
    assert store.log().select("version").distinct().count() == 2
    for seq in (1, 10, 11, 29, 30):
        assert as_dict(store.read(seq)) == as_dict(merge_frequency_tables(batches.where(f"batch_id <= {seq}")))


def test_upsert_replaces_refitted_features_only(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/sets")
    stored = spark.createDataFrame(
        [(1, "qty", 1.0, 0, datetime.datetime(2025, 1, 1)), (1, "qty", 50.0, 1, datetime.datetime(2025, 1, 1)),
         (2, "qty", 10.0, 0, datetime.datetime(2025, 1, 1)), (2, "qty", 20.0, 1, datetime.datetime(2025, 1, 1)),
         (3, "grade", 0.0, 0, datetime.datetime(2025, 1, 1)), (3, "grade", 3.0, 1, datetime.datetime(2025, 1, 1))],
        "set_id long, feature string, cut_point double, id int, created_at timestamp",
    )
    store.commit(stored)
    new_cuts = spark.createDataFrame([("qty", 1.0, 0), ("qty", 13.0, 1), ("qty", 50.0, 2)], "feature string, cut_point double, id int")
    when = datetime.datetime(2026, 7, 1)
    once = sorted(tuple(r) for r in upsert_cut_sets(store, new_cuts, when).collect())
    twice = sorted(tuple(r) for r in upsert_cut_sets(store, new_cuts, when).collect())
    assert once == twice
    qty = [r for r in once if r[1] == "qty"]
    assert len({r[0] for r in qty}) == 1 and [r[2] for r in sorted(qty, key=lambda r: r[3])] == [1.0, 13.0, 50.0]
    assert sorted(r[2] for r in once if r[1] == "grade") == [0.0, 3.0]
