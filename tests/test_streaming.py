"""Streaming jobs on files written here, including a stop and restart on the same checkpoint."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from classbins.operators.pairs import training_pairs
from classbins.plans.discretize import fit_cut_points
from classbins.streaming import jobs
from classbins.streaming.sinks import read_committed, write_batch_once

SCHEMA = "id long, x double, y int"


def chunk(spark, seed: int, n: int = 200):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = round(rnd.uniform(0, 10), 1)
        rows.append((seed * 1000 + i, x if rnd.random() > 0.05 else None, int(x > 4) + int(x > 7)))
    return spark.createDataFrame(rows, SCHEMA)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_running_counts_survive_a_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    parts = [chunk(spark, s) for s in (1, 2, 3)]
    land(parts[0], src)
    land(parts[1], src)
    jobs.count_stream(jobs.file_stream(spark, src, SCHEMA), "x", "y", output=out, checkpoint=ckpt)
    land(parts[2], src)
    jobs.count_stream(jobs.file_stream(spark, src, SCHEMA), "x", "y", output=out, checkpoint=ckpt)
    got = sorted((r.value, r.label, r.n) for r in jobs.current_counts(spark, out).collect())
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    pairs = training_pairs(whole, "x", "y", nulls="skip")
    expected = sorted((r.value, r.label, r["count"]) for r in pairs.groupBy("value", "label").count().collect())
    assert got == expected


def test_refit_after_each_batch_ends_at_the_batch_fit(spark, scratch):
    src = f"{scratch}/in"
    parts = [chunk(spark, s) for s in (4, 5)]
    for p in parts:
        land(p, src)
    jobs.refit_stream(jobs.file_stream(spark, src, SCHEMA), "x", "y", output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
    published = jobs.published_boundaries(spark, f"{scratch}/out")
    assert published.select("batch_id").distinct().count() == 2
    final = sorted((r.id, r.cut_point) for r in jobs.latest_boundaries(spark, f"{scratch}/out").collect())
    batch = fit_cut_points(parts[0].unionByName(parts[1]), "x", "y").cut_points
    assert final == sorted((r.id, r.cut_point) for r in batch.collect())


def test_binned_stream_equals_batch_binning(spark, scratch):
    src = f"{scratch}/in"
    land(chunk(spark, 6), src)
    land(chunk(spark, 7), src)
    sets = spark.createDataFrame([(1, "x", 0.0, 0), (1, "x", 4.0, 1), (1, "x", 10.0, 2)], "set_id long, feature string, cut_point double, id int")
    jobs.bin_stream(jobs.file_stream(spark, src, SCHEMA), "x", sets, output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", keep=["id"])
    jobs.bin_stream(jobs.file_stream(spark, src, SCHEMA), "x", sets, output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", keep=["id"])
    got = sorted((r.id, r.bin_id) for r in spark.read.parquet(f"{scratch}/out").collect())
    rows = spark.read.parquet(src).collect()
    expected = sorted((r.id, None if r.x is None else (1 if r.x <= 4.0 else 2)) for r in rows)
    assert got == expected


def test_batch_writer_skips_a_batch_already_committed(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    write_batch_once(df, 0, scratch)
    write_batch_once(df, 0, scratch)
    write_batch_once(df.where(F.col("a") == 1), 1, scratch)
    got = sorted((r.batch_id, r.a) for r in read_committed(spark, scratch, "a int").collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_daily_counts_drop_rows_that_arrive_too_late(spark, scratch):
    src = f"{scratch}/in"
    day = datetime.datetime(2026, 1, 1, 12)
    schema = "x double, y int, at timestamp"
    land(spark.createDataFrame([(1.0, 0, day), (1.0, 0, day)], schema), src)
    land(spark.createDataFrame([(2.0, 1, day + datetime.timedelta(days=5))], schema), src)
    land(spark.createDataFrame([(2.0, 1, day + datetime.timedelta(days=6))], schema), src)
    # Arrives after its day was closed and written, so it is dropped.
    land(spark.createDataFrame([(1.0, 0, day)], schema), src)
    land(spark.createDataFrame([(3.0, 1, day + datetime.timedelta(days=10))], schema), src)
    jobs.daily_count_stream(
        jobs.file_stream(spark, src, schema), "x", "y", "at", output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", allowed_lateness="1 day"
    )
    got = sorted((str(r.day), r.value, r.label, r.n) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("2026-01-01", 1.0, 0, 2), ("2026-01-06", 2.0, 1, 1), ("2026-01-07", 2.0, 1, 1)]
