"""Streaming jobs over observations arriving as files.

* ``bin_stream`` bins a column of every incoming row with stored boundary
  sets and appends the ids to a file sink (exactly once through the sink's
  log and the query checkpoint).
* ``count_stream`` keeps value-by-class counts as streaming state and logs
  every batch's changed counts; the current table is the latest count of each
  key.
* ``refit_stream`` refits the boundaries after every batch from the running
  counts held in state and publishes them per batch.
* ``daily_count_stream`` counts value-by-class rows per event-time day with a
  watermark, so rows that arrive too late are dropped and closed days are
  appended once.

Each job runs until the available input is consumed (``availableNow``); run it
again on the same checkpoint folder to continue after a stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbins.functions.time import MICROS_PER_DAY, utc_instant
from classbins.operators.fit import greedy_fit
from classbins.operators.pairs import training_pairs
from classbins.operators.transform import apply_boundary_sets
from classbins.streaming.sinks import read_committed, write_batch_once


def file_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def bin_stream(
    stream: DataFrame,
    column: str,
    cut_sets: DataFrame,
    *,
    output: str,
    checkpoint: str,
    keep: Sequence[str] = (),
    out_of_range: str = "error",
) -> StreamingQuery:
    """Append ``(set_id, keep..., bin_id)`` for every stored set of ``column`` and every row."""
    rows = stream.select(*keep, F.lit(column).alias("feature"), F.col(column).cast("double").alias("value"))
    sets = cut_sets.where(F.col("feature") == column)
    binned = apply_boundary_sets(rows, sets, keep=keep, out_of_range=out_of_range)
    writer = binned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer.trigger(availableNow=True).start(output))


def _pairs(stream: DataFrame, feature: str, label: str, keep: Sequence[str] = ()) -> DataFrame:
    return training_pairs(stream, feature, label, keep=keep, nulls="skip")


def count_stream(stream: DataFrame, feature: str, label: str, *, output: str, checkpoint: str) -> StreamingQuery:
    """Keep ``(value, label) -> n`` as state and log each batch's changed counts under ``output``."""
    counts = _pairs(stream, feature, label).groupBy("value", "label").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: write_batch_once(batch, batch_id, output))
    return _run(writer.trigger(availableNow=True).start())


def current_counts(spark: SparkSession, output: str, label_type: str = "int") -> DataFrame:
    """The running counts after the last committed batch: the latest ``n`` of every key."""
    log = read_committed(spark, output, f"value double, label {label_type}, n bigint")
    return log.groupBy("value", "label").agg(F.max_by("n", "batch_id").alias("n"))


def refit_stream(
    stream: DataFrame,
    feature: str,
    label: str,
    *,
    output: str,
    checkpoint: str,
) -> StreamingQuery:
    """After every batch, refit the boundaries on all rows so far and publish them under ``output``."""
    counts = _pairs(stream, feature, label).groupBy("value", "label").agg(F.count(F.lit(1)).alias("n"))

    def refit(batch: DataFrame, batch_id: int) -> None:
        fit = greedy_fit(batch.withColumn("feature", F.lit(feature)), ["feature"])
        if fit.counts.n_slices:
            write_batch_once(fit.cut_points.select("cut_point", "id"), batch_id, output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refit)
    return _run(writer.trigger(availableNow=True).start())


def published_boundaries(spark: SparkSession, output: str) -> DataFrame:
    """Every batch's published boundaries ``(batch_id, cut_point, id)``."""
    return read_committed(spark, output, "cut_point double, id int")


def latest_boundaries(spark: SparkSession, output: str) -> DataFrame:
    """The boundaries published after the last batch."""
    published = published_boundaries(spark, output)
    last = published.agg(F.max("batch_id").alias("_last"))
    return published.join(F.broadcast(last), F.col("batch_id") == F.col("_last")).select("cut_point", "id")


def daily_count_stream(
    stream: DataFrame,
    feature: str,
    label: str,
    event_time: str,
    *,
    output: str,
    checkpoint: str,
    allowed_lateness: str = "2 days",
) -> StreamingQuery:
    """Append ``(day, value, label, n)`` per UTC event-time day once the watermark closes the day.

    Rows whose event time is older than the watermark (the latest event time
    seen minus ``allowed_lateness``) when they arrive are dropped.
    """
    pairs = _pairs(stream, feature, label, keep=[event_time])
    timed = pairs.withColumn("_event", utc_instant(pairs, event_time)).withWatermark("_event", allowed_lateness)
    counts = timed.groupBy(F.window("_event", "1 day").alias("_day"), "value", "label").agg(F.count(F.lit(1)).alias("n"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("_day.start")) / F.lit(MICROS_PER_DAY)).cast("int"))
    out = counts.select(day.alias("day"), "value", "label", "n")
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer.trigger(availableNow=True).start(output))
