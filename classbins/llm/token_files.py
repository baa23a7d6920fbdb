"""Token ids in ORC files, in order of document id.

Integer columns are run-length encoded; row indexes and Bloom filters on the document id let a
reader skip stripes and row groups, and stripes are read in parallel. Each row keeps its place in
its file, so the place in the whole collection needs only one total per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbins.jobs.common import output_path
from classbins.llm.token_ids import default_tokenizer, encoded

END_ID = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            ids = list(encoded(rows["text"], tokenizer, end_id))
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(place + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(ids).view(np.int32))),
                ],
                ["doc_id", "part", "place", "ids"],
            )
            place += int(ends[-1])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> None:
    """Write (doc_id, part, place, ids) of every row to new ORC files under ``path``, by ascending id.

    NULL and empty texts hold the end id alone. NULL ids come first; repeated ids are all kept.
    Other columns are ignored. ``place`` counts the ids before the row in its part.
    """
    tokenizer = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda b: _encode(b, tokenizer, end_id), "doc_id long, part int, place long, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["place"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "part", "place", "n_tokens", "ids_crc32"],
        )


def read_token_places(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored row; start counts all ids before it in the collection."""
    stored = spark.read.orc(path)
    ends = stored.groupBy("part").agg(F.sum(F.size("ids").cast("long")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = ends.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    rows = stored.mapInArrow(_summarise, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read back from token files written for the purpose."""
    path = output_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_places(spark, path)
