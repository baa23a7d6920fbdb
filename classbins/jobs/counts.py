"""Jobs over partial value-by-class counts (``value_counts``) and stored boundary sets (``cut_sets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.jobs.common import output_path, read_table
from classbins.jobs.fit_sql import greedy_fit_sql
from classbins.operators import frequencies as freqs
from classbins.operators.fit import cut_point_table as number_cut_points
from classbins.operators.fit import greedy_fit
from classbins.sources.tables import VersionedTable, fold_batches


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "value_counts")


def merge_frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Partial count arrays added slot by slot per feature and value."""
    return freqs.merge_frequency_tables(value_counts(spark, root), ["feature"])


def fit_from_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries per feature fitted from counts that are already aggregated.

    Each feature's class count is the length of its count arrays; values whose
    summed counts are all zero do not exist.
    """
    partial = value_counts(spark, root)
    widths = partial.groupBy("feature").agg(F.max(F.size("counts")).alias("n_classes"))
    slots = partial.select("feature", "value", F.posexplode("counts").alias("label", "n")).where("n > 0")
    counts = slots.groupBy("feature", "value", "label").agg(F.sum("n").alias("n"))
    return greedy_fit(counts, ["feature"], classes=widths).cut_points.select("feature", "cut_point", "id")


def cut_point_table(spark: SparkSession, root: str) -> DataFrame:
    """Every stored set's boundaries re-sorted and numbered from 0, repeats kept."""
    sets = read_table(spark, root, "cut_sets")
    return number_cut_points(sets.select("set_id", "cut_point"), ["set_id"])


def upsert_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """The upstream count batches folded one at a time into a stored frequency table.

    The fold runs twice over the same input; the second run finds every batch
    in the log and changes nothing.
    """
    store = VersionedTable(spark, output_path(spark, "frequency-store"))
    updates = value_counts(spark, root)
    fold_batches(store, updates)
    return fold_batches(store, updates).select("feature", "value", "counts")


# Reference SQL (DuckDB) stating what some of the jobs above return.

MERGE_FREQUENCY_TABLES_SQL = """
WITH e AS (SELECT feature, value, generate_subscripts(counts, 1) AS i, unnest(counts) AS c FROM value_counts),
s AS (SELECT feature, value, i, CAST(sum(c) AS BIGINT) AS c FROM e GROUP BY feature, value, i)
SELECT feature, value, list(c ORDER BY i) AS counts FROM s GROUP BY feature, value
"""

CUT_POINT_TABLE_SQL = """
SELECT set_id, cut_point, CAST(row_number() OVER (PARTITION BY set_id ORDER BY cut_point) - 1 AS INTEGER) AS id
FROM cut_sets
"""

FIT_FROM_FREQUENCIES_SQL = f"""
SELECT g AS feature, cut_point, id FROM ({greedy_fit_sql(
    "SELECT feature AS g, value AS v, i AS y, c AS n FROM ("
    "SELECT feature, value, generate_subscripts(counts, 1) AS i, unnest(counts) AS c FROM value_counts)",
    5,
    classes_sql="SELECT feature AS g, max(len(counts)) AS k FROM value_counts GROUP BY feature",
)})
"""
