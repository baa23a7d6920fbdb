"""Fits over the shared order, customer, event and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.jobs.common import read_table
from classbins.jobs.fit_sql import single_fit_sql
from classbins.operators import scoring
from classbins.operators.transform import boundary_list
from classbins.plans import discretize as plans


def bin_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Which ranges of order-line quantity best separate the return flags.

    One row per fitted bin and flag: the bin's range and how many lines of
    that flag fall into it, zero counts included.
    """
    lineitem = read_table(spark, root, "lineitem")
    fit = plans.fit_cut_points(lineitem, "l_quantity", "l_returnflag")
    quanta = scoring.bin_class_counts(fit.class_counts, boundary_list(fit.cut_points))
    bins = fit.bins.select("bin_id", "lo", "hi")
    return quanta.join(F.broadcast(bins), "bin_id").select("bin_id", "lo", "hi", F.col("label").alias("flag"), "n")


def fit_event_value_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of event values against the event type."""
    events = read_table(spark, root, "events")
    return plans.fit_cut_points(events, "value", "event_type").cut_points.select("cut_point", "id")


def fit_account_balance_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of customer account balance against market segment."""
    customer = read_table(spark, root, "customer")
    return plans.fit_cut_points(customer, "c_acctbal", "c_mktsegment").cut_points.select("cut_point", "id")


def fit_doc_length_quality(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of document length against the quality label of the labels table."""
    documents = read_table(spark, root, "documents").select("doc_id", "n_chars")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    joined = documents.join(labels, "doc_id")
    return plans.fit_cut_points(joined, "n_chars", "quality").cut_points.select("cut_point", "id")


# The fits above as reference SQL; rounds reach the largest class count minus one.

FIT_EVENT_VALUE_BY_TYPE_SQL = single_fit_sql(
    "SELECT CASE WHEN value = 0 THEN 0.0 ELSE CAST(value AS DOUBLE) END AS v, event_type AS y FROM events "
    "WHERE value IS NOT NULL AND NOT isnan(CAST(value AS DOUBLE)) AND event_type IS NOT NULL",
    4,
)

FIT_ACCOUNT_BALANCE_BY_SEGMENT_SQL = single_fit_sql(
    "SELECT CASE WHEN c_acctbal = 0 THEN 0.0 ELSE CAST(c_acctbal AS DOUBLE) END AS v, c_mktsegment AS y FROM customer "
    "WHERE c_acctbal IS NOT NULL AND NOT isnan(CAST(c_acctbal AS DOUBLE)) AND c_mktsegment IS NOT NULL",
    4,
)

FIT_DOC_LENGTH_QUALITY_SQL = single_fit_sql(
    "SELECT CAST(d.n_chars AS DOUBLE) + 0.0 AS v, l.quality AS y FROM documents d JOIN labels l USING (doc_id) "
    "WHERE d.n_chars IS NOT NULL AND l.quality IS NOT NULL",
    1,
)


def fit_extended_price_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Boundaries of order-line extended price against the return flag.

    Nearly every line has its own price, so the frequency table is almost as
    large as the input: the case the range-partitioned running counts exist for.
    """
    lineitem = read_table(spark, root, "lineitem")
    return plans.fit_cut_points(lineitem, "l_extendedprice", "l_returnflag").cut_points.select("cut_point", "id")


FIT_EXTENDED_PRICE_BY_FLAG_SQL = single_fit_sql(
    "SELECT CASE WHEN l_extendedprice = 0 THEN 0.0 ELSE CAST(l_extendedprice AS DOUBLE) END AS v, l_returnflag AS y "
    "FROM lineitem WHERE l_extendedprice IS NOT NULL AND NOT isnan(CAST(l_extendedprice AS DOUBLE)) AND l_returnflag IS NOT NULL",
    2,
)

BIN_CLASS_SUMMARY_SQL = f"""
WITH p AS (SELECT CAST(l_quantity AS DOUBLE) + 0.0 AS v, l_returnflag AS y FROM lineitem
           WHERE l_quantity IS NOT NULL AND NOT isnan(CAST(l_quantity AS DOUBLE)) AND l_returnflag IS NOT NULL),
cuts AS ({single_fit_sql("SELECT v, y FROM p", 2)}),
bins AS (SELECT id AS bin_id, lag(cut_point) OVER (ORDER BY id) AS lo, cut_point AS hi FROM cuts),
tagged AS (SELECT CAST(1 + (SELECT count(*) FROM cuts WHERE id >= 1 AND cut_point < p.v) AS INTEGER) AS bin_id, y FROM p),
flags AS (SELECT DISTINCT y FROM p)
SELECT CAST(bins.bin_id AS INTEGER) AS bin_id, bins.lo, bins.hi, flags.y AS flag, count(tagged.y) AS n
FROM bins CROSS JOIN flags LEFT JOIN tagged ON tagged.bin_id = bins.bin_id AND tagged.y = flags.y
WHERE bins.bin_id >= 1
GROUP BY bins.bin_id, bins.lo, bins.hi, flags.y
"""
