"""Customer segments: how recently, how often and for how much a customer ordered, binned by what they ordered afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.functions.time import utc_date
from classbins.jobs.common import read_table
from classbins.plans.discretize import discretize_columns

FIRST_LATER_DAY = "2000-01-01"


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer who ordered before 2000, with bins that best separate how often they ordered from then on.

    Orders without a customer or a date are left out; a missing price counts as 0.
    """
    orders = read_table(spark, root, "orders")
    day, split = utc_date(orders, "o_orderdate"), F.lit(FIRST_LATER_DAY).cast("date")
    price = F.coalesce(F.nanvl(F.col("o_totalprice").cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = orders.where("o_custkey is not null and o_orderdate is not null").select(F.col("o_custkey").alias("custkey"), day.alias("day"), price.alias("price"))
    past = F.col("day") < split
    customers = rows.groupBy("custkey").agg(
        F.date_diff(split, F.max(F.when(past, F.col("day")))).alias("days_since"),
        F.count_if(past).alias("n_orders"),
        F.round(F.sum(F.when(past, F.col("price"))), 2).alias("spend"),
        F.count_if(~past).alias("n_later"),
    )
    customers = customers.where("n_orders > 0")
    if customers.isEmpty():
        return customers.select("*", *[F.lit(None).cast("int").alias(c) for c in ("recency_bin", "frequency_bin", "spend_bin")])
    measures = {"recency_bin": "days_since", "frequency_bin": "n_orders", "spend_bin": "spend"}
    table, _ = discretize_columns(customers.select("*", *[F.col(c).alias(name) for name, c in measures.items()]), list(measures), "n_later")
    return table
