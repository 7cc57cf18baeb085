"""The customer dimension: one timeline per customer over attributes, balance and nation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.reading import validity_history

ATTRIBUTES = ("c_name", "c_address", "c_phone", "c_mktsegment", "c_comment")


def customer_history(tables: Mapping[str, DataFrame], kept: DataFrame) -> DataFrame:
    """A row per customer and period in which attributes, balance and nation stay the same.

    Links never expire, so the nation comes from ``kept``, the staged customer rows reduced
    to one per customer and batch; rows without a nation leave the last known one in force.
    A period ends where the customer's next one starts, the last one at the open end.

    Everything that starts at some time becomes one row, and each part carries its latest
    value forward.  All steps run on one shuffle by customer, whose rows are bounded by
    the number of loaded runs.
    """
    key = "hk_customer"
    by_time = Window.partitionBy(key).orderBy("valid_from")
    nations = (
        kept.where(F.col("src_nationkey").isNotNull())
        .select(key, F.col("extract_ts").alias("valid_from"), "src_nationkey")
        .withColumn("_before", F.lag("src_nationkey").over(by_time))
        .where(~F.col("src_nationkey").eqNullSafe(F.col("_before")))
    )
    starts = (
        tables["sat_customer"].select(key, "valid_from", F.struct(*ATTRIBUTES).alias("main"))
        .unionByName(tables["sat_customer_balance"].select(
            key, "valid_from", F.struct("c_acctbal").alias("balance")), allowMissingColumns=True)
        .unionByName(nations.select(
            key, "valid_from", F.struct("src_nationkey").alias("nation")), allowMissingColumns=True)
        .repartition(key)
        .groupBy(key, "valid_from")
        .agg(*[F.max(part).alias(part) for part in ("main", "balance", "nation")])
    )
    in_force = starts.withColumns(
        {part: F.last(part, ignorenulls=True).over(by_time) for part in ("main", "balance", "nation")})
    return (
        validity_history(in_force, key)
        .join(tables["hub_customer"].select(key, "cust_key"), key)
        .select("cust_key", "valid_from", "valid_to", "is_current",
                F.col("nation.src_nationkey").alias("nation_key"), "main.*", "balance.c_acctbal")
    )
