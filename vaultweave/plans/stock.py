"""Stock on hand and its value per part at the end of each month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.reading import not_deleted


def monthly_stock(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A row per month (UTC) and part, from the part's first month to the last month of any version.

    A part-supplier pair counts with its last version of a month until a later month has another;
    a deleted one counts as no stock.  Pairs without a cost add nothing to the value, which is
    NULL if no pair has one.

    Pairs are not repeated for every month: each version adds its difference from the one before,
    differences are summed per part and month, and running totals fill the months between.
    """
    pair = "hlk_part_supplier"
    by_month = Window.partitionBy(pair).orderBy("month")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("valid_from") / 86400).cast("int")), "month")
    quantity = F.when(not_deleted(), F.col("ps_availqty"))
    value = (quantity * F.col("ps_supplycost").cast("decimal(15,2)")).cast("decimal(34,2)")
    measures = {
        "suppliers": F.coalesce(quantity > 0, F.lit(False)).cast("bigint"),
        "quantity": F.coalesce(quantity, F.lit(0)).cast("bigint"),
        "value": F.coalesce(value, F.lit(0)).cast("decimal(34,2)"),
        "valued": value.isNotNull().cast("bigint"),
    }
    versions = tables["sat_part_supplier"].select(pair, "valid_from", month.alias("month"), *[
        measure.alias(name) for name, measure in measures.items()])
    last_of_month = F.lead("month").over(Window.partitionBy(pair).orderBy("valid_from"))
    ends = (versions.withColumn("_next", last_of_month)
            .where(F.col("_next").isNull() | (F.col("_next") != F.col("month"))))
    steps = ends.select(pair, "month", *[
        (F.col(name) - F.coalesce(F.lag(name).over(by_month), F.lit(0))).alias(name) for name in measures])
    parts = (tables["lnk_part_supplier"].select(pair, "hk_part")
             .join(tables["hub_part"].select("hk_part", "part_key"), "hk_part"))
    changes = steps.join(parts, pair).groupBy("part_key", "month").agg(
        *[F.sum(name).alias(name) for name in measures])

    last = versions.agg(F.max("month")).first()[0]  # one value
    so_far = Window.partitionBy("part_key").orderBy("month")
    following = F.coalesce(F.lead("month").over(so_far), F.add_months(F.lit(last).cast("date"), 1))
    return (
        changes.select("part_key", "month", following.alias("_until"),
                       *[F.sum(name).over(so_far).alias(name) for name in measures])
        .select(F.explode(F.sequence("month", F.add_months("_until", -1), F.expr("interval 1 month"))).alias("month"),
                "part_key", F.col("suppliers").alias("suppliers_cnt"), F.col("quantity").alias("stock_qty"),
                F.when(F.col("valued") > 0, F.col("value")).cast("double").alias("stock_value"))
    )
