"""Fact tables of orders: their way from opening to fulfilment, and their lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.reading import current, hot_keys, not_deleted, spread_join


def order_lifecycle(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each order with the times it first reached a status, and how its lines fared.

    ``opened_at``, ``partial_at`` and ``fulfilled_at`` are the first times of status O, P and F;
    a return to an earlier status changes none of them.  A line with an unknown receipt or
    commitment date is not late.  Orders without lines have counts of 0.
    """
    def reached(status: str):
        return F.min(F.when(F.col("o_orderstatus") == status, F.col("valid_from")))

    statuses = tables["sat_order_status"].groupBy("hk_order").agg(
        F.max_by(F.when(not_deleted(), F.col("o_orderstatus")), "valid_from").alias("status"),
        reached("O").alias("opened_at"), reached("P").alias("partial_at"), reached("F").alias("fulfilled_at"))
    versions = current(tables["sat_lineitem"], "hlk_lineitem").select(
        "hlk_lineitem", "l_receiptdate", "l_commitdate", "l_returnflag")
    lines = (
        tables["lnk_lineitem"].select("hlk_lineitem", "hk_order").join(versions, "hlk_lineitem", "left")
        .groupBy("hk_order").agg(
            F.count(F.lit(1)).alias("lines_cnt"),
            F.count(F.when(F.col("l_receiptdate") > F.col("l_commitdate"), 1)).alias("late_cnt"),
            F.count(F.when(F.col("l_returnflag") == "R", 1)).alias("returned_cnt"),
            F.max("l_receiptdate").alias("last_receipt"))
    )
    dates = current(tables["sat_order"], "hk_order").select("hk_order", F.col("o_orderdate").alias("order_date"))
    return (
        tables["hub_order"].select("hk_order", "order_key")
        .join(dates, "hk_order", "left").join(statuses, "hk_order", "left").join(lines, "hk_order", "left")
        .select("order_key", "order_date", "status", "opened_at", "partial_at", "fulfilled_at",
                *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_cnt", "late_cnt", "returned_cnt")],
                "last_receipt")
    )


def order_lines(tables: Mapping[str, DataFrame], kept_orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Every order line with its business keys, measures and the customer period it belongs to.

    ``kept_orders`` are the staged order rows, one per order and batch: an order belongs to the
    customer that its latest row with one names, so a line occurs once even if its order changed
    hands.  ``periods`` is the customer dimension.  ``customer_from`` is the period in force when
    the order was first loaded, or the customer's first one if the customer came later.  Keys
    that the vault lacks are NULL; no line is dropped.

    A customer's period starts travel as one array, so an order meets one row and not its
    customer's whole timeline; the orders of a hot customer are dealt over several tasks.
    """
    owners = (kept_orders.where(F.col("src_custkey").isNotNull())
              .groupBy("hk_order").agg(F.max_by("src_custkey", "extract_ts").alias("cust_key")))
    orders = tables["hub_order"].select("hk_order", "order_key", "load_dts").join(owners, "hk_order", "left")
    starts = periods.groupBy("cust_key").agg(F.array_sort(F.collect_list("valid_from")).alias("starts"))
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_force = F.array_max(F.filter("starts", lambda start: start <= F.col("load_dts")))
    customers = spread_join(
        orders.where(F.col("cust_key").isNotNull()).select("hk_order", "cust_key", "load_dts"), starts,
        "cust_key", "hk_order", hot_keys(owners, "cust_key", parts),
    ).select("hk_order", F.coalesce(in_force, F.col("starts")[0]).alias("customer_from"))
    dates = current(tables["sat_order"], "hk_order").select("hk_order", F.col("o_orderdate").alias("order_date"))
    orders = orders.drop("load_dts").join(dates, "hk_order", "left").join(customers, "hk_order", "left")

    pairs = (tables["lnk_part_supplier"].select("hlk_part_supplier", "hk_part", "hk_supplier")
             .join(tables["hub_part"].select("hk_part", "part_key"), "hk_part", "left")
             .join(tables["hub_supplier"].select("hk_supplier", "supp_key"), "hk_supplier", "left")
             .select("hlk_part_supplier", "part_key", "supp_key"))
    measures = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag")
    # The measures come last, so that they are shuffled once; each join before replaces a hash by short keys.
    return (
        tables["lnk_lineitem"].select("hlk_lineitem", "hk_order", "hlk_part_supplier", "l_linenumber")
        .join(pairs, "hlk_part_supplier", "left").drop("hlk_part_supplier")
        .join(orders, "hk_order", "left").drop("hk_order")
        .join(current(tables["sat_lineitem"], "hlk_lineitem").select("hlk_lineitem", *measures),
              "hlk_lineitem", "left")
        .select("hlk_lineitem", "order_key", F.col("l_linenumber").alias("line_number"), "part_key", "supp_key",
                "cust_key", "customer_from", "order_date", *measures)
    )
