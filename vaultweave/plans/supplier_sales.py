"""Monthly sales, returns and supply cost per supplier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.reading import current


def _exact(column: str, digits: int = 18) -> Column:
    """A double at two decimals."""
    return F.col(column).cast(f"decimal({digits},2)")


def _rounded(total: Column) -> Column:
    """Half away from zero."""
    return F.round(total, 2).cast("double")


def supplier_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Order lines over current versions, per supplier and month of the order date.

    A line without a current version of itself, its order or its part-supplier pair is
    left out.  A NULL factor adds nothing to a sum; orders without a date form one group.

    Lines are summed per pair and month before they meet the pair, so a supplier on a tenth
    of all lines costs a few rows per task.  The cost of a pair is the same for all its
    lines, so it multiplies their summed quantity.
    """
    lines = (
        tables["lnk_lineitem"].select("hlk_lineitem", "hk_order", "hlk_part_supplier")
        .join(current(tables["sat_lineitem"], "hlk_lineitem").select(
            "hlk_lineitem", "l_quantity", "l_extendedprice", "l_discount", "l_returnflag"), "hlk_lineitem")
        .join(current(tables["sat_order"], "hk_order").select(
            "hk_order", F.trunc("o_orderdate", "month").alias("order_month")), "hk_order")
    )
    per_pair = lines.groupBy("hlk_part_supplier", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("l_returnflag") == "R", 1)).alias("returned"),
        F.sum(_exact("l_quantity")).alias("units"),
        F.sum(_exact("l_extendedprice") * (1 - _exact("l_discount", 10))).alias("sales"),
    )
    pairs = (
        tables["lnk_part_supplier"].select("hlk_part_supplier", "hk_supplier")
        .join(current(tables["sat_part_supplier"], "hlk_part_supplier").select(
            "hlk_part_supplier", "ps_supplycost"), "hlk_part_supplier")
        .join(tables["hub_supplier"].select("hk_supplier", "supp_key"), "hk_supplier")
    )
    cost = _exact("ps_supplycost", 15) * F.col("units").cast("decimal(22,2)")
    return per_pair.join(pairs, "hlk_part_supplier").groupBy("supp_key", "order_month").agg(
        F.sum("lines").alias("lines_cnt"),
        F.sum("returned").alias("returned_cnt"),
        _rounded(F.sum("units")).alias("quantity"),
        _rounded(F.sum("sales")).alias("revenue"),
        _rounded(F.sum(cost)).alias("supply_cost"),
    )
