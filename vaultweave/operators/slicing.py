"""Date slices: one order date's orders and every raw row they reach.

The raw rows reachable from the orders of one date are found with a fixed chain
of semi joins, not a recursive search: orders to lines and customers, lines to
suppliers, parts and part-supplier pairs, customers and suppliers to nations,
nations to regions.  All versions and repeated rows of a reached key are kept.

Each key side is reduced to its distinct keys with a partial aggregate before
it is shuffled or broadcast, so a hot key (a supplier on a tenth of all lines)
costs one row per task instead of all of its rows.  The planner picks a
broadcast semi join when the distinct keys of one day are small.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_TABLES = (
    "raw_orders", "raw_lineitem", "raw_customer", "raw_supplier", "raw_part",
    "raw_partsupp", "raw_nation", "raw_region",
)


def _keys(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-NULL key values of ``df``; NULL never matches in a slice."""
    return df.select(*cols).dropna().distinct()


def semi(df: DataFrame, keys: DataFrame, *cols: str) -> DataFrame:
    return df.join(keys, list(cols), "left_semi")


def slice_orders(orders: DataFrame, load_date: date | None) -> DataFrame:
    """Order rows with ``orderdate = load_date``; every row when the date is NULL."""
    if load_date is None:
        return orders
    return orders.where(F.col("orderdate") == F.lit(load_date))


def slice_lineitem(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    return semi(lineitem, _keys(orders, "orderkey"), "orderkey")


def slice_customer(customer: DataFrame, orders: DataFrame) -> DataFrame:
    return semi(customer, _keys(orders, "custkey"), "custkey")


def slice_supplier(supplier: DataFrame, lines: DataFrame) -> DataFrame:
    return semi(supplier, _keys(lines, "suppkey"), "suppkey")


def slice_part(part: DataFrame, lines: DataFrame) -> DataFrame:
    return semi(part, _keys(lines, "partkey"), "partkey")


def slice_partsupp(partsupp: DataFrame, lines: DataFrame) -> DataFrame:
    """Part-supplier rows whose pair occurs together on a sliced line."""
    return semi(partsupp, _keys(lines, "partkey", "suppkey"), "partkey", "suppkey")


def slice_nation(nation: DataFrame, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Nations of a sliced customer or of a sliced supplier."""
    keys = _keys(customers, "nationkey").unionByName(_keys(suppliers, "nationkey")).distinct()
    return semi(nation, keys, "nationkey")


def slice_region(region: DataFrame, nations: DataFrame) -> DataFrame:
    return semi(region, _keys(nations, "regionkey"), "regionkey")


def slice_sources(sources: dict[str, DataFrame], load_date: date | None,
                  keep: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> dict[str, DataFrame]:
    """All eight slices for one order date (every order when the date is NULL).

    A slice is read by its loader and by the slices that follow from it.  ``keep`` is given
    each set of distinct keys that leads from one to the next and may hold it in memory;
    the raw rows themselves are then read again where they are needed, never kept.
    """
    orders = slice_orders(sources["raw_orders"], load_date)
    lines = slice_lineitem(sources["raw_lineitem"], keep(_keys(orders, "orderkey")))
    customers = slice_customer(sources["raw_customer"], keep(_keys(orders, "custkey")))
    pairs = keep(lines.select("partkey", "suppkey").distinct())
    suppliers = slice_supplier(sources["raw_supplier"], pairs)
    nations = slice_nation(sources["raw_nation"], customers, suppliers)
    return {
        "raw_orders": orders,
        "raw_lineitem": lines,
        "raw_customer": customers,
        "raw_supplier": suppliers,
        "raw_part": slice_part(sources["raw_part"], pairs),
        "raw_partsupp": slice_partsupp(sources["raw_partsupp"], pairs),
        "raw_nation": nations,
        "raw_region": slice_region(sources["raw_region"], nations),
    }
