"""The orders-by-geography mart: order count and amount per region, nation and customer.

The mart joins every order to its current version, every order-customer link,
the customer's current version, every customer-nation link, the nation's
current version, every nation-region link and the region's current version,
then groups by region name, nation name and customer name.  Links never
expire, so a customer linked to two nations counts under both.

Plan.  The join chain is split at the customer key, where the data is skewed
(one house account holds a few percent of all orders):

* order side: hub, current version and link rows are all keyed by order, so
  they join on co-partitioned order keys;
* orders linked to exactly one customer are disjoint between customers, so
  their count and amount are summed per customer with a map-side partial
  aggregate before any shuffle on the customer key; a hot customer costs one
  row per task;
* the few orders linked to several customers keep their order key to the end,
  so the distinct count stays exact;
* the customer side carries each customer's path multiplicity to every
  (region, nation, name) group; the geography part (nations and regions) is
  broadcast only after a row-count check.

Amounts are summed as exact decimals and rounded half away from zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.reading import current, geography_paths, loaded_by

MART_COLUMNS = ("region", "customer_country", "customer_name", "orders_cnt", "orders_amount")

# Largest geography (nation-region paths) broadcast to the customer-side join.
GEOGRAPHY_BROADCAST_ROWS = 100_000

_AMOUNT = "decimal(18,2)"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to
    the planner's shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def customer_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Per customer and (region, nation, name) group, the number of join paths."""
    geography = broadcast_if_small(geography_paths(tables), GEOGRAPHY_BROADCAST_ROWS)
    return (
        current(tables["sat_customer"], "hk_customer").select("hk_customer", "c_name")
        .join(tables["lnk_customer_nation"].select("hk_customer", "hk_nation"), "hk_customer")
        .join(geography, "hk_nation")
        .groupBy("hk_customer", "r_name", "n_name", "c_name")
        .agg(F.count(F.lit(1)).alias("paths"))
    )


def order_customer_amounts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per order and linked customer: joined amount, and how many customers the order has."""
    hub = tables["hub_order"].groupBy("hk_order").agg(F.count(F.lit(1)).alias("hub_rows"))
    versions = current(tables["sat_order"], "hk_order").groupBy("hk_order").agg(
        F.sum(F.col("o_totalprice").cast(_AMOUNT)).alias("version_amount")
    )
    links = tables["lnk_order_customer"].groupBy("hk_order", "hk_customer").agg(
        F.count(F.lit(1)).alias("link_rows")
    )
    by_order = Window.partitionBy("hk_order")
    return (
        hub.join(versions, "hk_order")
        .join(links, "hk_order")
        .select(
            "hk_order",
            "hk_customer",
            (F.col("version_amount") * F.col("hub_rows") * F.col("link_rows")).alias("amount"),
            F.count(F.lit(1)).over(by_order).alias("customers"),
        )
    )


def orders_by_geo_customer(tables: dict[str, DataFrame]) -> DataFrame:
    """The mart over the current versions of the given vault tables."""
    keys = ["r_name", "n_name", "c_name"]
    # Orders of one customer become one row per customer; shared ones keep their key.
    shared = F.when(F.col("customers") > 1, F.col("hk_order"))
    orders = order_customer_amounts(tables).groupBy("hk_customer", shared.alias("shared_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    counted = F.when(F.col("shared_order").isNull(), F.sum("orders")).otherwise(1)
    return (
        orders.join(customer_groups(tables), "hk_customer")
        .groupBy(*keys, "shared_order")
        .agg(counted.alias("orders"), F.sum(F.col("amount") * F.col("paths")).alias("amount"))
        .groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .select(
            F.col("r_name").alias("region"),
            F.col("n_name").alias("customer_country"),
            F.col("c_name").alias("customer_name"),
            F.col("orders").cast("bigint").alias("orders_cnt"),
            F.round(F.col("amount"), 0).cast("double").alias("orders_amount"),
        )
    )


def tables_as_of(tables: dict[str, DataFrame], t: datetime) -> dict[str, DataFrame]:
    """The vault as it stood at ``t``: rows loaded, and versions valid, by then."""
    out = {}
    for name, df in tables.items():
        if name.startswith("sat_"):
            out[name] = df.where(F.col("valid_from") <= F.lit(t))
        else:
            out[name] = loaded_by(df, t)
    return out


def mart_as_of(tables: dict[str, DataFrame], t: datetime) -> DataFrame:
    """The mart rebuilt from the vault as it stood at ``t``."""
    return orders_by_geo_customer(tables_as_of(tables, t))
