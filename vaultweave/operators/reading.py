"""Reading the vault: latest and current versions, validity periods, as-of views.

``latest`` uses ``rank() == 1`` over the key ordered by ``valid_from``, which
Spark plans as a window with a map-side partial group limit: each task keeps
only the top rows of each key before the shuffle, so history depth never
reaches the shuffle.  ``valid_to`` is never used to find the current row; it is
always the open end in stored rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.model import OPEN_END


def latest(sat: DataFrame, key: str) -> DataFrame:
    """Rows at each key's greatest ``valid_from``; ties and deleted rows are kept."""
    window = Window.partitionBy(key).orderBy(F.col("valid_from").desc())
    return sat.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") == 1).drop("_rank")


def not_deleted() -> Column:
    """A NULL deletion flag counts as not deleted."""
    return ~F.coalesce(F.col("is_deleted"), F.lit(False))


def current(sat: DataFrame, key: str) -> DataFrame:
    """Latest version per key, then deleted rows dropped.

    A key whose latest version is deleted is absent; it does not fall back to
    an older version.
    """
    return latest(sat, key).where(not_deleted())


def as_of(sat: DataFrame, key: str, t: datetime) -> DataFrame:
    """Each key's current version among the versions valid from ``t`` or earlier."""
    return current(sat.where(F.col("valid_from") <= F.lit(t)), key)


def loaded_by(table: DataFrame, t: datetime) -> DataFrame:
    """Hub or link rows loaded at ``t`` or earlier."""
    return table.where(F.col("load_dts") <= F.lit(t))


def point_in_time(
    hub: DataFrame,
    key: str,
    satellites: dict[str, DataFrame],
    t: datetime,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """A point-in-time row per hub key loaded by ``t``, with the hub columns ``carry``.

    For each satellite ``name`` the column ``{name}_ldts`` holds the
    ``valid_from`` of the key's version current at ``t`` (as :func:`as_of`
    finds it), or NULL where the key has none.  Each satellite is reduced to
    one row per key by a partial aggregate before its shuffle, and every join
    after that is one-to-one on the hub key, so neither deep history nor a hot
    key reaches a single task.
    """
    pit = loaded_by(hub, t).select(key, *carry).withColumn("snapshot_ts", F.lit(t))
    for name, sat in satellites.items():
        # valid_from in microseconds and the live flag packed into one long:
        # its maximum is the latest version, live before deleted on a tie, and
        # a long keeps the aggregate a hash aggregate.
        live = F.coalesce(~F.col("is_deleted"), F.lit(True)).cast("long")
        packed = F.unix_micros(F.col("valid_from")) * 2 + live
        version = (
            sat.where(F.col("valid_from") <= F.lit(t))
            .groupBy(key)
            .agg(F.max(packed).alias("_v"))
            .select(
                key,
                F.when(
                    F.col("_v").bitwiseAND(1) == 1,
                    F.timestamp_micros(F.shiftright(F.col("_v"), 1)),
                ).alias(f"{name}_ldts"),
            )
        )
        pit = pit.join(version, key, "left")
    return pit


def validity_history(sat: DataFrame, key: str, open_end: datetime = OPEN_END) -> DataFrame:
    """Every version with its real end: the next version's start, else the open end."""
    window = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(window)
    return sat.withColumn("_next", nxt).withColumns(
        {
            "valid_to": F.coalesce(F.col("_next"), F.lit(open_end)),
            "is_current": F.col("_next").isNull(),
        }
    ).drop("_next")


def hot_keys(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys with more than an even share of ``rows`` over ``parts`` tasks, and the ``shares`` they fill.

    There are fewer than ``parts`` of them, whatever the number of rows.
    """
    total = max(rows.count(), 1)
    own = F.count(F.lit(1)) * parts
    return rows.groupBy(key).agg(own.alias("_own")).where(F.col("_own") > total).select(
        key, F.ceil(F.col("_own") / total).alias("shares"))


def spread_join(many: DataFrame, few: DataFrame, key: str, by: str, hot: DataFrame) -> DataFrame:
    """Inner join on ``key`` whose hot keys are dealt over several tasks.

    Rows of ``many`` with a key in ``hot`` (see :func:`hot_keys`) are dealt by their column
    ``by``; the matching rows of ``few`` are repeated for each share.
    """
    hot = F.broadcast(hot)
    dealt = many.join(hot, key, "left").withColumn(
        "_share", F.coalesce(F.pmod(F.xxhash64(by), F.col("shares")), F.lit(0))).drop("shares")
    repeated = few.join(hot, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("shares", F.lit(1)) - 1))).drop("shares")
    return dealt.join(repeated, [key, "_share"]).drop("_share")


def traverse(tables: dict[str, DataFrame]) -> DataFrame:
    """Every path from an order over its customer, nation and region, on current versions.

    All joins are inner, so a missing link or current version drops the path;
    links never expire, so a customer linked to two nations gives two paths.
    The order side and the customer side are joined on their own keys first,
    and the geography (nations and regions, a few dozen rows) last.  A customer with
    more orders than fit one task's share is dealt over several.
    """
    links = tables["lnk_order_customer"]
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = (
        tables["hub_order"].select("hk_order")
        .join(current(tables["sat_order"], "hk_order").select("hk_order", "o_totalprice"),
              "hk_order")
        .join(links.select("hk_order", "hk_customer"), "hk_order")
    )
    customers = (
        current(tables["sat_customer"], "hk_customer").select("hk_customer", "c_name")
        .join(tables["lnk_customer_nation"].select("hk_customer", "hk_nation"), "hk_customer")
    )
    geography = geography_paths(tables)
    return (
        spread_join(orders, customers, "hk_customer", "hk_order", hot_keys(links, "hk_customer", parts))
        .join(geography, "hk_nation")
        .select("hk_order", "hk_customer", "hk_nation", "hk_region",
                "o_totalprice", "c_name", "n_name", "r_name")
    )


def geography_paths(tables: dict[str, DataFrame]) -> DataFrame:
    """Nation, region and their current names along every nation-region link."""
    return (
        current(tables["sat_nation"], "hk_nation").select("hk_nation", "n_name")
        .join(tables["lnk_nation_region"].select("hk_nation", "hk_region"), "hk_nation")
        .join(current(tables["sat_region"], "hk_region").select("hk_region", "r_name"),
              "hk_region")
    )
