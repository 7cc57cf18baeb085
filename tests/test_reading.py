"""Reading the vault and the mart on small made-up vault tables.

Hash keys here are short byte strings made up for the tests; the operators only
compare them.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from vaultweave.operators import reading
from vaultweave.plans import mart
from conftest import ts

OPEN = datetime(9999, 12, 31, tzinfo=timezone.utc)
SAT = ("k binary, load_dts timestamp, hashdiff binary, v string, record_source string, "
       "valid_from timestamp, valid_to timestamp, is_deleted boolean")


def sat_rows(spark, rows):
    return spark.createDataFrame(
        [(bytearray(k), t, bytearray(b"h" + v.encode()), v, "erp", t, OPEN, d) for k, t, v, d in rows],
        SAT,
    )


def test_latest_keeps_ties_and_deleted_rows(spark):
    sat = sat_rows(spark, [(b"a", ts(1), "x", False), (b"a", ts(2), "y", False),
                           (b"a", ts(2), "z", True), (b"b", ts(1), "q", None)])
    got = sorted((bytes(r.k), r.v) for r in reading.latest(sat, "k").collect())
    assert got == [(b"a", "y"), (b"a", "z"), (b"b", "q")]


def test_current_drops_deleted_without_fallback(spark):
    sat = sat_rows(spark, [(b"a", ts(1), "x", False), (b"a", ts(2), "gone", True),
                           (b"b", ts(1), "q", None)])
    got = sorted((bytes(r.k), r.v) for r in reading.current(sat, "k").collect())
    assert got == [(b"b", "q")]


def test_validity_history_has_no_gaps(spark):
    sat = sat_rows(spark, [(b"a", ts(1), "x", False), (b"a", ts(3), "y", False),
                           (b"a", ts(2), "z", False)])
    rows = reading.validity_history(sat, "k").orderBy("valid_from").collect()
    ends = [r.valid_to.replace(tzinfo=timezone.utc) for r in rows]
    starts = [r.valid_from.replace(tzinfo=timezone.utc) for r in rows]
    assert ends[:-1] == starts[1:]
    assert ends[-1] == OPEN
    assert [r.is_current for r in rows] == [False, False, True]


def test_as_of_takes_the_version_valid_then(spark):
    sat = sat_rows(spark, [(b"a", ts(1), "x", False), (b"a", ts(5), "y", False),
                           (b"c", ts(6), "late", False)])
    got = [(bytes(r.k), r.v) for r in reading.as_of(sat, "k", ts(3)).collect()]
    assert got == [(b"a", "x")]


def _vault(spark, orders, links, customers, nation_links, nations, region_links, regions):
    def sat(rows, key, attrs, types):
        schema = f"{key} binary, " + ", ".join(f"{a} {t}" for a, t in zip(attrs, types))
        schema += ", valid_from timestamp, is_deleted boolean"
        return spark.createDataFrame(
            [(bytearray(k), *vals, t, d) for k, vals, t, d in rows], schema)

    def link(rows, a, b):
        return spark.createDataFrame([(bytearray(x), bytearray(y), ts(1)) for x, y in rows],
                                     f"{a} binary, {b} binary, load_dts timestamp")

    return {
        "hub_order": spark.createDataFrame([(bytearray(o), ts(1)) for o, _, _ in orders],
                                           "hk_order binary, load_dts timestamp"),
        "sat_order": sat([(o, (amount,), t, False) for o, amount, t in orders], "hk_order",
                         ["o_totalprice"], ["double"]),
        "lnk_order_customer": link(links, "hk_order", "hk_customer"),
        "sat_customer": sat(customers, "hk_customer", ["c_name"], ["string"]),
        "lnk_customer_nation": link(nation_links, "hk_customer", "hk_nation"),
        "sat_nation": sat(nations, "hk_nation", ["n_name"], ["string"]),
        "lnk_nation_region": link(region_links, "hk_nation", "hk_region"),
        "sat_region": sat(regions, "hk_region", ["r_name"], ["string"]),
    }


def brute_force_mart(vault):
    """The mart as one path join and one aggregate, straight from its definition."""
    def cur(name, key):
        return reading.current(vault[name], key)

    paths = (
        vault["hub_order"].select("hk_order")
        .join(cur("sat_order", "hk_order").select("hk_order", "o_totalprice"), "hk_order")
        .join(vault["lnk_order_customer"].select("hk_order", "hk_customer"), "hk_order")
        .join(cur("sat_customer", "hk_customer").select("hk_customer", "c_name"), "hk_customer")
        .join(vault["lnk_customer_nation"].select("hk_customer", "hk_nation"), "hk_customer")
        .join(cur("sat_nation", "hk_nation").select("hk_nation", "n_name"), "hk_nation")
        .join(vault["lnk_nation_region"].select("hk_nation", "hk_region"), "hk_nation")
        .join(cur("sat_region", "hk_region").select("hk_region", "r_name"), "hk_region")
    )
    return paths.groupBy("r_name", "n_name", "c_name").agg(
        F.countDistinct("hk_order").cast("bigint").alias("orders_cnt"),
        F.round(F.sum(F.col("o_totalprice").cast("decimal(18,2)")), 0).cast("double")
        .alias("orders_amount"),
    )


def test_mart_edge_cases_against_brute_force(spark):
    orders = [(b"o1", 100.25, ts(1)), (b"o2", 200.25, ts(1)), (b"o3", 637788.50, ts(1)),
              (b"o4", 10.0, ts(1)), (b"o5", 5.0, ts(1)), (b"o6", 1.0, ts(1))]
    # o4 is linked to two customers of the same name and nation; o5 to two customers
    # in different nations; o6 has no customer link.
    links = [(b"o1", b"c1"), (b"o2", b"c1"), (b"o3", b"c2"), (b"o4", b"c3"), (b"o4", b"c4"),
             (b"o5", b"c1"), (b"o5", b"c2")]
    customers = [(b"c1", ("Same",), ts(1), False), (b"c2", ("Other",), ts(1), False),
                 (b"c3", ("Twin",), ts(1), False), (b"c4", ("Twin",), ts(1), False)]
    nation_links = [(b"c1", b"n1"), (b"c1", b"n2"), (b"c2", b"n1"), (b"c3", b"n1"), (b"c4", b"n1")]
    nations = [(b"n1", ("ALPHA",), ts(1), False), (b"n2", ("BETA",), ts(1), False)]
    region_links = [(b"n1", b"r1"), (b"n2", b"r1")]
    regions = [(b"r1", ("NORTH",), ts(1), False)]
    vault = _vault(spark, orders, links, customers, nation_links, nations, region_links, regions)
    got = sorted(tuple(r) for r in mart.orders_by_geo_customer(vault).collect())
    expected = sorted(tuple(r) for r in brute_force_mart(vault).collect())
    assert got == expected
    by_name = {(r[1], r[2]): (r[3], r[4]) for r in got}
    # The moved customer counts under both nations.
    assert by_name[("ALPHA", "Same")] == by_name[("BETA", "Same")] == (3, 306.0)
    # Halves round away from zero.
    assert by_name[("ALPHA", "Other")] == (2, 637794.0)
    # Two customers sharing name and nation merge; their shared order counts once.
    assert by_name[("ALPHA", "Twin")] == (1, 20.0)


def test_traverse_follows_every_path_and_spreads_a_hot_customer(spark):
    orders = [(b"o%d" % k, float(k), ts(1)) for k in range(400)]
    # c1 has most orders; c2 lives in two nations, c3 has no name, c4 no nation, o7 no customer.
    links = [(b"o%d" % k, b"c1" if k > 40 else b"c%d" % (2 + k % 3)) for k in range(400) if k != 7]
    customers = [(b"c1", ("House",), ts(1), False), (b"c2", ("Old",), ts(1), False), (b"c2", ("New",), ts(2), False),
                 (b"c4", ("Nowhere",), ts(1), False)]
    nation_links = [(b"c1", b"n1"), (b"c2", b"n1"), (b"c2", b"n2"), (b"c3", b"n1")]
    nations = [(b"n1", ("ALPHA",), ts(1), False), (b"n2", ("BETA",), ts(1), False)]
    vault = _vault(spark, orders, links, customers, nation_links, nations, [(b"n1", b"r1"), (b"n2", b"r1")],
                   [(b"r1", ("NORTH",), ts(1), False)])
    expected = []
    for order, customer in links:
        for who, nation in nation_links:
            if who == customer and customer in (b"c1", b"c2"):
                expected.append((order.decode(), {b"c1": "House", b"c2": "New"}[customer],
                                 {b"n1": "ALPHA", b"n2": "BETA"}[nation], "NORTH", float(order[1:])))
    got = [(bytes(r.hk_order).decode(), r.c_name, r.n_name, r.r_name, r.o_totalprice)
           for r in reading.traverse(vault).collect()]
    assert sorted(got) == sorted(expected)

    hot = reading.hot_keys(vault["lnk_order_customer"], "hk_customer", 8)
    assert [(bytes(r.hk_customer), r.shares) for r in hot.collect()] == [(b"c1", 8)]
    # As if the tables were large: no broadcast and no merging of small partitions.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        joined = reading.spread_join(vault["lnk_order_customer"], vault["sat_customer"], "hk_customer", "hk_order", hot)
        tasks = joined.where("c_name = 'House'").select(F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    sizes = Counter(row.task for row in tasks)
    assert sum(sizes.values()) == 359 and max(sizes.values()) < 200


def test_the_mart_joins_orders_once(spark):
    vault = _vault(spark, [(b"o1", 1.0, ts(1))], [(b"o1", b"c1")], [(b"c1", ("A",), ts(1), False)], [(b"c1", b"n1")],
                   [(b"n1", ("N",), ts(1), False)], [(b"n1", b"r1")], [(b"r1", ("R",), ts(1), False)])
    plan = mart.orders_by_geo_customer(vault)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("o_totalprice") and len([x for x in plan.splitlines() if "LogicalRDD" in x and "o_totalprice" in x]) == 1


HUB = "k binary, load_dts timestamp"


def _pit_by_hand(hub, sats, t):
    """Point-in-time rows computed one key at a time in plain Python."""
    out = {}
    for key, loaded in hub:
        if loaded > t:
            continue
        row = []
        for rows in sats.values():
            versions = [(vf, d) for k, vf, _, d in rows if k == key and vf <= t]
            if not versions:
                row.append(None)
                continue
            top = max(vf for vf, _ in versions)
            live = [d for vf, d in versions if vf == top and not d]
            row.append(top if live else None)
        out[key] = tuple(row)
    return out


def test_point_in_time_matches_a_key_by_key_computation(spark):
    hub = [(b"a", ts(1)), (b"b", ts(2)), (b"c", ts(9)), (b"d", ts(1)), (b"e", ts(3))]
    sats = {
        "s1": [(b"a", ts(1), "x", False), (b"a", ts(4), "y", False), (b"a", ts(7), "z", False),
               (b"b", ts(2), "p", False), (b"b", ts(5), "gone", True),
               (b"d", ts(4), "t1", False), (b"d", ts(4), "t2", True),
               (b"e", ts(3), "n", None), (b"orphan", ts(1), "o", False)],
        "s2": [(b"a", ts(6), "late", False), (b"b", ts(2), "q", False), (b"b", ts(2), "q", False),
               (b"c", ts(9), "w", False), (b"e", ts(4), "del", True)],
    }
    tables = {name: sat_rows(spark, rows) for name, rows in sats.items()}
    hub_df = spark.createDataFrame([(bytearray(k), t) for k, t in hub], HUB)
    for t in (ts(1), ts(4), ts(5), ts(6), ts(10)):
        got = {
            bytes(r.k): (r.s1_ldts, r.s2_ldts)
            for r in reading.point_in_time(hub_df, "k", tables, t).collect()
        }
        got = {k: tuple(v if v is None else v.replace(tzinfo=timezone.utc) for v in vals)
               for k, vals in got.items()}
        assert got == _pit_by_hand(hub, sats, t), t


def test_point_in_time_agrees_with_as_of(spark):
    sat = sat_rows(spark, [(b"a", ts(1), "x", False), (b"a", ts(5), "y", False),
                           (b"b", ts(2), "gone", True), (b"c", ts(6), "late", False)])
    hub = spark.createDataFrame([(bytearray(k), ts(1)) for k in (b"a", b"b", b"c")], HUB)
    pit = {bytes(r.k): r.s_ldts for r in reading.point_in_time(hub, "k", {"s": sat}, ts(3)).collect()}
    as_of = {bytes(r.k): r.valid_from for r in reading.as_of(sat, "k", ts(3)).collect()}
    assert {k: v for k, v in pit.items() if v is not None} == as_of
    assert pit[b"b"] is None and pit[b"c"] is None


def test_point_in_time_keeps_times_before_1970_and_far_ahead(spark):
    early = datetime(1969, 7, 20, 20, 17, 40, 123457, tzinfo=timezone.utc)
    late = datetime(9999, 12, 30, 23, 59, 59, 999999, tzinfo=timezone.utc)
    sat = sat_rows(spark, [(b"a", early, "x", False), (b"b", late, "y", False)])
    hub = spark.createDataFrame([(bytearray(b"a"), early), (bytearray(b"b"), early)], HUB)
    got = {bytes(r.k): r.s_ldts.replace(tzinfo=timezone.utc)
           for r in reading.point_in_time(hub, "k", {"s": sat}, OPEN).collect()}
    assert got == {b"a": early, b"b": late}
