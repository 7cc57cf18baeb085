"""Customer dimension, supplier sales and snapshot comparison on rows made up for the tests."""

from __future__ import annotations

from datetime import date, timezone

from vaultweave.model import OPEN_END
from vaultweave.operators.loaders import keep_one_per_run
from vaultweave.operators.reconciliation import differences
from vaultweave.operators.staging import stage
from vaultweave.plans import loads
from vaultweave.plans.customer_dimension import customer_history
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.plans.supplier_sales import supplier_sales
from vaultweave.sources.raw import RawSources
from conftest import ts
from test_loads import customer_model, fingerprints, keep, make_batches, new_vault, write_sources


def test_customer_history_equals_walking_through_the_batches(spark):
    rows = make_batches(seed=21, n_runs=8)
    src = RawSources(spark, write_sources(spark, rows))
    vault = new_vault(spark)
    loads.load_runs(vault, src, loads.discover_runs(src), customer_model())
    spec = ORDER_VAULT.stage("stage_customer")
    kept = keep_one_per_run(stage(src["raw_customer"], spec, for_loading=True), spec)
    tables = {name: vault.table(name) for name in vault.schemas}

    expected, state = [], {}
    for row in sorted(keep(rows), key=lambda r: (r[0], r[8])):
        seen = state.get(row[0])
        nation = row[1] if row[1] is not None else (seen[1] if seen else None)
        now = (fingerprints(row), nation)
        if now != seen:
            expected.append((row[0], row[8], nation))
        state[row[0]] = now
    found = customer_history(tables, kept).orderBy("cust_key", "valid_from").collect()
    utc = timezone.utc
    assert [(r.cust_key, r.valid_from.replace(tzinfo=utc), r.nation_key) for r in found] == expected
    for row, following in zip(found, found[1:] + [None]):
        last = following is None or following.cust_key != row.cust_key
        assert row.is_current == last
        assert row.valid_to.replace(tzinfo=utc) == (OPEN_END if last else following.valid_from.replace(tzinfo=utc))


def versions(spark, columns, *rows):
    """Live versions of one time."""
    return spark.createDataFrame([(*r, ts(1), False) for r in rows],
                                 f"{columns}, valid_from timestamp, is_deleted boolean")


def test_supplier_sales(spark):
    lines = [("l1", "o1", "p1"), ("l2", "o1", "p1"), ("l3", "o2", "p2"), ("l4", "o3", "p1"), ("l5", "o1", "gone")]
    tables = {
        "lnk_lineitem": spark.createDataFrame(
            lines, "hlk_lineitem string, hk_order string, hlk_part_supplier string"),
        "sat_lineitem": versions(
            spark, "hlk_lineitem string, l_quantity double, l_extendedprice double, l_discount double, l_returnflag string",
            ("l1", 2.0, 100.05, 0.1, "R"), ("l2", None, 10.0, None, "r"), ("l3", 1.0, 5.0, 0.0, None),
            ("l4", None, None, 0.0, "R"), ("l5", 1.0, 1.0, 0.0, "R")),
        "sat_order": versions(spark, "hk_order string, o_orderdate date",
                              ("o1", date(2026, 3, 9)), ("o2", date(2026, 3, 31)), ("o3", None)),
        "lnk_part_supplier": spark.createDataFrame(
            [("p1", "s"), ("p2", "s")], "hlk_part_supplier string, hk_supplier string"),
        "sat_part_supplier": versions(spark, "hlk_part_supplier string, ps_supplycost double",
                                      ("p1", 1.25), ("p2", None)),
        "hub_supplier": spark.createDataFrame([("s", 7)], "hk_supplier string, supp_key long"),
    }
    found = supplier_sales(tables).orderBy("order_month").collect()
    assert [tuple(r) for r in found] == [
        (7, None, 1, 1, None, None, None),
        # 100.05 * 0.9 = 90.045, half away from zero, with 5.00 from the second pair
        (7, date(2026, 3, 1), 3, 1, 3.0, 95.05, 2.5),
    ]


def test_differences_from_snapshots(spark):
    hub = ORDER_VAULT.spec("hub_customer")
    history = spark.createDataFrame(
        [("a", ts(1), "x", False), ("a", ts(4), "y", False), ("b", ts(1), "x", False),
         ("c", ts(1), "x", False), ("c", ts(2), "x", True)],
        "hk_customer string, valid_from timestamp, hashdiff string, is_deleted boolean")
    tables = {"sat_customer": history, "hub_customer": spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "hk_customer string, cust_key long")}
    kept = spark.createDataFrame(
        [("a", 1, ts(3), "x"), ("a", 1, ts(4), "x"), ("c", 3, ts(3), "x"), ("d", 4, ts(4), "x"),
         ("b", 2, ts(4), "x")],
        "hk_customer string, cust_key long, extract_ts timestamp, hashdiff_main string")
    found = differences(tables, kept, [ts(3), ts(4)], hub, [ORDER_VAULT.spec("sat_customer")])
    assert sorted((r.snapshot_ts.day, r.business_key, r.issue) for r in found.collect()) == [
        (3, 2, "missing_in_source"), (3, 3, "missing_in_vault"),
        (4, 1, "changed"), (4, 4, "missing_in_vault")]
