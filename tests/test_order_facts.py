"""Order facts, monthly stock and the change log on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

from vaultweave.model import SatelliteSpec
from vaultweave.operators.change_log import attribute_changes
from vaultweave.plans.order_facts import order_lifecycle, order_lines
from vaultweave.plans.stock import monthly_stock
from conftest import ts


def utc(value):
    return value and value.replace(tzinfo=timezone.utc)


def order_tables(spark):
    return {
        "hub_order": spark.createDataFrame(
            [("o1", 1, ts(3)), ("o2", 2, ts(3)), ("o3", 3, ts(3))],
            "hk_order string, order_key long, load_dts timestamp"),
        "sat_order": spark.createDataFrame(
            [("o1", date(2026, 1, 2), ts(3), False), ("o2", date(2026, 1, 1), ts(3), False),
             ("o2", None, ts(4), None)],
            "hk_order string, o_orderdate date, valid_from timestamp, is_deleted boolean"),
        "sat_order_status": spark.createDataFrame(
            [("o1", "O", ts(3), False), ("o1", "F", ts(5), False), ("o1", "O", ts(6), False),
             ("o2", "p", ts(3), False)],
            "hk_order string, o_orderstatus string, valid_from timestamp, is_deleted boolean"),
        "lnk_lineitem": spark.createDataFrame(
            [("l1", "o1", "p1", 1), ("l2", "o1", "p2", 2), ("l3", "gone", "gone", 1)],
            "hlk_lineitem string, hk_order string, hlk_part_supplier string, l_linenumber int"),
        "sat_lineitem": spark.createDataFrame(
            [("l1", 1.0, 2.0, 0.1, 0.0, "R", date(2026, 1, 9), date(2026, 1, 8), ts(3), False),
             ("l2", 3.0, None, 0.0, 0.0, "r", date(2026, 1, 7), None, ts(3), False),
             ("l3", 5.0, 5.0, 0.0, 0.0, "N", None, None, ts(3), False)],
            "hlk_lineitem string, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
            "l_returnflag string, l_receiptdate date, l_commitdate date, valid_from timestamp, is_deleted boolean"),
        "lnk_part_supplier": spark.createDataFrame(
            [("p1", "a", "s"), ("p2", "b", "s"), ("p3", "a", "t"), ("p4", "lost", "t")],
            "hlk_part_supplier string, hk_part string, hk_supplier string"),
        "hub_part": spark.createDataFrame([("a", 10), ("b", 11)], "hk_part string, part_key long"),
        "hub_supplier": spark.createDataFrame([("t", 21)], "hk_supplier string, supp_key long"),
    }


def test_order_lifecycle_keeps_first_times_and_orders_without_lines(spark):
    found = {r.order_key: r for r in order_lifecycle(order_tables(spark)).collect()}
    assert len(found) == 3
    one, two, three = found[1], found[2], found[3]
    assert (one.status, utc(one.opened_at), one.partial_at, utc(one.fulfilled_at)) == ("O", ts(3), None, ts(5))
    assert (one.lines_cnt, one.late_cnt, one.returned_cnt, one.last_receipt) == (2, 1, 1, date(2026, 1, 9))
    assert (two.order_date, two.status, two.opened_at, two.lines_cnt, two.last_receipt) == (None, "p", None, 0, None)
    assert (three.order_date, three.status, three.lines_cnt) == (None, None, 0)


def test_order_lines_find_the_customer_period_of_their_order(spark):
    kept = spark.createDataFrame(
        [("o1", 7, ts(3)), ("o1", 8, ts(4)), ("o1", None, ts(5))],
        "hk_order string, src_custkey long, extract_ts timestamp")

    def first_line(*starts):
        periods = spark.createDataFrame([(8, s) for s in starts] + [(7, ts(1))],
                                        "cust_key long, valid_from timestamp")
        found = {r.hlk_lineitem: r for r in order_lines(order_tables(spark), kept, periods).collect()}
        assert len(found) == 3
        lost = found["l3"]
        assert (lost.order_key, lost.part_key, lost.supp_key, lost.cust_key, lost.customer_from) == (None,) * 5
        assert (lost.line_number, lost.l_quantity) == (1, 5.0)
        return found["l1"]

    line = first_line(ts(1), ts(2), ts(9))
    assert (line.order_key, line.part_key, line.supp_key, line.cust_key) == (1, 10, None, 8)
    assert (utc(line.customer_from), line.order_date) == (ts(2), date(2026, 1, 2))
    assert utc(first_line(ts(5), ts(6)).customer_from) == ts(5)  # the customer came later
    assert first_line().customer_from is None


def test_monthly_stock_equals_looking_up_every_month(spark):
    def at(month, day):
        return datetime(2026, month, day, 1, 30, tzinfo=timezone.utc)

    versions = [("p1", 5, 1.25, at(1, 1)), ("p1", 7, 1.25, at(1, 31)), ("p1", 0, 1.25, at(4, 1)),
                ("p2", 3, None, at(2, 1)), ("p3", 2, 10.0, at(3, 5)), ("p4", 9, 1.0, at(1, 1)),
                ("p1", 1, 0.1, at(6, 30))]
    tables = order_tables(spark) | {"sat_part_supplier": spark.createDataFrame(
        [(*v, False) for v in versions],
        "hlk_part_supplier string, ps_availqty int, ps_supplycost double, valid_from timestamp, is_deleted boolean")}
    expected = set()
    for month in range(1, 7):
        for part, pairs in ((10, ("p1", "p3")), (11, ("p2",))):
            rows = [max((v for v in versions if v[0] == p and v[3].month <= month), key=lambda v: v[3], default=None)
                    for p in pairs]
            rows = [r for r in rows if r]
            values = [r[1] * r[2] for r in rows if r[2] is not None]
            if rows:
                expected.add((date(2026, month, 1), part, sum(r[1] > 0 for r in rows), sum(r[1] for r in rows),
                              round(sum(values), 2) if values else None))
    found = monthly_stock(tables).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert monthly_stock(tables | {"sat_part_supplier": tables["sat_part_supplier"].limit(0)}).count() == 0


def test_change_log_lists_each_differing_attribute(spark):
    spec = SatelliteSpec("sat", "stage", "hk", "hashdiff", ("name", "amount", "day"))
    history = spark.createDataFrame(
        [("a", "x", 1.0, None, ts(1)), ("a", "X", 1.001, date(2026, 1, 2), ts(2)), ("a", "x", 1.0, None, ts(3)),
         ("b", None, 2.0, None, ts(1)), ("b", "", 2.5, None, ts(2))],
        "hk string, name string, amount double, day date, valid_from timestamp")
    found = {(r.parent_key, r.changed_at.day, r.column_name, r.old_value, r.new_value)
             for r in attribute_changes(history, spec).collect()}
    assert found == {
        ("a", 2, "name", "x", "X"), ("a", 2, "day", None, "2026-01-02"),
        ("a", 3, "name", "X", "x"), ("a", 3, "day", "2026-01-02", None),
        ("b", 2, "amount", "2.00", "2.50")}
