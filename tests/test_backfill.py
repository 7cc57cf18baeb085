"""Backfill by date equals one dated load per order date, oldest first.

The extracts are made up for the test: a few orders over four order dates,
one order whose date changes between batches, one with a NULL date in one
batch, customers reached on several dates, and a customer no order reaches.
"""

from __future__ import annotations

import tempfile
from datetime import date

from vaultweave.plans import jobs, loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RAW_TABLES, RawSources, raw_schema
from conftest import ts

D1, D2, D3, D4 = date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 3), date(2026, 1, 4)


def made_up_extracts():
    region = [(0, "NORTH", None, ts(1)), (1, "SOUTH", "", ts(1)), (1, "SOUTH", "x", ts(3))]
    nation = [(0, 0, "ALPHA", None, ts(1)), (1, 1, "BETA", None, ts(1)), (2, 1, "GAMMA", None, ts(1)),
              (2, 0, "GAMMA", "moved", ts(2))]
    customer = [
        (1, 0, "Cust#1", "a", None, "BUILDING", None, 10.0, ts(1)),
        (1, 0, "Cust#1", "a", None, "BUILDING", None, 20.0, ts(2)),
        (2, 1, "Cust#2", None, None, "AUTO", None, 5.0, ts(1)),
        (2, 2, "Cust#2", None, None, "AUTO", None, 5.0, ts(3)),
        (3, 1, "Cust#3", None, None, None, None, 1.0, ts(1)),  # no order reaches it
    ]
    supplier = [(7, 0, "Supp#7", None, None, None, 100.0, ts(1)),
                (8, 2, "Supp#8", None, None, None, 50.0, ts(1)),
                (8, 2, "Supp#8", None, None, None, 55.0, ts(3))]
    part = [(11, "bolt", None, "B1", "T1", 3, None, 1.5, None, ts(1)),
            (12, "nut", None, "B2", "T2", 4, None, 0.5, None, ts(1)),
            (12, "nut", None, "B2", "T2", 4, None, 0.75, None, ts(2))]
    partsupp = [(11, 7, 10, 1.0, None, ts(1)), (12, 8, 5, 0.2, None, ts(1)),
                (12, 8, 0, 0.2, None, ts(2)), (11, 8, 1, 9.0, None, ts(1))]
    orders = [
        (100, 1, "O", 10.0, D1, "1-URGENT", None, 0, None, ts(1)),
        (100, 1, "F", 10.0, D1, "1-URGENT", None, 0, None, ts(3)),
        (101, 2, "O", 20.0, D2, "2-HIGH", None, 0, None, ts(1)),
        (101, 2, "O", 21.0, D4, "2-HIGH", None, 0, "moved", ts(2)),   # date changes
        (101, 1, "F", 21.0, D3, "2-HIGH", None, 0, None, ts(3)),      # and again, other customer
        (102, 1, "O", 30.0, None, "3-MEDIUM", None, 0, None, ts(1)),  # no date yet
        (102, 1, "O", 30.0, D3, "3-MEDIUM", None, 0, None, ts(2)),
        (103, 9, "O", 40.0, D4, "5-LOW", None, 0, None, ts(2)),       # unknown customer
    ]
    def line(o, p, s, n, q, status, t):
        return (o, p, s, n, q, q * 2.0, 0.0, 0.0, "N", status, D2, None, D3, "NONE", None, None, t)
    lineitem = [line(100, 11, 7, 1, 1.0, "O", ts(1)), line(100, 11, 7, 1, 1.0, "F", ts(3)),
                line(101, 12, 8, 1, 2.0, "O", ts(1)), line(102, 11, 8, 1, 3.0, "O", ts(2)),
                line(103, 12, 8, 1, 4.0, "O", ts(2)), line(999, 11, 7, 1, 5.0, "O", ts(2))]
    return {"raw_region": region, "raw_nation": nation, "raw_customer": customer,
            "raw_supplier": supplier, "raw_part": part, "raw_partsupp": partsupp,
            "raw_orders": orders, "raw_lineitem": lineitem}


def contents(vault):
    out = {}
    for name in ORDER_VAULT.table_names:
        out[name] = sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                           for r in vault.table(name).collect())
    return out


def test_backfill_equals_one_dated_load_per_date(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table, rows in made_up_extracts().items():
        spark.createDataFrame(rows, raw_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    assert set(made_up_extracts()) == set(RAW_TABLES)
    src = RawSources(spark, folder)

    stepwise = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/v")
    dates = sorted(r.orderdate for r in src["raw_orders"].select("orderdate").distinct().collect()
                   if r.orderdate is not None)
    for day in dates:
        jobs.dated_load(stepwise, src, day)

    backfilled = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/v")
    jobs.backfill_by_date(backfilled, src)
    assert contents(backfilled) == contents(stepwise)
