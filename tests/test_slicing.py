"""Slices of small made-up extracts, with the rows that are easy to get wrong."""

from __future__ import annotations

from datetime import date

from vaultweave.operators import slicing

DAY = date(2026, 1, 2)


def test_slices_follow_keys_and_not_rows(spark):
    held = []

    def keep(keys):
        held.append(keys.columns)
        return keys

    sources = {
        # Two orders of the day, one without a customer; another day; no date; no key.
        "raw_orders": [(1, 10, DAY), (2, None, DAY), (3, 30, date(2026, 1, 3)), (4, 40, None), (None, 50, DAY)],
        # Parts and suppliers 1-7 and 2-8 occur on lines of the day, so the pair 1-8 doesn't.
        "raw_lineitem": [(1, 1, 7), (2, 2, 8), (2, None, 9), (3, 3, 7), (None, 4, 7)],
        "raw_customer": [(10, 0), (30, 1), (50, 2), (None, 3)],
        "raw_supplier": [(7, 0), (8, 5), (9, None), (None, 1)],
        "raw_part": [(1,), (2,), (3,), (None,)],
        "raw_partsupp": [(1, 7), (1, 8), (2, 8), (None, 9), (3, 7)],
        # Nation 5 is reached only through a supplier, nation 2 through a customer of an order without a key.
        "raw_nation": [(0, 100), (1, 100), (2, 200), (5, 300), (6, 400)],
        "raw_region": [(100,), (200,), (300,), (400,)],
    }
    columns = {"raw_orders": "orderkey long, custkey long, orderdate date",
               "raw_lineitem": "orderkey long, partkey long, suppkey long",
               "raw_customer": "custkey long, nationkey long", "raw_supplier": "suppkey long, nationkey long",
               "raw_part": "partkey long", "raw_partsupp": "partkey long, suppkey long",
               "raw_nation": "nationkey long, regionkey long", "raw_region": "regionkey long"}
    frames = {name: spark.createDataFrame(rows, columns[name]) for name, rows in sources.items()}
    got = {name: sorted(tuple(r) for r in df.select(*[c for c in df.columns if c != "orderdate"]).na.fill(-1).collect())
           for name, df in slicing.slice_sources(frames, DAY, keep).items()}
    assert got == {
        "raw_orders": [(-1, 50), (1, 10), (2, -1)],
        "raw_lineitem": [(1, 1, 7), (2, -1, 9), (2, 2, 8)],
        "raw_customer": [(10, 0), (50, 2)],
        "raw_supplier": [(7, 0), (8, 5), (9, -1)],
        "raw_part": [(1,), (2,)],
        "raw_partsupp": [(1, 7), (2, 8)],
        "raw_nation": [(0, 100), (2, 200), (5, 300)],
        "raw_region": [(100,), (200,), (300,)],
    }
    assert held == [["orderkey"], ["custkey"], ["partkey", "suppkey"]]
