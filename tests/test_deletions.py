"""Deletions from full snapshots, against a run-by-run computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import ts
from test_loads import new_vault
from vaultweave.operators.deletions import history_with_deletions
from vaultweave.plans.order_model import ORDER_VAULT


def test_stored_history_equals_loading_run_by_run(spark):
    """Customers made up for the test; days 3 and 6 are full snapshots."""
    rng, snapshots = random.Random(2), (3, 6)
    rows = [(key, day, rng.choice("ab")) for key in range(60) for day in range(1, 9) if rng.random() < 0.5]
    expected, latest = [], {}
    for day in range(1, 9):
        here = {key: value for key, own_day, value in rows if own_day == day}
        for key, value in here.items():
            if latest.get(key) != value:
                expected.append((key, day, False))
                latest[key] = value
        for key in latest if day in snapshots else ():
            if key not in here and latest[key] is not None:
                expected.append((key, day, True))
                latest[key] = None
    kept = spark.createDataFrame([(str(k).encode(), ts(d), v, v.encode()) for k, d, v in rows],
                                 "hk_customer binary, extract_ts timestamp, c_name string, hashdiff_main binary")
    kept = kept.withColumns({c: F.lit(None).cast("string") for c in ("c_address", "c_phone", "c_mktsegment", "c_comment")})
    vault = new_vault(spark)
    vault.append("sat_customer", history_with_deletions(kept, [ts(d) for d in snapshots], ORDER_VAULT.spec("sat_customer")))
    stored = vault.table("sat_customer").collect()
    assert sorted((int(r.hk_customer), r.valid_from.day, r.is_deleted) for r in stored) == sorted(expected)
    assert {r.c_name.encode() == r.hashdiff for r in stored} == {True}
