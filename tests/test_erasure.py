"""Erasure of personal data, on customers made up for the tests."""

from __future__ import annotations

from conftest import ts
from test_loads import md5
from vaultweave.operators.erasure import gone_from_source
from vaultweave.plans import loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RawSources

SATELLITE = ORDER_VAULT.spec("sat_customer")


def customer(key, name, segment, day):
    return key, 1, name, "Elm St", "555", segment, "note", 1.0, ts(day)


def test_only_customers_known_at_the_snapshot_can_be_missing(spark):
    hub = spark.createDataFrame([(b"a", 1, ts(1)), (b"b", 2, ts(1)), (b"c", 3, ts(9))],
                                "hk_customer binary, cust_key long, load_dts timestamp")
    present = spark.createDataFrame([(1,), (None,)], "cust_key long")
    gone = gone_from_source(hub, ORDER_VAULT.spec("hub_customer"), present, ts(5))
    assert [bytes(r.hk_customer) for r in gone.collect()] == [b"b"]
