"""The audit of a loaded vault finds every kind of fault and shuffles each key once."""

from __future__ import annotations

import pytest
from conftest import ts

from vaultweave.operators.audit import integrity_audit
from vaultweave.plans.loads import stage_model, vault_schemas
from vaultweave.plans.order_model import ORDER_VAULT

MODEL = stage_model(ORDER_VAULT, "stage_customer", "stage_nation", "stage_region")


@pytest.fixture
def faulty(spark):
    """A made-up vault of customers, nations and regions with faults."""
    rows = {
        "hub_customer": [{"hk_customer": k} for k in (b"a", b"a", b"a", b"b", None)],
        "hub_nation": [{"hk_nation": b"n"}],
        "lnk_customer_nation": [
            {"hlk_customer_nation": link, "hk_customer": customer, "hk_nation": nation}
            for link, customer, nation in ((b"1", b"a", b"n"), (b"2", b"x", b"n"), (b"3", b"x", b"m"), (b"4", None, b"n"))
        ],
        "sat_customer": [
            {"hk_customer": key, "valid_from": ts(day), "hashdiff": hashdiff}
            for key, day, hashdiff in ((b"a", 1, b"h"), (b"a", 2, b"h"), (b"b", 1, b"h"), (b"b", 1, b"i"),
                                       (b"y", 1, b"h"), (b"y", 2, b"i"), (None, 1, b"h"))
        ],
    }
    schemas = vault_schemas(spark)
    return {name: spark.createDataFrame([{f.name: row.get(f.name) for f in schemas[name]} for row in rows.get(name, [])],
                                        schemas[name]) for name in MODEL.table_names}


def test_every_fault_is_counted_and_sound_tables_have_zeros(faulty):
    found = {(r.check_name, r.table_name, r.detail): r.violations for r in integrity_audit(faulty, MODEL).collect()}
    assert {check: n for check, n in found.items() if n} == {
        ("duplicate_key", "hub_customer", ""): 3,
        ("missing_parent", "lnk_customer_nation", "hk_customer"): 3,
        ("missing_parent", "lnk_customer_nation", "hk_nation"): 1,
        ("missing_hub", "sat_customer", ""): 2,
        ("duplicate_version", "sat_customer", ""): 1,
        ("repeated_hashdiff", "sat_customer", ""): 1,
    }
    links = sum(len(link.parents) for link in MODEL.links)
    assert len(found) == len(MODEL.hubs) + len(MODEL.links) + links + 3 * len(MODEL.satellites)


def test_keys_are_shuffled_once_and_never_joined(faulty):
    plan = integrity_audit(faulty, MODEL)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == len(MODEL.hubs) + len(MODEL.links) + len(MODEL.satellites)
