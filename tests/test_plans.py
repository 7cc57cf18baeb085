"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest

from vaultweave.operators import slicing
from vaultweave.operators.loaders import keep_one_per_run
from vaultweave.operators.staging import stage
from vaultweave.plans import jobs, loads, mart
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RawSources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return RawSources(spark, f"{data_dir}/sf0.001")


def test_order_date_filter_reaches_the_scan(sources):
    orders = slicing.slice_orders(sources["raw_orders"], jobs.DEFAULT_LOAD_DATE)
    text = plan(orders)
    assert "PushedFilters: [IsNotNull(orderdate), EqualTo(orderdate," in text


def test_staging_scan_reads_only_needed_columns(sources):
    staged = stage(sources["raw_orders"], ORDER_VAULT.stage("stage_order")).select("hk_order")
    assert "ReadSchema: struct<orderkey:bigint>" in plan(staged)


def test_keep_rule_limits_each_group_before_the_shuffle(sources):
    spec = ORDER_VAULT.stage("stage_customer")
    kept = keep_one_per_run(stage(sources["raw_customer"], spec, for_loading=True), spec)
    text = plan(kept)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_no_python_or_cartesian_product_in_mart(spark, data_dir):
    vault = jobs.full_vault(spark, f"{data_dir}/sf0.001")
    text = plan(mart.orders_by_geo_customer(vault))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_the_mart_of_a_past_time_loads_the_vault_in_one_go(spark, data_dir, monkeypatch):
    """Stage after stage would leave most cores idle while the small tables are loaded."""
    calls, load_runs = [], loads.load_runs

    def noted(vault, sources, runs, model):
        calls.append({s.name for s in model.stages})
        return load_runs(vault, sources, runs, model)

    monkeypatch.setattr(jobs, "_FULL_VAULTS", {})
    monkeypatch.setattr(loads, "load_runs", noted)
    assert jobs.mart_as_of(spark, f"{data_dir}/sf0.001").count() > 0
    assert calls == [{s.name for s in ORDER_VAULT.stages}]
