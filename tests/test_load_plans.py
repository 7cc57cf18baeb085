"""What a load shuffles: whole rows once per stage, and never all of the stored history."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark import StorageLevel

from vaultweave.operators.deletions import history_with_deletions
from vaultweave.operators.staging import hash_columns, stage
from vaultweave.plans import loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RAW_TABLES, RawSources


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def above(lines: list[str], scan: str) -> list[str]:
    """The plan's steps from the scan of a stored table upwards."""
    at = next(k for k, line in enumerate(lines) if scan in line)
    path, depth = [], re.search(r"[A-Za-z]", lines[at]).start()
    for line in reversed(lines[:at]):
        own = re.search(r"[A-Za-z]", line)
        if own and own.start() < depth:
            depth = own.start()
            path.append(line[depth:])
    return path


def own_steps(lines: list[str]) -> str:
    """The steps of a plan above the rows that are kept in memory."""
    at = next(k for k, line in enumerate(lines) if "InMemoryTableScan" in line)
    return "\n".join(lines[:at])


@pytest.fixture
def no_automatic_broadcast(spark):
    """Tables are tiny here; plan as if they were large."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def loaded(spark, data_dir, buckets=None):
    """A vault with all customers, and their rows as a load prepares them."""
    src = RawSources(spark, f"{data_dir}/sf0.001")
    vault = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=buckets)
    runs = loads.discover_runs({name: src["raw_customer"] for name in src})
    part = loads.stage_model(ORDER_VAULT, "stage_customer")
    first = loads.load_runs(vault, src, runs, part)
    spec = ORDER_VAULT.stage("stage_customer")
    kept = loads.kept_rows(stage(src["raw_customer"], spec, for_loading=True), spec, buckets)
    kept.persist(StorageLevel.MEMORY_AND_DISK).count()
    return src, vault, runs, part, first, kept


def test_whole_rows_are_exchanged_once_per_stage(spark, data_dir, no_automatic_broadcast):
    src, _, _, _, _, kept = loaded(spark, data_dir)
    spec = ORDER_VAULT.stage("stage_supplier")
    not_in_memory = plan_lines(loads.kept_rows(stage(src["raw_supplier"], spec, for_loading=True), spec))
    assert sum("Exchange" in line for line in not_in_memory) == 1
    for table in ("hub_customer", "lnk_customer_nation", "sat_customer", "sat_customer_balance"):
        assert "Exchange" not in own_steps(plan_lines(loads.table_delta(ORDER_VAULT.spec(table), kept, None)))


def test_the_exchange_of_whole_rows_carries_no_hash_but_the_key(spark, data_dir):
    src = RawSources(spark, f"{data_dir}/sf0.001")
    for spec in ORDER_VAULT.stages:
        staged = stage(src[spec.source], spec, for_loading=True)
        kept = loads.kept_rows(staged, spec, 4)
        plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
        exchanged = plan[next(k for k, line in enumerate(plan) if "RepartitionByExpression" in line) + 1]
        assert [c for c in hash_columns(spec) if f" AS {c}#" in exchanged] == [spec.key]
        assert kept.columns == staged.columns


def test_each_prepared_partition_has_a_task_of_its_own(spark, data_dir, monkeypatch):
    """A small load must not put the work of many partitions into the one task that writes its file."""
    prepared, kept_rows = [], loads.kept_rows

    def noted(*args):
        prepared.append(kept_rows(*args))
        return prepared[-1]

    monkeypatch.setattr(loads, "kept_rows", noted)
    loaded(spark, data_dir)
    assert prepared[0].rdd.getNumPartitions() == 1


def test_repeated_rows_do_not_put_several_partitions_into_one_task(spark, data_dir, monkeypatch):
    customers = RawSources(spark, f"{data_dir}/sf0.001")["raw_customer"]
    monkeypatch.setattr(loads, "ROWS_PER_FILE", customers.count())
    src = {"raw_customer": customers.union(customers).union(customers)}
    runs = loads.discover_runs({name: customers for name in RAW_TABLES})
    vault = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loads.load_runs(vault, src, runs, loads.stage_model(ORDER_VAULT, "stage_customer"))
    assert len(vault.data_files("sat_customer")) == 3


def test_the_times_of_all_tables_pass_one_aggregate(spark, data_dir):
    times = loads.extract_times(RawSources(spark, f"{data_dir}/sf0.001"))
    assert times._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_rows_without_a_key_go_before_anything_is_hashed(spark, data_dir):
    src = RawSources(spark, f"{data_dir}/sf0.001")
    for spec in ORDER_VAULT.stages:
        kept = loads.kept_rows(stage(src[spec.source], spec, for_loading=True), spec, 4)
        plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not any("md5" in line for line in plan if "Filter" in line)


def test_tasks_grow_with_the_batch_and_with_what_is_stored(spark, data_dir, monkeypatch):
    _, vault, _, part, _, _ = loaded(spark, data_dir)
    tables = part.tables_of_stage("stage_customer")
    assert [loads.batch_partitions(vault, tables, n) for n in (0, 25_001, 1_000_000, 50_000_000)] == [1, 2, 8, 100]
    monkeypatch.setattr(loads, "STORED_BYTES_PER_TASK", 100)
    assert loads.batch_partitions(vault, tables, 1_000_000) > 8


def test_a_small_load_shuffles_only_history_of_its_own_keys(spark, data_dir, no_automatic_broadcast):
    _, vault, _, _, _, kept = loaded(spark, data_dir)
    for name in ("hub_customer", "lnk_customer_nation", "sat_customer"):
        lines = plan_lines(loads.table_delta(ORDER_VAULT.spec(name), kept, vault.table(name), small=True))
        steps = above(lines, f"{vault.path(name)}]")
        cut = next(k for k, step in enumerate(steps) if "LeftSemi" in step)
        assert "BroadcastHashJoin" in steps[cut]
        assert not any("Exchange" in step for step in steps[:cut])


def test_a_bucketed_vault_is_compared_without_shuffling_it(spark, data_dir, no_automatic_broadcast):
    src, vault, runs, part, first, kept = loaded(spark, data_dir, buckets=8)
    for name in ("hub_customer", "lnk_customer_nation", "sat_customer"):
        stored = vault.table(name)
        assert stored.count() == first.tables[name].rows_inserted > 0
        steps = above(plan_lines(loads.table_delta(ORDER_VAULT.spec(name), kept, stored)), "Bucketed: true")
        assert any("Join" in step for step in steps)
        assert not any("Exchange" in step for step in steps)
    # Loaded again, also after the vault is opened anew without naming its buckets.
    again = loads.open_vault(spark, vault.location.rsplit("/", 1)[0])
    assert again.buckets == 8
    assert sum(t.rows_inserted for t in loads.load_runs(again, src, runs, part).tables.values()) == 0
    with pytest.raises(ValueError, match="8 buckets"):
        loads.open_vault(spark, vault.location.rsplit("/", 1)[0], buckets=4)


def test_buckets_follow_the_rows_and_not_the_shuffle_setting(spark, data_dir, monkeypatch):
    src = {"raw_customer": RawSources(spark, f"{data_dir}/sf0.001")["raw_customer"]}
    cores, rows = spark.sparkContext.defaultParallelism, src["raw_customer"].count()
    monkeypatch.setattr(loads, "MOST_ROWS_PER_TASK", rows)
    assert loads.suitable_buckets(src) == cores
    monkeypatch.setattr(loads, "MOST_ROWS_PER_TASK", 1)
    assert loads.suitable_buckets(src) == max(cores, rows)


def test_deletions_are_found_without_another_shuffle(spark, data_dir, no_automatic_broadcast):
    _, _, runs, _, _, kept = loaded(spark, data_dir)
    history = history_with_deletions(kept, [runs[-1].load_ts], ORDER_VAULT.spec("sat_customer"))
    assert "Exchange" not in own_steps(plan_lines(history))


def test_upkeep_keeps_the_buckets(spark, data_dir):
    src, vault, runs, part, first, _ = loaded(spark, data_dir, buckets=4)
    vault.rewrite("sat_customer", vault.table("sat_customer").limit(0))
    report = loads.load_runs(vault, src, runs, part)
    assert report.tables["sat_customer"].rows_inserted == first.tables["sat_customer"].rows_inserted
    assert report.tables["hub_customer"].rows_inserted == 0
