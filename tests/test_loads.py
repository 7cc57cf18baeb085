"""Loads checked against a plain-Python, run-by-run version of the load rules.

The customer extracts here are made up for the tests: a handful of customers
over a few batches, with repeated rows, conflicting rows in one batch, NULL
keys, NULL and empty attributes, balances that return to an earlier value and
customers that move to another nation.
"""

from __future__ import annotations

import hashlib
import random
import tempfile
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from vaultweave.plans import loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RAW_TABLES, raw_schema
from conftest import ts

SEP = "|"


def md5(text: str) -> bytes:
    return hashlib.md5(text.encode("utf-8")).digest()


def money(x):
    return "" if x is None else f"{x:.2f}"


def fingerprints(row):
    custkey, nationkey, name, address, phone, segment, comment, acctbal, _ = row
    main = md5(SEP.join("" if v is None else v for v in (name, address, phone, segment, comment)))
    return main, md5(money(acctbal))


def nulls_first(value):
    return (value is not None, value if value is not None else 0)


def keep(rows):
    """One row per (custkey, batch): smallest fingerprints, then nation key NULL first."""
    best = {}
    for row in rows:
        if row[0] is None:
            continue
        main, bal = fingerprints(row)
        rank = (main, bal, nulls_first(row[1]))
        key = (row[0], row[8])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    return [r for _, r in best.values()]


def brute_force_load(batches, stored=None):
    """Apply batches one at a time, in time order; returns vault state and inserts."""
    state = stored or {"hub": {}, "link": {}, "sat_main": {}, "sat_balance": {}}
    inserted = {"hub": 0, "link": 0, "sat_main": 0, "sat_balance": 0, "refused": 0}
    for run_ts in sorted({r[8] for r in batches}):
        kept = keep([r for r in batches if r[8] == run_ts])
        for row in kept:
            hk = md5(str(row[0]))
            if hk not in state["hub"]:
                state["hub"][hk] = run_ts
                inserted["hub"] += 1
            if row[1] is not None:
                pair = (hk, md5(str(row[1])))
                if pair not in state["link"]:
                    state["link"][pair] = run_ts
                    inserted["link"] += 1
            main, bal = fingerprints(row)
            for sat, value in (("sat_main", main), ("sat_balance", bal)):
                versions = state[sat].setdefault(hk, [])
                if versions:
                    last_ts, last_hash = versions[-1]
                    if value == last_hash:
                        continue
                    if last_ts >= run_ts:
                        inserted["refused"] += 1
                        continue
                versions.append((run_ts, value))
                inserted[sat] += 1
    return state, inserted


def make_batches(seed: int, n_runs: int = 6):
    rng = random.Random(seed)
    rows = []
    names = ["Alice", "Bob", "Chloé", "Dan "]
    for day in range(1, n_runs + 1):
        for cust in range(1, 6):
            if rng.random() < 0.3:
                continue
            row = (
                cust,
                rng.choice([1, 1, 1, 2, None]),
                names[cust % 4],
                rng.choice(["Main St", None, ""]),
                None,
                "BUILDING",
                rng.choice([None, "", "note|x", "note", "|xnote"]),
                rng.choice([10.0, 20.0, 10.0, None, -12.5]),
                ts(day),
            )
            rows.append(row)
            if rng.random() < 0.3:
                rows.append(row)  # an exact repeat
            if rng.random() < 0.3:
                rows.append(row[:7] + (rng.choice([10.0, 99.99]),) + row[8:])
        rows.append((None, 1, "ghost", None, None, None, None, 1.0, ts(day)))
    return rows


def write_sources(spark, customer_rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in RAW_TABLES:
        rows = customer_rows if table == "raw_customer" else []
        spark.createDataFrame(rows, raw_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    return folder


def spark_state(vault):
    hub = {bytes(r.hk_customer): r.load_dts for r in vault.table("hub_customer").collect()}
    link = {
        (bytes(r.hk_customer), bytes(r.hk_nation)): r.load_dts
        for r in vault.table("lnk_customer_nation").collect()
    }

    def sat(name):
        out = {}
        for r in vault.table(name).orderBy("valid_from").collect():
            out.setdefault(bytes(r.hk_customer), []).append((r.valid_from, bytes(r.hashdiff)))
        return out

    return {"hub": hub, "link": link, "sat_main": sat("sat_customer"),
            "sat_balance": sat("sat_customer_balance")}


def _aware(state):
    def fix(t):
        return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t

    return {
        "hub": {k: fix(v) for k, v in state["hub"].items()},
        "link": {k: fix(v) for k, v in state["link"].items()},
        "sat_main": {k: [(fix(t), h) for t, h in v] for k, v in state["sat_main"].items()},
        "sat_balance": {k: [(fix(t), h) for t, h in v] for k, v in state["sat_balance"].items()},
    }


def customer_model():
    return loads.stage_model(ORDER_VAULT, "stage_customer")


def new_vault(spark):
    return loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vault")


@pytest.mark.parametrize("runs_per_commit,materialize",
                         [(None, "persist"), (1, "persist"), (4, "checkpoint")])
def test_load_equals_run_by_run(spark, runs_per_commit, materialize):
    from vaultweave.sources.raw import RawSources

    rows = make_batches(seed=7)
    src = RawSources(spark, write_sources(spark, rows))
    runs = loads.discover_runs(src)
    vault = new_vault(spark)
    report = loads.load_runs(vault, src, runs, customer_model(), runs_per_commit=runs_per_commit,
                             materialize=materialize)
    expected, inserted = brute_force_load(rows)
    assert _aware(spark_state(vault)) == _aware(expected)
    assert report.tables["hub_customer"].rows_inserted == inserted["hub"]
    assert report.tables["sat_customer_balance"].rows_inserted == inserted["sat_balance"]
    assert report.null_key_rows["raw_customer"] == sum(1 for r in rows if r[0] is None)


def test_incremental_and_rerun_and_stale_replay(spark):
    from vaultweave.sources.raw import RawSources

    rows = make_batches(seed=11, n_runs=7)
    src = RawSources(spark, write_sources(spark, rows))
    runs = loads.discover_runs(src)
    vault = new_vault(spark)
    model = customer_model()
    loads.load_runs(vault, src, runs[:4], model)
    loads.load_runs(vault, src, runs[4:], model)
    expected, _ = brute_force_load(rows)
    assert _aware(spark_state(vault)) == _aware(expected)

    rerun = loads.load_runs(vault, src, runs, model)
    assert all(t.rows_inserted == 0 for t in rerun.tables.values() if t.table_name in
               {"hub_customer", "lnk_customer_nation", "sat_customer", "sat_customer_balance"})
    assert _aware(spark_state(vault)) == _aware(expected)

    # A replay of an old batch with changed rows is refused and writes nothing.
    changed = [r[:7] + (12345.0,) + r[8:] for r in rows if r[8] == runs[1].load_ts]
    src2 = RawSources(spark, write_sources(spark, changed))
    check = loads.load_runs(vault, src2, [runs[1]], model)
    assert check.tables["sat_customer_balance"].rows_inserted == 0
    assert check.tables["sat_customer_balance"].rows_refused > 0
    assert _aware(spark_state(vault)) == _aware(expected)


def test_split_satellites_and_a_b_a(spark):
    from vaultweave.sources.raw import RawSources

    base = (1, 1, "Alice", "Main St", None, "BUILDING", None)
    rows = [
        base + (10.0, ts(1)),
        base + (20.0, ts(2)),
        base + (10.0, ts(3)),
        # NULL comment becomes '': no new version of the stable attributes.
        (1, 1, "Alice", "Main St", None, "BUILDING", "") + (10.0, ts(4)),
    ]
    src = RawSources(spark, write_sources(spark, rows))
    vault = new_vault(spark)
    loads.load_runs(vault, src, loads.discover_runs(src), customer_model())
    balances = vault.table("sat_customer_balance").orderBy("valid_from").collect()
    assert [b.c_acctbal for b in balances] == [10.0, 20.0, 10.0]
    assert all(b.valid_to.year == 9999 and b.is_deleted is False for b in balances)
    assert vault.table("sat_customer").count() == 1
    assert vault.table("hub_customer").first().load_dts.replace(tzinfo=timezone.utc) == ts(1)


def test_moved_customer_keeps_both_links(spark):
    from vaultweave.sources.raw import RawSources

    rows = [
        (5, 1, "Eve", None, None, None, None, 1.0, ts(1)),
        (5, 2, "Eve", None, None, None, None, 1.0, ts(2)),
        (5, 1, "Eve", None, None, None, None, 1.0, ts(3)),
    ]
    src = RawSources(spark, write_sources(spark, rows))
    vault = new_vault(spark)
    loads.load_runs(vault, src, loads.discover_runs(src), customer_model())
    links = vault.table("lnk_customer_nation").orderBy("load_dts").collect()
    assert len(links) == 2
    assert [link.load_dts.replace(tzinfo=timezone.utc) for link in links] == [ts(1), ts(2)]


def test_resume_skips_what_it_loaded_and_nothing_else(spark):
    from vaultweave.sources.raw import RawSources

    def customers(*keys):
        return [(k, 1, f"C{k}", None, None, None, None, 1.0, ts(1 + i)) for i, k in enumerate(keys)]

    vault, found = new_vault(spark), []
    for rows in (customers(1, 2), customers(3, 4)):  # two folders with as many runs
        src = RawSources(spark, write_sources(spark, rows))
        runs = loads.discover_runs(src)
        for _ in range(2):
            report = loads.load_runs(vault, src, runs, customer_model(), resume=True)
            found.append(report.tables["hub_customer"].rows_inserted)
    assert found == [2, 0, 2, 0]
    assert vault.table("hub_customer").count() == 4


def test_only_the_given_runs_are_loaded(spark):
    from vaultweave.sources.raw import RawSources

    rows = [(k, 1, f"C{k}", None, None, None, None, 1.0, ts(k)) for k in (1, 2, 3)]
    src = RawSources(spark, write_sources(spark, rows))
    runs = loads.discover_runs(src)
    vault = new_vault(spark)
    loads.load_runs(vault, src, [runs[0], runs[2]], customer_model())
    assert {r.cust_key for r in vault.table("hub_customer").collect()} == {1, 3}


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_a_load_that_breaks_off_ends_like_an_unbroken_one(spark, monkeypatch, stop_after):
    """The load stops after some appends, the last of which left its rows in storage."""
    from vaultweave.sources.raw import RawSources
    from vaultweave.sources.store import Vault

    src = RawSources(spark, write_sources(spark, make_batches(seed=8, n_runs=4)))
    runs = loads.discover_runs(src)
    whole = new_vault(spark)
    expected = loads.load_runs(whole, src, runs, customer_model())
    broken, append, done = new_vault(spark), Vault.append, []

    def stopping(self, *args, **options):
        if len(done) == stop_after:
            raise RuntimeError("stopped for the test")
        done.append(append(self, *args, **options))
        return done[-1]

    monkeypatch.setattr(Vault, "append", stopping)
    with pytest.raises(RuntimeError):
        loads.load_runs(broken, src, runs, customer_model(), resume=True)
    monkeypatch.setattr(Vault, "append", append)
    report = loads.load_runs(broken, src, runs, customer_model(), resume=True)
    assert spark_state(broken) == spark_state(whole)
    assert {t: r.rows_inserted for t, r in report.tables.items()} == {
        t: r.rows_inserted for t, r in expected.tables.items()}


def test_a_rerun_leaves_the_files_as_they_are(spark):
    from vaultweave.sources.raw import RawSources
    from vaultweave.sources.store import listing

    src = RawSources(spark, write_sources(spark, make_batches(seed=4, n_runs=3)))
    runs = loads.discover_runs(src)
    vault = new_vault(spark)
    loads.load_runs(vault, src, runs, customer_model())
    tables = [vault.path(name) for name in vault.schemas]
    before = listing(spark, tables)
    assert loads.load_runs(vault, src, runs, customer_model()).tables["hub_customer"].rows_inserted == 0
    assert listing(spark, tables) == before


def test_keep_rule_prefers_smallest_fingerprint_then_null_nation(spark):
    from vaultweave.sources.raw import RawSources

    # Two rows of customer 9 in one batch, equal but for the nation key.
    rows = [
        (9, 3, "Ivy", None, None, None, None, 5.0, ts(1)),
        (9, None, "Ivy", None, None, None, None, 5.0, ts(1)),
    ]
    src = RawSources(spark, write_sources(spark, rows))
    vault = new_vault(spark)
    loads.load_runs(vault, src, loads.discover_runs(src), customer_model())
    # NULL comes first, so the kept row has no nation and no link is written.
    assert vault.table("lnk_customer_nation").count() == 0
    assert vault.table("sat_customer").count() == 1


def test_deletion_marker_and_return(spark):
    from vaultweave.model import RunContext
    from vaultweave.operators.deletions import deletion_markers
    from vaultweave.sources.raw import RawSources

    rows = [
        (1, 1, "Ann", None, None, None, None, 1.0, ts(1)),
        (2, 1, "Ben", None, None, None, None, 2.0, ts(1)),
    ]
    src = RawSources(spark, write_sources(spark, rows))
    vault = new_vault(spark)
    model = customer_model()
    loads.load_runs(vault, src, loads.discover_runs(src), model)
    # A full snapshot at day 2 holds only customer 1: customer 2 is marked deleted.
    spec = ORDER_VAULT.spec("sat_customer")
    snapshot = spark.createDataFrame([(1,)], "k long").select(
        F.unhex(F.md5(F.col("k").cast("string"))).alias("hk_customer"))
    marker = deletion_markers(vault.table("sat_customer"), snapshot, spec, RunContext(2, ts(2)))
    assert vault.append("sat_customer", marker) == 1
    from vaultweave.operators.reading import current

    assert current(vault.table("sat_customer"), "hk_customer").count() == 1
    # Customer 2 comes back unchanged on day 3: it gets a new version.
    back = [(2, 1, "Ben", None, None, None, None, 2.0, ts(3))]
    src3 = RawSources(spark, write_sources(spark, back))
    report = loads.load_runs(vault, src3, [RunContext(3, ts(3))], model)
    assert report.tables["sat_customer"].rows_inserted == 1
    assert current(vault.table("sat_customer"), "hk_customer").count() == 2


def test_load_report_lists_every_table(spark, data_dir):
    from vaultweave.sources.raw import RawSources

    src = RawSources(spark, f"{data_dir}/sf0.001")
    vault = new_vault(spark)
    report = loads.load_runs(vault, src, loads.discover_runs(src))
    frame = report.frame(spark)
    assert frame.columns == ["table_name", "rows_inserted"]
    assert {r.table_name for r in frame.collect()} == set(ORDER_VAULT.table_names)
    hub = vault.table("hub_order")
    assert hub.count() == hub.select("hk_order").distinct().count()
    assert report.null_key_rows["raw_orders"] == src["raw_orders"].where(
        F.col("orderkey").isNull()).count()
