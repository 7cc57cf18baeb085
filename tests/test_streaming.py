"""Continuous loading: files arriving in waves, with a stop between them.

The customer extracts are made up for the test; each batch lands as its own
file, the stream is stopped after the first wave and restarted after the
second, and the vault must equal a batch load of all files.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from vaultweave.plans import loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RawSources, raw_schema
from vaultweave.streaming import continuous
from conftest import ts
from test_loads import make_batches, spark_state, write_sources


ARROW_SCHEMA = pa.schema([
    ("custkey", pa.int64()), ("nationkey", pa.int64()), ("name", pa.string()),
    ("address", pa.string()), ("phone", pa.string()), ("mktsegment", pa.string()),
    ("comment", pa.string()), ("acctbal", pa.float64()),
    ("extract_ts", pa.timestamp("us", tz="UTC")),
])


def test_stream_with_restart_equals_batch_load(spark):
    rows = make_batches(seed=5, n_runs=6)
    landing_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = sorted({r[8] for r in rows})
    landed_at = int(time.time()) - len(days)

    def land(day_index):
        day_rows = [r for r in rows if r[8] == days[day_index]]
        table = pa.Table.from_pylist(
            [dict(zip(raw_schema("raw_customer").fieldNames(), r)) for r in day_rows], ARROW_SCHEMA)
        path = f"{landing_dir}/batch-{day_index:03d}.parquet"
        pq.write_table(table, path)
        # A stream takes the oldest file first; files written within a millisecond would have no order.
        os.utime(path, (landed_at + day_index, landed_at + day_index))

    landing = {"raw_customer": continuous.Landing(landing_dir, "*.parquet")}
    streamed = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vault")
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run_stream():
        queries = continuous.start_continuous_load(
            spark, landing, streamed, checkpoints, files_per_trigger=1)
        continuous.run_until_caught_up(queries)

    for i in range(3):
        land(i)
    run_stream()
    for i in range(3, len(days)):
        land(i)
    run_stream()
    run_stream()  # a restart with nothing new loads nothing

    src = RawSources(spark, write_sources(spark, rows))
    batch = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vault")
    loads.load_runs(batch, src, loads.discover_runs(src), loads.stage_model(ORDER_VAULT, "stage_customer"))
    assert spark_state(streamed) == spark_state(batch)
    report = {r.table_name: r.rows_inserted
              for r in continuous.inserted_per_table(streamed).collect()}
    assert report["sat_customer_balance"] == batch.table("sat_customer_balance").count()


def land_rows(folder, name, rows):
    names = raw_schema("raw_customer").fieldNames()
    pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], ARROW_SCHEMA), f"{folder}/{name}.parquet")


def test_one_extract_in_several_files_and_a_late_one_lose_nothing(spark):
    """The customers are made up."""
    folder, checkpoints = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    vault = loads.open_vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vault")
    landing = {"raw_customer": continuous.Landing(folder, "*.parquet")}

    def customer(key, day):
        return (key, 1, f"C{key}", None, None, None, None, 1.0, ts(day))

    for name, rows in (("a", [customer(1, 5), customer(2, 5)]), ("b", [customer(3, 5)]), ("c", [customer(4, 2)])):
        land_rows(folder, name, rows)
        continuous.run_until_caught_up(
            continuous.start_continuous_load(spark, landing, vault, checkpoints, files_per_trigger=1))
    assert {r.cust_key for r in vault.table("hub_customer").collect()} == {1, 2, 3, 4}
    assert vault.table("sat_customer").count() == 4
    report = {r.table_name: r.rows_inserted for r in continuous.inserted_per_table(vault).collect()}
    assert report["hub_customer"] == 4 and len(report) == 24
