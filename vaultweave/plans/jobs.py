"""Ready-to-run jobs over a folder of raw extracts, one per published result.

Every job takes a Spark session and the folder holding the eight raw tables and
returns a DataFrame.  Jobs that describe "the vault after a full load" share one stored
vault (:func:`full_vault`), loaded stage by stage on first use; jobs whose point is storage (loads, reruns, appends,
replaces, streaming) write a real vault into a fresh folder under the session's
``spark.checkpoint.dir``, a folder every executor can reach.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.model import RunContext
from vaultweave.operators import reading, reconciliation, relationships, slicing
from vaultweave.operators.audit import ingest_validation, integrity_audit, null_key_rows
from vaultweave.operators.change_log import attribute_changes
from vaultweave.operators.deletions import history_with_deletions
from vaultweave.operators.erasure import gone_from_source
from vaultweave.operators.loaders import hub_delta, keep_one_per_run
from vaultweave.operators import staging
from vaultweave.operators.staging import stage
from vaultweave.plans import loads, mart, upkeep
from vaultweave.plans.customer_dimension import customer_history
from vaultweave.plans.late_runs import load_late_run
from vaultweave.plans.order_facts import order_lifecycle, order_lines
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.plans.stock import monthly_stock
from vaultweave.plans.supplier_sales import supplier_sales
from vaultweave.sources import raw
from vaultweave.sources.store import Vault, listing, replace_table
from vaultweave.sources.workspace import work_location
from vaultweave.streaming import continuous

UTC = timezone.utc

# Order date of the single-date load when none is given.
DEFAULT_LOAD_DATE = date(2026, 4, 22)
# Point in time of the as-of views.
DEFAULT_AS_OF = datetime(2026, 4, 1, 0, 0, tzinfo=UTC)
# Extracts from this time on form the incremental part of a load.
DEFAULT_INCREMENT_FROM = datetime(2026, 6, 1, 0, 0, tzinfo=UTC)
# Extract that arrives after all others.
DEFAULT_MISSED_RUN = datetime(2026, 2, 10, 1, 30, tzinfo=UTC)
# Extract replayed by the stale-run check.
DEFAULT_STALE_RUN = datetime(2026, 3, 1, 1, 30, tzinfo=UTC)


# ----------------------------------------------------------------- helpers

def sources(spark: SparkSession, source_dir: str) -> raw.RawSources:
    """The raw tables under ``source_dir``, opened on first use."""
    return raw.RawSources(spark, source_dir)


_FULL_VAULTS: dict[tuple, loads.MaterializedVault] = {}
_FULL_VAULTS_LOCK = threading.Lock()


def full_vault(spark: SparkSession, source_dir: str) -> loads.MaterializedVault:
    """The vault after a full load of every extract under ``source_dir``, stored.

    One stored vault serves every query of a Spark application over the same
    input files (same paths, sizes and modification times); each of its stages
    is loaded on first use.
    """
    src = sources(spark, source_dir)
    files = listing(spark, [raw.raw_path(source_dir, t) for t in raw.RAW_TABLES])
    key = (spark.sparkContext.applicationId, source_dir, files)
    with _FULL_VAULTS_LOCK:
        if key not in _FULL_VAULTS:
            vault = loads.open_vault(spark, work_location(spark, "full_vault"))
            _FULL_VAULTS[key] = loads.MaterializedVault(vault, src, ORDER_VAULT)
        return _FULL_VAULTS[key]


def loaded_vault(spark: SparkSession, source_dir: str, name: str,
                 buckets: int | None = None) -> tuple[Vault, loads.LoadReport]:
    """A stored vault holding every extract, loaded run by run in ascending order."""
    src = sources(spark, source_dir)
    vault = loads.open_vault(spark, work_location(spark, name), buckets=buckets)
    report = loads.load_runs(vault, src, loads.discover_runs(src))
    return vault, report


def _staged(spark: SparkSession, source_dir: str, stage_name: str, for_loading: bool = False):
    spec = ORDER_VAULT.stage(stage_name)
    return stage(raw.read_raw(spark, source_dir, spec.source), spec, for_loading), spec


def _kept(spark: SparkSession, source_dir: str, stage_name: str) -> DataFrame:
    staged, spec = _staged(spark, source_dir, stage_name, for_loading=True)
    return keep_one_per_run(staged, spec)


# ----------------------------------------------------------- sources, runs


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw tables with declared type and non-NULL count."""
    return raw.source_scan(sources(spark, source_dir))


def run_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run context of every extract batch, in load order."""
    return loads.run_frame(spark, loads.discover_runs(sources(spark, source_dir)))


def raw_ingest_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL-key rows, exact repeats and conflicting keys per raw table.

    Rows with a NULL key are also written to a quarantine folder per table.
    """
    src = sources(spark, source_dir)
    quarantine = work_location(spark, "quarantine")
    for table in raw.RAW_TABLES:
        null_key_rows(src[table], table).write.mode("errorifexists").parquet(
            f"{quarantine}/{table}"
        )
    return ingest_validation(src)


def batch_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extracts reduced to one row per customer and batch, in raw layout."""
    kept = _kept(spark, source_dir, "stage_customer")
    spec = ORDER_VAULT.stage("stage_customer")
    renamed = dict(spec.renames)
    layout = []
    for column, _ in raw.RAW_COLUMNS["raw_customer"]:
        staged_name = next((k for k, v in renamed.items() if v == column), None)
        if staged_name is None:
            staged_name = "extract_ts" if column == "extract_ts" else f"src_{column}"
        layout.append(F.col(staged_name).alias(column))
    return kept.select(*layout)


# ---------------------------------------------------------------- staging


def add_hub_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with the hash keys of the order and its customer."""
    orders = raw.read_raw(spark, source_dir, "raw_orders").select("orderkey", "custkey", "extract_ts")
    return staging.add_hub_keys(orders, {"hk_order": "orderkey", "hk_customer": "custkey"})


def add_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line rows with hub keys, the part-supplier link key and the line link key."""
    lines = raw.read_raw(spark, source_dir, "raw_lineitem").select(
        "orderkey", "partkey", "suppkey", "linenumber", "extract_ts"
    )
    lines = staging.add_hub_keys(lines, {"hk_order": "orderkey", "hk_part": "partkey",
                                 "hk_supplier": "suppkey"})
    lines = staging.add_link_keys(lines, "hlk_part_supplier", ["hk_part", "hk_supplier"])
    return staging.add_link_keys(lines, "hlk_lineitem", ["hk_order", "hlk_part_supplier"], ["linenumber"])


def add_hashdiffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with the fingerprints of stable attributes and of the balance."""
    customers = raw.read_raw(spark, source_dir, "raw_customer")
    fingerprinted = staging.add_hashdiffs(
        customers,
        {
            "hashdiff_main": ["name", "address", "phone", "mktsegment", "comment"],
            "hashdiff_balance": ["acctbal"],
        },
    )
    return fingerprinted.select("custkey", "extract_ts", "hashdiff_main", "hashdiff_balance")


def stage_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw region row with its keys and fingerprint."""
    return _staged(spark, source_dir, "stage_region")[0]


def stage_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw nation row with its keys and fingerprint."""
    return _staged(spark, source_dir, "stage_nation")[0]


def stage_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row with its keys and split fingerprints."""
    return _staged(spark, source_dir, "stage_customer")[0]


def stage_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw supplier row with its keys and split fingerprints."""
    return _staged(spark, source_dir, "stage_supplier")[0]


def stage_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw part row with its key and fingerprint."""
    return _staged(spark, source_dir, "stage_part")[0]


def stage_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row with its keys and split fingerprints."""
    return _staged(spark, source_dir, "stage_order")[0]


def stage_partsupp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw part-supplier row with its keys and fingerprint."""
    return _staged(spark, source_dir, "stage_partsupp")[0]


def stage_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line row with its keys and split fingerprints."""
    return _staged(spark, source_dir, "stage_lineitem")[0]


# --------------------------------------------------- hubs, links, satellites


def _hub(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return full_vault(spark, source_dir)[name]


def _link(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return full_vault(spark, source_dir)[name]


def _satellite(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return full_vault(spark, source_dir)[name]


def hub_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region hub after a full load."""
    return _hub(spark, source_dir, "hub_region")


def hub_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nation hub after a full load."""
    return _hub(spark, source_dir, "hub_nation")


def hub_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hub after a full load."""
    return _hub(spark, source_dir, "hub_customer")


def hub_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier hub after a full load."""
    return _hub(spark, source_dir, "hub_supplier")


def hub_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part hub after a full load."""
    return _hub(spark, source_dir, "hub_part")


def hub_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order hub after a full load."""
    return _hub(spark, source_dir, "hub_order")


def lnk_nation_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nation-region link after a full load."""
    return _link(spark, source_dir, "lnk_nation_region")


def lnk_customer_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-nation link after a full load."""
    return _link(spark, source_dir, "lnk_customer_nation")


def lnk_supplier_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier-nation link after a full load."""
    return _link(spark, source_dir, "lnk_supplier_nation")


def lnk_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-customer link after a full load."""
    return _link(spark, source_dir, "lnk_order_customer")


def lnk_part_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part-supplier link after a full load."""
    return _link(spark, source_dir, "lnk_part_supplier")


def lnk_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactional line link after a full load."""
    return _link(spark, source_dir, "lnk_lineitem")


def sat_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region name and comment history after a full load."""
    return _satellite(spark, source_dir, "sat_region")


def sat_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nation name and comment history after a full load."""
    return _satellite(spark, source_dir, "sat_nation")


def sat_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable customer attribute history after a full load."""
    return _satellite(spark, source_dir, "sat_customer")


def sat_customer_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer balance history after a full load."""
    return _satellite(spark, source_dir, "sat_customer_balance")


def sat_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable supplier attribute history after a full load."""
    return _satellite(spark, source_dir, "sat_supplier")


def sat_supplier_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier balance history after a full load."""
    return _satellite(spark, source_dir, "sat_supplier_balance")


def sat_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part attribute history after a full load."""
    return _satellite(spark, source_dir, "sat_part")


def sat_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order attribute history (other than status) after a full load."""
    return _satellite(spark, source_dir, "sat_order")


def sat_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status history after a full load."""
    return _satellite(spark, source_dir, "sat_order_status")


def sat_part_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock and cost history per part-supplier pair after a full load."""
    return _satellite(spark, source_dir, "sat_part_supplier")


def sat_lineitem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line attribute history (other than status) after a full load."""
    return _satellite(spark, source_dir, "sat_lineitem")


def sat_lineitem_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line status history after a full load."""
    return _satellite(spark, source_dir, "sat_lineitem_status")


# ------------------------------------------------------------------ slices


def _slices(spark: SparkSession, source_dir: str, load_date: date | None) -> dict[str, DataFrame]:
    return slicing.slice_sources(sources(spark, source_dir), load_date)


def slice_orders(spark: SparkSession, source_dir: str, load_date: date | None = DEFAULT_LOAD_DATE):
    """Order rows of one order date."""
    return _slices(spark, source_dir, load_date)["raw_orders"]


def slice_lineitem(spark: SparkSession, source_dir: str,
                   load_date: date | None = DEFAULT_LOAD_DATE):
    """Line rows of the orders of one order date."""
    return _slices(spark, source_dir, load_date)["raw_lineitem"]


def slice_customer(spark: SparkSession, source_dir: str,
                   load_date: date | None = DEFAULT_LOAD_DATE):
    """Customer rows of the customers of one order date's orders."""
    return _slices(spark, source_dir, load_date)["raw_customer"]


def slice_supplier(spark: SparkSession, source_dir: str,
                   load_date: date | None = DEFAULT_LOAD_DATE):
    """Supplier rows of the suppliers on one order date's lines."""
    return _slices(spark, source_dir, load_date)["raw_supplier"]


def slice_part(spark: SparkSession, source_dir: str, load_date: date | None = DEFAULT_LOAD_DATE):
    """Part rows of the parts on one order date's lines."""
    return _slices(spark, source_dir, load_date)["raw_part"]


def slice_partsupp(spark: SparkSession, source_dir: str,
                   load_date: date | None = DEFAULT_LOAD_DATE):
    """Part-supplier rows of pairs on one order date's lines."""
    return _slices(spark, source_dir, load_date)["raw_partsupp"]


def slice_nation(spark: SparkSession, source_dir: str,
                 load_date: date | None = DEFAULT_LOAD_DATE):
    """Nation rows of one order date's customers and suppliers."""
    return _slices(spark, source_dir, load_date)["raw_nation"]


def slice_region(spark: SparkSession, source_dir: str,
                 load_date: date | None = DEFAULT_LOAD_DATE):
    """Region rows of one order date's nations."""
    return _slices(spark, source_dir, load_date)["raw_region"]


# ------------------------------------------------------------ reading


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customer balance versions, ties and deleted rows kept."""
    sat = full_vault(spark, source_dir)["sat_customer_balance"]
    return reading.latest(sat, "hk_customer")


def current_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order versions."""
    return reading.current(full_vault(spark, source_dir)["sat_order"], "hk_order")


def current_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customer versions."""
    return reading.current(full_vault(spark, source_dir)["sat_customer"], "hk_customer")


def current_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current nation versions."""
    return reading.current(full_vault(spark, source_dir)["sat_nation"], "hk_nation")


def current_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current region versions."""
    return reading.current(full_vault(spark, source_dir)["sat_region"], "hk_region")


def vault_traverse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-customer-nation-region path over current versions."""
    return reading.traverse(full_vault(spark, source_dir))


def sat_validity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer balance versions with their real validity end."""
    sat = full_vault(spark, source_dir)["sat_customer_balance"]
    return reading.validity_history(sat, "hk_customer").select(
        "hk_customer", "c_acctbal", "valid_from", "valid_to", "is_current"
    )


def sat_as_of(spark: SparkSession, source_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's balance as it stood at ``t``."""
    sat = full_vault(spark, source_dir)["sat_customer_balance"]
    return reading.as_of(sat, "hk_customer", t).select("hk_customer", "c_acctbal", "valid_from")


def pit_customer(spark: SparkSession, source_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time table of customers at ``t``: which version of each satellite applied."""
    vault = full_vault(spark, source_dir)
    pit = reading.point_in_time(
        vault["hub_customer"],
        "hk_customer",
        {"sat_customer": vault["sat_customer"],
         "sat_customer_balance": vault["sat_customer_balance"]},
        t,
        carry=("cust_key",),
    )
    return pit.select(
        "hk_customer", "cust_key", "snapshot_ts", "sat_customer_ldts", "sat_customer_balance_ldts"
    )


def pit_order(spark: SparkSession, source_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time table of orders at ``t``: which version of each satellite applied."""
    vault = full_vault(spark, source_dir)
    pit = reading.point_in_time(
        vault["hub_order"],
        "hk_order",
        {"sat_order": vault["sat_order"], "sat_order_status": vault["sat_order_status"]},
        t,
        carry=("order_key",),
    )
    return pit.select(
        "hk_order", "order_key", "snapshot_ts", "sat_order_ldts", "sat_order_status_ldts"
    )


def mart_orders_by_geo_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders-by-geography mart, replaced in full in its table and read back."""
    path = work_location(spark, "mart_orders_by_geo_customer")
    replace_table(mart.orders_by_geo_customer(full_vault(spark, source_dir)), path)
    return spark.read.parquet(path)


def mart_as_of(spark: SparkSession, source_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The mart as the vault stood at ``t``."""
    vault = full_vault(spark, source_dir)
    vault.load(s.name for s in ORDER_VAULT.stages)
    return mart.mart_as_of(vault, t)


def mart_supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, returns and supply cost per supplier, replaced in full and read back."""
    path = work_location(spark, "mart_supplier_sales")
    replace_table(supplier_sales(full_vault(spark, source_dir)), path)
    return spark.read.parquet(path)


def mart_stock_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock and its value per part at the end of each month, replaced in full and read back."""
    path = work_location(spark, "mart_stock_monthly")
    replace_table(monthly_stock(full_vault(spark, source_dir)), path)
    return spark.read.parquet(path)


def fact_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's way from opening to fulfilment, replaced in full and read back."""
    path = work_location(spark, "fact_order_lifecycle")
    replace_table(order_lifecycle(full_vault(spark, source_dir)), path)
    return spark.read.parquet(path)


def fact_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with its keys, measures and customer period, replaced in full and read back."""
    path = work_location(spark, "fact_order_lines")
    vault = full_vault(spark, source_dir)
    staged, spec = _staged(spark, source_dir, "stage_order", for_loading=True)
    # Rows that agree in these columns name the same customer, so the keep rule needs no others.
    deciding = staged.select(spec.key, "extract_ts", *[out for out, _ in spec.hashdiffs], *spec.keep_order)
    partitions = loads.batch_partitions(vault.vault, [ORDER_VAULT.spec("hub_order")], staged.count())
    kept = keep_one_per_run(deciding.repartition(partitions, spec.key), spec).select(
        spec.key, "extract_ts", *spec.keep_order)
    kept.persist(StorageLevel.MEMORY_AND_DISK).count()
    try:
        lines = order_lines(vault, kept, dim_customer_history(spark, source_dir))
        # The last join deals lines out evenly by their key, so files need no further exchange.
        replace_table(lines, path, rebalance=False)
    finally:
        kept.unpersist()
    return spark.read.parquet(path)


def vault_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attribute change in the history of all satellites, with old and new value."""
    vault = full_vault(spark, source_dir)
    vault.load(s.name for s in ORDER_VAULT.stages)
    return reduce(DataFrame.unionAll, [attribute_changes(vault[s.name], s) for s in ORDER_VAULT.satellites])


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's periods of unchanged attributes, balance and nation."""
    return customer_history(full_vault(spark, source_dir), _kept(spark, source_dir, "stage_customer"))


def customer_nation_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's current nation and since when."""
    kept = _kept(spark, source_dir, "stage_customer")
    return relationships.current_partner(kept, "cust_key", "src_nationkey").select(
        "cust_key", F.col("src_nationkey").alias("nation_key"), "effective_from"
    )


def customer_nation_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked to more than one nation, and to how many."""
    vault = full_vault(spark, source_dir)
    moved = relationships.partner_counts(vault["lnk_customer_nation"], "hk_customer")
    return moved.join(vault["hub_customer"], "hk_customer").select(
        "cust_key", F.col("partners").cast("bigint").alias("nation_count")
    )


# ------------------------------------------------------------------ loads


def vault_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract into an empty vault; rows inserted per table."""
    _, report = loaded_vault(spark, source_dir, "vault_full_load")
    return report.frame(spark)


def vault_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract a second time onto the vault it built; nothing is inserted.

    The vault is bucketed, so the second load compares all stored rows without shuffling them.
    """
    src = sources(spark, source_dir)
    vault, _ = loaded_vault(spark, source_dir, "vault_rerun", loads.suitable_buckets(src))
    return loads.load_runs(vault, src, loads.discover_runs(src)).frame(spark)


def vault_incremental_load(
    spark: SparkSession, source_dir: str, increment_from: datetime = DEFAULT_INCREMENT_FROM
) -> DataFrame:
    """Load the extracts from ``increment_from`` onto a vault holding all earlier ones."""
    src = sources(spark, source_dir)
    runs = loads.discover_runs(src)
    vault = loads.open_vault(spark, work_location(spark, "vault_incremental_load"))
    loads.load_runs(vault, src, [r for r in runs if r.load_ts < increment_from])
    later = [r for r in runs if r.load_ts >= increment_from]
    return loads.load_runs(vault, src, later).frame(spark)


def stale_run_check(spark: SparkSession, source_dir: str,
                    replay: datetime = DEFAULT_STALE_RUN) -> DataFrame:
    """Replay one old extract onto the full vault; stale changes refused per satellite.

    The replay runs without writing, so the vault stays as it was.
    """
    vault = full_vault(spark, source_dir)
    vault.load(s.name for s in ORDER_VAULT.stages)
    runs = [r for r in vault.runs if r.load_ts == replay]
    check = loads.load_runs(vault.vault, sources(spark, source_dir), runs, write=False)
    return check.refused_frame(spark, [s.name for s in ORDER_VAULT.satellites])


def vault_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer hub after the first extract, then the second extract's delta appended."""
    customers, spec = _staged(spark, source_dir, "stage_customer")
    hub = ORDER_VAULT.spec("hub_customer")
    runs = loads.discover_runs(sources(spark, source_dir))[:2]
    vault = loads.open_vault(spark, work_location(spark, "vault_append"))
    for run in runs:
        batch = customers.where(F.col("extract_ts") == F.lit(run.load_ts))
        vault.append(hub.name, hub_delta(batch, vault.table(hub.name), hub, run.src_name))
    empty = customers.where(F.lit(False))
    vault.append(hub.name, hub_delta(empty, vault.table(hub.name), hub))
    return vault.table(hub.name)


def table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart written twice to one place; the table holds one copy."""
    path = work_location(spark, "table_replace")
    result = mart.orders_by_geo_customer(full_vault(spark, source_dir))
    replace_table(result, path)
    replace_table(result, path)
    return spark.read.parquet(path)


def dated_load(vault: Vault, src, load_date: date | None, runs=None) -> loads.LoadReport:
    """Slice the extracts for one order date (all orders when None) and load the slices.

    Only the keys that lead from slice to slice are kept during the load, not their rows.
    """
    runs = runs or loads.discover_runs(src, load_date=load_date)
    with _kept_keys() as keep:
        return loads.load_runs(vault, slicing.slice_sources(src, load_date, keep), runs)


@contextmanager
def _kept_keys():
    """A function that holds sets of keys in memory and on disk until the end of the block."""
    held = []

    def keep(keys: DataFrame) -> DataFrame:
        held.append(keys.persist(StorageLevel.MEMORY_AND_DISK))
        return keys

    try:
        yield keep
    finally:
        for keys in held:
            keys.unpersist()


def _dated_load(spark: SparkSession, source_dir: str, load_date: date | None, name: str):
    vault = loads.open_vault(spark, work_location(spark, name))
    return dated_load(vault, sources(spark, source_dir), load_date).frame(spark)


def vault_load_by_date(spark: SparkSession, source_dir: str,
                       load_date: date = DEFAULT_LOAD_DATE) -> DataFrame:
    """Load one order date's orders and everything they reach into an empty vault."""
    return _dated_load(spark, source_dir, load_date, "vault_load_by_date")


def vault_load_all_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated load with no date: every order and only what orders reach."""
    return _dated_load(spark, source_dir, None, "vault_load_all_orders")


def vault_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity checks over the stored vault after a full load."""
    vault = full_vault(spark, source_dir)
    vault.load(s.name for s in ORDER_VAULT.stages)
    return integrity_audit(vault, ORDER_VAULT)


def continuous_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract files into an empty vault, stop, restart; rows inserted per table.

    The restart finds no new file, so it must load nothing: the report equals a
    full load's.
    """
    vault = loads.open_vault(spark, work_location(spark, "continuous_vault_load"))
    checkpoints = work_location(spark, "continuous_vault_load_checkpoints")
    landing = continuous.landing_of_source_folder(spark, source_dir)
    for _ in range(2):
        continuous.run_until_caught_up(
            continuous.start_continuous_load(spark, landing, vault, checkpoints)
        )
    return continuous.inserted_per_table(vault)


def backfill_by_date(vault: Vault, src) -> loads.LoadReport:
    """The vault as loading every order date in turn, oldest first, leaves it.

    A dated load slices customers, suppliers, parts, pairs, nations, regions and
    lines by key, so the first date that reaches a key loads all of that key's
    rows and later dates replay the same rows, which adds nothing.  Orders are
    sliced by their order date instead: an order's rows of one date are loaded
    only after its rows of every earlier date.  So the other stages are loaded
    once from the slices of all orders with a date, and the order stage in one
    pass per date rank within an order (one pass unless orders change date);
    the end state is the same as one dated load per date, ascending.
    """
    # Rows without an order key load nothing, and together they would rank as one order.
    orders = src["raw_orders"].where(F.col("orderdate").isNotNull() & F.col("orderkey").isNotNull())
    ranked = orders.withColumn(
        "_date_rank",
        F.dense_rank().over(Window.partitionBy("orderkey").orderBy("orderdate")),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    runs = loads.discover_runs(src)
    try:
        reached = {**dict(src.items()), "raw_orders": orders}
        others = [s.name for s in ORDER_VAULT.stages if s.source != "raw_orders"]
        report = dated_load_parts(vault, reached, runs, others)
        passes = ranked.agg(F.max("_date_rank").alias("n")).first().n or 0
        order_stage = loads.stage_model(ORDER_VAULT, "stage_order")
        for rank in range(1, passes + 1):
            rows = ranked.where(F.col("_date_rank") == rank).drop("_date_rank")
            part = loads.load_runs(vault, {"raw_orders": rows}, runs, order_stage)
            for name, result in part.tables.items():
                report.tables[name].rows_inserted += result.rows_inserted
                report.tables[name].rows_refused += result.rows_refused
        return report
    finally:
        ranked.unpersist()


def dated_load_parts(vault: Vault, src, runs, stage_names) -> loads.LoadReport:
    """Load the given stages from the slices of every order in ``src``."""
    with _kept_keys() as keep:
        report = loads.load_runs(vault, slicing.slice_sources(src, None, keep), runs,
                                 loads.stage_model(ORDER_VAULT, *stage_names))
    full = loads.LoadReport({t: loads.TableResult(t) for t in ORDER_VAULT.table_names},
                            report.sources, report.runs)
    for name, result in report.tables.items():
        full.tables[name] = result
    return full


def date_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every hub and link after loading each order date in turn."""
    vault = loads.open_vault(spark, work_location(spark, "date_backfill"))
    backfill_by_date(vault, sources(spark, source_dir))
    parts = [
        vault.table(t.name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t.name).alias("table_name"), F.col("rows").cast("bigint"))
        for t in (*ORDER_VAULT.hubs, *ORDER_VAULT.links)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _snapshots(spark: SparkSession, source_dir: str, spec) -> tuple[DataFrame, list[datetime]]:
    """A source's full snapshots in the layout of its extracts, and their times in order."""
    rows = spark.read.parquet(raw.raw_path(source_dir, spec.source.replace("raw_", "snapshot_")))
    # One value per snapshot.
    times = [r[0].astimezone(UTC) for r in rows.select("snapshot_ts").distinct().collect()]
    return rows.withColumnRenamed("snapshot_ts", "extract_ts"), sorted(times)


def deletion_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of customers and orders stored from extracts and full snapshots, deletions included.

    A full snapshot is a run like an extract, but a stored key that it lacks is gone and gets
    a deleted version; a key that comes back gets a new one.  One row per version.
    """
    vault, versions = loads.open_vault(spark, work_location(spark, "deletion_markers")), []
    for name in ("hub_customer", "hub_order"):
        hub = ORDER_VAULT.spec(name)
        spec = ORDER_VAULT.stage(hub.stage)
        snapshots, times = _snapshots(spark, source_dir, spec)
        rows = raw.read_raw(spark, source_dir, spec.source).unionByName(snapshots)
        satellites = [s for s in ORDER_VAULT.satellites if s.stage == spec.name]
        partitions = loads.batch_partitions(vault, [hub, *satellites], rows.count())
        kept = loads.kept_rows(stage(rows, spec, for_loading=True), spec, partitions)
        kept.persist(StorageLevel.MEMORY_AND_DISK).count()
        try:
            vault.append(name, hub_delta(kept, None, hub), rebalance=False)
            for satellite in satellites:
                vault.append(satellite.name, history_with_deletions(kept, times, satellite), rebalance=False)
        finally:
            kept.unpersist()
        for satellite in satellites:
            versions.append(vault.table(satellite.name).join(vault.table(name), satellite.parent).select(
                F.lit(satellite.name).alias("table_name"), F.col(hub.business_key).alias("business_key"),
                "valid_from", "is_deleted"))
    return reduce(DataFrame.unionAll, versions)


def snapshot_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and orders on which the loaded vault and a full source snapshot disagree."""
    vault, found = full_vault(spark, source_dir), []
    for name in ("hub_customer", "hub_order"):
        hub = ORDER_VAULT.spec(name)
        spec = ORDER_VAULT.stage(hub.stage)
        snapshots, times = _snapshots(spark, source_dir, spec)
        kept = keep_one_per_run(stage(snapshots, spec, for_loading=True), spec)
        satellites = [s for s in ORDER_VAULT.satellites if s.stage == spec.name]
        found.append(reconciliation.differences(vault, kept, times, hub, satellites))
    return reduce(DataFrame.unionAll, found)


def vault_late_extract_load(spark: SparkSession, source_dir: str, missed: datetime = DEFAULT_MISSED_RUN) -> DataFrame:
    """Load all runs but one, then the missed one; rows that this adds to and removes from each table."""
    src = sources(spark, source_dir)
    vault = loads.open_vault(spark, work_location(spark, "vault_late_extract_load"))
    runs = [r for r in loads.discover_runs(src) if r.load_ts != missed]
    loads.load_runs(vault, src, runs)
    changes = load_late_run(vault, src, RunContext(len(runs) + 1, missed), runs)
    counts = spark.createDataFrame([(name, *n) for name, n in changes.items()],
                                   "table_name string, rows_added bigint, rows_removed bigint")
    return counts.join(upkeep.table_totals(vault, rows_after=lambda _: F.count(F.lit(1))), "table_name")


# ----------------------------------------------------------------- upkeep


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the personal data of customers that the latest full snapshot lacks; all versions afterwards.

    Their keys, links and orders stay.
    """
    model = loads.stage_model(ORDER_VAULT, "stage_customer")
    hub, satellite = model.spec("hub_customer"), model.spec("sat_customer")
    src = sources(spark, source_dir)
    vault = loads.open_vault(spark, work_location(spark, "customer_erasure"))
    loads.load_runs(vault, src, loads.discover_runs(src), model)
    snapshots, times = _snapshots(spark, source_dir, model.stage(hub.stage))
    if times:
        present = snapshots.where(F.col("extract_ts") == F.lit(times[-1])).select(
            F.col("custkey").alias(hub.business_key))
        gone = gone_from_source(vault.table(hub.name), hub, present, times[-1])
        if left := upkeep.erase_personal_data(vault, satellite, gone):
            raise RuntimeError(f"files that still hold erased data: {left}")
    erased = loads.erased_keys(vault, satellite).select(hub.key, F.lit(True).alias("erased"))
    return vault.table(satellite.name).join(erased, hub.key, "left").select(
        hub.key, "valid_from", *satellite.attributes, "hashdiff", F.coalesce("erased", F.lit(False)).alias("erased"))


def vault_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a loaded vault to empty typed tables; columns and row counts of the stored tables.

    The old rows are deleted from storage as well.
    """
    vault, _ = loaded_vault(spark, source_dir, "vault_init")
    count = {"rows": lambda _: F.count(F.lit(1))}
    before = {r.table_name: r.rows for r in upkeep.table_totals(vault, **count).collect()}
    upkeep.reset(vault)
    upkeep.clean_up(vault)
    after = {r.table_name: r.rows for r in upkeep.table_totals(vault, **count).collect()}
    rows = []
    for name in vault.schemas:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(vault.path(name))
        rows += [(name, column, position, kind, before[name], after[name])
                 for position, (column, kind) in enumerate(stored.dtypes, start=1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "data_type string, rows_before bigint, rows_after bigint")


def vault_run_rollback(spark: SparkSession, source_dir: str,
                       t: datetime = DEFAULT_INCREMENT_FROM) -> DataFrame:
    """Take the runs from ``t`` on back out of a loaded vault; rows removed and left per table."""
    vault, _ = loaded_vault(spark, source_dir, "vault_run_rollback")
    removed = upkeep.roll_back(vault, t)
    counts = spark.createDataFrame(list(removed.items()), "table_name string, rows_removed bigint")
    return counts.join(upkeep.table_totals(vault, rows_left=lambda _: F.count(F.lit(1))), "table_name")


def vault_storage_cleanup(spark: SparkSession, source_dir: str, t: datetime = DEFAULT_INCREMENT_FROM,
                          retention: timedelta = timedelta(0)) -> DataFrame:
    """Take the runs from ``t`` on back out, then delete the files that this replaced.

    Per table: its rows, the rows in all files left on storage, and the files deleted.
    """
    vault, _ = loaded_vault(spark, source_dir, "vault_storage_cleanup")
    upkeep.roll_back(vault, t)
    deleted = spark.createDataFrame(list(upkeep.clean_up(vault, retention).items()),
                                    "table_name string, files_deleted bigint")
    stored = reduce(DataFrame.unionAll, [
        vault.stored_rows(name).agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(name).alias("table_name"), "stored_rows") for name in vault.schemas])
    return (upkeep.table_totals(vault, rows=lambda _: F.count(F.lit(1)))
            .join(stored, "table_name").join(deleted, "table_name"))


def vault_file_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a vault month by month, then merge its small files; rows and files per table."""
    src = sources(spark, source_dir)
    vault = loads.open_vault(spark, work_location(spark, "vault_file_compaction"))
    runs = loads.discover_runs(src)
    for month in sorted({(r.load_ts.year, r.load_ts.month) for r in runs}):
        loads.load_runs(vault, src, [r for r in runs if (r.load_ts.year, r.load_ts.month) == month])
    before = {name: len(vault.data_files(name)) for name in vault.schemas}
    upkeep.compact(vault)
    files = spark.createDataFrame([(name, n, len(vault.data_files(name))) for name, n in before.items()],
                                  "table_name string, files_before bigint, files_after bigint")
    totals = upkeep.table_totals(vault, rows=lambda _: F.count(F.lit(1)),
                                 distinct_keys=lambda table: F.countDistinct(table.columns[0]))
    return totals.join(files, "table_name").select(
        "table_name", "rows", "distinct_keys", "files_before", "files_after")
