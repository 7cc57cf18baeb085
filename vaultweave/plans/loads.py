"""Whole loads: runs, the load loop, reports and the vault as a full load leaves it.

A load takes runs (one per extract batch, ascending) and appends to every vault
table the rows those runs add.  Consecutive runs are loaded together in one
Spark job per table; the loaders make that equal to loading them one at a
time.  After each table of each commit group a row goes to the vault's load
log, so a restarted load skips what was committed and reruns the rest; a rerun
is harmless because every load is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.model import SOURCE_NAME, HubSpec, LinkSpec, RunContext, SatelliteSpec, StageSpec, VaultModel
from vaultweave.operators.erasure import hide_personal_data
from vaultweave.operators.loaders import (
    INSERT,
    REFUSED,
    UNCHANGED,
    hub_delta,
    keep_one_per_run,
    link_delta,
    matching,
    satellite_changes,
    satellite_rows,
    with_link_key,
)
from vaultweave.operators.staging import has_key, hash_columns, restore_hashes, stage
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RAW_KEYS, RAW_TABLES, raw_schema
from vaultweave.sources.store import Vault, listing, path_exists

# Most rows of a batch whose keys are broadcast to the scan of the stored tables (16 bytes each).
BROADCAST_ROWS = 100_000
# Rows of a batch for each file that it adds to a table, and for each task that prepares one.
ROWS_PER_FILE = 25_000
# Most rows of a batch for one task, however many partitions a session shuffles to.
MOST_ROWS_PER_TASK = 500_000
# Stored bytes whose latest versions one task compares with a large batch.
STORED_BYTES_PER_TASK = 64 * 2**20

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

REPORT_SCHEMA = "table_name string, rows_inserted bigint"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("first_run_id", T.LongType()),
        T.StructField("last_run_id", T.LongType()),
        T.StructField("first_load_ts", T.TimestampType()),
        T.StructField("last_load_ts", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_refused", T.LongType()),
    ]
)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=int(micros))


def extract_times(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct ``extract_ts`` over all raw tables, in microseconds.

    One aggregate takes the rows of all tables; one for each table would put them all into the last task.
    """
    return reduce(DataFrame.union, [sources[name].select(F.unix_micros("extract_ts").alias("us"))
                                    for name in RAW_TABLES]).distinct()


def discover_runs(sources: Mapping[str, DataFrame], **context) -> list[RunContext]:
    """One run per distinct ``extract_ts`` over all raw tables, ascending, ids from 1.

    Only the distinct batch times reach the driver: one value per extract.
    """
    values = sorted(r.us for r in extract_times(sources).collect() if r.us is not None)
    return [RunContext(i, from_micros(us), **context) for i, us in enumerate(values, start=1)]


def run_frame(spark: SparkSession, runs: Sequence[RunContext]) -> DataFrame:
    """The run contexts as a table: run id, load time, load date, open end, source."""
    return spark.createDataFrame(
        [(r.run_id, r.load_ts, r.load_date, r.open_end, r.src_name) for r in runs],
        "run_id bigint, load_ts timestamp, load_date date, open_end timestamp, src_name string",
    )


def stage_types(spec: StageSpec) -> dict[str, T.DataType]:
    """Spark type of every column a stage publishes."""
    raw = {f.name: f.dataType for f in raw_schema(spec.source).fields}
    types: dict[str, T.DataType] = {"extract_ts": T.TimestampType()}
    types.update({out: T.BinaryType() for out, _ in spec.hub_keys})
    types.update({out: T.BinaryType() for out, _, _ in spec.link_keys})
    types.update({out: T.BinaryType() for out, _ in spec.hashdiffs})
    types.update({out: raw[col] for out, col in spec.renames})
    return types


def table_schema(model: VaultModel, table: str) -> T.StructType:
    """Stored schema of one vault table, in stored column order."""
    spec = model.spec(table)
    types = stage_types(model.stage(spec.stage))
    binary, ts, text = T.BinaryType(), T.TimestampType(), T.StringType()
    if isinstance(spec, HubSpec):
        cols = [(spec.key, binary), (spec.business_key, types[spec.business_key])]
        cols += [("load_dts", ts), ("record_source", text)]
    elif isinstance(spec, LinkSpec):
        cols = [(spec.key, binary)] + [(p, binary) for p in spec.parents]
        cols += [(d, types[d]) for d in spec.dependent]
        cols += [("load_dts", ts), ("record_source", text)]
    else:
        cols = [(spec.parent, binary), ("load_dts", ts), ("hashdiff", binary)]
        cols += [(a, types[a]) for a in spec.attributes]
        cols += [("record_source", text), ("valid_from", ts), ("valid_to", ts),
                 ("is_deleted", T.BooleanType())]
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def vault_schemas(spark: SparkSession | None = None, model: VaultModel = ORDER_VAULT
                  ) -> dict[str, T.StructType]:
    """Stored schema of every vault table."""
    return {name: table_schema(model, name) for name in model.table_names}


def open_vault(
    spark: SparkSession,
    location: str,
    model: VaultModel = ORDER_VAULT,
    rebalance_writes: bool = True,
    buckets: int | None = None,
) -> Vault:
    """The vault at ``location``; tables not written yet read as empty.

    ``buckets`` makes a new vault keep its tables bucketed by key, so that large loads join
    with stored rows without shuffling them.  Each load adds a file per bucket to each table, so
    :func:`suitable_buckets` makes no more than the rows need.  ``rebalance_writes`` sizes the
    files of other appends than those of :func:`load_runs` by data volume.
    """
    return Vault(spark, location, vault_schemas(spark, model), rebalance_writes, buckets)


def suitable_buckets(sources: Mapping[str, DataFrame]) -> int:
    """Buckets for a vault of these extracts: work for every core, and no bucket too large for a task."""
    rows = max(df.count() for df in sources.values())
    cores = next(iter(sources.values())).sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-rows // MOST_ROWS_PER_TASK))


def _key(table: HubSpec | LinkSpec | SatelliteSpec) -> str:
    return table.parent if isinstance(table, SatelliteSpec) else table.key


def table_delta(
    table: HubSpec | LinkSpec | SatelliteSpec,
    kept: DataFrame,
    stored: DataFrame | None,
    src_name: str = SOURCE_NAME,
    small: bool = False,
) -> DataFrame:
    """What ``kept`` adds to a hub or link, or for satellites each kept row with its outcome.

    For a ``small`` batch the stored rows, if there are any, are cut to its keys first.
    """
    if isinstance(table, LinkSpec):
        kept = with_link_key(kept, table)
    if small and stored is not None:
        stored = matching(stored, kept, _key(table))
    if isinstance(table, SatelliteSpec):
        return satellite_changes(kept, stored, table)
    return (hub_delta if isinstance(table, HubSpec) else link_delta)(kept, stored, table, src_name)


def batch_partitions(vault: Vault, tables: Iterable[HubSpec | LinkSpec | SatelliteSpec], size: int) -> int:
    """How many tasks prepare a batch of ``size`` rows and write what it adds to each of ``tables``.

    Each partition then keeps a task, and a file, of its own.  Joining them only for the write would
    put the sorts and aggregates of all joined partitions into one task.
    """
    shuffled = int(vault.spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(-(-size // ROWS_PER_FILE), shuffled), -(-size // MOST_ROWS_PER_TASK))
    if size > BROADCAST_ROWS:
        stored = max(sum(length for _, length in vault.data_files(t.name)) for t in tables)
        parts = max(parts, stored // STORED_BYTES_PER_TASK)
    return parts


def kept_rows(staged: DataFrame, spec: StageSpec, partitions: int | None = None) -> DataFrame:
    """One row per key and run, partitioned by key for everything that follows.

    ``staged`` are rows staged for loading.  This is the only exchange of whole rows in a load,
    and of their hashes only the key takes part; the others are made after it.
    """
    rows = staged.where(has_key(staged, spec)).drop(*[c for c in hash_columns(spec) if c != spec.key])
    rows = rows.repartition(partitions, spec.key) if partitions else rows.repartition(spec.key)
    return keep_one_per_run(restore_hashes(rows, spec).select(*staged.columns), spec)


def erased_list(satellite: SatelliteSpec) -> str:
    """Where a vault keeps the keys whose personal data was erased from a satellite."""
    return f"_erased_{satellite.name}"


def erased_keys(vault: Vault, satellite: SatelliteSpec) -> DataFrame:
    """The keys erased from a satellite, each with the time ``erased_through`` up to which its data went."""
    schema = T.StructType([T.StructField(satellite.parent, T.BinaryType()),
                           T.StructField("erased_through", T.TimestampType())])
    if not vault.exists(erased_list(satellite)):
        return vault.spark.createDataFrame([], schema)
    return vault.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
        vault.path(erased_list(satellite)))


def without_erased(vault: Vault, kept: DataFrame, tables: Iterable[HubSpec | LinkSpec | SatelliteSpec]) -> DataFrame:
    """``kept`` without personal data that the vault has erased, so that old extracts don't bring it back."""
    for table in tables:
        if isinstance(table, SatelliteSpec) and table.personal and vault.exists(erased_list(table)):
            kept = hide_personal_data(kept, erased_keys(vault, table), table, "extract_ts", table.hashdiff)
    return kept


def stage_model(model: VaultModel, *stage_names: str) -> VaultModel:
    """The part of ``model`` fed by the named stages."""
    names = set(stage_names)
    return VaultModel(
        tuple(s for s in model.stages if s.name in names),
        tuple(h for h in model.hubs if h.stage in names),
        tuple(lk for lk in model.links if lk.stage in names),
        tuple(st for st in model.satellites if st.stage in names),
    )


class MaterializedVault(Mapping[str, DataFrame]):
    """A stored vault holding every run of ``sources``, loaded one stage at a time on demand.

    Reading a table loads (once) all tables of its stage with :func:`load_runs`
    and then reads them back from storage, so queries over "the vault after a
    full load" read stored Parquet, column-pruned, instead of recomputing loads.
    """

    def __init__(self, vault: Vault, sources: Mapping[str, DataFrame],
                 model: VaultModel = ORDER_VAULT):
        self.vault = vault
        self._sources = sources
        self._model = model
        self._runs: list[RunContext] | None = None
        self._loaded: set[str] = set()
        self._lock = threading.Lock()

    @property
    def runs(self) -> list[RunContext]:
        if self._runs is None:
            self._runs = discover_runs(self._sources)
        return self._runs

    def load(self, stage_names: Iterable[str]) -> None:
        """Load the named stages not loaded yet, as concurrent jobs."""
        with self._lock:
            todo = [s for s in dict.fromkeys(stage_names) if s not in self._loaded]
            if todo:
                load_runs(self.vault, self._sources, self.runs, stage_model(self._model, *todo))
                self._loaded.update(todo)

    def __getitem__(self, table: str) -> DataFrame:
        self.load([self._model.spec(table).stage])
        return self.vault.table(table)

    def __iter__(self):
        return iter(self._model.table_names)

    def __len__(self) -> int:
        return len(self._model.table_names)


@dataclass
class TableResult:
    table_name: str
    rows_inserted: int = 0
    rows_refused: int = 0


@dataclass
class LoadReport:
    """Rows inserted and refused per vault table, plus NULL-key rows skipped per source."""

    tables: dict[str, TableResult]
    sources: Mapping[str, DataFrame]
    runs: list[RunContext]

    @cached_property
    def null_key_rows(self) -> dict[str, int]:
        """Counted from the key columns of the loaded runs when first asked for."""
        times = [r.load_ts for r in self.runs]
        return null_key_counts({name: df.where(F.col("extract_ts").isin(times))
                                for name, df in self.sources.items()})

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(t.table_name, t.rows_inserted) for t in self.tables.values()], REPORT_SCHEMA
        )

    def refused_frame(self, spark: SparkSession, tables: Iterable[str]) -> DataFrame:
        return spark.createDataFrame(
            [(t, self.tables[t].rows_refused) for t in tables],
            "table_name string, refused_rows bigint",
        )


def null_key_counts(sources: Mapping[str, DataFrame]) -> dict[str, int]:
    """Rows per raw table with a NULL business-key column; they are never loaded.

    One job: each table contributes one partial count of its key columns only.
    """
    parts = []
    for name, keys in RAW_KEYS.items():
        if name not in sources:
            continue
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        parts.append(
            sources[name].agg(F.count(F.when(any_null, 1)).alias("n")).select(
                F.lit(name).alias("table_name"), "n"
            )
        )
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.table_name: int(r.n) for r in union.collect()}


def _log_path(vault: Vault) -> str:
    return vault.path("_load_log")


def load_log(vault: Vault) -> DataFrame:
    """Every commit recorded in the vault's load log (empty before the first load)."""
    path = _log_path(vault)
    if not path_exists(vault.spark, path):
        return vault.spark.createDataFrame([], LOG_SCHEMA)
    return vault.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def _stage_log(vault: Vault, stage_name: str, commit: str) -> str:
    return f"{_log_path(vault)}/{stage_name}/commit-{commit}"


def log_commit(vault: Vault, stage_name: str, commit: str, group: Sequence[RunContext],
               results: Sequence[TableResult]) -> None:
    """Record the tables that a stage committed; this completes the commit."""
    rows = [(group[0].run_id, group[-1].run_id, group[0].load_ts, group[-1].load_ts,
             r.table_name, r.rows_inserted, r.rows_refused) for r in results]
    path = _stage_log(vault, stage_name, commit)
    vault.note_written("_load_log", path)
    vault.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _commit_name(vault: Vault, source: DataFrame, group: Sequence[RunContext]) -> str:
    """A name for loading these runs from these very files (paths, sizes and times)."""
    files = listing(vault.spark, sorted(source.inputFiles()))
    if not files:
        raise ValueError("resume needs sources that are read from files; name the commit instead")
    what = repr((files, [r.load_ts.isoformat() for r in group]))
    return hashlib.sha256(what.encode()).hexdigest()[:32]


def _groups(runs: Sequence[RunContext], size: int | None) -> list[list[RunContext]]:
    ordered = sorted(runs, key=lambda r: r.load_ts)
    if not size:
        return [ordered] if ordered else []
    return [ordered[i:i + size] for i in range(0, len(ordered), size)]


def load_runs(
    vault: Vault,
    sources: Mapping[str, DataFrame],
    runs: Sequence[RunContext],
    model: VaultModel = ORDER_VAULT,
    runs_per_commit: int | None = None,
    write: bool = True,
    resume: bool = False,
    parallel_stages: int = 8,
    materialize: str = "persist",
    commit: str | None = None,
) -> LoadReport:
    """Load ``runs`` in ascending order from ``sources`` into ``vault``.

    ``runs_per_commit`` consecutive runs share one Spark job per table (all
    runs when ``None``).  With ``write=False`` nothing is written and the report
    says what would be inserted and refused.

    A load that broke off can be taken up again under the name of its ``commit``, which
    must stand for the same input: finished stages are skipped, and what an unfinished one
    had written is written anew.  ``resume`` makes that name from the source files and the
    load times, so other files or runs are never mistaken for loaded ones.

    The kept rows of a stage feed several tables, so they are computed once:
    ``materialize="persist"`` keeps them in executor memory and disk (a lost
    executor's part is recomputed from the extracts); ``"checkpoint"`` writes
    them to the session's shared checkpoint folder and cuts their lineage,
    for large commit groups where recomputation would be costly.

    The tables of one stage depend only on that stage's raw table, so up to
    ``parallel_stages`` stages are loaded as concurrent Spark jobs; small tables
    then no longer wait for the large ones.
    """
    sourced = {s.source for s in model.stages}
    present = {name: df for name, df in sources.items() if name in sourced}
    report = LoadReport({t: TableResult(t) for t in model.table_names}, present, list(runs))
    base = commit or uuid.uuid4().hex
    for number, group in enumerate(_groups(runs, runs_per_commit)):
        in_group = {
            name: df.where(F.col("extract_ts").isin([r.load_ts for r in group]))
            for name, df in present.items()
        }

        def load_stage(spec, group=group, in_group=in_group, name=f"{base}-{number}"):
            if spec.source not in in_group:
                return []
            if resume and not commit:
                name = _commit_name(vault, present[spec.source], group)
            if write and (resume or commit) and path_exists(
                    vault.spark, f"{_stage_log(vault, spec.name, name)}/_SUCCESS"):
                return []
            tables = model.tables_of_stage(spec.name)
            staged = stage(in_group[spec.source], spec, for_loading=True)
            partitions = vault.buckets or batch_partitions(vault, tables, in_group[spec.source].count())
            kept = without_erased(vault, kept_rows(staged, spec, partitions), tables)
            if materialize == "checkpoint":
                kept = kept.checkpoint(eager=True)
            else:
                kept.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                # Computes the rows; only then does Spark know how they are partitioned.
                size = kept.count()
                results = [
                    _load_table(vault, t, kept, size, group[0].src_name, group[0].open_end, write, name)
                    if size else TableResult(t.name)
                    for t in tables
                ]
            finally:
                kept.unpersist()
            if write:
                log_commit(vault, spec.name, name, group, results)
            return results

        with ThreadPoolExecutor(max_workers=max(1, parallel_stages)) as pool:
            for results in pool.map(load_stage, model.stages):
                for r in results:
                    report.tables[r.table_name].rows_inserted += r.rows_inserted
                    report.tables[r.table_name].rows_refused += r.rows_refused
    return report


def _load_table(
    vault: Vault,
    table: HubSpec | LinkSpec | SatelliteSpec,
    kept: DataFrame,
    size: int,
    src_name: str,
    open_end: datetime,
    write: bool,
    commit: str,
) -> TableResult:
    stored = vault.table(table.name, without=commit) if vault.exists(table.name) else None
    # Bucketed tables are compared where they lie, so their history needs no cut.
    small = vault.buckets is None and size <= BROADCAST_ROWS
    delta = table_delta(table, kept, stored, src_name, small)
    result = TableResult(table.name)
    if not isinstance(table, SatelliteSpec):
        result.rows_inserted = vault.append(table.name, delta, commit, rebalance=False) if write else delta.count()
        return result
    if not write:
        counts = delta.agg(
            F.count(F.when(F.col("_status") == INSERT, 1)).alias("ins"),
            F.count(F.when(F.col("_status") == REFUSED, 1)).alias("ref"),
        ).first()
        result.rows_inserted, result.rows_refused = int(counts.ins), int(counts.ref)
        return result
    observation = Observation()
    # Counted by the tasks that write, where a repeated task counts once.
    observed = delta.where(F.col("_status") != UNCHANGED).observe(
        observation, F.count(F.when(F.col("_status") == REFUSED, 1)).alias("refused"))
    rows = satellite_rows(observed, table, src_name, open_end)
    result.rows_inserted = vault.append(table.name, rows, commit, rebalance=False)
    result.rows_refused = int(observation.get["refused"])
    return result
