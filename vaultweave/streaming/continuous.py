"""Continuous loading: keep the vault loaded as new extract files arrive.

Each raw table is read as a Structured Streaming file source.  Every
micro-batch goes through ``foreachBatch`` to the same loaders as a batch load:
its distinct extract times are its runs, loaded in ascending order into the
tables of that raw table's stage.  The vault itself is the state; no streaming
state store is needed.

Delivery is exactly once in effect.  The stream's checkpoint records which files
were read, so a restarted query starts with the next file; a micro-batch that
was running when the job stopped is replayed under the same commit name: if it had
finished, nothing is loaded, else what it had written is written anew.  One extract may
arrive in several files and micro-batches; if they hold the same key with different
values, the satellites keep the file read first.

Files should arrive in extract order.  A file with an older extract than one
already loaded is still read, but its changed satellite rows are refused as
stale rather than written out of order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.model import RunContext, VaultModel
from vaultweave.plans import loads
from vaultweave.plans.order_model import ORDER_VAULT
from vaultweave.sources.raw import RAW_TABLES, raw_path, raw_schema
from vaultweave.sources.store import Vault


@dataclass(frozen=True)
class Landing:
    """Where the extract files of one raw table arrive: a folder and a file-name glob."""

    folder: str
    pattern: str = "*.parquet"


def landing_of_source_folder(spark: SparkSession, source_dir: str) -> dict[str, Landing]:
    """The landing of each raw table in a source folder laid out as ``<table>.parquet``.

    A table stored as a single file is matched by name in the source folder; a
    table stored as a folder of files is watched as its own folder.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for table in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(raw_path(source_dir, table))
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            out[table] = Landing(raw_path(source_dir, table))
        else:
            out[table] = Landing(source_dir.rstrip("/"), f"{table}.parquet")
    return out


def runs_of_batch(batch: DataFrame) -> list[RunContext]:
    """The runs of one micro-batch: its distinct extract times, ascending.

    A run id is the extract time in whole seconds since the epoch, so ids
    grow with time across micro-batches and restarts.
    """
    stamps = batch.select(F.unix_micros("extract_ts").alias("us")).distinct().collect()
    values = sorted(r.us for r in stamps if r.us is not None)
    return [RunContext(us // 1_000_000, loads.from_micros(us)) for us in values]


def _batch_loader(vault: Vault, table: str, model: VaultModel):
    stage_name = next(s.name for s in model.stages if s.source == table)
    part = loads.stage_model(model, stage_name)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        # The query keeps its id across restarts; a replayed micro-batch keeps its number.
        query_id = vault.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError("not called by a streaming query")
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            runs = runs_of_batch(batch)
            if runs:
                loads.load_runs(vault, {table: batch}, runs, part, commit=f"{query_id}-{epoch_id}")
        finally:
            batch.unpersist()

    return load_batch


def start_continuous_load(
    spark: SparkSession,
    landing: Mapping[str, Landing],
    vault: Vault,
    checkpoint_root: str,
    model: VaultModel = ORDER_VAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per raw table that loads its files into ``vault``.

    With ``available_now`` every query reads the files present at start and
    stops; otherwise it keeps polling every ``processing_time``.
    """
    queries = []
    for table, where in landing.items():
        reader = (
            spark.readStream.schema(raw_schema(table))
            .option("pathGlobFilter", where.pattern)
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        writer = (
            reader.parquet(where.folder)
            .writeStream.queryName(f"vault_{table}")
            .foreachBatch(_batch_loader(vault, table, model))
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
        )
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time))
        queries.append(writer.start())
    return queries


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; fail if any of them failed."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"{query.name} failed") from None


def inserted_per_table(vault: Vault, model: VaultModel = ORDER_VAULT) -> DataFrame:
    """Rows inserted into each vault table since it was empty, counted in the stored tables."""
    counts = [vault.table(name).agg(F.count(F.lit(1)).alias("rows_inserted"))
              .select(F.lit(name).alias("table_name"), "rows_inserted") for name in model.table_names]
    return reduce(DataFrame.unionAll, counts)
