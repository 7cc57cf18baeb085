"""Hub, link and satellite loads as DataFrame deltas.

Each loader takes staged rows of one or more consecutive runs (a run is one
extract batch; its load time is the batch's ``extract_ts``) and the stored
table, and returns the rows to append.  Applying many runs in one pass gives
exactly the rows that loading them one at a time in ascending order would
give:

* a hub or link key is new when it is not stored; its ``load_dts`` is the
  first run that carries it;
* a satellite row is written when its key has no stored version or its
  fingerprint differs from the key's latest version at that point of the
  sequence, which is the stored latest version for the key's first new run
  and the previous run's row after that (both are the latest version then,
  whether or not the previous run wrote a row);
* a row of a run not later than the key's latest stored version is stale: if
  its fingerprint differs it is refused, never written, so replaying old
  extracts cannot put history out of order.

Plans: rows that are partitioned by their entity's key stay so through the keep rule, hubs and
satellites, whose windows and aggregates then need no exchange.  Links aggregate and exchange
keys only.  Satellites read only key, ``valid_from`` and fingerprint of the stored history and
reduce it to one row per key with a partial aggregate before its shuffle.  :func:`matching`
cuts stored tables to the keys of a small batch first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.functions.hashing import link_key
from vaultweave.model import OPEN_END, SOURCE_NAME, HubSpec, LinkSpec, SatelliteSpec, StageSpec
from vaultweave.operators.staging import has_key

INSERT = "insert"
REFUSED = "refused"
UNCHANGED = "unchanged"


def keep_one_per_run(staged: DataFrame, spec: StageSpec) -> DataFrame:
    """One row per entity key and batch; rows with a NULL key are left out.

    Among conflicting rows the one with the smallest fingerprints (unsigned
    bytes, in satellite order) is kept, then the smallest raw foreign keys with
    NULL first.  Remaining columns break any further tie, so the choice is
    fixed and every satellite and link of the entity sees the same row.
    """
    order_cols = [h for h, _ in spec.hashdiffs] + list(spec.keep_order)
    rest = [c for c in staged.columns if c not in order_cols and c not in (spec.key, "extract_ts")]
    ordering = [F.col(c).asc_nulls_first() for c in order_cols + rest]
    window = Window.partitionBy(spec.key, "extract_ts").orderBy(*ordering)
    return (
        staged.where(has_key(staged, spec))
        .withColumn("_keep_rank", F.row_number().over(window))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def matching(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose ``key`` occurs in ``batch``, which must be small.

    The batch's keys are broadcast, so the stored table is scanned but not shuffled.
    """
    return stored.join(F.broadcast(batch.select(key)), key, "left_semi")


def _stamp(load_ts: Column, src_name: str) -> list[Column]:
    return [load_ts.alias("load_dts"), F.lit(src_name).alias("record_source")]


def hub_delta(
    staged: DataFrame,
    stored: DataFrame | None,
    spec: HubSpec,
    src_name: str = SOURCE_NAME,
) -> DataFrame:
    """Business keys not yet in the hub, stamped with the first run that carries them."""
    first_seen = (
        staged.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key, spec.business_key)
        .agg(F.min("extract_ts").alias("_first"))
    )
    if stored is not None:
        first_seen = first_seen.join(stored.select(spec.key), spec.key, "left_anti")
    return first_seen.select(spec.key, spec.business_key, *_stamp(F.col("_first"), src_name))


def with_link_key(kept: DataFrame, spec: LinkSpec) -> DataFrame:
    """The link key, computed from the parents unless the stage already has it."""
    if spec.key in kept.columns:
        return kept
    return kept.withColumn(
        spec.key,
        link_key([F.col(p) for p in spec.parents], [F.col(d) for d in spec.dependent]),
    )


def link_delta(
    kept: DataFrame,
    stored: DataFrame | None,
    spec: LinkSpec,
    src_name: str = SOURCE_NAME,
) -> DataFrame:
    """Parent combinations not yet in the link; links never expire.

    Parents are hashed from source values, never looked up, so a relationship
    to a parent that is not (yet) in its hub is still recorded.
    """
    keyed = with_link_key(kept, spec)
    cols = [spec.key, *spec.parents, *spec.dependent]
    first_seen = (
        keyed.where(F.col(spec.key).isNotNull())
        .groupBy(*cols)
        .agg(F.min("extract_ts").alias("_first"))
    )
    if stored is not None:
        first_seen = first_seen.join(stored.select(spec.key), spec.key, "left_anti")
    return first_seen.select(*cols, *_stamp(F.col("_first"), src_name))


def latest_stored(stored: DataFrame, parent: str) -> DataFrame:
    """Per key, the ``valid_from``, fingerprint and deletion flag of its latest version.

    Ties at the greatest ``valid_from`` cannot arise from these loaders; if
    they do, the greatest fingerprint among them is taken.
    """
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    return stored.groupBy(parent).agg(
        F.max(F.struct(F.col("valid_from"), F.col("hashdiff"), deleted.alias("deleted")))
        .alias("_latest")
    )


def satellite_changes(
    kept: DataFrame,
    stored: DataFrame | None,
    spec: SatelliteSpec,
) -> DataFrame:
    """Every kept row of the runs with its outcome in ``_status``.

    ``insert`` rows are new versions, ``refused`` rows are stale changes and
    ``unchanged`` rows match the key's latest version.  History is read as key,
    ``valid_from``, fingerprint and deletion flag only.
    """
    rows = kept.select(
        F.col(spec.parent),
        F.col("extract_ts"),
        F.col(spec.hashdiff).alias("hashdiff"),
        *[F.col(a) for a in spec.attributes],
    )
    if stored is not None:
        rows = rows.join(latest_stored(stored, spec.parent), spec.parent, "left")
        last_ts = F.col("_latest.valid_from")
        # A deleted latest version matches nothing, so a returning key is re-inserted.
        last_hash = F.when(~F.col("_latest.deleted"), F.col("_latest.hashdiff"))
    else:
        rows = rows.withColumn("_latest", F.lit(None))
        last_ts = F.lit(None).cast("timestamp")
        last_hash = F.lit(None).cast("binary")
    by_key = Window.partitionBy(spec.parent).orderBy("extract_ts")
    rows = rows.withColumns(
        {
            "_prev_ts": F.lag("extract_ts").over(by_key),
            "_prev_hash": F.lag("hashdiff").over(by_key),
        }
    )
    stale = last_ts.isNotNull() & (F.col("extract_ts") <= last_ts)
    # The previous row of the sequence, unless it was stale: then the stored latest.
    prev_fresh = F.col("_prev_ts").isNotNull() & (
        last_ts.isNull() | (F.col("_prev_ts") > last_ts)
    )
    previous = F.when(prev_fresh, F.col("_prev_hash")).otherwise(last_hash)
    status = (
        F.when(stale & ~F.col("hashdiff").eqNullSafe(last_hash), F.lit(REFUSED))
        .when(stale, F.lit(UNCHANGED))
        .when(previous.isNull() | (F.col("hashdiff") != previous), F.lit(INSERT))
        .otherwise(F.lit(UNCHANGED))
    )
    return rows.withColumn("_status", status).drop("_latest", "_prev_ts", "_prev_hash")


def satellite_rows(
    changes: DataFrame,
    spec: SatelliteSpec,
    src_name: str = SOURCE_NAME,
    open_end: datetime = OPEN_END,
) -> DataFrame:
    """The ``insert`` rows of :func:`satellite_changes` in stored satellite layout."""
    return changes.where(F.col("_status") == INSERT).select(
        spec.parent,
        F.col("extract_ts").alias("load_dts"),
        "hashdiff",
        *spec.attributes,
        F.lit(src_name).alias("record_source"),
        F.col("extract_ts").alias("valid_from"),
        F.lit(open_end).alias("valid_to"),
        F.lit(False).alias("is_deleted"),
    )


def satellite_delta(
    kept: DataFrame,
    stored: DataFrame | None,
    spec: SatelliteSpec,
    src_name: str = SOURCE_NAME,
    open_end: datetime = OPEN_END,
) -> DataFrame:
    """New satellite versions of the runs in ``kept``."""
    return satellite_rows(satellite_changes(kept, stored, spec), spec, src_name, open_end)
