"""Deletion markers from full source snapshots.

Only a full snapshot says that a key is gone: an ordinary extract that lacks a
key says nothing about it.  Given a snapshot taken at a run, a key whose latest
version is not deleted and that is absent from the snapshot gets a deleted
version at the run time, with the attributes of its latest version.  A key whose
latest version is deleted and that is in the snapshot comes back with a new
version even when its attributes are unchanged.  Markers are insert-only like
every other version; nothing stored is rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.model import OPEN_END, SOURCE_NAME, RunContext, SatelliteSpec
from vaultweave.operators.reading import latest, not_deleted


def deletion_markers(
    stored: DataFrame, snapshot: DataFrame, spec: SatelliteSpec, run: RunContext
) -> DataFrame:
    """Deleted versions for keys missing from ``snapshot``, in stored satellite layout.

    Keys whose latest version is not earlier than the run are left alone, so an
    old snapshot replayed onto newer history writes nothing.
    """
    load_ts = F.lit(run.load_ts)
    heads = latest(stored, spec.parent).where(not_deleted() & (F.col("valid_from") < load_ts))
    present = snapshot.select(spec.parent).where(F.col(spec.parent).isNotNull()).distinct()
    gone = heads.join(present, spec.parent, "left_anti")
    return gone.select(
        spec.parent,
        load_ts.alias("load_dts"),
        "hashdiff",
        *spec.attributes,
        F.lit(run.src_name).alias("record_source"),
        load_ts.alias("valid_from"),
        F.lit(run.open_end).alias("valid_to"),
        F.lit(True).alias("is_deleted"),
    )


def history_with_deletions(kept: DataFrame, snapshots: Sequence[datetime], spec: SatelliteSpec) -> DataFrame:
    """Every version that an empty satellite gets when extracts and full snapshots load in order.

    ``kept`` holds one row per key and run, snapshot runs among them; ``snapshots`` are
    the times of the latter, a handful in a year.  At each snapshot a key seen before and
    missing there is deleted, with the attributes of its latest version.  A version is written
    wherever the fingerprint, or being deleted, differs from the run before, so all runs
    take one pass.  Rows are in stored layout.  If ``kept`` is partitioned by key, nothing is shuffled.
    """
    key = spec.parent
    rows = kept.select(key, F.col("extract_ts").alias("valid_from"), F.lit(False).alias("is_deleted"),
                       F.struct(F.col(spec.hashdiff).alias("hashdiff"), *spec.attributes).alias("seen"))
    times = F.array(*[F.lit(s) for s in snapshots]).cast("array<timestamp>")
    present = F.collect_set(F.when(F.col("valid_from").isin(list(snapshots)), F.col("valid_from")))
    gone = rows.groupBy(key).agg(F.min("valid_from").alias("first"), present.alias("present")).select(
        key, F.explode(F.array_except(F.filter(times, lambda t: t > F.col("first")), "present")).alias("valid_from"),
        F.lit(True).alias("is_deleted"))
    by_key = Window.partitionBy(key).orderBy("valid_from")
    states = rows.unionByName(gone, allowMissingColumns=True).withColumn(
        "seen", F.last("seen", ignorenulls=True).over(by_key))
    state = F.struct("seen.hashdiff", "is_deleted")
    return (states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_key))).where(~F.col("_same"))
            .select(key, F.col("valid_from").alias("load_dts"), "seen.*", F.lit(SOURCE_NAME).alias("record_source"),
                    "valid_from", F.lit(OPEN_END).alias("valid_to"), "is_deleted"))
