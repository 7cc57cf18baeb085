"""Comparison of the vault with full snapshots of its source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.model import HubSpec, SatelliteSpec
from vaultweave.operators.reading import not_deleted, validity_history


def differences(
    tables: Mapping[str, DataFrame],
    kept: DataFrame,
    times: Sequence[datetime],
    hub: HubSpec,
    satellites: Sequence[SatelliteSpec],
) -> DataFrame:
    """Keys on which the vault and a snapshot disagree, per snapshot and satellite.

    ``kept`` holds the staged snapshot rows, one per key and snapshot, and ``times`` the
    snapshot times, a handful in a year.  The vault side is each key's version in force at
    the snapshot, found from its validity, so history is read once for all snapshots.
    ``issue`` is ``missing_in_vault``, ``missing_in_source`` or ``changed``.
    """
    moments = F.array(*[F.lit(t) for t in times]).cast("array<timestamp>")
    versions = []
    for satellite in satellites:
        periods = validity_history(
            tables[satellite.name].select(hub.key, "valid_from", "hashdiff", "is_deleted"), hub.key)
        covered = F.filter(moments, lambda t: (t >= F.col("valid_from")) & (
            F.col("is_current") | (t < F.col("valid_to"))))
        versions.append(periods.where(not_deleted()).select(
            F.lit(satellite.name).alias("table_name"), hub.key, F.explode(covered).alias("snapshot_ts"),
            F.col("hashdiff").alias("stored")))
    vault_side = reduce(DataFrame.unionAll, versions).join(
        tables[hub.name].select(hub.key, F.col(hub.business_key).alias("stored_key")), hub.key)
    prints = F.array(*[F.struct(F.lit(s.name).alias("table_name"), F.col(s.hashdiff).alias("sent"))
                       for s in satellites])
    source_side = kept.select(hub.key, F.col("extract_ts").alias("snapshot_ts"),
                              F.col(hub.business_key).alias("sent_key"), F.inline(prints))
    issue = (F.when(F.col("stored").isNull(), "missing_in_vault")
             .when(F.col("sent").isNull(), "missing_in_source")
             .when(F.col("stored") != F.col("sent"), "changed"))
    return (
        vault_side.join(source_side, [hub.key, "snapshot_ts", "table_name"], "full")
        .select("snapshot_ts", "table_name", F.coalesce("sent_key", "stored_key").alias("business_key"),
                issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )
