"""Erasure of personal data: which entities lose it, and what is left of their rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.hashing import hashdiff
from vaultweave.model import HubSpec, SatelliteSpec


def gone_from_source(hub_rows: DataFrame, hub: HubSpec, present: DataFrame, snapshot: datetime) -> DataFrame:
    """Keys of the entities known at ``snapshot`` whose business key is not in ``present``.

    A NULL in ``present`` stands for no entity.
    """
    return (hub_rows.where(F.col("load_dts") <= F.lit(snapshot))
            .join(present.select(hub.business_key), hub.business_key, "left_anti").select(hub.key))


def hide_personal_data(rows: DataFrame, erased: DataFrame, satellite: SatelliteSpec, time: str,
                       fingerprint: str) -> DataFrame:
    """``rows`` without the personal attributes of erased entities; all other rows stay as they are.

    ``erased`` has one row per key with the time ``erased_through`` up to which its data is to
    go; ``time`` names the column of ``rows`` to compare.  The ``fingerprint`` of a changed row is
    computed anew from what is left, as the old one would still identify the text.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    hidden = F.coalesce(F.col(time) <= F.col("erased_through"), F.lit(False))
    return (rows.join(erased, satellite.parent, "left").withColumn("_hidden", hidden)
            .withColumns({a: F.when(~F.col("_hidden"), F.col(a)) for a in satellite.personal})
            .withColumn(fingerprint, F.when(F.col("_hidden"), hashdiff(satellite.attributes, types))
                        .otherwise(F.col(fingerprint)))
            .select(*rows.columns))
