"""Every attribute change in a satellite's history, with old and new value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.functions.hashing import canonical_text
from vaultweave.model import SatelliteSpec


def attribute_changes(sat: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """A row for each attribute whose text differs from the key's previous version.

    Values are compared and shown in the text form that fingerprints use, so every version
    but a key's first has at least one row.  NULL and ``''`` count as the same.  Versions are
    compared within one shuffle by key, whose rows are bounded by the number of loaded runs.
    """
    texts = F.struct(*[canonical_text(F.col(a), sat.schema[a].dataType).alias(a) for a in spec.attributes])
    before = F.lag("_new").over(Window.partitionBy(spec.parent).orderBy("valid_from"))
    compared = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(f"_old.{a}").alias("old_value"),
                 F.col(f"_new.{a}").alias("new_value")) for a in spec.attributes])
    changed = F.filter(compared, lambda c: F.coalesce(c.old_value, F.lit("")) != F.coalesce(c.new_value, F.lit("")))
    return (
        sat.select(spec.parent, "valid_from", texts.alias("_new"))
        .withColumn("_old", before)
        .where(F.col("_old").isNotNull())
        .select(F.lit(spec.name).alias("table_name"), F.col(spec.parent).alias("parent_key"),
                F.col("valid_from").alias("changed_at"), F.inline(changed))
    )
