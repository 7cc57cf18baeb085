"""Relationships over time, which never-expiring links cannot express.

A link records every partner a key ever had.  The current partner of a driving
key, and since when, follows from the kept source rows instead: order each
key's rows by batch, start a new series where the partner changes, and take the
last series.  A move back to an earlier partner starts a new series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_partner(kept: DataFrame, driver: str, partner: str) -> DataFrame:
    """Per driving key: its latest partner and the start of the final unbroken series.

    ``kept`` holds at most one row per key and batch, so each key's rows are
    bounded by the number of batches and order strictly by ``extract_ts``.
    """
    rows = kept.where(F.col(driver).isNotNull() & F.col(partner).isNotNull()).select(
        driver, partner, "extract_ts"
    )
    window = Window.partitionBy(driver).orderBy("extract_ts")
    previous = F.lag(partner).over(window)
    starts = previous.isNull() | (previous != F.col(partner))
    return (
        rows.withColumn("_starts", starts)
        .groupBy(driver)
        .agg(
            F.max_by(partner, "extract_ts").alias(partner),
            F.max(F.when(F.col("_starts"), F.col("extract_ts"))).alias("effective_from"),
        )
    )


def partner_counts(link: DataFrame, driver: str, minimum: int = 2) -> DataFrame:
    """Driving keys with at least ``minimum`` link rows, and how many."""
    return (
        link.groupBy(driver)
        .agg(F.count(F.lit(1)).alias("partners"))
        .where(F.col("partners") >= minimum)
    )
