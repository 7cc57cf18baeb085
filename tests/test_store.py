"""Vault storage: appends by column name, row counts, and output file sizing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.sources.store import Vault, replace_table

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _parquet_files(folder):
    return [n for _, _, names in os.walk(folder) for n in names if n.endswith(".parquet")]


def test_a_small_append_from_many_partitions_is_one_file(spark):
    vault = Vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), {"t": SCHEMA})
    rows = spark.range(1000).repartition(16).select(F.col("id").alias("k"),
                                                    F.col("id").cast("string").alias("v"))
    assert vault.append("t", rows.select("v", "k")) == 1000
    assert len(_parquet_files(vault.path("t"))) == 1
    stored = vault.table("t")
    assert stored.columns == ["k", "v"]
    assert sorted(r.k for r in stored.collect()) == list(range(1000))


def test_replace_counts_and_keeps_every_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mart")
    first = spark.range(50).repartition(8).withColumnRenamed("id", "k")
    assert replace_table(first, path) == 50
    assert replace_table(spark.range(7).withColumnRenamed("id", "k"), path) == 7
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == list(range(7))


def test_writes_without_rebalancing_keep_the_partitions(spark):
    vault = Vault(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), {"t": SCHEMA},
                  rebalance_writes=False)
    rows = spark.range(400).repartition(4).select(F.col("id").alias("k"),
                                                  F.col("id").cast("string").alias("v"))
    assert vault.append("t", rows) == 400
    assert len(_parquet_files(vault.path("t"))) == 4
    assert vault.table("t").count() == 400
