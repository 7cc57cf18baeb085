"""Raw tables are read with declared schemas; a missing or mistyped column fails."""

from __future__ import annotations

import tempfile

import pytest

from vaultweave.sources.raw import RAW_COLUMNS, SchemaMismatch, raw_schema, read_raw


def test_declared_schema_is_used(spark, data_dir):
    df = read_raw(spark, f"{data_dir}/sf0.001", "raw_orders")
    assert df.schema == raw_schema("raw_orders")
    assert df.columns == [c for c, _ in RAW_COLUMNS["raw_orders"]]


def test_missing_column_fails(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = read_raw(spark, f"{data_dir}/sf0.001", "raw_region")
    good.drop("comment").write.parquet(f"{folder}/raw_region.parquet")
    with pytest.raises(SchemaMismatch, match="missing column comment"):
        read_raw(spark, folder, "raw_region")


def test_wrong_type_fails(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = read_raw(spark, f"{data_dir}/sf0.001", "raw_region")
    good.withColumn("regionkey", good.regionkey.cast("string")).write.parquet(
        f"{folder}/raw_region.parquet")
    with pytest.raises(SchemaMismatch, match="regionkey is string"):
        read_raw(spark, folder, "raw_region")
