"""Staging: add hash keys and change fingerprints to a raw table.

Staging is a pure projection, so it fuses with the Parquet scan into one
whole-stage-codegen span and never shuffles.  Rows are neither dropped nor
deduplicated here; NULL keys stay as NULL hashes for the loaders to skip.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.hashing import hashdiff, hub_key, link_key
from vaultweave.model import StageSpec


def add_hub_keys(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add ``out = hub_key(col)`` for each ``out: col`` pair."""
    return df.withColumns({out: hub_key(F.col(col)) for out, col in keys.items()})


def add_link_keys(
    df: DataFrame, out: str, parents: Iterable[str], dependent: Iterable[str] = ()
) -> DataFrame:
    """Add the link key over ordered parent hash columns and dependent key columns."""
    return df.withColumn(
        out, link_key([F.col(p) for p in parents], [F.col(d) for d in dependent])
    )


def add_hashdiffs(df: DataFrame, groups: Mapping[str, Iterable[str]]) -> DataFrame:
    """Add one fingerprint column per attribute group, attributes in hash order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({out: hashdiff(list(attrs), types) for out, attrs in groups.items()})


def keep_source_columns(spec: StageSpec) -> list[str]:
    """Raw key columns that loading needs beyond the published stage columns."""
    ordering = [c[len("src_"):] for c in spec.keep_order if c.startswith("src_")]
    published = {raw_col for _, raw_col in spec.renames}
    keys = [raw_col for _, raw_col in spec.hub_keys if raw_col not in published]
    return list(dict.fromkeys(ordering + keys))


def hash_columns(spec: StageSpec) -> list[str]:
    """Every hash that a stage makes: keys of hubs and links, and fingerprints."""
    return [out for out, *_ in (*spec.hub_keys, *spec.link_keys, *spec.hashdiffs)]


def has_key(rows: DataFrame, spec: StageSpec) -> Column:
    """Whether a staged row has its entity's key, which is NULL if any part of it is.

    Told from the source columns if ``rows`` has them: a test of the hash would make Spark hash each row twice.
    """
    published = {raw_col: out for out, raw_col in spec.renames}
    parts = {out: [published.get(raw_col, f"src_{raw_col}")] for out, raw_col in spec.hub_keys}
    for out, parents, dependent in spec.link_keys:
        parts[out] = [part for parent in parents for part in parts[parent]] + list(dependent)
    known = parts[spec.key] if set(parts[spec.key]) <= set(rows.columns) else [spec.key]
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in known])


def restore_hashes(rows: DataFrame, spec: StageSpec) -> DataFrame:
    """Add the hashes that rows staged for loading lack.

    A hash takes 16 bytes that nothing compresses, so an exchange is cheaper without them.
    """
    published = {raw_col: out for out, raw_col in spec.renames}
    rows = add_hub_keys(rows, {out: published.get(raw_col, f"src_{raw_col}")
                               for out, raw_col in spec.hub_keys if out not in rows.columns})
    for out, parents, dependent in spec.link_keys:
        if out not in rows.columns:
            rows = add_link_keys(rows, out, parents, dependent)
    return add_hashdiffs(rows, {out: attrs for out, attrs in spec.hashdiffs if out not in rows.columns})


def stage(raw: DataFrame, spec: StageSpec, for_loading: bool = False) -> DataFrame:
    """Key and fingerprint every raw row.

    With ``for_loading`` the raw keys that are not published are carried along as ``src_<name>``
    columns: some break ties between rows of one entity in one batch, and hashes can be
    made from them again (:func:`restore_hashes`).
    """
    selected = [F.col(raw_col).alias(out) for out, raw_col in spec.renames]
    extra = [F.col(c).alias(f"src_{c}") for c in keep_source_columns(spec)] if for_loading else []
    hub_cols = [hub_key(F.col(raw_col)).alias(out) for out, raw_col in spec.hub_keys]
    df = raw.select(*hub_cols, *selected, F.col("extract_ts"), *extra)
    for out, parents, dependent in spec.link_keys:
        df = add_link_keys(df, out, parents, dependent)
    df = add_hashdiffs(df, dict(spec.hashdiffs))
    columns = list(spec.output)
    if for_loading:
        columns += [f"src_{c}" for c in keep_source_columns(spec)]
    return df.select(*columns)
