"""Checks on raw extracts and on a loaded vault.

Every check is an aggregate over whole tables; the per-table results are
unioned so one job answers all of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.model import SatelliteSpec, VaultModel
from vaultweave.sources.raw import RAW_COLUMNS, RAW_KEYS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_key(keys: tuple[str, ...]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _row_digest(columns: list[str]) -> Column:
    """128 bits that tell different rows apart, NULLs included."""
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts))


def ingest_validation(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows read, rows with a NULL key, exact repeats and conflicting keys.

    ``repeated_rows`` is rows minus distinct rows over all columns;
    ``conflicting_keys`` counts (non-NULL key, batch) groups holding two or more
    distinct rows.  Each table is scanned once.  Only keys and a digest of each
    different row are shuffled, and both aggregates are partial before their
    shuffle, so a key sent many times in one batch costs little.
    """
    parts = []
    for table, keys in RAW_KEYS.items():
        digest = _row_digest([c for c, _ in RAW_COLUMNS[table]])
        different = sources[table].groupBy(*keys, "extract_ts", digest.alias("digest")).agg(
            F.count(F.lit(1)).alias("copies"))
        batches = different.groupBy(*keys, "extract_ts").agg(
            F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        totals = {
            "rows_read": F.sum("copies"),
            "null_key_rows": F.sum(F.when(_null_key(keys), F.col("copies"))),
            "repeated_rows": F.sum(F.col("copies") - F.col("versions")),
            "conflicting_keys": F.count_if(~_null_key(keys) & (F.col("versions") >= 2)),
        }
        parts.append(
            batches.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(c) for c, total in totals.items()])
            .select(F.lit(table).alias("table_name"), *totals)
        )
    return _union(parts)


def null_key_rows(df: DataFrame, table: str) -> DataFrame:
    """Raw rows that cannot be loaded because a business-key column is NULL."""
    return df.where(_null_key(RAW_KEYS[table]))


def _rows(totals: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """One row per check (its name, table and detail), whose violations are the columns of ``totals``, in order."""
    rows = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.lit(detail).alias("detail"),
            F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("violations"),
        )
        for (check, table, detail), column in zip(checks, totals.columns, strict=True)
    ]
    return totals.select(F.inline(F.array(*rows)))


def integrity_audit(tables: Mapping[str, DataFrame], model: VaultModel) -> DataFrame:
    """Duplicate keys and versions, repeated fingerprints, and missing parents.

    One row per check and table (and parent column for ``missing_parent``),
    zeros included.
    """
    parts = [_key_checks(tables, model, t.name, t.key) for t in (*model.hubs, *model.links)]
    parts += [_rows(_version_checks(tables[s.name], s),
                    [("duplicate_version", s.name, ""), ("repeated_hashdiff", s.name, "")])
              for s in model.satellites]
    return _union(parts)


def _key_checks(tables: Mapping[str, DataFrame], model: VaultModel, name: str, key: str) -> DataFrame:
    """Duplicate keys of a hub or link, and the keys that links and satellites refer to but it lacks.

    One aggregate counts each key in all these tables, so keys are shuffled once and never
    joined.  It is partial before the shuffle: a parent on many rows costs one row per task.
    """
    checks = [("duplicate_key", name, "")]
    keys = [tables[name].select(F.col(key).alias("key"))]
    for link in model.links:
        for column, parent_table in zip(link.parents, link.parent_tables):
            if parent_table == name:
                checks.append(("missing_parent", link.name, column))
                keys.append(tables[link.name].select(F.col(column).alias("key")))
    for sat in model.satellites:
        if sat.parent_table == name:
            checks.append(("missing_hub", sat.name, ""))
            keys.append(tables[sat.name].select(F.col(sat.parent).alias("key")))
    counts = (
        _union([rows.withColumn("place", F.lit(place)) for place, rows in enumerate(keys)])
        .groupBy("key")
        .agg(*[F.count_if(F.col("place") == place).alias(f"rows_{place}") for place in range(len(keys))])
    )
    # NULL is no key: it is never stored as one and never found.
    stored = F.col("key").isNotNull() & (F.col("rows_0") > 0)
    totals = [F.sum("rows_0") - F.count_if(stored)]
    for place, (check, _, _) in enumerate(checks[1:], start=1):
        rows = F.col(f"rows_{place}")
        # A link counts its rows, a satellite the keys that it has versions of.
        totals.append(F.sum(F.when(~stored, rows)) if check == "missing_parent" else F.count_if(~stored & (rows > 0)))
    return _rows(counts.agg(*[total.alias(f"violations_{place}") for place, total in enumerate(totals)]), checks)


def _version_checks(sat_rows: DataFrame, sat: SatelliteSpec) -> DataFrame:
    """Duplicate versions and repeated fingerprints of one satellite, in one window pass.

    Rows are ordered per key by ``valid_from`` (then fingerprint, so the count
    is fixed): a row with the same ``valid_from`` as the previous row of its
    key is a duplicate version (rows minus distinct (key, ``valid_from``)), and
    a row with the same fingerprint as the previous version repeats it.
    Versions per key are bounded by the number of loaded runs.
    """
    window = Window.partitionBy(sat.parent).orderBy("valid_from", "hashdiff")
    return (
        sat_rows.select(sat.parent, "valid_from", "hashdiff")
        .withColumns({
            "_prev_from": F.lag("valid_from").over(window),
            "_prev_hash": F.lag("hashdiff").over(window),
        })
        .agg(
            F.count(F.when(F.col("_prev_from") == F.col("valid_from"), 1)).alias("duplicate_version"),
            F.count(F.when(F.col("_prev_hash") == F.col("hashdiff"), 1)).alias("repeated_hashdiff"),
        )
    )
