"""The raw daily extracts of the order-management source, read with declared schemas.

Each raw table is one Parquet dataset named ``<table>.parquet`` under a source
folder.  Every table carries ``extract_ts``: the time of the extract batch that
delivered the row.  Schemas are declared here and never inferred; a missing
column or a column of another type fails the read before any data is scanned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

# Declared columns of the eight raw extract tables, in stored order.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "raw_region": [
        ("regionkey", "bigint"), ("name", "string"), ("comment", "string"),
        ("extract_ts", "timestamp"),
    ],
    "raw_nation": [
        ("nationkey", "bigint"), ("regionkey", "bigint"), ("name", "string"),
        ("comment", "string"), ("extract_ts", "timestamp"),
    ],
    "raw_customer": [
        ("custkey", "bigint"), ("nationkey", "bigint"), ("name", "string"),
        ("address", "string"), ("phone", "string"), ("mktsegment", "string"),
        ("comment", "string"), ("acctbal", "double"), ("extract_ts", "timestamp"),
    ],
    "raw_supplier": [
        ("suppkey", "bigint"), ("nationkey", "bigint"), ("name", "string"),
        ("address", "string"), ("phone", "string"), ("comment", "string"),
        ("acctbal", "double"), ("extract_ts", "timestamp"),
    ],
    "raw_part": [
        ("partkey", "bigint"), ("name", "string"), ("mfgr", "string"), ("brand", "string"),
        ("type", "string"), ("size", "int"), ("container", "string"),
        ("retailprice", "double"), ("comment", "string"), ("extract_ts", "timestamp"),
    ],
    "raw_partsupp": [
        ("partkey", "bigint"), ("suppkey", "bigint"), ("availqty", "int"),
        ("supplycost", "double"), ("comment", "string"), ("extract_ts", "timestamp"),
    ],
    "raw_orders": [
        ("orderkey", "bigint"), ("custkey", "bigint"), ("orderstatus", "string"),
        ("totalprice", "double"), ("orderdate", "date"), ("orderpriority", "string"),
        ("clerk", "string"), ("shippriority", "int"), ("comment", "string"),
        ("extract_ts", "timestamp"),
    ],
    "raw_lineitem": [
        ("orderkey", "bigint"), ("partkey", "bigint"), ("suppkey", "bigint"),
        ("linenumber", "int"), ("quantity", "double"), ("extendedprice", "double"),
        ("discount", "double"), ("tax", "double"), ("returnflag", "string"),
        ("linestatus", "string"), ("shipdate", "date"), ("commitdate", "date"),
        ("receiptdate", "date"), ("shipinstruct", "string"), ("shipmode", "string"),
        ("comment", "string"), ("extract_ts", "timestamp"),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Business key columns of each raw table.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "raw_region": ("regionkey",),
    "raw_nation": ("nationkey",),
    "raw_customer": ("custkey",),
    "raw_supplier": ("suppkey",),
    "raw_part": ("partkey",),
    "raw_partsupp": ("partkey", "suppkey"),
    "raw_orders": ("orderkey",),
    "raw_lineitem": ("orderkey", "partkey", "suppkey", "linenumber"),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def raw_schema(table: str) -> T.StructType:
    """Declared Spark schema of a raw table."""
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in RAW_COLUMNS[table]]
    )


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(table: str, found: T.StructType) -> None:
    """Fail unless every declared column is present with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for name, kind in RAW_COLUMNS[table]:
        if name not in by_name:
            problems.append(f"missing column {name}")
        elif by_name[name] != _TYPES[kind]:
            problems.append(f"{name} is {by_name[name].simpleString()}, declared {kind}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table with its declared schema; the footer schema is checked first."""
    path = raw_path(source_dir, table)
    check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(raw_schema(table)).parquet(path)


class RawSources(Mapping[str, DataFrame]):
    """The eight raw tables of one source folder; each is opened and checked on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_COLUMNS:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.source_dir, name)
        return self._tables[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def table(self, name: str) -> DataFrame:
        return self[name]

    def all(self) -> RawSources:
        return self


def source_scan(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw table and column: position, declared type, non-NULL count.

    Each table is scanned once; its column counts are one aggregate, unpivoted
    with ``stack`` into rows.
    """
    parts = []
    for table in RAW_TABLES:
        df = sources[table]
        cols = RAW_COLUMNS[table]
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c, _ in cols])
        stack_args = ", ".join(
            f"'{c}', {i}, '{kind}', `{c}`" for i, (c, kind) in enumerate(cols, start=1)
        )
        parts.append(
            counts.selectExpr(
                f"stack({len(cols)}, {stack_args}) as (column_name, position, data_type, non_null)"
            ).select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("position").cast("int"),
                "data_type",
                F.col("non_null").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
