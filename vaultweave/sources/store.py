"""Parquet storage of vault tables: create, read, append and replace.

A vault is a folder holding one Parquet dataset per table.  Vault tables are
insert-only: loads append and never rewrite stored rows.  Every append has a folder
of its own, so one that broke off is written again without leaving half its rows.  Derived tables such
as marts are replaced whole.  Reads always list the folder afresh, so a load
sees the rows appended by the previous one.

A vault can keep its tables bucketed by their key.  Its tables then lie in a folder named for
the number of buckets, so that every later reader and writer uses the same one.  Spark's
catalog knows buckets only by table, so each read and append registers one for its duration.

Upkeep (a reset, taking runs back, merging small files) writes a table's new content to
a folder of its own, which counts from the moment its write has finished.  A stop midway
thus leaves the old content in force.  Replaced files are not read any more; :meth:`Vault.clean_up`
deletes those that the same :class:`Vault` object wrote and leaves all others to their owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _children(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files and folders in a folder that hold data."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
    return [p for p in found if _is_data(p)]


def _is_data(path: str) -> bool:
    return path.rsplit("/", 1)[1][0] not in "._"


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has just written."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def listing(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, length, modification time) of every file under ``paths``, sorted.

    Two equal listings mean the same immutable input files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        if not fs.exists(hadoop_path):
            continue
        found = fs.listFiles(hadoop_path, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(files))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns matched by name, in stored order and stored types; fails on a missing one."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for append: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def count_written(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Let ``write`` write ``df`` and return its number of rows, counted by the tasks that write."""
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def _bucketed_location(spark: SparkSession, location: str, buckets: int | None) -> tuple[str, int | None]:
    """Where the tables of a vault lie, and their number of buckets if they have any."""
    found = [p.rsplit("/", 1)[1] for p in _children(spark, location)] if path_exists(spark, location) else []
    stored = next((int(name.removeprefix("buckets-")) for name in found if name.startswith("buckets-")), None)
    if buckets and found and stored != buckets:
        raise ValueError(f"{location} holds tables with {stored or 'no'} buckets")
    buckets = stored or buckets
    return (f"{location}/buckets-{buckets}" if buckets else location), buckets


class Vault:
    """The tables of a vault under one folder, with their declared schemas.

    With ``buckets`` a new vault keeps each table bucketed by its first column, its key; a
    vault that exists keeps to what it has.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, T.StructType],
        rebalance_writes: bool = True,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location, self.buckets = _bucketed_location(spark, location.rstrip("/"), buckets)
        self.schemas = dict(schemas)
        self.rebalance_writes = rebalance_writes
        # Folders written by this object: those in force, and the others with the time they fell out of use.
        self._written: dict[str, set[str]] = {}
        self._unused: dict[str, dict[str, datetime]] = {}

    def path(self, name: str) -> str:
        """The folder of the table's content in force."""
        rewritten = f"{self.location}/rewritten/{name}"
        if path_exists(self.spark, rewritten):
            finished = [p for p in _children(self.spark, rewritten)
                        if path_exists(self.spark, f"{p}/base/_SUCCESS")]
            if finished:
                return max(finished)
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def data_files(self, name: str) -> list[tuple[str, int]]:
        """Path and length of every data file that makes up the table."""
        return [(path, length) for path, length, _ in listing(self.spark, [self.path(name)])
                if _is_data(path)]

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Put ``rows``, which may read the table, in place of its content, in one step."""
        parent, _, last = self.path(name).rpartition("/")
        number = int(last.split("-")[0]) + 1 if parent.endswith(f"/rewritten/{name}") else 1
        folder = f"{self.location}/rewritten/{name}/{number:09d}-{uuid.uuid4().hex}"
        if self._is_bucketed(name):
            rows = rows.repartition(self.buckets, rows.columns[0])
        unused = {f"{folder}/base"}
        try:
            self._write(name, rows, f"{folder}/base", "errorifexists")
            unused = self._written[name] - unused
        finally:
            self._written[name] -= unused
            self._unused.setdefault(name, {}).update(dict.fromkeys(unused, datetime.now(timezone.utc)))

    def note_written(self, name: str, path: str) -> None:
        """Remember a folder of the table's content that this run writes."""
        self._written.setdefault(name, set()).add(path)

    def clean_up(self, name: str, retention: timedelta = timedelta(0)) -> int:
        """Delete replaced and unfinished content of the table; returns the number of data files.

        Only folders that this object wrote are deleted, once they have been out of use for
        ``retention``, so that running readers can finish.
        """
        unused, deleted = self._unused.get(name, {}), 0
        for path, since in list(unused.items()):
            if datetime.now(timezone.utc) - since >= retention:
                deleted += sum(_is_data(file) for file, _, _ in listing(self.spark, [path]))
                _remove(self.spark, path)
                del unused[path]
        return deleted

    def replaced_files(self, name: str) -> list[str]:
        """Data files that the table has on storage besides those in force."""
        current = {path for path, _ in self.data_files(name)}
        folders = [f"{self.location}/{name}", f"{self.location}/rewritten/{name}"]
        return [path for path, _, _ in listing(self.spark, folders) if _is_data(path) and path not in current]

    def stored_rows(self, name: str) -> DataFrame:
        """The rows of all data files that the table has on storage, in use or not."""
        folders = [f"{self.location}/{name}", f"{self.location}/rewritten/{name}"]
        folders = [f for f in folders if path_exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).option("recursiveFileLookup", "true").parquet(*folders)

    def _is_bucketed(self, name: str) -> bool:
        return bool(self.buckets) and name in self.schemas

    def _write(self, name: str, rows: DataFrame, path: str, mode: str) -> None:
        """Write a part of a table, bucketed if the table is."""
        self.note_written(name, path)
        if not self._is_bucketed(name):
            rows.write.mode(mode).parquet(path)
            return
        key, table = rows.columns[0], f"vault_part_{uuid.uuid4().hex}"
        rows.write.mode(mode).format("parquet").option("path", path).bucketBy(
            self.buckets, key).sortBy(key).saveAsTable(table)
        # The table's files stay: it lies outside of the catalog's own folder.
        self.spark.sql(f"DROP TABLE {table}")

    def _read_buckets(self, name: str) -> DataFrame:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schemas[name].fields)
        key, table = self.schemas[name].fields[0].name, f"vault_view_{uuid.uuid4().hex}"
        path = self.path(name).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                       f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def table(self, name: str, without: str | None = None) -> DataFrame:
        """The stored rows, except those of the commit ``without``.

        A table never written to reads as empty.
        """
        schema = self.schemas[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        paths = [self.path(name)]
        if without and path_exists(self.spark, self._commit_path(name, without)):
            own = self._commit_path(name, without).rsplit("/", 1)[1]
            paths = [p for p in _children(self.spark, paths[0]) if p.rsplit("/", 1)[1] != own]
            if not paths:
                return self.spark.createDataFrame([], schema)
        elif self._is_bucketed(name):
            return self._read_buckets(name)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def _commit_path(self, name: str, commit: str) -> str:
        return f"{self.path(name)}/commit-{commit}"

    def append(self, name: str, df: DataFrame, commit: str | None = None,
               rebalance: bool | None = None) -> int:
        """Append rows, matched by column name; returns the number appended.

        Appending again under the same ``commit`` replaces that commit's rows.  ``df`` must
        then not read them (see :meth:`table`).  An append without rows leaves no file.
        """
        path = self._commit_path(name, commit or uuid.uuid4().hex)
        if not self._is_bucketed(name) and (self.rebalance_writes if rebalance is None else rebalance):
            df = df.hint("rebalance")
        rows = count_written(conform(df, self.schemas[name]), lambda df: self._write(name, df, path, "overwrite"))
        if not rows:
            _remove(self.spark, path)  # written a moment ago, and empty
        return rows


def replace_table(df: DataFrame, path: str, rebalance: bool = True) -> int:
    """Drop the table at ``path`` and recreate it from ``df``; returns its row count.

    With ``rebalance`` the rows pass one more exchange first, so adaptive execution sizes the
    files by data volume rather than writing one for each shuffle partition.
    """
    df = df.hint("rebalance") if rebalance else df
    return count_written(df, lambda rows: rows.write.mode("overwrite").parquet(path))
