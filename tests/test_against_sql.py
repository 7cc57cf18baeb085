"""Every job with expected-result SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os
from pathlib import Path

import duckdb
import pytest

from vaultweave.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return value.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _data_sets(data_dir: str) -> list[str]:
    sets = [f"{data_dir}/sf0.001"]
    odd = Path(data_dir) / "odd"
    if odd.is_dir():
        sets.append(str(odd))
    return sets


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: _duck(folder) for folder in _data_sets(data_dir)}


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, connections, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    for folder, con in connections.items():
        result = getattr(jobs, name)(spark, folder)
        got = _rows(tuple(r.values()) for r in result.toArrow().to_pylist())
        expected_cursor = con.execute(sql)
        expected_columns = [c[0] for c in expected_cursor.description]
        expected = _rows(expected_cursor.fetchall())
        assert result.columns == expected_columns
        assert got == expected, f"{name} differs on {folder}"
