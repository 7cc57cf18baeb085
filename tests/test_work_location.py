"""Where jobs put the vaults and files they write."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from vaultweave.sources import workspace


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session whose checkpoint folder is not set."""

    def __init__(self, master, conf=()):
        self.sparkContext = _Context(master)
        self.conf = _Conf(conf)


def test_the_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared"})
    location = workspace.work_location(session, "vault")
    assert location.startswith("hdfs://nn/shared/vaultweave/vault-")
    assert location != workspace.work_location(session, "vault")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        workspace.work_location(_Session("yarn"), "vault")


_LOCAL_SESSION = """
from pyspark.sql import SparkSession
from vaultweave.sources import workspace
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
path = workspace.work_location(spark, "numbers")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3
assert spark.range(3).checkpoint().count() == 3
assert workspace.shared_folder(spark) == workspace.shared_folder(spark)
print("done")
"""


def test_a_local_session_gets_one_fresh_folder():
    """A session has one checkpoint folder for life, so this one runs in its own process."""
    run = subprocess.run([sys.executable, "-c", _LOCAL_SESSION], capture_output=True, text=True,
                         cwd=Path(workspace.__file__).parents[2], timeout=120)
    assert run.stdout.strip().endswith("done"), run.stderr
