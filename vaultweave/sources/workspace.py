"""Fresh working folders that every executor can reach."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster must name one in ``spark.checkpoint.dir``.  A ``local[...]``
    session, whose only executor is this machine, gets a fresh temporary folder
    when none is set.
    """
    context = spark.sparkContext
    with _LOCK:
        base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if context.master.split("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            base = tempfile.mkdtemp(prefix="vaultweave-")
            context.setCheckpointDir(base)
    return base


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/vaultweave/{name}-{uuid.uuid4().hex}"
