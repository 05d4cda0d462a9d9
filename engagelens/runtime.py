"""Where jobs keep the files they write for themselves.

Jobs that cut lineage, write reports and read them back, or keep streaming state
need a folder every executor can reach. That folder is the one the cluster names
in ``spark.checkpoint.dir``; it is read from the session, never invented on a
cluster. Only a local session without the setting gets a fresh temporary folder,
which then also becomes its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder under the
    system temporary directory, set as its checkpoint directory (the setting itself
    is fixed once the session runs, so later calls find the folder there). Any
    other session without it is an error, since a machine-local folder is not
    shared.
    """
    value = spark.conf.get(_CONF, None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="engagelens-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder.

    Every call gets its own folder, so a DataFrame that reads the files back lazily
    never sees the output of a later run.
    """
    base = shared_dir(spark)
    path = f"{base}/engagelens/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for ``job`` that stays the same across runs with the same ``key``.

    Restartable jobs use it to find the copy an earlier run saved.
    """
    return f"{shared_dir(spark)}/engagelens/{job}/{key}"
