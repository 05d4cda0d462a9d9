"""The shared folder of a local session that names no checkpoint directory."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from pyspark.sql import SparkSession
from engagelens.operators import materialize
from engagelens.runtime import run_dir, shared_dir
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = shared_dir(spark)
assert shared_dir(spark) == first
assert run_dir(spark, "job").startswith(first + "/engagelens/job/")
assert materialize.checkpoint(spark.range(5)).count() == 5
print("ok")
"""


def test_local_session_without_setting_gets_one_folder():
    # An empty configuration folder, so no defaults file names a checkpoint directory.
    conf_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {**os.environ, "SPARK_CONF_DIR": conf_dir, "PYTHONPATH": ROOT}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
