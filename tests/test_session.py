"""Scratch folders: taken from the session's checkpoint setting, fresh for every run."""

import os
import subprocess
import sys
import tempfile

from smogscope.session import checkpoint_root, work_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_work_dirs_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_local_session_without_setting_gets_a_temporary_root():
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "from smogscope.session import checkpoint_root\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "print('ROOT', checkpoint_root(spark))\n"
        "spark.stop()\n" % REPO
    )
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-conf-"))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    root = [line for line in out.stdout.splitlines() if line.startswith("ROOT ")][0][5:]
    assert root.startswith("file:") and "smogscope-" in root
