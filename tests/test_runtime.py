"""Test cluster requirements: checkpoint directories, broadcast limits and task serialization."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from retailcast.estimators.arima import fit_arima
from retailcast.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    new_scratch_path,
    configure_checkpoint_dir,
)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        configure_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_large_table_is_not_broadcast(spark):
    df = spark.range(1)
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS + 1) is df
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS) is not df


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['retailcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(fit_arima), check=True
    )
