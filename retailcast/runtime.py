"""Spark runtime helpers for scratch storage, checkpoints, broadcasts and concurrent actions."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_ACTIONS_SETTING = "spark.retailcast.parallelActions"
MAX_BROADCAST_ROWS = 200_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster, ``spark.checkpoint.dir`` must be a path accessible to all executors. Only local
    mode may leave it unset, falling back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="retailcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{configure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage so the data survives executor loss.

    This does not preserve partitioning, but is much smaller than a checkpoint and faster to read.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit. Assumes a narrow table."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if higher to use all cores."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return results in input order.

    ``max_workers`` can lower the session's concurrency limit, but not raise it.
    """
    session_limit = int(spark.conf.get(PARALLEL_ACTIONS_SETTING, "8"))
    with ThreadPoolExecutor(min(session_limit, max_workers or session_limit)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_in_parallel(spark, lambda action: action(), actions)
