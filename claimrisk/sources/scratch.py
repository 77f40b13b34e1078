"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result there truncates its lineage, protects it against executor loss, and gives
the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimrisk.errors import InputError
from claimrisk.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, where it defaults to the system temp folder.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.conf.get("spark.master").partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/claimrisk-{uuid.uuid4().hex}"
        HadoopPath(spark, folder).create_temporary_folder()
        # If two threads race here, the unused folder stays empty and is deleted on exit.
        _run_folders.setdefault(run_key, folder)
    return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to avoid recomputation."""
    return _write_and_reload(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, purpose)
    )


def make_iteration_materializer(
    spark: SparkSession, purpose: str, max_retained: int = 1
) -> Callable[[DataFrame], DataFrame]:
    """Return a materializer for loops that deletes all but the last ``max_retained`` results."""
    cleanup_callbacks: deque[Callable[[], None]] = deque()

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folder = new_scratch_path(spark, purpose)
        cleanup_callbacks.append(HadoopPath(spark, folder).create_temporary_folder())
        materialized_df = _write_and_reload(spark, rows, f"{folder}/rows")
        while len(cleanup_callbacks) > max_retained:
            cleanup_callbacks.popleft()()
        return materialized_df

    return materialize_iteration


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a materializer whose tables are deleted when the context exits.

    This keeps long-running streams from accumulating scratch data. Tables are read back through
    ``spark``, which also detaches a micro-batch from the streaming query's session, where adaptive
    query execution (and therefore skew join optimization) is disabled.
    """
    folder = new_scratch_path(spark, "batch")
    cleanup = HadoopPath(spark, folder).create_temporary_folder()
    try:
        yield lambda rows: _write_and_reload(
            spark, rows, f"{folder}/{uuid.uuid4().hex}"
        )
    finally:
        cleanup()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint folder if none is configured, so MLlib can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
