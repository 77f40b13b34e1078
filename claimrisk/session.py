"""Spark session setup and default job configuration."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Optimize skewed joins even when the next step groups by the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaned claims exceed the default column limit for whole-stage codegen.
    "spark.sql.codegen.maxFields": "200",
    # The JVM does not JIT-compile methods above this size, and interpreting them is ten times
    # slower than running the same operators without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Several copies of each Arrow batch are held off-heap, so wide rows need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 * 2**20),
    # Claims can arrive months late, so streaming state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Above 2,000 partitions Spark averages shuffle block sizes, which would hide data skew.
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    # One job generates more classes than the default cache holds, and many jobs share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if (
        get_shuffle_partitions(spark) > 2_000
        and spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) is None
    ):
        warnings.warn(
            f"hot keys cannot be split unless the session sets {_SKEWED_BLOCK_FACTOR_KEY}=5"
        )
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("claimrisk").config(map=_STARTUP_DEFAULTS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the AQE advisory partition size to 16 MB, unless it is already set.

    The size is measured in compressed bytes. Claims and their aggregates take about ten times as
    much memory once a task sorts or groups them.
    """
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, "16m")
    try:
        yield
    finally:
        spark.conf.unset(_ADVISORY_PARTITION_SIZE_KEY)
