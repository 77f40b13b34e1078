"""Incrementally updated tables, stored as versioned Parquet folders.

A version is visible only once its write has committed, so an interrupted job leaves the previous
version readable. Rewriting a version replaces its folder, which makes replays idempotent.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructField, StructType

from claimrisk.operators.joins import fits_broadcast
from claimrisk.operators.ranking import top_rows
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.literals import empty_table
from claimrisk.sources.sinks import SUCCESS_MARKER, write_table

_TOMBSTONE_COLUMN = "_removed"
_BUCKET_PREFIX = "bucket_of_"

# Keep this threshold low because a single read holds several key sets in memory at once.
_BROADCAST_KEY_BYTES = 16 * 2**20


def _as_struct(schema: StructType | str) -> StructType:
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def _list_committed_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted IDs of the ``<prefix>=<id>`` folders that have a success marker."""
    markers = HadoopPath(spark, folder).matching(f"{prefix}=*/{SUCCESS_MARKER}")
    return sorted(int(marker.split("/")[-2].partition("=")[2]) for marker in markers)


def _hash_join_hint(keys: DataFrame) -> str:
    """Choose a hash join hint with ``keys`` as the build side, to avoid sorting the wide rows."""
    return "broadcast" if fits_broadcast(keys, _BROADCAST_KEY_BYTES) else "shuffle_hash"


class AppendOnlyTable:
    """A table of immutable rows, appended in batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back."""
        return write_table(rows.to(self.schema), f"{self.path}/batch={batch_id}")

    def read(self, before: float = math.inf) -> DataFrame:
        batch_ids = _list_committed_ids(self.spark, self.path, "batch")
        paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id < before
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Commits write only changed rows.

    Each ``generation`` folder contains a snapshot and its subsequent deltas. Once the deltas reach
    a count or size threshold, they are compacted into the snapshot of a new generation. Older
    generations are read only to replay the latest commit; their cleanup is left to the storage
    retention policy.

    Large snapshots are hash-partitioned on ``spread_by`` (the key by default) into buckets of
    about ``bucket_bytes``, so that key lookups read only the relevant files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        changes_kept: tuple[int, int] = (8, 200),
        spread_by: Sequence[str] = (),
        bucket_bytes: int = 64 * 2**20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = _as_struct(schema).toNullable()
        self._fewest_changes, self._most_changes = changes_kept
        self._spread_by = list(spread_by or key)
        self._bucket_bytes = bucket_bytes

    def _folder(self, generation: int, version: int | None = None) -> str:
        folder = f"{self.path}/generation={generation}"
        return folder if version is None else f"{folder}/version={version}"

    def _versions(self, before: int | None = None) -> list[int]:
        """Return the snapshot version (also its generation ID), followed by the delta versions."""
        folders = HadoopPath(self.spark, self.path).matching("generation=*")
        for generation in sorted(
            (int(path.rpartition("=")[2]) for path in folders), reverse=True
        ):
            committed = _list_committed_ids(
                self.spark, self._folder(generation), "version"
            )
            versions = [
                version for version in committed if before is None or version < before
            ]
            if generation in versions:
                return versions
        return []

    def _bucket(self, num_buckets: int) -> Column:
        columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self._spread_by
        )
        return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).alias(
            f"{_BUCKET_PREFIX}{num_buckets}"
        )

    def _bucket_folders(self, generation: int) -> list[str]:
        return HadoopPath(self.spark, self._folder(generation, generation)).matching(
            f"{_BUCKET_PREFIX}*=*"
        )

    def _snapshot_paths(self, generation: int, keys: DataFrame | None) -> list[str]:
        """Return the snapshot paths to read, pruning buckets by ``keys`` where possible."""
        folders = self._bucket_folders(generation)
        if not folders or keys is None or not {*self._spread_by} <= {*keys.columns}:
            return [self._folder(generation, generation)]
        num_buckets = int(folders[0].rpartition(_BUCKET_PREFIX)[2].partition("=")[0])
        bucket_rows = keys.select(self._bucket(num_buckets)).distinct().collect()
        bucket_ids = {str(bucket_id) for (bucket_id,) in bucket_rows}
        return [
            folder for folder in folders if folder.rpartition("=")[2] in bucket_ids
        ] or folders[:1]

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has no commits."""
        return max(self._versions(), default=-1) + 1

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``.

        If ``keys`` is given, return only matching rows. It may contain all key columns or a subset.
        """
        versions = self._versions(before)
        if not versions:
            return empty_table(self.spark, self.schema)
        generation, *delta_versions = versions
        lookup_keys = None
        if keys is not None:
            lookup_keys = keys.select(
                [name for name in self.key if name in keys.columns]
            )
            lookup_keys = (
                lookup_keys.distinct()
                .hint("rebalance")
                .hint(_hash_join_hint(lookup_keys))
            )

        def load(paths: Sequence[str]) -> DataFrame:
            file_schema = StructType(
                [*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
            )
            reader = self.spark.read.schema(file_schema).option(
                "basePath", self._folder(generation)
            )
            return reader.parquet(*paths).select(*file_schema.names, "version")

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if lookup_keys is None
                else rows.join(lookup_keys, lookup_keys.columns, "left_semi")
            )

        rows = filter_by_keys(load(self._snapshot_paths(generation, keys)))
        if delta_versions:
            changes = load(
                [self._folder(generation, version) for version in delta_versions]
            )
            hint = _hash_join_hint(changes.select(self.key))
            changes = filter_by_keys(changes)
            unchanged = rows.join(
                changes.select(self.key).hint(hint), self.key, "left_anti"
            )
            if len(delta_versions) > 1:
                changes = top_rows(changes, self.key, [F.desc("version")], 1).drop(
                    "place"
                )
            rows = unchanged.unionByName(changes)
        return rows.filter(f"{_TOMBSTONE_COLUMN} IS NULL").select(*self.schema.names)

    def commit(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. A key must not appear in both."""
        changes = upserts.to(self.schema)
        if deletes is not None:
            tombstones = deletes.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write_changes(version, changes)

    def commit_marked(self, version: int, rows: DataFrame, is_removed: Column) -> None:
        """Delete rows matching ``is_removed`` and upsert the rest, evaluating ``rows`` once."""
        tombstone_flag = F.when(is_removed, True).alias(_TOMBSTONE_COLUMN)
        column_exprs = (
            (
                name
                if name in self.key
                else f"if({_TOMBSTONE_COLUMN}, NULL, {name}) AS {name}"
            )
            for name in self.schema.names
        )
        changes = rows.to(self.schema).select("*", tombstone_flag)
        self._write_changes(
            version, changes.selectExpr(*column_exprs, _TOMBSTONE_COLUMN)
        )

    def _write_changes(self, version: int, changes: DataFrame) -> None:
        generation, *delta_versions = [*self._versions(before=version), version]
        write_table(changes, self._folder(generation, version))
        if (
            self._needs_snapshot(generation, len(delta_versions))
            and self._versions()[0] != version
        ):
            self._write_snapshot(
                version, HadoopPath(self.spark, self._folder(generation)).size()
            )

    def _write_snapshot(self, version: int, size: int) -> None:
        rows = self.read()
        path = self._folder(version, version)
        num_buckets = size // self._bucket_bytes
        if num_buckets < 2:
            write_table(rows, path)
        else:
            rows = rows.select("*", self._bucket(num_buckets))
            write_table(
                rows.repartition(rows.columns[-1]), path, partition_by=rows.columns[-1]
            )

    def _needs_snapshot(self, generation: int, num_deltas: int) -> bool:
        """Return whether the generation should be compacted into a new snapshot.

        Waiting until the deltas exceed half the snapshot's size bounds write amplification.
        """
        if not num_deltas:
            return False
        snapshot_bytes = HadoopPath(
            self.spark, self._folder(generation, generation)
        ).size()
        if num_deltas < self._fewest_changes:
            return (
                snapshot_bytes >= 2 * self._bucket_bytes
                and not self._bucket_folders(generation)
            )
        total_bytes = HadoopPath(self.spark, self._folder(generation)).size()
        return num_deltas >= self._most_changes or total_bytes > 1.5 * snapshot_bytes
