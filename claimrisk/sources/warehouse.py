"""A folder of typed Parquet tables, each a file or a folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimrisk.dataset import Dataset, get_provider_labels, union_claims
from claimrisk.schema import TABLE_SCHEMAS
from claimrisk.session import configure
from claimrisk.sources.files import HadoopPath

RAW_TABLES = ("inpatient_claims", "outpatient_claims", "beneficiaries", "providers")

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


class Warehouse:
    """Reads the tables in a warehouse folder using their fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def holds(self, table: str) -> bool:
        return HadoopPath(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @property
    def raw_paths(self) -> list[str]:
        """The paths of ``RAW_TABLES``, in the same order."""
        return [self.path(table) for table in RAW_TABLES]

    @cached_property
    def claim_bytes(self) -> int:
        """The combined on-disk size of both claim tables, in bytes."""
        return sum(HadoopPath(self.spark, path).size() for path in self.raw_paths[:2])

    @cached_property
    def claims(self) -> DataFrame:
        """The union of inpatient and outpatient claims."""
        return union_claims(
            self.read("inpatient_claims"), self.read("outpatient_claims")
        )

    @cached_property
    def beneficiaries(self) -> DataFrame:
        return self.read("beneficiaries")

    @cached_property
    def listed(self) -> DataFrame:
        """Every provider in the providers table and its label, which may be null."""
        return get_provider_labels(self.read("providers"))

    @property
    def labelled(self) -> DataFrame:
        """The providers with a non-null label."""
        return self.listed.filter("label IS NOT NULL")

    @property
    def flagged(self) -> DataFrame:
        """The providers labelled as potentially fraudulent."""
        return self.listed.filter("label = 1").select("provider")

    @cached_property
    def dataset(self) -> Dataset:
        return Dataset(self.claims, self.beneficiaries, self.read("providers"))

    @cached_property
    def spread_dataset(self) -> Dataset:
        """A variant of ``dataset`` for jobs with expensive per-claim work and no claim shuffle.

        Claims that fit in a single row group are repartitioned across all cores. Larger tables
        keep their existing partitioning.
        """
        if self.claim_bytes > _ROW_GROUP_BYTES:
            return self.dataset
        num_partitions = self.spark.sparkContext.defaultParallelism
        return replace(
            self.dataset, claims=self.claims.repartition(num_partitions, "claimid")
        )
