"""Claim feed processing. Each message is a full-record upsert of a new or corrected claim."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.schema import CLAIM_COLUMNS, CLAIM_KEY

# Sort key for claim versions; the highest value is the latest.
VERSION_COLUMNS = ("received_at", "feed_id")


def parse_feed_claims(
    feed: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Parse messages as claims with ``inpatient``, ``feed_id``, ``received_at`` and ``columns``."""
    return feed.selectExpr(
        "int(is_inpatient) AS inpatient", "feed_id", "received_at", *columns
    )


def get_latest_versions(versions: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest version of each claim from a batch or streaming DataFrame.

    Handles duplicate and out-of-order input. Columns named in ``aggregations`` are aggregated over
    all of the claim's versions instead.
    """
    value_cols = [
        name for name in versions.columns if name not in (*CLAIM_KEY, *aggregations)
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*VERSION_COLUMNS)).alias("latest")
    return (
        versions.groupBy(*CLAIM_KEY)
        .agg(latest, *(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select("*", "latest.*")
        .select(*versions.columns)
    )


def compute_claim_deltas(applied: DataFrame, incoming: DataFrame) -> DataFrame:
    """Emit each incoming claim's latest version (``sign`` 1) and the one it replaces (``sign`` -1).

    ``applied`` holds the versions processed so far; unversioned rows are older than any message.
    A claim whose latest version has already been applied produces no delta.
    """
    existing = applied.withColumn("is_counted", F.lit(True))
    claim = F.struct(*incoming.columns)
    version = F.struct(*VERSION_COLUMNS)
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max_by(claim, F.when(F.col("is_counted"), version)).alias("replaced"),
            F.max_by(claim, version).alias("latest"),
        )
        .filter("NOT replaced.feed_id <=> latest.feed_id")
        .selectExpr("stack(2, replaced, -1, latest, 1) AS (claim, sign)")
        .filter("claim IS NOT NULL")
        .select("claim.*", "sign")
    )
