"""Streaming claim tables backed by Spark's state store. Each batch updates only its own keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.dataset import union_claims
from claimrisk.functions import dates
from claimrisk.functions.slots import code_signature
from claimrisk.operators.feed import parse_feed_claims, get_latest_versions
from claimrisk.schema import CLAIM_KEY
from claimrisk.sources.sinks import resolve_output_folder
from claimrisk.sources.versioned import KeyedTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.streaming.runner import StreamJob, read_table_stream


def _build_upsert_job(
    changes: DataFrame, key_columns: Sequence[str], output: str, table_name: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's changes into ``<output>/<table_name>``."""
    target = KeyedTable(
        changes.sparkSession, f"{output}/{table_name}", changes.schema, key_columns
    )
    return StreamJob(
        changes,
        lambda batch_df, batch_id: target.commit(batch_id, batch_df),
        output,
        target.read,
    )


def latest_claims_job(feed: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts the latest version of each claim in the feed into ``claims``."""
    return _build_upsert_job(
        get_latest_versions(parse_feed_claims(feed)), CLAIM_KEY, output, "claims"
    )


def weekly_volume_job(feed: DataFrame, output: str) -> StreamJob:
    """Build a job that aggregates the feed by provider and service week into ``weeks``.

    Each row holds the distinct message count, distinct claim count and maximum delay in days.
    """
    group_columns = ["provider", "week_start"]
    messages = feed.filter("claimstartdt IS NOT NULL").select(
        *("feed_id", "is_inpatient", "claimid", "provider"),
        dates.week_start("claimstartdt").alias("week_start"),
        F.datediff(dates.utc_date("received_at"), "claimstartdt").alias("delay"),
    )
    # Streaming does not support distinct counts, so deduplicate first and then count.
    deduplicated = messages.selectExpr(
        *group_columns,
        "delay",
        "stack(2, feed_id, NULL, NULL, NULL, is_inpatient, claimid)"
        " AS (feed_id, is_inpatient, claimid)",
    ).dropDuplicates([*group_columns, "feed_id", "is_inpatient", "claimid"])
    volumes = deduplicated.groupBy(*group_columns).agg(
        F.count("feed_id").alias("messages"),
        F.count("claimid").alias("claims"),
        F.max("delay").alias("max_delay_days"),
    )
    return _build_upsert_job(volumes, group_columns, output, "weeks")


def duplicate_flags_job(claims: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains each claim's duplicate flag in ``flags`` as new claims arrive.

    Only the first claim with a given signature can be unique, so the state stores that claim and
    a count. Every incoming claim is flagged unless the state shows it is the only one with its
    signature. The first claim is determined by batch order, not by timestamp.
    """
    columns = [*CLAIM_KEY, "provider"]
    schema = "inpatient int, claimid string, provider string, duplicate int"
    flags = KeyedTable(claims.sparkSession, f"{output}/flags", schema, CLAIM_KEY)
    signatures = claims.select(
        code_signature().alias("signature"), F.struct(*columns).alias("claim")
    )
    first_claims = signatures.dropDuplicates(["signature"]).withColumn(
        "copies", F.lit(0)
    )
    first_claim_flags = (
        first_claims.unionByName(
            signatures.selectExpr("signature", "1 AS copies"), allowMissingColumns=True
        )
        .groupBy("signature")
        .agg(F.min("claim").alias("claim"), F.sum("copies").alias("copies"))
        .selectExpr("claim.*", "int(copies > 1) AS duplicate")
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        flags.commit(
            batch_id,
            batch_df.groupBy(*columns).agg(F.min("duplicate").alias("duplicate")),
        )

    default_flags = claims.selectExpr(*columns, "1 AS duplicate")
    return StreamJob(
        first_claim_flags.union(default_flags), on_batch, output, flags.read
    )


def stream_latest_claims(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each claim's latest version, handling late, duplicate and out-of-order messages."""
    feed = read_table_stream(Warehouse(spark, tables), "claim_feed")
    return latest_claims_job(
        feed, resolve_output_folder(spark, output, "latest-claims")
    ).catch_up()


def stream_weekly_volume(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track claim volume per provider and service week, updating past weeks for late claims."""
    feed = read_table_stream(Warehouse(spark, tables), "claim_feed")
    return weekly_volume_job(
        feed, resolve_output_folder(spark, output, "weekly-volume")
    ).catch_up()


def stream_duplicate_flags(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flag duplicate inpatient and outpatient claims on arrival, including the first occurrence."""
    warehouse = Warehouse(spark, tables)
    claims = union_claims(
        read_table_stream(warehouse, "inpatient_claims"),
        read_table_stream(warehouse, "outpatient_claims"),
    )
    return duplicate_flags_job(
        claims, resolve_output_folder(spark, output, "duplicates")
    ).catch_up()
