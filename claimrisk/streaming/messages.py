"""Per-message processing of the claim feed: validation, enrichment and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions import dates
from claimrisk.functions.recode import chronic_count
from claimrisk.functions.slots import count_non_null
from claimrisk.operators.codes import watch_list, find_watch_list_hits
from claimrisk.schema import DIAGNOSIS_CODE_COLUMNS, PROCEDURE_CODE_COLUMNS
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.scratch import short_lived_tables
from claimrisk.sources.sinks import SUCCESS_MARKER, resolve_output_folder, write_table
from claimrisk.sources.versioned import AppendOnlyTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.streaming.runner import StreamJob, read_table_stream

_ENRICHED_SCHEMA = (
    "feed_id bigint, claimid string, beneid string, provider string, status string, label int,"
    " claim_days int, diagnosis_count int, procedure_count int, age int, num_chronic int"
)
_ALERTS_SCHEMA = (
    "feed_id bigint, claimid string, provider string, risky_codes int, top_code string,"
    " top_fraud_pct double"
)


def enrichment_job(
    feed: DataFrame, beneficiaries: DataFrame, listed_providers: DataFrame, output: str
) -> StreamJob:
    """Build a job that deduplicates, validates and enriches feed messages.

    Valid messages are appended to ``accepted``, and the rest to ``quarantine`` with the reason.
    """
    spark = feed.sparkSession
    accepted = AppendOnlyTable(spark, f"{output}/accepted", _ENRICHED_SCHEMA)
    quarantine = AppendOnlyTable(spark, f"{output}/quarantine", _ENRICHED_SCHEMA)
    patients = beneficiaries.select(
        "beneid", "dob", chronic_count().alias("num_chronic")
    )
    providers = listed_providers.selectExpr("provider", "label", "true AS listed")
    messages = feed.select(
        *("feed_id", "claimid", "beneid", "provider", "claimstartdt"),
        dates.claim_days().alias("claim_days"),
        count_non_null(DIAGNOSIS_CODE_COLUMNS).alias("diagnosis_count"),
        count_non_null(PROCEDURE_CODE_COLUMNS).alias("procedure_count"),
    )
    status = F.expr("""CASE WHEN num_chronic IS NULL THEN 'unknown_patient'
                WHEN listed IS NULL THEN 'unknown_provider'
                ELSE 'accepted' END""")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as materialize:
            joined = materialize(batch_df).join(patients, "beneid", "left")
            joined = joined.join(providers, "provider", "left")
            enriched = materialize(
                joined.withColumns({"status": status, "age": dates.age_at_claim()})
            )
            accepted.append(batch_id, enriched.filter("status = 'accepted'"))
            quarantine.append(batch_id, enriched.filter("status != 'accepted'"))

    def read_result() -> DataFrame:
        return accepted.read().union(quarantine.read())

    return StreamJob(
        messages.dropDuplicates(["feed_id"]), on_batch, output, read_result
    )


def alert_job(feed: DataFrame, high_risk_codes: DataFrame, output: str) -> StreamJob:
    """Build a job that appends one row to ``alerts`` per message with a high-risk diagnosis."""
    spark = feed.sparkSession
    alerts = AppendOnlyTable(spark, f"{output}/alerts", _ALERTS_SCHEMA)
    key_columns = ["feed_id", "claimid", "provider"]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as materialize:
            alerts.append(
                batch_id,
                find_watch_list_hits(
                    materialize(batch_df), high_risk_codes, key_columns
                ),
            )

    messages = feed.select(*key_columns, *DIAGNOSIS_CODE_COLUMNS).dropDuplicates(
        ["feed_id"]
    )
    return StreamJob(messages, on_batch, output, alerts.read)


def stream_claim_enrichment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each incoming message against the patient and provider tables, and enrich it."""
    warehouse = Warehouse(spark, tables)
    feed = read_table_stream(warehouse, "claim_feed")
    output = resolve_output_folder(spark, output, "enrichment")
    return enrichment_job(
        feed, warehouse.beneficiaries, warehouse.listed, output
    ).catch_up()


def stream_high_risk_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming claim with a diagnosis typical of flagged providers.

    The ``watch_list`` is saved on the first run and reused, so alerts are consistent on restart.
    """
    warehouse = Warehouse(spark, tables)
    output = resolve_output_folder(spark, output, "alerts")
    watch_list_path = f"{output}/watch_list"
    if HadoopPath(spark, watch_list_path).holds(SUCCESS_MARKER):
        high_risk_codes = spark.read.parquet(watch_list_path)
    else:
        high_risk_codes = write_table(
            watch_list(warehouse.claims, warehouse.labelled), watch_list_path
        )
    return alert_job(
        read_table_stream(warehouse, "claim_feed"), high_risk_codes, output
    ).catch_up()
