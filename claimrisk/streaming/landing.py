"""Incrementally ingest claim CSV files from their landing folders."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.concurrency import run_concurrently
from claimrisk.operators import ingest
from claimrisk.schema import INPATIENT_SCHEMA, REIMBURSED
from claimrisk.sources.delivery import (
    Delivery,
    is_unpacked,
    add_split_metadata,
    unpack,
    get_unpacked_folders,
)
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.literals import empty_table
from claimrisk.sources.scratch import short_lived_tables
from claimrisk.sources.sinks import resolve_output_folder
from claimrisk.sources.versioned import AppendOnlyTable
from claimrisk.sources.warehouse import Warehouse
from claimrisk.streaming.runner import (
    FILES_PER_BATCH,
    StreamJob,
    create_file_stream_reader,
)

_QUARANTINE_SCHEMA = (
    "folder string, file_name string, line_no bigint, line_text string, reason string"
)
_LEDGER_SCHEMA = (
    "folder string, file_name string, data_lines bigint, rejected_lines bigint,"
    " loaded_lines bigint, reimbursed double"
)


def _build_ledger_entries(records: DataFrame) -> DataFrame:
    return records.groupBy("folder", "file_name").agg(
        F.expr("count(*) AS data_lines"),
        F.expr("count(reason) AS rejected_lines"),
        F.expr("count_if(reason IS NULL) AS loaded_lines"),
        F.expr(
            f"coalesce(sum({REIMBURSED}) FILTER (WHERE reason IS NULL), 0) AS reimbursed"
        ),
    )


def landing_job(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Build a job that loads each file under the ``inpatient`` and ``outpatient`` paths once.

    Files must be delivered atomically. Valid lines are appended to ``claims`` and rejected lines
    to ``quarantine``. The job's result is a ``ledger`` with one row per file.
    """
    claims = AppendOnlyTable(
        spark, f"{output}/claims", f"inpatient int, {INPATIENT_SCHEMA.toDDL()}"
    )
    quarantine = AppendOnlyTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)
    ledger = AppendOnlyTable(spark, f"{output}/ledger", _LEDGER_SCHEMA)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as materialize:
            records = materialize(
                ingest.parse_claims(Delivery.from_text(batch_df, paths, materialize))
            )
            run_concurrently(
                spark,
                lambda: claims.append(
                    batch_id, ingest.get_accepted_records(records, claims.schema.names)
                ),
                lambda: quarantine.append(
                    batch_id, ingest.get_rejected_records(records)
                ),
                lambda: ledger.append(batch_id, _build_ledger_entries(records)),
            )

    def read_result() -> DataFrame:
        # The splits of a large file can arrive in different batches.
        totals = (F.sum(name).alias(name) for name in ledger.schema.names[2:])
        return ledger.read().groupBy("folder", "file_name").agg(*totals)

    reader = create_file_stream_reader(spark, files_per_batch)
    streams = (
        add_split_metadata(reader.text(path, recursiveFileLookup=True), folder)
        for folder, path in paths.items()
    )
    return StreamJob(reduce(DataFrame.union, streams), on_batch, output, read_result)


def stream_csv_claims_ingest(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Unpack the delivered claim files into ``landing`` and ingest them in micro-batches."""
    output = resolve_output_folder(spark, output, "landing")
    landing_dir = f"{output}/landing"
    if not is_unpacked(spark, landing_dir):
        unpack(
            Warehouse(spark, tables).read("delivery_lines"),
            landing_dir,
            ingest.CLAIM_FOLDERS,
        )
    paths = get_unpacked_folders(spark, landing_dir, ingest.CLAIM_FOLDERS)
    if not paths:
        return empty_table(spark, _LEDGER_SCHEMA)
    max_file_count = max(
        HadoopPath(spark, path).file_count() for path in paths.values()
    )
    files_per_batch = min(math.ceil(max_file_count / batches), FILES_PER_BATCH)
    return landing_job(spark, paths, output, files_per_batch).catch_up()
