"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import sys
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from claimrisk.dataset import union_claims
from claimrisk.operators.codes import watch_list
from claimrisk.sources.scratch import materialize
from claimrisk.sources.warehouse import Warehouse
from claimrisk.streaming import claims, landing, messages, results_sql, totals
from claimrisk.streaming.runner import StreamJob, read_table_stream
from tests import made_up
from tests.made_up import claim, make_message, write_rows
from tests.support import as_dict, assert_same_rows, run_sql


def _inject_failure_after_write(job: StreamJob) -> None:
    """Fail the next micro-batch after it writes its output but before the checkpoint commit."""

    def write_and_fail(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, on_batch=write_and_fail).catch_up()


def _read_feed_stream(source: Warehouse):
    return read_table_stream(source, "claim_feed", files_per_batch=1)


def _claims(source: Warehouse):
    tables = ("inpatient_claims", "outpatient_claims")
    return union_claims(
        *(read_table_stream(source, table, files_per_batch=1) for table in tables)
    )


JOBS = {
    "latest_claims": (
        lambda source, static, output: claims.latest_claims_job(
            _read_feed_stream(source), output
        ),
        results_sql.LATEST_CLAIMS_SQL,
    ),
    "weekly_volume": (
        lambda source, static, output: claims.weekly_volume_job(
            _read_feed_stream(source), output
        ),
        results_sql.WEEKLY_VOLUME_SQL,
    ),
    "duplicate_flags": (
        lambda source, static, output: claims.duplicate_flags_job(
            _claims(source), output
        ),
        results_sql.DUPLICATE_FLAGS_SQL,
    ),
    "provider_totals": (
        lambda source, static, output: totals.provider_totals_job(
            _read_feed_stream(source), output
        ),
        results_sql.PROVIDER_TOTALS_SQL,
    ),
    "enrichment": (
        lambda source, static, output: messages.enrichment_job(
            _read_feed_stream(source), static.beneficiaries, static.listed, output
        ),
        results_sql.ENRICHED_MESSAGES_SQL,
    ),
    "alerts": (
        lambda source, static, output: messages.alert_job(
            _read_feed_stream(source),
            materialize(watch_list(static.claims, static.labelled), "list"),
            output,
        ),
        results_sql.HIGH_RISK_ALERTS_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_failure_recovery(
    spark, awkward_tables, tmp_path, name
):
    make_job, sql = JOBS[name]
    rows = made_up.make_edge_case_tables()

    def stage_batch(part: int) -> StreamJob:
        for table in ("claim_feed", "inpatient_claims", "outpatient_claims"):
            write_rows(
                tmp_path / f"{table}.parquet/{part}.parquet",
                table,
                rows[table][part::3],
            )
        return make_job(
            Warehouse(spark, tmp_path),
            Warehouse(spark, awkward_tables),
            f"{tmp_path}/out",
        )

    stage_batch(0).catch_up()
    _inject_failure_after_write(stage_batch(1))
    assert_same_rows(stage_batch(2).catch_up(), run_sql(sql, awkward_tables))
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 3


def test_running_stream_compacts_changes_into_new_snapshot(
    spark, awkward_tables, tmp_path
):
    feed = made_up.make_edge_case_tables()["claim_feed"]
    for part in range(10):
        write_rows(
            tmp_path / f"claim_feed.parquet/{part}", "claim_feed", feed[part::10]
        )
    job = claims.latest_claims_job(
        _read_feed_stream(Warehouse(spark, tmp_path)), f"{tmp_path}/out"
    )
    query = job.start(every="10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (tmp_path / "out/claims/generation=8/version=9").exists()
    assert_same_rows(
        job.result(), run_sql(results_sql.LATEST_CLAIMS_SQL, awkward_tables)
    )


def test_earlier_claim_is_flagged_when_duplicates_arrive(spark, tmp_path):
    def ingest(part: str, **codes) -> dict:
        rows = [claim(claimid, diagnoses=[code]) for claimid, code in codes.items()]
        write_rows(
            tmp_path / f"outpatient_claims.parquet/{part}", "outpatient_claims", rows
        )
        flags_df = claims.stream_duplicate_flags(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return as_dict(flags_df, "claimid", "duplicate")

    write_rows(tmp_path / "inpatient_claims.parquet", "inpatient_claims", [])
    assert ingest("first", M="4019", N="311") == {"M": 0, "N": 0}
    assert ingest("second", A="4019", Z="4019") == {"A": 1, "M": 1, "N": 0, "Z": 1}


def test_correction_reassigns_claim_and_stale_correction_is_ignored(spark, tmp_path):
    def ingest(feed_id: int, day: int, provider: str, amount: float) -> list:
        payload = claim("C1", provider=provider, inscclaimamtreimbursed=amount)
        feed_rows = [make_message(feed_id, day, payload)]
        write_rows(tmp_path / f"claim_feed.parquet/{feed_id}", "claim_feed", feed_rows)
        return totals.stream_provider_totals(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()

    assert ingest(1, 10, "P1", 1e18) == [("P1", 1, 0, 1, 1, 1e18)]
    assert ingest(2, 20, "P2", 0.1) == [("P2", 1, 0, 1, 1, 0.1)]
    assert ingest(3, 15, "P1", 7.0) == [("P2", 1, 0, 1, 1, 0.1)]
    assert sorted(os.listdir(tmp_path / "out")) == ["checkpoint", "links", "providers"]


def test_landed_files_are_loaded_exactly_once_regardless_of_mtime(spark, tmp_path):
    def land_file(name: str, *lines: str) -> StreamJob:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines))
        return landing.landing_job(
            spark, {"inpatient": f"{tmp_path}/in"}, f"{tmp_path}/out"
        )

    # Synthetic records, two of which are intentionally malformed.
    job = land_file(
        "a.csv", "ClaimID,BeneID,Provider,InscClaimAmtReimbursed", "C1,B,P,5", "C2,,P,9"
    )
    job.catch_up()
    job = land_file("b.csv", "provider,beneid,claimid", "P,B,C3", "P,B,C3", "short")
    os.utime(tmp_path / "in/b.csv", (1e9, 1e9))
    _inject_failure_after_write(job)
    assert sorted(job.catch_up().drop("folder").collect()) == [
        ("a.csv", 2, 1, 1, 5.0),
        ("b.csv", 3, 1, 2, 0.0),
    ]
    loaded_df = spark.read.parquet(f"{tmp_path}/out/claims").select(
        "batch", "inpatient", "claimid"
    )
    assert sorted(loaded_df.collect()) == [(0, 1, "C1"), (1, 1, "C3"), (1, 1, "C3")]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    reasons = {"C2,,P,9": "missing_beneid", "short": "field_count"}
    assert as_dict(quarantine_df, "line_text", "reason") == reasons


def test_saved_watch_list_is_reused_after_labels_change(spark, tmp_path):
    stored_claims = [claim(f"C{index}", diagnoses=["X"]) for index in range(6)]
    for feed_id, label in enumerate(["Yes", "No"]):
        write_rows(
            tmp_path / "inpatient_claims.parquet", "inpatient_claims", stored_claims
        )
        write_rows(tmp_path / "outpatient_claims.parquet", "outpatient_claims", [])
        write_rows(
            tmp_path / "providers.parquet", "providers", made_up.listed(P1=label)
        )
        feed_rows = [make_message(feed_id, 0, stored_claims[0])]
        write_rows(tmp_path / f"claim_feed.parquet/{feed_id}", "claim_feed", feed_rows)
        alerts_df = messages.stream_high_risk_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert as_dict(alerts_df, "feed_id", "top_fraud_pct") == {0: 100, 1: 100}


def test_extreme_amounts_are_retracted_without_precision_loss(spark, tmp_path):
    def ingest(day: int, **amounts: float) -> float:
        feed_rows = [
            make_message(
                10 * day + index, day, claim(claimid, inscclaimamtreimbursed=amount)
            )
            for index, (claimid, amount) in enumerate(amounts.items())
        ]
        write_rows(tmp_path / f"claim_feed.parquet/{day}", "claim_feed", feed_rows)
        return totals.stream_provider_totals(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).first()[-1]

    assert ingest(1, A=1.7e308, B=1.7e308, C=1e300, D=4e-300) == pytest.approx(
        8.5e307, rel=1e-7
    )
    assert ingest(2, A=0.0, B=1e27, C=-1e27) == 1e-300
    assert ingest(3, A=sys.float_info.max) == pytest.approx(sys.float_info.max / 4)


def test_duplicate_flags_do_not_depend_on_timestamps(spark, awkward_tables, tmp_path):
    job = claims.duplicate_flags_job(
        _claims(Warehouse(spark, awkward_tables)), str(tmp_path)
    )
    assert (
        "timestamp"
        not in job.stream._jdf.queryExecution().analyzed().toString().lower()
    )


def test_claims_sharing_state_key_are_corrected_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "_STATE_GROUPS", 2)

    def ingest(day: int, provider: str, count: int) -> dict:
        bodies = (claim(f"C{index}", provider=provider) for index in range(count))
        rows = [
            make_message(feed_id, day, body)
            for feed_id, body in enumerate(bodies, 100 * day)
        ]
        write_rows(tmp_path / f"claim_feed.parquet/{day}", "claim_feed", rows)
        feed_df = read_table_stream(Warehouse(spark, str(tmp_path)), "claim_feed")
        job = totals.provider_totals_job(feed_df, f"{tmp_path}/out")
        query = job.start()
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
        return as_dict(job.result(), "provider", "claim_count")

    assert ingest(10, "P1", 30) == {"P1": 30}
    assert ingest(20, "P2", 10) == {"P1": 20, "P2": 10}
    assert ingest(15, "P3", 25) == {"P1": 5, "P2": 10, "P3": 15}
