"""Tests for merging feeds into stored claims and incrementally refreshing provider features."""

import pytest

from claimrisk.errors import InputError
from claimrisk.plans import updates, updates_sql
from claimrisk.plans.features_sql import PROVIDER_FEATURES_SQL
from claimrisk.sources.sinks import SUCCESS_MARKER
from claimrisk.sources.warehouse import Warehouse
from tests.made_up import claim, listed, make_message, patient, write_tables
from tests.support import as_dict, assert_same_rows, run_sql


def _simulate_incomplete_write(folder) -> None:
    (folder / SUCCESS_MARKER).unlink()
    (folder / "_temporary").mkdir()


def test_merge_is_idempotent_across_overlaps_failures_and_retries(
    spark, awkward_tables, tmp_path
):
    warehouse = Warehouse(spark, awkward_tables)
    store = updates.ClaimStore(spark, str(tmp_path))
    feed_df = warehouse.read("claim_feed")
    store.initialize(warehouse.claims)
    store.merge(feed_df.filter("feed_id >= 80"))
    snapshot = store.read().toArrow()

    store.merge(feed_df.filter("feed_id < 120"))
    _simulate_incomplete_write(tmp_path / "claims/generation=0/version=2")
    assert_same_rows(store.read(), snapshot)

    store.merge(feed_df.filter("feed_id < 120"))
    expected = run_sql(updates_sql.MERGED_CLAIMS_SQL, awkward_tables)
    assert_same_rows(store.read(), expected)
    assert_same_rows(
        updates.claims_feed_merge(spark, awkward_tables, str(tmp_path)), expected
    )


def test_refresh_updates_indirectly_affected_providers(spark, tmp_path):
    def make_claim(claimid: str, provider: str, code: str, deductible=None) -> dict:
        return claim(
            claimid, provider=provider, diagnoses=[code], deductibleamtpaid=deductible
        )

    tables = write_tables(
        tmp_path / "tables",
        inpatient_claims=[
            make_claim("C1", "emptied", "a", 100.0),
            make_claim("C2", "imputed", "b"),
        ],
        outpatient_claims=[
            make_claim("C3", "twinned", "c"),
            make_claim("C4", "untouched", "d"),
        ],
        beneficiaries=[patient("B1")],
        providers=listed(
            emptied=None, imputed=None, twinned=None, untouched=None, new=None
        ),
        claim_feed=[
            make_message(1, 0, make_claim("C1", "new", "c", 200.0), inpatient=True)
        ],
    )
    generation_dir = tmp_path / "out/generation=0"
    updates.provider_features_refresh(spark, tables, f"{tmp_path}/out")
    _simulate_incomplete_write(generation_dir / "version=1")
    for _ in range(2):
        refreshed_df = updates.provider_features_refresh(
            spark, tables, f"{tmp_path}/out"
        )
        assert_same_rows(
            refreshed_df, run_sql(updates_sql.REFRESHED_FEATURES_SQL, tables)
        )

    assert as_dict(refreshed_df, "provider", "deductibleamtpaid")["imputed"] == 200
    written = as_dict(
        spark.read.parquet(f"{generation_dir}/version=1"), "provider", "duplicate"
    )
    assert written == {"emptied": None, "imputed": 0, "twinned": 1, "new": 1}
    assert spark.read.parquet(f"{generation_dir}/version=2").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_overlapping_out_of_order_feeds_match_full_rebuild(
    spark, awkward_tables, tmp_path, broadcast_bytes
):
    warehouse = Warehouse(spark, awkward_tables)
    store = updates.FeatureStore(spark, str(tmp_path), broadcast_bytes)
    with pytest.raises(InputError, match="initialized"):
        store.refresh(warehouse.dataset, warehouse.read("claim_feed"))
    store.initialize(warehouse.dataset)
    assert_same_rows(store.read(), run_sql(PROVIDER_FEATURES_SQL, awkward_tables))
    for predicate in ("feed_id % 3 = 0", "feed_id >= 80", "feed_id < 120"):
        store.refresh(warehouse.dataset, warehouse.read("claim_feed").filter(predicate))
    assert_same_rows(
        store.read(), run_sql(updates_sql.REFRESHED_FEATURES_SQL, awkward_tables)
    )


def test_correction_clears_duplicate_flag_and_retracts_large_amount_exactly(
    spark, tmp_path
):
    def make_claim(
        claimid: str, provider: str, code: str, amount: float, **columns
    ) -> dict:
        return claim(
            claimid, "B1", provider, [code], inscclaimamtreimbursed=amount, **columns
        )

    stored_claims = [make_claim("C1", "P1", "a", 1e300, attendingphysician="D1")]
    stored_claims += [
        make_claim("C2", "P1", "b", 3e-9),
        make_claim("C3", "P2", "a", 0.1),
    ]
    tables = write_tables(
        tmp_path,
        outpatient_claims=stored_claims,
        beneficiaries=[patient("B1")],
        providers=listed(P1=None, P2=None),
        claim_feed=[make_message(1, 0, make_claim("C1", "P1", "c", 0.0))],
    )
    df = updates.provider_features_refresh(spark, tables).orderBy("provider")
    actual = df.select(
        "duplicate", "attphys_connections", "inscclaimamtreimbursed"
    ).collect()
    assert actual == [(0, 1, 1.5e-9), (0, 1, 0.1)]


def test_small_feed_has_bounded_write_amplification(spark, medium_tables, tmp_path):
    warehouse = Warehouse(spark, medium_tables)
    store = updates.FeatureStore(spark, str(tmp_path))
    store.initialize(warehouse.dataset)
    store.refresh(
        warehouse.dataset, warehouse.read("claim_feed").orderBy("feed_id").limit(3)
    )
    row_limits = {
        "moves/batch": 6,
        "sums/batch": 6,
        "tallies/batch": 18,
        "generation=0/version": 12,
    }
    for folder, max_rows in row_limits.items():
        assert 0 < spark.read.parquet(f"{tmp_path}/{folder}=1").count() <= max_rows
