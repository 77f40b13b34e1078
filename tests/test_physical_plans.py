"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimrisk.dataset import Dataset, union_claims
from claimrisk.operators import (
    cleaning,
    duplicates,
    features,
    joins,
    network,
    ranking,
    tallies,
)
from claimrisk.plans import utilization
from claimrisk.schema import BENEFICIARIES_SCHEMA, INPATIENT_SCHEMA
from claimrisk.session import small_tasks
from claimrisk.sources.scratch import materialize
from claimrisk.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan, settings

# Simulate large inputs: disable automatic broadcast joins and lower the AQE size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture(scope="module")
def lopsided(spark) -> Dataset:
    """Build a skewed dataset where one provider, patient and signature each have a third of claims."""
    claims = spark.range(0, 90_000, 1, 8).selectExpr(
        "string(id) AS claimid",
        "string(if(id % 3 = 0, 0, id % 5000)) AS beneid",
        "string(if(id % 3 = 1, 0, id % 1999)) AS provider",
        "string(if(id % 3 = 2, 0, hash(id))) AS clmdiagnosiscode_1",
        "string(hash(id, 1)) AS attendingphysician",
        "double(hash(id)) AS inscclaimamtreimbursed",
    )
    claims = materialize(claims.to(INPATIENT_SCHEMA), "claims")
    patients = (
        spark.range(5000).selectExpr("string(id) AS beneid").to(BENEFICIARIES_SCHEMA)
    )
    providers = spark.range(1999).selectExpr(
        "string(id) AS provider", "'No' AS potentialfraud"
    )
    return Dataset(union_claims(claims, claims.limit(0)), patients, providers)


def _with_half_the_providers_unlisted(data: Dataset):
    listed_providers = data.providers.filter("int(provider) % 2 = 0")
    return joins.filter_matching_rows(
        data.claims, listed_providers, "provider", limit=0
    )


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (
            lambda data: duplicates.flag_duplicates(data.claims, broadcast_bytes=0),
            {"beneid"},
        ),
        (lambda data: network.attach_degrees(data.claims), {"provider"}),
        (cleaning.lossless_table, {"provider", "beneid"}),
        (features.features_from_raw, {"beneid"}),
        (_with_half_the_providers_unlisted, {"provider"}),
    ],
    ids=["duplicates", "degrees", "lossless", "features", "unlisted"],
)
def test_joins_on_hot_keys_use_skew_join(spark, lopsided, query, hot_keys):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(query(lopsided).selectExpr("max(xxhash64(*))"))
    assert hot_keys <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
    assert not re.search("Window|Cartesian|NestedLoop|FullOuter|Python|InArrow", plan)


def test_grouped_top_n_applies_limit_before_shuffle(lopsided):
    plan = get_executed_plan(
        ranking.top_rows(lopsided.claims, ["provider"], [F.desc("claimid")], 3)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_executed_plan(utilization.claims_by_calendar(spark, small_tables))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {"struct<claimstartdt:date>"}
    assert "PushedFilters: [IsNotNull(claimstartdt)]" in plan


def test_unused_features_are_pruned(spark, small_tables):
    features_df = features.features_from_raw(Warehouse(spark, small_tables).dataset)
    assert "clmdiagnosiscode" not in get_executed_plan(
        features_df.select("provider", "age")
    )


def test_large_global_top_n_applies_limit_per_partition(lopsided):
    plan = get_executed_plan(
        ranking.top_rows(lopsided.claims, [], [F.desc("claimid")], 2_000)
    )
    assert "TakeOrderedAndProject(limit=2000" in plan and "Exchange" not in plan


def test_feature_inputs_use_one_scan_per_table_and_one_patient_join(
    spark, small_tables
):
    dataset = Warehouse(spark, small_tables).dataset
    plan = get_executed_plan(
        features.build_feature_inputs(dataset.claims, dataset.beneficiaries)
    )
    assert plan.count("FileScan") == 3 and len(re.findall(r"Join \[beneid", plan)) == 1


def test_feature_patient_join_shuffles_only_ids_and_date(spark, small_tables):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            features.features_from_raw(Warehouse(spark, small_tables).dataset)
        )
    assert len(re.findall(r"SortMergeJoin\S* \[beneid#", plan)) == 1
    assert "ReadSchema: struct<beneid:string,provider:string,claimstartdt:date>" in plan
    assert not re.search(r"SortMergeJoin.*(LeftSemi|LeftAnti)", plan)


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        (2**20, "BroadcastHash.*LeftSemi"),
        (100, "BroadcastHash.*LeftAnti"),
        (0, "SortMergeJoin"),
    ],
)
def test_matching_rows_are_independent_of_join_strategy(spark, limit, join):
    df = spark.sql("SELECT explode(array('1', '1', '99', '100', 'x', NULL)) AS key")
    lookup_df = spark.range(101).selectExpr("string(nullif(id, 100)) AS key")
    with settings(spark, LARGE_SCALE_CONF):
        matched_df = joins.filter_matching_rows(df, lookup_df, "key", limit)
        assert re.search(join, get_executed_plan(matched_df))
        assert sorted(row.key for row in matched_df.collect()) == ["1", "1", "99"]


def test_full_claim_rows_are_shuffled_only_for_patient_join(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            cleaning.clean_claims(lopsided).selectExpr("max(xxhash64(*))")
        )
    assert re.findall(r"SortMergeJoin\S* \[(\w+)#", plan) == ["beneid"]
    assert "SortMergeJoin(skew=true)" in plan
    assert not re.search(r"hashpartitioning\((signature|provider)#", plan)


def test_signatures_over_broadcast_limit_are_joined_on_patient_key(spark, lopsided):
    # Besides the hot signature, 20,000 claims form duplicate pairs. Many belong to the hot patient key.
    is_paired = "claimid < 30000 AND int(claimid) % 3 < 2"
    diagnosis_code = F.expr(
        f"if({is_paired}, 'x' || int(claimid) div 3, clmdiagnosiscode_1)"
    )
    paired_dataset = replace(
        lopsided,
        claims=lopsided.claims.withColumn("clmdiagnosiscode_1", diagnosis_code),
    )
    with settings(spark, LARGE_SCALE_CONF):
        summary = cleaning.clean_claims(
            paired_dataset, broadcast_bytes=1_000
        ).selectExpr(
            "count_if(duplicate = int(claimid < 30000 OR int(claimid) % 3 = 2))",
            "count(*)",
            "max(xxhash64(*))",
        )
        plan = get_executed_plan(summary)
        assert summary.collect()[0][:2] == (90_000, 90_000)
    assert re.findall(r"SortMergeJoin\S* \[(\w+)#.*, (\w+)", plan) == [
        ("beneid", "Inner"),
        ("beneid", "LeftOuter"),
    ]
    assert not re.search(r"hashpartitioning\((signature|provider)#", plan)


def test_broadcast_and_shuffle_joins_flag_same_duplicates(spark, awkward_tables):
    claims = Warehouse(spark, awkward_tables).claims
    shuffle_result = duplicates.flag_duplicates(claims, broadcast_bytes=0)
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(duplicates.flag_duplicates(claims), shuffle_result)


def test_count_deltas_are_aggregated_before_pivoting_to_features(spark):
    sums = spark.sql("SELECT 'P1' AS provider, 900L AS claim_count")
    sums = sums.to(spark.createDataFrame([], tallies.SUMS_SCHEMA).schema)
    claims = spark.range(900).selectExpr(
        "'P1' provider",
        "string(id) beneid",
        "'D1' attendingphysician",
        "'a' signature",
        "1 sign",
    )
    tally_changes = tallies.compute_tally_changes(
        claims, spark.createDataFrame([], tallies.TALLIES_SCHEMA)
    )
    count_cols = (
        "claim_count",
        "duplicate",
        "patient_connections",
        "attphys_connections",
    )
    current_df = sums.selectExpr("provider", *(f"0L AS {name}" for name in count_cols))
    features_df = tallies.build_incremental_features(
        sums, current_df, tallies.compute_count_deltas(tally_changes), None
    )
    assert re.search(
        r"(?s)Union.*HashAggregate\(keys=\[owner#", get_executed_plan(features_df)
    )
    assert features_df.select(*count_cols).collect() == [(900, 900, 900, 1)]


def test_large_key_hash_join_prefilters_rows_and_avoids_sort(spark, lopsided):
    hashes = spark.range(0, 90_000, 9).selectExpr("xxhash64(string(id))")
    with settings(spark, LARGE_SCALE_CONF):
        count_df = joins.filter_by_key_hash(
            lopsided.claims, ["claimid"], hashes, False
        ).selectExpr("count(*)")
        plan = get_executed_plan(count_df)
        assert count_df.collect() == [(10_000,)]
    assert re.search(r"Exchange hashpartitioning.*\n.*BroadcastHashJoin", plan)
    assert "Sort" not in plan


def test_small_tasks_restores_config_and_respects_explicit_partition_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with small_tasks(session):
        assert session.conf.get(conf_key) == "16m"
    assert session.conf.get(conf_key, None) is None
    with settings(session, {conf_key: "1g"}), small_tasks(session):
        assert session.conf.get(conf_key) == "1g"
