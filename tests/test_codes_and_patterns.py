"""Tests for code fraud rates, frequent itemsets and quantile sketches beyond the SQL comparison."""

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from claimrisk.functions.slots import distinct_codes
from claimrisk.operators import codes, itemsets
from claimrisk.plans import fraud_profile, patterns
from claimrisk.schema import DIAGNOSIS_CODE_COLUMNS, REIMBURSED
from claimrisk.sources.warehouse import Warehouse
from tests.support import as_dict, assert_same_rows, get_executed_plan, settings


def test_risk_encoding_matches_with_and_without_broadcast(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    rates_df = codes.compute_fraud_rates(
        warehouse.claims.where("inpatient = 1"), warehouse.labelled
    )
    outpatient_df = warehouse.claims.where("inpatient = 0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_join_df = codes.encode_code_risk(
            outpatient_df, rates_df, broadcast_bytes=100
        )
        assert "Broadcast" not in get_executed_plan(shuffle_join_df)
        assert_same_rows(
            shuffle_join_df, codes.encode_code_risk(outpatient_df, rates_df)
        )


def test_leave_one_out_risk_ignores_own_label(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    flipped_label = F.expr("if(provider = 'P0', 1 - label, label)")
    flipped_df = warehouse.labelled.withColumn("label", flipped_label)
    before, after = (
        as_dict(
            codes.compute_leave_one_out_risk(warehouse.claims, labels_df),
            "provider",
            "mean_risk",
        )
        for labels_df in (warehouse.labelled, flipped_df)
    )
    assert after["P0"] == pytest.approx(before["P0"]) and after["P1"] != pytest.approx(
        before["P1"]
    )


@pytest.mark.parametrize(
    "mine", [itemsets.itemsets_by_level, itemsets.itemsets_in_one_pass]
)
def test_itemset_miners_match_fp_growth(spark, awkward_tables, mine):
    baskets_df = Warehouse(spark, awkward_tables).claims.select(
        distinct_codes(DIAGNOSIS_CODE_COLUMNS).alias("items"), F.lit(1).alias("claims")
    )
    expected = FPGrowth(minSupport=0.005).fit(baskets_df).freqItemsets.collect()
    actual = {
        tuple(row["items"]): row.claims for row in mine(baskets_df, 0.005).collect()
    }
    assert actual == {tuple(sorted(row["items"])): row.freq for row in expected}
    assert max(map(len, actual)) >= 3


def test_rules_have_multi_item_sides_and_null_conviction_at_full_confidence(spark):
    rows = [(["c", "a", "b"], 2), (["b", "c"], 1), ([], 1)]
    baskets_df = spark.createDataFrame(rows, ["items", "claims"])
    rules = itemsets.mine_association_rules(
        itemsets.itemsets_in_one_pass(baskets_df, 0.5), 0.6
    ).collect()
    metrics = {row[:2]: row[2:] for row in rules}
    assert len(metrics) == 12
    assert metrics["a", "b|c"] == pytest.approx(
        (2, 0.5, 0.75, 0.5, 1, 4 / 3, 0.125, None)
    )
    assert metrics["b|c", "a"] == pytest.approx(
        (2, 0.75, 0.5, 0.5, 2 / 3, 4 / 3, 0.125, 1.5)
    )


def test_physician_rules_job_writes_itemsets_and_physicians(
    spark, small_tables, tmp_path
):
    rules = patterns.physician_rules(spark, small_tables, str(tmp_path)).collect()
    frequent_physicians = {
        row.item for row in spark.read.parquet(f"{tmp_path}/physicians").collect()
    }
    report_df = itemsets.build_itemset_report(
        spark.read.parquet(f"{tmp_path}/itemsets")
    )
    supports = as_dict(report_df, "itemset", "support")
    assert rules and all(
        supports[rule.antecedent] == rule.antecedent_support for rule in rules
    )
    assert {
        name for itemset in supports for name in itemset.split("|")
    } == frequent_physicians


def test_approx_quartiles_are_within_rank_error_bound(spark, large_tables):
    warehouse = Warehouse(spark, large_tables)
    claims_df = warehouse.claims.join(warehouse.labelled, "provider")
    groups = (
        claims_df.select("inpatient", "label", REIMBURSED)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    groups = groups.groupby(["inpatient", "label"])[REIMBURSED]
    actual = fraud_profile.approx_claim_quartiles(spark, large_tables).collect()
    assert len(actual) == 4
    for row in actual:
        amounts = np.sort(groups.get_group((row.inpatient, row.label)))
        assert (row.claims, row.min_amount, row.max_amount) == (
            len(amounts),
            *amounts[[0, -1]],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            rank_errors = np.abs(
                np.flatnonzero(amounts == estimate) + 1 - quantile * len(amounts)
            )
            assert rank_errors.min() <= 0.001 * len(amounts) + 1
