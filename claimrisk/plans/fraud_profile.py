"""Profiling jobs that compare flagged and unflagged providers and their claims."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.dataset import Dataset
from claimrisk.functions.ratios import percent
from claimrisk.functions.recode import fill_null_zero
from claimrisk.operators import profiling
from claimrisk.operators.duplicates import find_duplicate_groups
from claimrisk.operators.features import (
    count_claims_per_patient,
    features_from_raw,
    with_duplicate_counts,
)
from claimrisk.operators.metrics import CASE_COST, CLAIM_COST
from claimrisk.operators.ranking import quantile, compute_value_positions, with_rank
from claimrisk.schema import CLAIM_COLUMNS, DEDUCTIBLE, REIMBURSED
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import FEATURES

_DIMENSIONS = ("inpatient", "state", "county", "race")
# Bounds the relative rank error of percentile_approx at 1/10,000.
_QUANTILE_ACCURACY = 10_000


def _build_labelled_features(warehouse: Warehouse) -> DataFrame:
    return features_from_raw(warehouse.dataset).join(warehouse.labelled, "provider")


def class_balance_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute class imbalance and balanced class weights at provider and claim grain."""
    warehouse = Warehouse(spark, tables)
    claim_counts = (
        warehouse.claims.groupBy("provider")
        .count()
        .join(warehouse.labelled, "provider")
    )
    by_provider = profiling.compute_class_balance(warehouse.labelled).selectExpr(
        "'provider' AS grain", "*"
    )
    by_claim = profiling.compute_class_balance(claim_counts, F.col("count")).selectExpr(
        "'claim' AS grain", "*"
    )
    return by_provider.union(by_claim)


def segment_fraud_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute flagged providers' share of claims by care setting, state, county and race."""
    warehouse = Warehouse(spark, tables)
    segment_counts = (
        count_claims_per_patient(
            warehouse.claims, warehouse.labelled, warehouse.beneficiaries
        )
        .unpivot(["label", "claims"], list(_DIMENSIONS), "dimension", "segment")
        .filter("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("claims").alias("claims"),
            F.expr("sum(claims * label) AS flagged_claims"),
        )
    )
    unflagged_count = F.expr("claims - flagged_claims")
    counts_with_totals = profiling.with_group_totals(
        materialize(segment_counts, "segments"),
        ["dimension"],
        flagged=F.sum("flagged_claims"),
        unflagged=F.sum(unflagged_count),
    )
    return counts_with_totals.select(
        *segment_counts.columns,
        percent("flagged_claims", "claims").alias("flagged_pct"),
        percent("flagged_claims", "flagged").alias("pct_of_flagged"),
        percent(unflagged_count, "unflagged").alias("pct_of_unflagged"),
    )


def flagged_provider_claims(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a case file of all flagged providers' claims, numbered per provider by start date."""
    warehouse = Warehouse(spark, tables)
    claims = warehouse.claims.join(warehouse.flagged, "provider", "left_semi")
    order_by = [F.asc_nulls_last("claimstartdt"), "claimid", "inpatient"]
    ranked_claims = with_rank(claims, ["provider"], order_by, "claim_no")
    case_file = ranked_claims.select("inpatient", *CLAIM_COLUMNS, "claim_no")
    return write_table(case_file, resolve_output_folder(spark, output, "case-file"))


def feature_class_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's mean value and mean z-score for flagged and unflagged providers."""
    return profiling.compute_class_means(
        _build_labelled_features(Warehouse(spark, tables)), FEATURES
    )


def provider_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact box plot statistics of provider mean reimbursement and deductible by label."""
    features = _build_labelled_features(Warehouse(spark, tables))
    feature_values = profiling.melt(features, ["label"], [REIMBURSED, DEDUCTIBLE])
    box_stats = profiling.compute_box_stats(
        feature_values, ["feature", "label"], "value"
    )
    return box_stats.withColumnRenamed("count", "provider_count")


def feature_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations between provider features to detect collinearity."""
    features = features_from_raw(Warehouse(spark, tables).dataset)
    return profiling.compute_correlations(features, FEATURES).withColumnRenamed(
        "count", "provider_count"
    )


def flagged_volume_break_even(
    spark: SparkSession,
    tables: str,
    claim_cost: int = CLAIM_COST,
    case_cost: int = CASE_COST,
) -> DataFrame:
    """Summarize flagged providers' claim volumes and count those above investigation break-even."""
    warehouse = Warehouse(spark, tables)
    claims = warehouse.claims.join(warehouse.flagged, "provider", "left_semi")
    claim_counts = (
        warehouse.dataset.of_known_patients(claims)
        .groupBy("provider")
        .agg(F.count("*").alias("volume"))
    )
    break_even = math.ceil(case_cost / claim_cost)
    median = quantile("volume", 0.5)
    return compute_value_positions(claim_counts, [], "volume").agg(
        fill_null_zero(F.sum("frequency")).alias("flagged_providers"),
        F.min("volume").alias("min_claims"),
        F.max("volume").alias("max_claims"),
        F.expr("sum(volume * frequency) / sum(frequency) AS mean_claims"),
        median.alias("median_claims"),
        F.lit(break_even).cast("bigint").alias("break_even_claims"),
        fill_null_zero(F.expr(f"sum(if(volume > {break_even}, frequency, 0))")).alias(
            "providers_above"
        ),
        (median * claim_cost).alias("median_loss"),
    )


def approx_claim_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate reimbursement quartiles by care setting and label using mergeable sketches."""
    warehouse = Warehouse(spark, tables)
    quartiles = F.percentile_approx(REIMBURSED, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        warehouse.claims.filter(f"{REIMBURSED} IS NOT NULL")
        .join(warehouse.labelled, "provider")
        .groupBy("inpatient", "label")
        .agg(
            F.count("*").alias("claims"),
            F.min(REIMBURSED).alias("min_amount"),
            *(quartiles[index].alias(f"q{index + 1}") for index in range(3)),
            F.max(REIMBURSED).alias("max_amount"),
        )
    )


def duplicates_by_provider(spark: SparkSession, tables: str) -> DataFrame:
    """Report the duplicate claim count, rate and label of every billing or listed provider."""
    warehouse = Warehouse(spark, tables)
    dataset = Dataset(warehouse.claims, warehouse.beneficiaries)
    claims = dataset.usable(dataset.claims)
    claim_counts = claims.groupBy("provider").agg(F.count("*").alias("claim_count"))
    return (
        with_duplicate_counts(claim_counts, dataset)
        .join(warehouse.listed, "provider", "full")
        .select(
            "provider",
            "label",
            fill_null_zero("claim_count").alias("claims"),
            fill_null_zero("duplicate").alias("duplicate_claims"),
            percent("duplicate", "claim_count").alias("duplicate_pct"),
        )
    )


def duplicate_claim_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Report claim, provider and patient counts and reimbursement per duplicate code signature."""
    return find_duplicate_groups(Warehouse(spark, tables).claims)
