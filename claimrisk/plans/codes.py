"""Code frequencies, per-code fraud rates and the features derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import codes
from claimrisk.operators.learned_codes import MAX_ITEMS, LearnedCodes
from claimrisk.operators.profiling import compute_value_shares
from claimrisk.schema import (
    ADMIT_CODE,
    CLAIM_KEY,
    DIAGNOSIS_CODE_COLUMNS,
    GROUP_CODE,
    PROCEDURE_CODE_COLUMNS,
    REIMBURSED,
)
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.warehouse import Warehouse

# A value gets its own indicator column when its share of all claims exceeds these thresholds.
COMMON_DIAGNOSIS_SHARE = 0.01
COMMON_PHYSICIAN_SHARE = 0.002

# ICD-9 families: hypertension, aftercare, uncomplicated diabetes, and puncture of a vessel.
WATCHED_FRAGMENTS = ("401", "v58", "250.0", "38.9")
CODE_COLUMNS = (
    *DIAGNOSIS_CODE_COLUMNS,
    *PROCEDURE_CODE_COLUMNS,
    ADMIT_CODE,
    GROUP_CODE,
)


def frequent_group_and_admit_codes(
    spark: SparkSession, tables: str, group_pct: float = 0.3, admit_pct: float = 0.25
) -> DataFrame:
    """Find diagnosis group codes and admission codes frequent enough to use as features."""
    claims = Warehouse(spark, tables).claims
    group_shares = compute_value_shares(
        claims.filter("inpatient = 1"), GROUP_CODE, group_pct
    )
    admit_shares = compute_value_shares(claims, ADMIT_CODE, admit_pct)
    combined = group_shares.selectExpr("'group'", "*").union(
        admit_shares.selectExpr("'admit'", "*")
    )
    return combined.toDF("kind", "code", "claims", "pct")


def frequent_slot_values(
    spark: SparkSession,
    tables: str,
    diagnosis_share: float = COMMON_DIAGNOSIS_SHARE,
    physician_share: float = COMMON_PHYSICIAN_SHARE,
) -> DataFrame:
    """Find diagnoses and physicians frequent enough in any one slot to get an indicator column."""
    thresholds = {"diagnosis": diagnosis_share, "physician": physician_share}
    claims = Warehouse(spark, tables).claims.selectExpr("*", "1 AS claims")
    return codes.find_frequent_slot_values(claims, thresholds)


def top_codes(spark: SparkSession, tables: str) -> DataFrame:
    """List the top 20 diagnosis, top 20 procedure and top 6 admission codes by frequency."""
    limits = {"diagnosis": 20, "procedure": 20, "admit": 6}
    return codes.get_top_codes(Warehouse(spark, tables).claims, limits)


def code_fraud_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each diagnosis and procedure code's share of occurrences from flagged providers."""
    warehouse = Warehouse(spark, tables)
    return codes.compute_fraud_rates(warehouse.claims, warehouse.labelled)


def high_risk_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Build a watch list of diagnoses billed mostly by flagged providers."""
    warehouse = Warehouse(spark, tables)
    return codes.watch_list(warehouse.claims, warehouse.labelled)


def claim_code_risk_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Target-encode each claim's diagnoses with their fraud rates among labelled providers."""
    warehouse = Warehouse(spark, tables)
    claims = warehouse.claims.select(*CLAIM_KEY, "provider", *DIAGNOSIS_CODE_COLUMNS)
    rates = codes.compute_fraud_rates(claims, warehouse.labelled, ["diagnosis"])
    return codes.encode_code_risk(claims, rates).drop(*DIAGNOSIS_CODE_COLUMNS)


def provider_code_risk_leave_out(spark: SparkSession, tables: str) -> DataFrame:
    """Build features from leave-one-provider-out code fraud rates to avoid target leakage."""
    warehouse = Warehouse(spark, tables)
    return codes.compute_leave_one_out_risk(warehouse.claims, warehouse.labelled)


def claim_code_search(
    spark: SparkSession,
    tables: str,
    fragments: Sequence[str] = WATCHED_FRAGMENTS,
    columns: Sequence[str] = CODE_COLUMNS,
) -> DataFrame:
    """Find claims with a code containing any of ``fragments``, ignoring dots, spaces and case."""
    warehouse = Warehouse(spark, tables)
    matches = codes.search_codes(warehouse.claims, fragments, columns)
    return matches.join(warehouse.listed, "provider", "left").select(
        *("fragment", *CLAIM_KEY, "code_column", "code", "plain_code"),
        *("beneid", "provider", "label", "claimstartdt", REIMBURSED),
    )


def learned_code_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    diagnosis_share: float = COMMON_DIAGNOSIS_SHARE,
    physician_share: float = COMMON_PHYSICIAN_SHARE,
    saved_list: str | None = None,
    max_items: int = MAX_ITEMS,
) -> DataFrame:
    """Fit a vocabulary of frequent diagnoses and physicians; count claims per provider and item.

    Writes the ``learned`` vocabulary, ``claims`` with an indicator per item and ``providers`` with
    a column per item. Set ``saved_list`` to the path of an earlier run's ``learned`` table to skip
    fitting. A vocabulary larger than ``max_items`` is rejected.
    """
    warehouse = Warehouse(spark, tables)
    output = resolve_output_folder(spark, output, "learned-codes")
    if saved_list:
        items = spark.read.parquet(saved_list)
    else:
        items = frequent_slot_values(spark, tables, diagnosis_share, physician_share)
    vocabulary = LearnedCodes.of(write_table(items, f"{output}/learned"), max_items)
    valid_claims = warehouse.dataset.usable(warehouse.claims)
    claims = write_table(vocabulary.flag(valid_claims), f"{output}/claims")
    providers = vocabulary.totals(claims).join(warehouse.listed, "provider")
    return vocabulary.per_item(
        write_table(providers, f"{output}/providers"), "claim_count", "label"
    )
