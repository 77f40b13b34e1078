"""Market-basket analysis of claims: co-occurring diagnoses, patient conditions and physicians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.slots import distinct_codes
from claimrisk.operators import itemsets
from claimrisk.operators.codes import find_frequent_slot_values
from claimrisk.operators.features import count_claims_per_patient
from claimrisk.plans.codes import COMMON_PHYSICIAN_SHARE
from claimrisk.schema import CONDITIONS, DIAGNOSIS_CODE_COLUMNS, PHYSICIAN_ROLES
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import TOP_DIAGNOSES

# Conditions used as basket items by default: all except diabetes.
MINED_CONDITIONS = tuple(name for name in CONDITIONS if name != "chroniccond_diabetes")


def _mine_association_rules(
    baskets: DataFrame, min_support: float, min_confidence: float, output: str
) -> DataFrame:
    """Write the frequent itemsets to ``<output>/itemsets`` and return their association rules."""
    frequent_itemsets = itemsets.itemsets_in_one_pass(baskets, min_support)
    return itemsets.mine_association_rules(
        write_table(frequent_itemsets, f"{output}/itemsets"), min_confidence
    )


def _build_claim_baskets(claims: DataFrame, items: Column) -> DataFrame:
    return claims.select(
        "beneid", "provider", items.alias("items"), F.lit(1).alias("claims")
    )


def _build_diagnosis_baskets(spark: SparkSession, tables: str) -> DataFrame:
    return _build_claim_baskets(
        Warehouse(spark, tables).claims, distinct_codes(DIAGNOSIS_CODE_COLUMNS)
    )


def diagnosis_itemsets(
    spark: SparkSession, tables: str, min_support: float = 0.001
) -> DataFrame:
    """Mine frequent itemsets over all diagnosis codes, with one basket per claim."""
    frequent_itemsets = itemsets.itemsets_by_level(
        _build_diagnosis_baskets(spark, tables), min_support
    )
    return itemsets.build_itemset_report(frequent_itemsets)


def frequent_code_pairs(
    spark: SparkSession, tables: str, min_support: float = 0.001
) -> DataFrame:
    """Find pairs of diagnosis codes that frequently co-occur on a claim."""
    return itemsets.find_frequent_pairs(
        _build_diagnosis_baskets(spark, tables), min_support
    ).toDF("code_a", "code_b", "estimated_claims")


def diagnosis_rules(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Mine association rules among the top eight diagnoses."""
    dataset = Warehouse(spark, tables).dataset
    items = F.array_intersect(
        F.array(*DIAGNOSIS_CODE_COLUMNS), F.lit(list(TOP_DIAGNOSES))
    )
    output = resolve_output_folder(spark, output, "diagnosis-rules")
    baskets = dataset.usable(_build_claim_baskets(dataset.claims, items))
    return _mine_association_rules(baskets, min_support, min_confidence, output)


def condition_rules(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_support: float = 0.4,
    min_confidence: float = 0.5,
    conditions: tuple[str, ...] = MINED_CONDITIONS,
) -> DataFrame:
    """Mine association rules among patient conditions and the fraud label, weighted by claim."""
    warehouse = Warehouse(spark, tables)
    condition_items = F.array(*(F.when(F.col(name) == 1, name) for name in conditions))
    patients = warehouse.beneficiaries.select(
        "beneid", F.array_compact(condition_items).alias("conditions")
    )
    claim_counts = count_claims_per_patient(
        warehouse.claims, warehouse.labelled, patients
    )
    items = F.expr(
        "if(label = 1, array_append(conditions, 'potentialfraud'), conditions)"
    )
    output = resolve_output_folder(spark, output, "condition-rules")
    return _mine_association_rules(
        claim_counts.withColumn("items", items), min_support, min_confidence, output
    )


def physician_rules(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_support: float = 0.001,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Write frequent physicians to ``<output>/physicians`` and mine their association rules."""
    dataset = Warehouse(spark, tables).dataset
    teams = dataset.of_known_patients(dataset.claims).groupBy(
        "provider", *PHYSICIAN_ROLES
    )
    teams = dataset.of_listed_providers(teams.agg(F.count("*").alias("claims")))
    teams = materialize(teams, "teams")
    output = resolve_output_folder(spark, output, "physician-rules")
    frequent_physicians = find_frequent_slot_values(
        teams, {"physician": COMMON_PHYSICIAN_SHARE}
    )
    # Safe to collect: each of the three roles has fewer than 1 / share frequent physicians.
    physician_ids = [
        row.item
        for row in write_table(frequent_physicians, f"{output}/physicians").collect()
    ]
    role_columns = {
        role: F.when(F.col(role).isin(physician_ids), F.col(role))
        for role in PHYSICIAN_ROLES
    }
    baskets = teams.withColumns(role_columns).withColumn(
        "items", distinct_codes(PHYSICIAN_ROLES)
    )
    return _mine_association_rules(baskets, min_support, min_confidence, output)
