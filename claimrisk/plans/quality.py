"""Data-quality reports on the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import profiling
from claimrisk.schema import (
    ADMIT_CODE,
    CATEGORY_COLUMNS,
    GROUP_CODE,
    OUTPATIENT_SCHEMA,
    REIMBURSED,
)
from claimrisk.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report each column's data type and null count, per table and for all claims combined."""
    warehouse = Warehouse(spark, tables)
    inpatient, outpatient = (
        profiling.count_nulls(
            warehouse.claims.filter(f"inpatient = {inpatient_flag}").drop("inpatient")
        )
        for inpatient_flag in (1, 0)
    )
    combined = (
        inpatient.union(outpatient)
        .groupBy("column_name", "data_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )
    profiles = {
        "inpatient_claims": inpatient,
        "outpatient_claims": outpatient.filter(
            F.col("column_name").isin(OUTPATIENT_SCHEMA.names)
        ),
        "all_claims": combined,
        "beneficiaries": profiling.count_nulls(warehouse.beneficiaries),
        "providers": profiling.count_nulls(warehouse.read("providers")),
    }
    tagged_profiles = (
        counts.selectExpr(f"'{table}' AS table_name", "*")
        for table, counts in profiles.items()
    )
    return reduce(DataFrame.union, tagged_profiles).selectExpr(
        "*", "try_divide(100 * null_count, row_count) AS null_pct"
    )


def distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact distinct counts of each table's ID and code columns, and flag unique keys."""
    warehouse = Warehouse(spark, tables)
    claim_columns = ["claimid", "beneid", "provider", "attendingphysician", ADMIT_CODE]
    claim_filters = {
        "inpatient_claims": F.expr("inpatient = 1"),
        "outpatient_claims": F.expr("inpatient = 0"),
        "all_claims": F.lit(True),
    }
    column_by_table = {
        "inpatient_claims": GROUP_CODE,
        "beneficiaries": "beneid",
        "providers": "provider",
    }
    return reduce(
        DataFrame.union,
        (
            profiling.count_distinct_values(
                warehouse.read(table), [column], {table: F.lit(True)}
            )
            for table, column in column_by_table.items()
        ),
        profiling.count_distinct_values(warehouse.claims, claim_columns, claim_filters),
    )


def category_values(spark: SparkSession, tables: str) -> DataFrame:
    """Count values of categorical patient columns and the label, to catch unexpected spellings."""
    warehouse = Warehouse(spark, tables)
    counts = (
        profiling.value_counts(warehouse.read(table), columns).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, columns in CATEGORY_COLUMNS.items()
    )
    return reduce(DataFrame.union, counts)


def join_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report patient and provider join coverage by ID count, claim count and reimbursed amount."""
    warehouse = Warehouse(spark, tables)
    claims = warehouse.claims
    patient_coverage = profiling.compute_join_coverage(
        claims, warehouse.beneficiaries, "beneid", REIMBURSED
    )
    provider_coverage = profiling.compute_join_coverage(
        claims, warehouse.listed, "provider", REIMBURSED
    )
    return patient_coverage.union(provider_coverage).withColumnsRenamed(
        {"uses": "claims", "amount": "reimbursed"}
    )
