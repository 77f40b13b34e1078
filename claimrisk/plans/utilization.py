"""Utilization reports: distributions of claims and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.functions import dates
from claimrisk.functions.ratios import percent
from claimrisk.functions.recode import chronic_count, fill_null_zero
from claimrisk.operators.profiling import with_group_totals
from claimrisk.operators.ranking import top_rows
from claimrisk.schema import DEDUCTIBLE, REIMBURSED
from claimrisk.sources.warehouse import Warehouse


def deductible_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the frequency of each deductible amount per care setting, and flag the mode."""
    counts = (
        Warehouse(spark, tables)
        .claims.filter(f"{DEDUCTIBLE} IS NOT NULL")
        .groupBy("inpatient", DEDUCTIBLE)
        .agg(F.count("*").alias("claims"))
    )
    deductible_mode = F.min_by(DEDUCTIBLE, F.struct(-F.col("claims"), DEDUCTIBLE))
    return with_group_totals(
        counts, ["inpatient"], total=F.sum("claims"), mode=deductible_mode
    ).select(
        "inpatient",
        DEDUCTIBLE,
        "claims",
        percent("claims", "total").alias("pct"),
        (F.col(DEDUCTIBLE) == F.col("mode")).alias("is_mode"),
    )


def claims_by_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Count claims by care setting and by the month and weekday of their start date."""
    claims = Warehouse(spark, tables).claims.filter("claimstartdt IS NOT NULL")
    # Format month and weekday names once per group (at most 168) rather than once per claim.
    counts = claims.groupBy(
        "inpatient", F.month("claimstartdt"), F.weekday("claimstartdt")
    ).agg(
        dates.month_name(F.min("claimstartdt")).alias("month_name"),
        dates.weekday_name(F.min("claimstartdt")).alias("weekday_name"),
        F.count("*").alias("claims"),
    )
    weekday_claims = F.sum("claims").over(
        Window.partitionBy("inpatient", "weekday_name")
    )
    return counts.select(
        "inpatient",
        "month_name",
        "weekday_name",
        "claims",
        weekday_claims.alias("weekday_claims"),
    )


def _summarize_patients(warehouse: Warehouse, join_type: str) -> DataFrame:
    """Join patients to their claim totals. Claims are aggregated first to avoid join skew."""
    totals = warehouse.claims.groupBy("beneid").agg(
        F.count("*").alias("claims"),
        F.sum("inpatient").alias("inpatient_count"),
        F.avg(REIMBURSED).alias("mean_reimbursed"),
        F.expr(
            f"sum({DEDUCTIBLE}) FILTER (WHERE inpatient = 1) AS inpatient_deductible"
        ),
    )
    patients = warehouse.beneficiaries.withColumns(
        {"age": dates.age_at_cutoff(), "num_chronic": chronic_count()}
    )
    return patients.join(totals, "beneid", join_type).select(
        "beneid",
        fill_null_zero("claims").alias("claims"),
        fill_null_zero("inpatient_count").alias("inpatient_count"),
        "mean_reimbursed",
        fill_null_zero("inpatient_deductible").alias("inpatient_deductible"),
        "age",
        "num_chronic",
        "ipannualreimbursementamt",
        "ipannualdeductibleamt",
    )


def beneficiary_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the claims, payments, age and conditions of every known or billed patient."""
    return _summarize_patients(Warehouse(spark, tables), "full")


def most_admitted_patients(
    spark: SparkSession, tables: str, places: int = 20
) -> DataFrame:
    """Return the summaries of the top ``places`` patients by inpatient claim count."""
    admitted_patients = beneficiary_rollup(spark, tables).filter("inpatient_count > 0")
    return top_rows(
        admitted_patients, [], [F.desc("inpatient_count"), "beneid"], places
    )


def claims_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Rank ages by claim volume, with the patient count and mean number of chronic conditions."""
    age_stats = (
        _summarize_patients(Warehouse(spark, tables), "left")
        .filter("age IS NOT NULL")
        .groupBy("age")
        .agg(
            F.count("*").alias("patients"),
            F.sum("claims").alias("claims"),
            F.avg("num_chronic").alias("mean_chronic"),
        )
    )
    # With one row per age, the data is small enough for an unpartitioned window.
    return age_stats.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("claims"), "age"))
    )


def chronic_burden_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compare inpatient and outpatient utilization by a patient's number of chronic conditions."""
    utilization = _summarize_patients(Warehouse(spark, tables), "left").selectExpr(
        "num_chronic",
        "stack(2, 1, inpatient_count, 0, claims - inpatient_count) AS (inpatient, visits)",
    )
    return utilization.groupBy("inpatient", "num_chronic").agg(
        F.sum("visits").alias("claims"),
        F.expr("count_if(visits > 0) AS patients_with_claims"),
        F.expr("count_if(visits = 0) AS patients_without_claims"),
    )


def shared_entities(spark: SparkSession, tables: str) -> DataFrame:
    """List the attending physicians, providers and patients that appear in both settings."""
    entities = Warehouse(spark, tables).claims.selectExpr(
        "inpatient",
        "stack(3, 'physician', attendingphysician, 'provider', provider, 'patient', beneid)"
        " AS (entity_type, entity_id)",
    )
    return (
        entities.filter("entity_id IS NOT NULL")
        .groupBy("entity_type", "entity_id")
        .agg(
            F.expr("count_if(inpatient = 1) AS inpatient_count"),
            F.expr("count_if(inpatient = 0) AS outpatient_count"),
        )
        .filter("inpatient_count > 0 AND outpatient_count > 0")
    )
