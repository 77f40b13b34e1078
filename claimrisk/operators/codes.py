"""Billing code frequencies and per-code fraud rates based on provider labels."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.ratios import percent
from claimrisk.functions.slots import distinct_codes
from claimrisk.operators.joins import BROADCAST_BYTES, fits_broadcast, lookup_join
from claimrisk.operators.ranking import top_rows
from claimrisk.schema import (
    ADMIT_CODE,
    CLAIM_KEY,
    DIAGNOSIS_CODE_COLUMNS,
    PHYSICIAN_ROLES,
    PROCEDURE_CODE_COLUMNS,
)
from claimrisk.sources.scratch import materialize

SLOTS_BY_KIND = {
    "diagnosis": DIAGNOSIS_CODE_COLUMNS,
    "procedure": PROCEDURE_CODE_COLUMNS,
    "admit": (ADMIT_CODE,),
    "physician": PHYSICIAN_ROLES,
}


def occurrences(claims: DataFrame, kinds: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot to one row per non-null slot, with ``kind``, 1-based ``slot`` and string ``code``."""
    slots = [
        (kind, slot_no, column)
        for kind in kinds
        for slot_no, column in enumerate(SLOTS_BY_KIND[kind], start=1)
    ]
    slot_kinds, slot_numbers, columns = (list(values) for values in zip(*slots))
    codes = F.array(*(F.col(column).cast("string") for column in columns))
    return (
        claims.select(*keep_cols, F.posexplode(codes).alias("position", "code"))
        .filter("code IS NOT NULL")
        .select(
            *keep_cols,
            F.lit(slot_kinds)[F.col("position")].alias("kind"),
            F.lit(slot_numbers)[F.col("position")].alias("slot"),
            "code",
        )
    )


def _normalize_code(column: str) -> Column:
    """Remove dots and spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(column, f"{string.ascii_lowercase}. ", string.ascii_uppercase)


def search_codes(
    claims: DataFrame, fragments: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Search normalized codes by substring.

    Returns one row per matching claim, ``fragment`` and ``code_column``. The searched columns are
    replaced by ``code`` and its normalized form, ``plain_code``; other columns are preserved.
    """
    columns, fragments = list(dict.fromkeys(columns)), list(dict.fromkeys(fragments))
    other_cols = [name for name in claims.columns if name not in columns]
    codes = F.array(*(F.col(column).cast("string") for column in columns))
    return (
        claims.select(*other_cols, F.posexplode(codes).alias("position", "code"))
        .filter("code IS NOT NULL")
        .withColumn("plain_code", _normalize_code("code"))
        .withColumn("fragment", F.explode(F.lit(fragments).cast("array<string>")))
        .filter(F.contains("plain_code", _normalize_code("fragment")))
        .withColumn("code_column", F.lower(F.lit(columns)[F.col("position")]))
        .drop("position")
    )


def _with_share_of_kind(counts: DataFrame) -> DataFrame:
    # Safe to broadcast: there is at most one total per SLOTS_BY_KIND entry.
    totals = counts.groupBy("kind").agg(F.sum("occurrences").alias("total"))
    with_totals = counts.join(F.broadcast(totals), "kind", "left")
    return with_totals.withColumn("pct", percent("occurrences", "total")).drop("total")


def get_top_codes(claims: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top N codes of each kind across all its slots; ``limits`` maps kind to N."""
    counts = (
        occurrences(claims, list(limits))
        .groupBy("kind", "code")
        .agg(F.count("*").alias("occurrences"))
    )
    order = [F.desc("occurrences"), "code"]
    limit = F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[
        F.col("kind")
    ]
    return (
        top_rows(_with_share_of_kind(counts), ["kind"], order, max(limits.values()))
        .filter(F.col("place") <= limit)
        .select("kind", "place", "code", "occurrences", "pct")
    )


def find_frequent_slot_values(
    claims: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return values whose share of all claims, in a single slot, exceeds their kind's threshold.

    Each input row is weighted by its ``claims`` column.
    """
    kinds = list(thresholds)
    threshold = F.map_from_arrays(F.lit(kinds), F.lit(list(thresholds.values())))[
        F.col("kind")
    ]
    frequent = (
        occurrences(claims, kinds, "claims")
        .groupBy("kind", "slot", "code")
        .agg(F.sum("claims").alias("claims"))
        .withColumn("share", F.col("claims") / claims.agg(F.sum("claims")).scalar())
        .filter(F.col("share") > threshold)
    )
    best_slots = top_rows(frequent, ["kind", "code"], [F.desc("claims"), "slot"], 1)
    return best_slots.selectExpr(
        "kind", "code AS item", "slot AS best_slot", "claims", "share"
    )


def compute_fraud_rates(
    claims: DataFrame,
    labels: DataFrame,
    kinds: Sequence[str] = ("diagnosis", "procedure"),
) -> DataFrame:
    """Compute each code's volume and flagged percentage over the providers in ``labels``."""
    counts = (
        occurrences(claims.join(labels, "provider"), kinds, "label")
        .groupBy("kind", "code")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("label").alias("flagged_occurrences"),
        )
    )
    return _with_share_of_kind(materialize(counts, "code-counts")).select(
        "kind",
        "code",
        "occurrences",
        "pct",
        "flagged_occurrences",
        percent("flagged_occurrences", "occurrences").alias("fraud_pct"),
    )


def watch_list(
    claims: DataFrame,
    labels: DataFrame,
    pct_cutoff: float = 50.0,
    count_cutoff: int = 5,
) -> DataFrame:
    """Return diagnoses whose fraud rate and flagged occurrence count both exceed their cutoffs."""
    return (
        occurrences(claims.join(labels, "provider"), ["diagnosis"], "provider", "label")
        .groupBy("code")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("label").alias("flagged_occurrences"),
            F.expr(
                "count(DISTINCT if(label = 1, provider, NULL)) AS flagged_providers"
            ),
        )
        .withColumn("fraud_pct", percent("flagged_occurrences", "occurrences"))
        .filter(
            (F.col("fraud_pct") > pct_cutoff)
            & (F.col("flagged_occurrences") > count_cutoff)
        )
        .select(
            "code",
            "occurrences",
            "flagged_occurrences",
            "fraud_pct",
            "flagged_providers",
        )
    )


def find_watch_list_hits(
    claims: DataFrame, risky_codes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the number of watch-list diagnoses and the riskiest one for each matching claim."""
    diagnoses = claims.select(
        *key, F.explode(distinct_codes(DIAGNOSIS_CODE_COLUMNS)).alias("code")
    )
    return (
        diagnoses.join(risky_codes, "code")
        .groupBy(*key)
        .agg(
            F.count("*").cast("int").alias("risky_codes"),
            F.min_by("code", F.struct(-F.col("fraud_pct"), "code")).alias("top_code"),
            F.max("fraud_pct").alias("top_fraud_pct"),
        )
    )


def encode_code_risk(
    claims: DataFrame,
    rates: DataFrame,
    key: Sequence[str] = CLAIM_KEY,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``risk_1`` to ``risk_10``: each diagnosis slot's rate from ``compute_fraud_rates``.

    The rates may come from a different set of claims. They are broadcast if their measured size
    fits in ``broadcast_bytes``; otherwise the slots are unpivoted, joined and regrouped by ``key``.
    """
    rates = rates.filter("kind = 'diagnosis'").select("code", "fraud_pct")
    risk_cols = {
        slot: f"risk_{i}" for i, slot in enumerate(DIAGNOSIS_CODE_COLUMNS, start=1)
    }
    if fits_broadcast(rates, broadcast_bytes):
        encoded = claims
        for slot, risk_col in risk_cols.items():
            encoded = encoded.join(
                F.broadcast(rates.toDF(slot, risk_col)), slot, "left"
            )
    else:
        slot_rates = occurrences(claims, ["diagnosis"], *key).join(rates, "code")
        per_claim = slot_rates.groupBy(*key).agg(
            *(
                F.max(F.when(F.col("slot") == slot_no, F.col("fraud_pct"))).alias(
                    risk_col
                )
                for slot_no, risk_col in enumerate(risk_cols.values(), start=1)
            )
        )
        encoded = claims.join(per_claim, list(key), "left")
    return encoded.select(*claims.columns, *risk_cols.values())


def compute_leave_one_out_risk(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each provider's mean and maximum leave-one-out diagnosis fraud rate.

    A provider's own counts are subtracted from each code's totals to prevent label leakage.
    """
    grouped = occurrences(claims, ["diagnosis"], "provider").groupBy("provider", "code")
    provider_counts = grouped.agg(F.count("*").alias("billed")).join(
        labels, "provider", "left"
    )
    provider_counts = provider_counts.selectExpr(
        "provider",
        "code",
        "billed",
        "if(label IS NULL, 0, billed) AS own_labelled",
        "if(label = 1, billed, 0) AS own_flagged",
    )
    provider_counts = materialize(provider_counts, "provider-diagnoses")
    totals = provider_counts.groupBy("code").agg(
        F.sum("own_labelled").alias("all_labelled"),
        F.sum("own_flagged").alias("all_flagged"),
    )
    rate = percent(
        F.expr("all_flagged - own_flagged"), F.expr("all_labelled - own_labelled")
    )
    rated_count = F.sum(F.when(rate.isNotNull(), F.col("billed")))
    risks = (
        lookup_join(provider_counts, totals, "code")
        .groupBy("provider")
        .agg(
            F.sum("billed").alias("occurrences"),
            rated_count.alias("rated_occurrences"),
            (F.sum(rate * F.col("billed")) / rated_count).alias("mean_risk"),
            F.max(rate).alias("max_risk"),
        )
    )
    providers = claims.select("provider").distinct()
    return providers.join(risks, "provider", "left").fillna(
        0, ["occurrences", "rated_occurrences"]
    )
