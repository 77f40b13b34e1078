"""Duplicate billing detection: claims with identical codes in the same slots.

Provider, patient, dates and care setting are ignored, and claims with no codes match each other.
Short signatures are therefore heavily skewed keys, so this module avoids window functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.recode import fill_null_zero, present
from claimrisk.functions.slots import code_signature
from claimrisk.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
)
from claimrisk.schema import (
    ADMIT_CODE,
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
    REIMBURSED,
)
from claimrisk.sources.scratch import materialize

# Patients with more repeated signatures than this are split across multiple salt buckets.
_SIGNATURES_PER_SALT = 256


def compute_claim_signatures(claims: DataFrame) -> DataFrame:
    """Project claims to ``provider``, ``beneid`` and ``signature`` to keep shuffles small."""
    return claims.select("provider", "beneid", code_signature().alias("signature"))


def _find_broadcast_min_copies(repeated: DataFrame, byte_budget: int) -> int:
    """Return a power of two N such that signatures with at least N copies fit ``byte_budget``."""
    sizes = repeated.groupBy(F.length(F.bin("_copies"))).agg(
        F.sum(estimate_row_bytes(repeated))
    )
    for bit_length, size in sorted(sizes.collect(), reverse=True):
        if (byte_budget := byte_budget - size) < 0:
            return 2**bit_length
    return 2


def _with_salt(df: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
    return df.join(hot_keys, "beneid", "left").select(*df.columns, salt.alias("_lane"))


def _signature_salt(signature: Column) -> Column:
    buckets = F.col("_lanes")
    return F.when(
        buckets.isNotNull(), F.pmod(F.xxhash64(signature), buckets)
    ).otherwise(0)


@dataclass(frozen=True)
class DuplicateSignatures:
    """Lookup tables of repeated signatures that avoid shuffling full claim rows by signature.

    ``heavy`` holds the most frequent signatures, as many as fit in a broadcast. ``light`` lists the
    rest per patient; it is built from ids and signatures only and joined to the claims along with
    the patient row. ``busy`` holds the skewed patients whose lists are split into salt buckets.
    """

    heavy: DataFrame
    light: DataFrame | None = None
    busy: DataFrame | None = None

    @classmethod
    def among(
        cls, signatures: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DuplicateSignatures:
        """Find the repeated signatures in the output of ``compute_claim_signatures``."""
        counts = signatures.groupBy("signature").agg(F.count("*").alias("_copies"))
        repeated = materialize(counts.filter("_copies > 1"), "repeated-signatures")
        min_copies = _find_broadcast_min_copies(repeated, broadcast_bytes)
        heavy = F.broadcast(repeated.filter(F.col("_copies") >= min_copies))
        if min_copies == 2:
            return cls(heavy)
        remaining = signatures.join(heavy, "signature", "left_anti").select(
            "beneid", "signature"
        )
        pairs = materialize(
            remaining.join(repeated, "signature", "left_semi").distinct(), "twins"
        )
        buckets = F.ceil(F.count("*") / _SIGNATURES_PER_SALT).alias("_lanes")
        hot_keys = materialize(
            pairs.groupBy("beneid").agg(buckets).filter("_lanes > 1"), "busy-patients"
        )
        hot_keys = broadcast_if_small(hot_keys, broadcast_bytes)
        light = _with_salt(
            pairs, hot_keys, _signature_salt(F.col("signature"))
        ).groupBy("beneid", "_lane")
        return cls(
            heavy, light.agg(F.collect_list("signature").alias("_light")), hot_keys
        )

    def _with_light(self, claims: DataFrame, patients: DataFrame | None) -> DataFrame:
        join_key = ["beneid", "_lane"]
        claims = _with_salt(claims, self.busy, _signature_salt(code_signature()))
        if patients is None:
            return lookup_join(claims, self.light, join_key, "left")
        all_salts = F.expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
        patients = _with_salt(patients, self.busy, all_salts)
        return lookup_join(
            claims, patients.join(self.light, join_key, "left"), join_key
        )

    def flag(self, claims: DataFrame, patients: DataFrame | None = None) -> DataFrame:
        """Add ``duplicate`` to claims, and inner-join them to ``patients`` in the same shuffle."""
        is_duplicate = F.col("_copies").isNotNull()
        if self.light is not None:
            claims = self._with_light(claims, patients)
            is_duplicate |= F.coalesce(
                F.array_contains("_light", F.col("signature")), F.lit(False)
            )
        elif patients is not None:
            claims = claims.join(patients, "beneid")
        with_signature = claims.withColumn("signature", code_signature())
        flagged = with_signature.join(self.heavy, "signature", "left").select(
            *claims.columns, is_duplicate.cast("int").alias("duplicate")
        )
        return flagged.drop("_lane", "_light")


def flag_duplicates(
    claims: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``duplicate``: 1 for every claim with a repeated signature, including the first."""
    duplicates = DuplicateSignatures.among(
        compute_claim_signatures(claims), broadcast_bytes
    )
    return duplicates.flag(claims).select(*claims.columns, "duplicate")


def count_non_duplicates(signatures: DataFrame) -> DataFrame:
    """Count non-duplicate claims per provider from the output of ``compute_claim_signatures``.

    Providers with none are omitted. A unique signature belongs to exactly one provider, so no flag
    has to be joined back to the claims.
    """
    # Sorting on a hash first lets the aggregate skip most signature string comparisons.
    return (
        signatures.groupBy(F.xxhash64("signature"), "signature")
        .agg(F.count("*").alias("copies"), F.min("provider").alias("provider"))
        .filter("copies = 1")
        .groupBy("provider")
        .agg(F.count("*").alias("one_off_claims"))
    )


def find_duplicate_groups(claims: DataFrame) -> DataFrame:
    """Return claim, provider and patient counts and total reimbursement per repeated signature."""
    has_admit_code = present(ADMIT_CODE).alias("has_admit_code")
    codes = F.struct(*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS, has_admit_code)
    with_signature = claims.withColumn("signature", code_signature())
    repeated = (
        with_signature.groupBy(F.xxhash64("signature"), "signature")
        .agg(
            F.any_value(codes).alias("codes"),
            F.count("*").alias("claims"),
            F.count_distinct("provider").alias("provider_count"),
            fill_null_zero(F.sum(REIMBURSED)).alias("reimbursed"),
            F.min("claimid").alias("first_claimid"),
        )
        .filter("claims > 1")
    )
    # Count patients separately: a second distinct count above would triple the wide input rows.
    patients = with_signature.groupBy("signature").agg(
        F.count_distinct("beneid").alias("patient_count")
    )
    return repeated.join(patients, "signature").select(
        "codes.*",
        "claims",
        "provider_count",
        "patient_count",
        "reimbursed",
        "first_claimid",
    )
