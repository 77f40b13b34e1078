"""Clean and join the raw tables into one enriched row per claim."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.concurrency import run_concurrently
from claimrisk.dataset import Dataset, get_provider_labels
from claimrisk.functions import dates, recode, slots
from claimrisk.operators.duplicates import DuplicateSignatures, compute_claim_signatures
from claimrisk.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    outer_lookup_join,
)
from claimrisk.schema import (
    ADMIT_CODE,
    ANNUAL_AMOUNT_COLUMNS,
    BENEFICIARIES_SCHEMA,
    CLAIM_COLUMNS,
    CONDITIONS,
    COVERAGE_MONTH_COLUMNS,
    DEDUCTIBLE,
    DIAGNOSIS_CODE_COLUMNS,
    GROUP_CODE,
    PHYSICIAN_ROLES,
    PROCEDURE_CODE_COLUMNS,
    REIMBURSED,
)
from claimrisk.vocabulary import DEFAULT_VOCABULARY, Vocabulary

CODED_COLUMNS = (
    *PHYSICIAN_ROLES,
    ADMIT_CODE,
    GROUP_CODE,
    *DIAGNOSIS_CODE_COLUMNS,
    *PROCEDURE_CODE_COLUMNS,
)

# Base claim and patient columns of a cleaned claim, before further flags and durations are derived.
CORE_COLUMNS = (
    *("inpatient", "claimid", "beneid", "provider"),
    *(
        "claimstartdt",
        "claimenddt",
        "admissiondt",
        "dischargedt",
        REIMBURSED,
        DEDUCTIBLE,
    ),
    *(*PHYSICIAN_ROLES, *DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS),
    *("has_admit_code", "has_procedure", "procedure_count", "diagnosis_count"),
    *("dob", "deceased", "gender_flag", "race", "renal", "state", "county"),
    *(*COVERAGE_MONTH_COLUMNS, *CONDITIONS, *ANNUAL_AMOUNT_COLUMNS),
)

_PATIENT_COLUMNS = tuple(
    name
    for name in BENEFICIARIES_SCHEMA.names
    if name not in ("beneid", "renaldiseaseindicator")
)


def most_frequent_value(df: DataFrame, column: str) -> Column:
    """Return a column's non-null mode as a scalar subquery, breaking ties by the lowest value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.desc("count"), column).limit(1).select(column).scalar()


def deductible_mode(claims: DataFrame) -> Column:
    """Return the most frequent inpatient deductible as a scalar subquery."""
    return most_frequent_value(claims.filter("inpatient = 1"), DEDUCTIBLE)


def impute_deductible(claims: DataFrame, fill_value: Column | None = None) -> DataFrame:
    """Impute null inpatient deductibles with ``fill_value``, which defaults to the inpatient mode.

    The hospital deductible is a flat yearly rate, so its mode is a reliable estimate. Outpatient
    deductibles vary by service and are not imputed.
    """
    is_inpatient = F.col("inpatient") == 1
    fill_value = deductible_mode(claims) if fill_value is None else fill_value
    return claims.withColumn(
        DEDUCTIBLE, F.coalesce(DEDUCTIBLE, F.when(is_inpatient, fill_value))
    )


def _claim_measures(vocabulary: Vocabulary) -> dict[str, Column]:
    return {
        "has_admit_code": recode.present(ADMIT_CODE),
        "procedure_count": slots.count_non_null(PROCEDURE_CODE_COLUMNS),
        "diagnosis_count": slots.count_non_null(DIAGNOSIS_CODE_COLUMNS),
        "treatment_days": dates.stay_days(),
        "claim_days": dates.claim_days(),
        **slots.code_masks(DIAGNOSIS_CODE_COLUMNS, vocabulary.diagnosis_flags),
        **slots.code_masks(PROCEDURE_CODE_COLUMNS, vocabulary.procedure_flags),
    }


def _code_flags(vocabulary: Vocabulary) -> dict[str, Column]:
    return {
        "has_procedure": F.expr("int(procedure_count > 0)"),
        **slots.unpack_flags(vocabulary.diagnosis_flags),
        **slots.unpack_flags(vocabulary.procedure_flags),
    }


def _patient_measures() -> dict[str, Column]:
    return {
        "deceased": recode.present("dod"),
        "renal": recode.renal_flag(),
        "gender_flag": recode.equals("gender", 2),
        "num_chronic": recode.chronic_count(),
    }


def _state_flags(vocabulary: Vocabulary) -> dict[str, Column]:
    return {
        name: recode.equals("state", state)
        for name, state in vocabulary.state_flags.items()
    }


def with_billing_columns(claims: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the derived claim columns that do not depend on patient data."""
    return claims.withColumns(_claim_measures(vocabulary)).withColumns(
        _code_flags(vocabulary)
    )


def build_patient_visits(
    claims: DataFrame, beneficiaries: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the ``provider`` and enriched patient columns for each claim with a known patient."""
    patients = beneficiaries.withColumns(_patient_measures())
    visits = claims.select("provider", "beneid", "claimstartdt").join(
        patients, "beneid"
    )
    return visits.withColumns({"age": dates.age_at_claim(), **_state_flags(vocabulary)})


def with_patients(
    claims: DataFrame,
    beneficiaries: DataFrame,
    vocabulary: Vocabulary,
    duplicates: DuplicateSignatures | None = None,
) -> DataFrame:
    """Join claims to patients and add the compact derived columns of both.

    Claims with no matching patient are dropped. Code flags stay packed as bitmasks until
    ``with_flags``, which should run after the last shuffle. If ``duplicates`` is given, the same
    join also adds the ``duplicate`` column.
    """
    claim_cols = _claim_measures(vocabulary)
    patient_cols = _patient_measures()
    patients = beneficiaries.withColumns(recode.condition_flags() | patient_cols)
    cols = [*claims.columns, *_PATIENT_COLUMNS, *patient_cols, *claim_cols]
    if duplicates is None:
        return claims.withColumns(claim_cols).join(patients, "beneid").selectExpr(*cols)
    return duplicates.flag(claims.withColumns(claim_cols), patients).selectExpr(
        *cols, "duplicate"
    )


def with_flags(claims: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add age and one indicator column per code and state to the output of ``with_patients``."""
    derived = {
        "age": dates.age_at_claim(),
        **_code_flags(vocabulary),
        **_state_flags(vocabulary),
    }
    mask_cols = (name for name in claims.columns if name.startswith(slots.MASK_PREFIX))
    return claims.withColumns(derived).drop(*mask_cols)


def clean_claims(
    dataset: Dataset,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one enriched row per usable claim, including its duplicate flag.

    If the dataset has a providers table, only matching claims are kept and each gets its ``label``.
    Dropped claims are excluded from duplicate detection. Detection uses only ids and signatures, so
    full claim rows are joined to patients once, even if the signatures exceed ``broadcast_bytes``.
    """

    def find_duplicates() -> DuplicateSignatures:
        return DuplicateSignatures.among(
            dataset.usable(compute_claim_signatures(dataset.claims)), broadcast_bytes
        )

    def get_labels() -> DataFrame | None:
        providers = dataset.providers
        return (
            None
            if providers is None
            else broadcast_if_small(get_provider_labels(providers))
        )

    duplicates, labels = run_concurrently(
        dataset.claims.sparkSession, find_duplicates, get_labels
    )
    imputed = impute_deductible(dataset.claims)
    claims = with_patients(imputed, dataset.beneficiaries, vocabulary, duplicates)
    if labels is not None:
        *cols, duplicate_col = claims.columns
        claims = claims.join(labels, "provider").selectExpr(
            *cols, "label", duplicate_col
        )
    return with_flags(claims, vocabulary)


def lossless_table(
    dataset: Dataset, cutoff: datetime.date = dates.AGE_CUTOFF
) -> DataFrame:
    """Outer join all claims, patients and providers, keeping raw codes for exploratory analysis."""
    claims = dataset.claims.withColumn(
        DEDUCTIBLE, F.coalesce(DEDUCTIBLE, F.when(F.col("inpatient") == 1, 0.0))
    )
    patients = dataset.beneficiaries.withColumns(
        {
            **recode.condition_flags(),
            "renal": recode.renal_flag(),
            "age": dates.age_at_cutoff(cutoff),
            "deceased": recode.present("dod"),
        }
    )
    joined_df = outer_lookup_join(
        claims, {"provider": get_provider_labels(dataset.providers), "beneid": patients}
    )
    return joined_df.select(
        "inpatient",
        *CLAIM_COLUMNS,
        dates.stay_days().alias("length_stay"),
        *_PATIENT_COLUMNS,
        "renal",
        "age",
        "deceased",
        "label",
    )


def fill_missing_codes(
    df: DataFrame,
    columns: Sequence[str] = CODED_COLUMNS,
    token: str = recode.MISSING_TOKEN,
) -> DataFrame:
    """Fill null physicians and codes with ``token``, for tools that treat missing as a category."""
    return df.withColumns(
        {name: recode.fill_null_token(name, token) for name in columns}
    )
