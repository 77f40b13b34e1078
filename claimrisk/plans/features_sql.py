"""DuckDB SQL equivalents of the cleaning and feature jobs."""

from claimrisk.operators.cleaning import CORE_COLUMNS
from claimrisk.plans import ingest_sql
from claimrisk.plans.shared_sql import (
    AGE_AT_CLAIM,
    AGE_AT_CUTOFF,
    CLAIM_FIELDS,
    CLAIMS,
    DIAGNOSIS_FIELDS,
    DUPLICATE_FLAG,
    LISTED_PROVIDERS,
    NUM_CHRONIC,
    PHYSICIAN_FIELDS,
    PROCEDURE_FIELDS,
    RENAL_FLAG,
    VALID_CLAIMS,
)
from claimrisk.schema import ANNUAL_AMOUNT_COLUMNS, CONDITIONS, COVERAGE_MONTH_COLUMNS
from claimrisk.vocabulary import (
    DEFAULT_VOCABULARY,
    FLAGGED_DIAGNOSES,
    TOP_DIAGNOSES,
    TOP_PROCEDURES,
    TOP_STATES,
    MEAN_FEATURES,
)

_PATIENT_FIELDS = ", ".join(
    ["dob, dod, gender, race, state, county", *COVERAGE_MONTH_COLUMNS]
    + [f"CASE {name} WHEN 2 THEN 0 ELSE {name} END AS {name}" for name in CONDITIONS]
    + [*ANNUAL_AMOUNT_COLUMNS]
)
_FLAGS = ", ".join(
    [
        f"('{code}' IN ({DIAGNOSIS_FIELDS}) IS TRUE)::INT AS diag_{code.lower()}"
        for code in FLAGGED_DIAGNOSES
    ]
    + [
        f"({code} IN ({PROCEDURE_FIELDS}) IS TRUE)::INT AS proc_{code}"
        for code in TOP_PROCEDURES
    ]
    + [f"((state = {code}) IS TRUE)::INT AS state_{code}" for code in TOP_STATES]
)


def clean_claims_sql(
    claims: str, patients: str = "beneficiaries", listed: str = LISTED_PROVIDERS
) -> str:
    """Build the clean claims query from the given claim, patient and provider label relations."""
    return f"""
    WITH raw AS (SELECT * FROM {claims}),
    imputed AS (
        SELECT * REPLACE (
            CASE WHEN inpatient = 1 AND deductibleamtpaid IS NULL THEN (
                SELECT deductibleamtpaid FROM raw
                WHERE inpatient = 1 AND deductibleamtpaid IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
            ELSE deductibleamtpaid END AS deductibleamtpaid)
        FROM raw)
    SELECT inpatient, {CLAIM_FIELDS}, {_PATIENT_FIELDS},
           (dod IS NOT NULL)::INT AS deceased,
           {RENAL_FLAG} AS renal,
           ((gender = 2) IS TRUE)::INT AS gender_flag,
           {NUM_CHRONIC} AS num_chronic,
           (clmadmitdiagnosiscode IS NOT NULL)::INT AS has_admit_code,
           list_count([{PROCEDURE_FIELDS}])::INT AS procedure_count,
           list_count([{DIAGNOSIS_FIELDS}])::INT AS diagnosis_count,
           (inpatient * coalesce(dischargedt - admissiondt, 0))::INT AS treatment_days,
           (claimenddt - claimstartdt)::INT AS claim_days,
           label, {DUPLICATE_FLAG} AS duplicate, {AGE_AT_CLAIM} AS age,
           (list_count([{PROCEDURE_FIELDS}]) > 0)::INT AS has_procedure, {_FLAGS}
    FROM imputed JOIN {patients} USING (beneid) JOIN {listed} USING (provider)
    """


def features_sql(clean_claims_query: str) -> str:
    """Build the query that aggregates clean claims into provider features."""
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}"
        for name in DEFAULT_VOCABULARY.sum_features
    )
    return f"""
    SELECT provider, count(*) AS claim_count,
           count(DISTINCT beneid) AS patient_connections,
           count(DISTINCT [attendingphysician]) AS attphys_connections,
           {sum_exprs}, {", ".join(f"avg({name}) AS {name}" for name in MEAN_FEATURES)}
    FROM ({clean_claims_query}) GROUP BY provider
    """


CLEAN_CLAIMS_SQL = clean_claims_sql(CLAIMS)

PROVIDER_FEATURES_SQL = features_sql(CLEAN_CLAIMS_SQL)

ALL_PROVIDER_FEATURES_SQL = features_sql(
    clean_claims_sql(
        CLAIMS, listed=f"(SELECT DISTINCT provider, NULL AS label FROM {CLAIMS})"
    )
)

DELIVERED_FEATURES_SQL = features_sql(
    clean_claims_sql(
        f"({ingest_sql.DELIVERED_CLAIMS_SQL})",
        f"({ingest_sql.DELIVERED_BENEFICIARIES_SQL})",
        f"({ingest_sql.DELIVERED_PROVIDERS_SQL})",
    )
)

_DELIVERED_WITHOUT_LIST = clean_claims_sql(
    f"({ingest_sql.DELIVERED_CLAIMS_SQL})",
    f"({ingest_sql.DELIVERED_BENEFICIARIES_SQL})",
    "(SELECT DISTINCT provider, NULL AS label FROM raw)",
)
DELIVERED_CLEAN_CLAIMS_SQL = (
    f"SELECT {', '.join(CORE_COLUMNS)} FROM ({_DELIVERED_WITHOUT_LIST})"
)

_INDICATORS = {
    **{
        f"phy_{rank}": f"ranked[{rank}] IN ({PHYSICIAN_FIELDS})"
        for rank in range(1, 11)
    },
    "none_phy": f"coalesce({PHYSICIAN_FIELDS}) IS NULL",
    "none_diagcode": f"coalesce({DIAGNOSIS_FIELDS}) IS NULL",
    "other_diagcode": f"NOT list_has_all({list(TOP_DIAGNOSES)}, list_distinct([{DIAGNOSIS_FIELDS}]))",
}
CLAIM_INDICATORS_SQL = f"""
WITH named AS (
    SELECT physician, count(*) AS claims
    FROM (SELECT unnest(list_distinct([{PHYSICIAN_FIELDS}])) AS physician FROM {VALID_CLAIMS})
    GROUP BY physician),
claims AS (
    SELECT *, (SELECT list(physician ORDER BY claims DESC, physician)[:10] FROM named) AS ranked
    FROM {VALID_CLAIMS})
SELECT inpatient, claimid, provider,
       {", ".join(f"(({predicate}) IS TRUE)::INT AS {name}" for name, predicate in _INDICATORS.items())}
FROM claims
"""

PHYSICIAN_FEATURES_SQL = f"""
SELECT provider, count(*) AS claim_count,
       {", ".join(f"sum({name})::BIGINT AS {name}" for name in _INDICATORS)}
FROM ({CLAIM_INDICATORS_SQL}) GROUP BY provider
"""

PHYSICIAN_FEATURE_SET_SQL = f"""
SELECT provider, {", ".join(DEFAULT_VOCABULARY.features("physicians"))}
FROM ({PROVIDER_FEATURES_SQL}) JOIN ({PHYSICIAN_FEATURES_SQL}) USING (provider, claim_count)
"""

EXPLORATION_TABLE_SQL = f"""
WITH claims AS (
    SELECT * REPLACE (
        CASE inpatient WHEN 1 THEN coalesce(deductibleamtpaid, 0) ELSE deductibleamtpaid END
        AS deductibleamtpaid)
    FROM {CLAIMS}),
patients AS (SELECT *, (dod IS NOT NULL)::INT AS deceased FROM beneficiaries)
SELECT inpatient, {CLAIM_FIELDS}, coalesce(dischargedt - admissiondt, 0)::INT AS length_stay,
       {_PATIENT_FIELDS}, {RENAL_FLAG} AS renal, {AGE_AT_CUTOFF} AS age, deceased, label
FROM claims FULL JOIN patients USING (beneid) FULL JOIN {LISTED_PROVIDERS} USING (provider)
"""
