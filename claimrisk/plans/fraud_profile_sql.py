"""DuckDB SQL equivalents of the fraud profiling jobs."""

from claimrisk.plans.features_sql import PROVIDER_FEATURES_SQL
from claimrisk.plans.shared_sql import (
    CLAIMS,
    DIAGNOSIS_FIELDS,
    DUPLICATE_FLAG,
    CLAIMS_WITH_KNOWN_BENEFICIARY,
    LABELLED_PROVIDERS,
    LABELLED_CLAIMS,
    LISTED_PROVIDERS,
    PROCEDURE_FIELDS,
)
from claimrisk.vocabulary import FEATURES

_FEATURE_VALUES = f"""(
    SELECT provider, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM ({PROVIDER_FEATURES_SQL})
)"""

CLASS_BALANCE_SQL = f"""
WITH members AS (
    SELECT 'provider' AS grain, label FROM {LABELLED_PROVIDERS}
    UNION ALL
    SELECT 'claim', label FROM {LABELLED_CLAIMS}),
classes AS (
    SELECT grain, label, count(*) AS members, sum(count(*)) OVER (PARTITION BY grain) AS total
    FROM members GROUP BY grain, label)
SELECT grain, label, members, 100 * members / total AS pct,
       total / (2 * members) AS balanced_weight, total / members - 1 AS other_to_own
FROM classes
"""

SEGMENT_FRAUD_SHARE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension} AS segment, count(*) AS claims,
           sum(label)::BIGINT AS flagged_claims, 100 * avg(label) AS flagged_pct,
           100 * sum(label) / nullif(sum(sum(label)) OVER (), 0) AS pct_of_flagged,
           100 * sum(1 - label) / nullif(sum(sum(1 - label)) OVER (), 0) AS pct_of_unflagged
    FROM {LABELLED_CLAIMS} JOIN beneficiaries USING (beneid)
    WHERE {dimension} IS NOT NULL GROUP BY {dimension}"""
    for dimension in ("inpatient", "state", "county", "race")
)

FLAGGED_PROVIDER_CLAIMS_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY provider ORDER BY claimstartdt NULLS LAST, claimid, inpatient) AS claim_no
FROM {CLAIMS} WHERE provider IN (SELECT provider FROM providers WHERE potentialfraud = 'Yes')
"""

FEATURE_CLASS_MEANS_SQL = f"""
SELECT feature, label, count(value) AS provider_count, avg(value) AS mean_value, avg(z) AS mean_z
FROM (
    SELECT *, CASE WHEN min(value) OVER whole = max(value) OVER whole THEN 0 * value
                   ELSE (value - avg(value) OVER whole) / stddev_pop(value) OVER whole END AS z
    FROM {_FEATURE_VALUES} JOIN {LABELLED_PROVIDERS} USING (provider)
    WINDOW whole AS (PARTITION BY feature))
GROUP BY feature, label
"""

PROVIDER_BOX_STATS_SQL = f"""
WITH boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS q2,
           quantile_cont(value, 0.75) OVER box AS q3
    FROM {_FEATURE_VALUES} JOIN {LABELLED_PROVIDERS} USING (provider)
    WHERE feature IN ('inscclaimamtreimbursed', 'deductibleamtpaid') AND value IS NOT NULL
    WINDOW box AS (PARTITION BY feature, label))
SELECT feature, label, count(*) AS provider_count, q1, q2, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed)
GROUP BY ALL
"""

FEATURE_CORRELATION_SQL = f"""
WITH cells AS (
    SELECT * FROM {_FEATURE_VALUES} UNION ALL SELECT NULL, unnest({list(FEATURES)}), NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS provider_count,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.provider IS NOT DISTINCT FROM b.provider AND a.feature < b.feature
GROUP BY ALL
"""

BREAK_EVEN_SQL = f"""
SELECT count(*) AS flagged_providers, min(volume) AS min_claims, max(volume) AS max_claims,
       avg(volume) AS mean_claims, median(volume) AS median_claims, 27::BIGINT AS break_even_claims,
       count(*) FILTER (volume > 27) AS providers_above, median(volume) * 3800 AS median_loss
FROM (
    SELECT count(*) AS volume FROM {CLAIMS_WITH_KNOWN_BENEFICIARY} JOIN providers USING (provider)
    WHERE potentialfraud = 'Yes' GROUP BY provider)
"""

DUPLICATES_BY_PROVIDER_SQL = f"""
SELECT provider, label, count(duplicate) AS claims,
       count(*) FILTER (duplicate = 1) AS duplicate_claims, 100 * avg(duplicate) AS duplicate_pct
FROM (SELECT provider, {DUPLICATE_FLAG} AS duplicate FROM {CLAIMS_WITH_KNOWN_BENEFICIARY})
FULL JOIN {LISTED_PROVIDERS} USING (provider)
GROUP BY ALL
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT {DIAGNOSIS_FIELDS}, {PROCEDURE_FIELDS}, (clmadmitdiagnosiscode IS NOT NULL)::INT AS has_admit_code,
       count(*) AS claims, count(DISTINCT provider) AS provider_count,
       count(DISTINCT beneid) AS patient_count,
       coalesce(sum(inscclaimamtreimbursed), 0) AS reimbursed, min(claimid) AS first_claimid
FROM {CLAIMS} GROUP BY ALL HAVING count(*) > 1
"""
