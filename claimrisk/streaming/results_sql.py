"""DuckDB SQL for the expected result of each streaming job after it has processed all input."""

from claimrisk.plans.codes_sql import HIGH_RISK_CODES_SQL
from claimrisk.plans.ingest_sql import CLAIM_LINES
from claimrisk.plans.shared_sql import (
    AGE_AT_CLAIM,
    CLAIM_FIELDS,
    CLAIMS,
    DIAGNOSIS_FIELDS,
    DUPLICATE_FLAG,
    LATEST_MESSAGES,
    LISTED_PROVIDERS,
    MESSAGES,
    NUM_CHRONIC,
    PROCEDURE_FIELDS,
)

FILE_LEDGER_SQL = f"""
SELECT folder, file_name, count(*) AS data_lines, count(*) FILTER (NOT good) AS rejected_lines,
       count(*) FILTER (good) AS loaded_lines,
       coalesce(sum(inscclaimamtreimbursed) FILTER (good), 0) AS reimbursed
FROM {CLAIM_LINES} GROUP BY folder, file_name
"""

ENRICHED_MESSAGES_SQL = f"""
SELECT feed_id, claimid, beneid, provider,
       CASE WHEN beneid NOT IN (SELECT beneid FROM beneficiaries) THEN 'unknown_patient'
            WHEN provider NOT IN (SELECT provider FROM providers) THEN 'unknown_provider'
            ELSE 'accepted' END AS status,
       label, (claimenddt - claimstartdt)::INT AS claim_days,
       list_count([{DIAGNOSIS_FIELDS}])::INT AS diagnosis_count,
       list_count([{PROCEDURE_FIELDS}])::INT AS procedure_count,
       {AGE_AT_CLAIM} AS age, num_chronic
FROM {MESSAGES}
LEFT JOIN (SELECT beneid, dob, {NUM_CHRONIC} AS num_chronic FROM beneficiaries) USING (beneid)
LEFT JOIN {LISTED_PROVIDERS} USING (provider)
"""

HIGH_RISK_ALERTS_SQL = f"""
SELECT feed_id, claimid, provider, count(DISTINCT code)::INT AS risky_codes,
       first(code ORDER BY fraud_pct DESC, code) AS top_code, max(fraud_pct) AS top_fraud_pct
FROM (SELECT feed_id, claimid, provider, unnest([{DIAGNOSIS_FIELDS}]) AS code FROM claim_feed)
JOIN ({HIGH_RISK_CODES_SQL}) USING (code)
GROUP BY feed_id, claimid, provider
"""

LATEST_CLAIMS_SQL = (
    f"SELECT inpatient, feed_id, received_at, {CLAIM_FIELDS} FROM {LATEST_MESSAGES}"
)

DUPLICATE_FLAGS_SQL = (
    f"SELECT inpatient, claimid, provider, {DUPLICATE_FLAG} AS duplicate FROM {CLAIMS}"
)

WEEKLY_VOLUME_SQL = f"""
SELECT provider, date_trunc('week', claimstartdt)::DATE AS week_start, count(*) AS messages,
       count(DISTINCT (inpatient, claimid)) AS claims,
       max(make_timestamp(epoch_us(received_at))::DATE - claimstartdt)::INT AS max_delay_days
FROM {MESSAGES} WHERE claimstartdt IS NOT NULL GROUP BY ALL
"""

PROVIDER_TOTALS_SQL = f"""
SELECT provider, count(*) AS claim_count, sum(inpatient)::BIGINT AS inpatient_count,
       count(DISTINCT beneid) AS patient_connections,
       count(DISTINCT [attendingphysician]) AS attphys_connections,
       avg(inscclaimamtreimbursed) AS mean_reimbursed
FROM {LATEST_MESSAGES} GROUP BY provider
"""
