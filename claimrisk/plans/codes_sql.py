"""DuckDB reference queries for code frequencies and fraud rates."""

from claimrisk.plans.shared_sql import (
    CLAIMS,
    DIAGNOSIS_FIELDS,
    LISTED_PROVIDERS,
    PHYSICIAN_FIELDS,
    PROCEDURE_FIELDS,
    VALID_CLAIMS,
)

_SLOTS = {
    "diagnosis": DIAGNOSIS_FIELDS,
    "procedure": PROCEDURE_FIELDS,
    "admit": "clmadmitdiagnosiscode",
    "physician": PHYSICIAN_FIELDS,
}


def _occurrences_sql(*kinds: str) -> str:
    union_sql = " UNION ALL ".join(f"""
        SELECT provider, '{kind}' AS kind, generate_subscripts([{_SLOTS[kind]}], 1) AS slot,
               unnest([{_SLOTS[kind]}])::VARCHAR AS code
        FROM {CLAIMS}""" for kind in kinds)
    return f"(SELECT * FROM ({union_sql}) LEFT JOIN {LISTED_PROVIDERS} USING (provider) WHERE code IS NOT NULL)"


FREQUENT_GROUP_AND_ADMIT_CODES_SQL = f"""
SELECT kind, code, count(*) AS claims,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS pct
FROM (
    SELECT 'group' AS kind, diagnosisgroupcode AS code FROM inpatient_claims
    UNION ALL
    SELECT 'admit', clmadmitdiagnosiscode FROM {CLAIMS})
GROUP BY kind, code
QUALIFY code IS NOT NULL AND pct > CASE kind WHEN 'group' THEN 0.3 ELSE 0.25 END
"""

FREQUENT_SLOT_VALUES_SQL = f"""
SELECT kind, code AS item, slot::INT AS best_slot, count(*) AS claims,
       count(*) / (SELECT count(*) FROM {CLAIMS}) AS share
FROM {_occurrences_sql("diagnosis", "physician")} GROUP BY kind, code, slot
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY count(*) DESC, slot) = 1
    AND share > CASE kind WHEN 'diagnosis' THEN 0.01 ELSE 0.002 END
"""

TOP_CODES_SQL = f"""
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, code)::INT AS place, code,
       count(*) AS occurrences, 100 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS pct
FROM {_occurrences_sql("diagnosis", "procedure", "admit")} GROUP BY kind, code
QUALIFY place <= CASE kind WHEN 'admit' THEN 6 ELSE 20 END
"""

CODE_FRAUD_RATES_SQL = f"""
SELECT kind, code, count(*) AS occurrences,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY kind) AS pct,
       sum(label)::BIGINT AS flagged_occurrences, 100 * sum(label) / count(*) AS fraud_pct
FROM {_occurrences_sql("diagnosis", "procedure")} WHERE label IS NOT NULL GROUP BY kind, code
"""

HIGH_RISK_CODES_SQL = f"""
SELECT code, count(*) AS occurrences, sum(label)::BIGINT AS flagged_occurrences,
       100 * sum(label) / count(*) AS fraud_pct,
       count(DISTINCT provider) FILTER (label = 1) AS flagged_providers
FROM {_occurrences_sql("diagnosis")} WHERE label IS NOT NULL GROUP BY code
HAVING 2 * sum(label) > count(*) AND sum(label) > 5
"""

_RISKS = ", ".join(
    f"(SELECT fraud_pct FROM rates WHERE code = clmdiagnosiscode_{slot}) AS risk_{slot}"
    for slot in range(1, 11)
)
CODE_RISK_ENCODING_SQL = f"""
WITH rates AS (SELECT * FROM ({CODE_FRAUD_RATES_SQL}) WHERE kind = 'diagnosis')
SELECT inpatient, claimid, provider, {_RISKS} FROM {CLAIMS}
"""

LEAVE_OUT_RISK_SQL = f"""
WITH rated AS (
    SELECT provider, code,
           100 * (sum(label) OVER everyone - coalesce(sum(label) OVER own, 0))
               / nullif(count(label) OVER everyone - count(label) OVER own, 0) AS rate
    FROM {_occurrences_sql("diagnosis")}
    WINDOW everyone AS (PARTITION BY code), own AS (PARTITION BY code, provider))
SELECT provider, count(code) AS occurrences, count(rate) AS rated_occurrences,
       avg(rate) AS mean_risk, max(rate) AS max_risk
FROM (SELECT DISTINCT provider FROM {CLAIMS}) LEFT JOIN rated USING (provider) GROUP BY provider
"""

CODE_SEARCH_SQL = f"""
SELECT fragment, inpatient, claimid, code_column, code,
       translate(replace(replace(code, '.', ''), ' ', ''),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_code,
       beneid, provider, label, claimstartdt, inscclaimamtreimbursed
FROM (
    UNPIVOT (SELECT inpatient, claimid, beneid, provider, claimstartdt, inscclaimamtreimbursed,
                    COLUMNS('code')::VARCHAR FROM {CLAIMS})
    ON COLUMNS('code') INTO NAME code_column VALUE code)
LEFT JOIN {LISTED_PROVIDERS} USING (provider),
     (VALUES ('401', '401'), ('v58', 'V58'), ('250.0', '2500'), ('38.9', '389')) f(fragment, plain)
WHERE contains(plain_code, plain)
"""

LEARNED_CODE_FEATURES_SQL = f"""
WITH learned AS (SELECT kind, item FROM ({FREQUENT_SLOT_VALUES_SQL})),
known AS (SELECT coalesce(list(item), []) AS diagnoses FROM learned WHERE kind = 'diagnosis'),
items AS (
    FROM learned UNION ALL SELECT 'rest', unnest(['none_diagcode', 'other_diagcode', 'none_phy']))
SELECT provider, kind, item,
       count(*) FILTER (CASE
           WHEN kind = 'diagnosis' THEN item IN ({DIAGNOSIS_FIELDS})
           WHEN kind = 'physician' THEN item IN ({PHYSICIAN_FIELDS})
           WHEN item = 'none_diagcode' THEN coalesce({DIAGNOSIS_FIELDS}) IS NULL
           WHEN item = 'none_phy' THEN coalesce({PHYSICIAN_FIELDS}) IS NULL
           ELSE NOT list_has_all(diagnoses, list_distinct([{DIAGNOSIS_FIELDS}])) END) AS claims,
       count(*) AS claim_count, label
FROM {VALID_CLAIMS} JOIN {LISTED_PROVIDERS} USING (provider), items, known
GROUP BY provider, kind, item, label
"""
