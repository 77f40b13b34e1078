"""DuckDB reference queries for merged claims and refreshed features."""

from claimrisk.plans.features_sql import clean_claims_sql, features_sql
from claimrisk.plans.shared_sql import CLAIM_FIELDS, CLAIMS, LATEST_MESSAGES

MERGED_CLAIMS_SQL = f"""
SELECT inpatient, {CLAIM_FIELDS},
       CASE WHEN versions = 0 THEN 'kept'
            WHEN count(*) OVER claim = 2 THEN 'updated'
            ELSE 'inserted' END AS outcome,
       versions
FROM (SELECT *, 0 AS versions FROM {CLAIMS} UNION ALL BY NAME SELECT * FROM {LATEST_MESSAGES})
WINDOW claim AS (PARTITION BY inpatient, claimid)
QUALIFY versions = max(versions) OVER claim
"""

REFRESHED_FEATURES_SQL = features_sql(clean_claims_sql(f"({MERGED_CLAIMS_SQL})"))
