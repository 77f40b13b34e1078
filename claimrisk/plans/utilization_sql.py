"""DuckDB SQL queries for the claim and patient distributions."""

from claimrisk.plans.shared_sql import AGE_AT_CUTOFF, CLAIMS, NUM_CHRONIC

_PATIENTS = f"(SELECT *, {AGE_AT_CUTOFF} AS age, {NUM_CHRONIC} AS num_chronic FROM beneficiaries)"

DEDUCTIBLE_DISTRIBUTION_SQL = f"""
SELECT inpatient, deductibleamtpaid, count(*) AS claims,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY inpatient) AS pct,
       row_number() OVER (PARTITION BY inpatient ORDER BY count(*) DESC, deductibleamtpaid) = 1
           AS is_mode
FROM {CLAIMS} WHERE deductibleamtpaid IS NOT NULL GROUP BY inpatient, deductibleamtpaid
"""

CLAIMS_BY_CALENDAR_SQL = f"""
SELECT *, sum(claims) OVER (PARTITION BY inpatient, weekday_name)::BIGINT AS weekday_claims
FROM (
    SELECT inpatient, monthname(claimstartdt) AS month_name,
           dayname(claimstartdt) AS weekday_name, count(*) AS claims
    FROM {CLAIMS} WHERE claimstartdt IS NOT NULL GROUP BY ALL)
"""

CLAIMS_BY_AGE_SQL = f"""
SELECT age, count(*) AS patients, sum(own_claims)::BIGINT AS claims,
       avg(num_chronic) AS mean_chronic,
       row_number() OVER (ORDER BY sum(own_claims) DESC, age)::INT AS place
FROM (
    SELECT beneid, age, num_chronic, count(claimid) AS own_claims
    FROM {_PATIENTS} LEFT JOIN {CLAIMS} USING (beneid) GROUP BY ALL)
WHERE age IS NOT NULL GROUP BY age
"""

CHRONIC_BURDEN_SQL = " UNION ALL ".join(
    f"""
    SELECT {inpatient_flag} AS inpatient, num_chronic, count(claimid) AS claims,
           count(DISTINCT beneid) FILTER (claimid IS NOT NULL) AS patients_with_claims,
           count(*) FILTER (claimid IS NULL) AS patients_without_claims
    FROM {_PATIENTS} LEFT JOIN {table} USING (beneid) GROUP BY num_chronic"""
    for inpatient_flag, table in ((1, "inpatient_claims"), (0, "outpatient_claims"))
)

BENEFICIARY_ROLLUP_SQL = f"""
SELECT beneid, count(claimid) AS claims, count(*) FILTER (inpatient = 1) AS inpatient_count,
       avg(inscclaimamtreimbursed) AS mean_reimbursed,
       coalesce(sum(deductibleamtpaid) FILTER (inpatient = 1), 0) AS inpatient_deductible,
       age, num_chronic, ipannualreimbursementamt, ipannualdeductibleamt
FROM {_PATIENTS} FULL JOIN {CLAIMS} USING (beneid) GROUP BY ALL
"""

MOST_ADMITTED_PATIENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY inpatient_count DESC, beneid)::INT AS place
FROM ({BENEFICIARY_ROLLUP_SQL}) WHERE inpatient_count > 0 QUALIFY place <= 20
"""

SHARED_ENTITIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity_type, {column} AS entity_id, inpatient_count, outpatient_count
    FROM (SELECT {column}, count(*) AS inpatient_count FROM inpatient_claims GROUP BY 1)
    JOIN (SELECT {column}, count(*) AS outpatient_count FROM outpatient_claims GROUP BY 1)
    USING ({column})"""
    for entity, column in (
        ("physician", "attendingphysician"),
        ("provider", "provider"),
        ("patient", "beneid"),
    )
)
