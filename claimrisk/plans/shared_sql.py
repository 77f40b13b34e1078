"""DuckDB SQL fragments that several of the ``*_sql`` modules build on.

That SQL states each result in the most direct way, with no care for scale, so that tests can hold
the distributed jobs against it.
"""

from claimrisk.schema import (
    CLAIM_COLUMNS,
    CONDITIONS,
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
)

DIAGNOSIS_FIELDS = ", ".join(DIAGNOSIS_CODE_COLUMNS)
PROCEDURE_FIELDS = ", ".join(PROCEDURE_CODE_COLUMNS)
PHYSICIAN_FIELDS = "attendingphysician, operatingphysician, otherphysician"
CLAIM_FIELDS = ", ".join(CLAIM_COLUMNS)

CLAIMS = """(
    SELECT 1 AS inpatient, * FROM inpatient_claims
    UNION ALL BY NAME
    SELECT 0 AS inpatient, * FROM outpatient_claims
)"""
LISTED_PROVIDERS = """(
    SELECT provider, CASE potentialfraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
    FROM providers
)"""
LABELLED_PROVIDERS = f"(SELECT * FROM {LISTED_PROVIDERS} WHERE label IS NOT NULL)"
LABELLED_CLAIMS = f"(SELECT * FROM {CLAIMS} JOIN {LABELLED_PROVIDERS} USING (provider))"
CLAIMS_WITH_KNOWN_BENEFICIARY = (
    f"(SELECT * FROM {CLAIMS} WHERE beneid IN (SELECT beneid FROM beneficiaries))"
)
VALID_CLAIMS = f"(SELECT * FROM {CLAIMS_WITH_KNOWN_BENEFICIARY} WHERE provider IN (SELECT provider FROM providers))"

MESSAGES = "(SELECT DISTINCT is_inpatient::INT AS inpatient, * FROM claim_feed)"
LATEST_MESSAGES = f"""(
    SELECT *, count(*) OVER (PARTITION BY inpatient, claimid) AS versions
    FROM {MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY inpatient, claimid ORDER BY received_at DESC, feed_id DESC) = 1
)"""

CLAIM_SIGNATURE = (
    f"{DIAGNOSIS_FIELDS}, {PROCEDURE_FIELDS}, clmadmitdiagnosiscode IS NOT NULL"
)
DUPLICATE_FLAG = f"(count(*) OVER (PARTITION BY {CLAIM_SIGNATURE}) > 1)::INT"
NUM_CHRONIC = f"len([flag FOR flag IN [{', '.join(CONDITIONS)}] IF flag = 1])::INT"
AGE_AT_CUTOFF = "round((coalesce(dod, DATE '2009-12-01') - dob) / 365)::INT"
AGE_AT_CLAIM = """(year(claimstartdt) - year(dob)
    - (dob + to_years((year(claimstartdt) - year(dob))::INT) > claimstartdt)::INT)::INT"""
RENAL_FLAG = "CASE renaldiseaseindicator WHEN 'Y' THEN 1 WHEN '0' THEN 0 END"
