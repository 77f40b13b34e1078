"""DuckDB reference queries for the data-quality reports."""

from claimrisk.plans.shared_sql import CLAIMS
from claimrisk.schema import (
    BENEFICIARIES_SCHEMA,
    CATEGORY_COLUMNS,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROVIDERS_SCHEMA,
)

_SCHEMAS = {
    "inpatient_claims": INPATIENT_SCHEMA,
    "outpatient_claims": OUTPATIENT_SCHEMA,
    "all_claims": INPATIENT_SCHEMA,
    "beneficiaries": BENEFICIARIES_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
}
_ID_COLUMNS = (
    "claimid",
    "beneid",
    "provider",
    "attendingphysician",
    "clmadmitdiagnosiscode",
)
_DISTINCT_COUNT_COLUMNS = {
    "inpatient_claims": (*_ID_COLUMNS, "diagnosisgroupcode"),
    "outpatient_claims": _ID_COLUMNS,
    "all_claims": _ID_COLUMNS,
    "beneficiaries": ("beneid",),
    "providers": ("provider",),
}
_CLAIMS_CTE = f"WITH all_claims AS {CLAIMS}\n"

NULL_PROFILE_SQL = _CLAIMS_CTE + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           100 * avg(({field.name} IS NULL)::INT) AS null_pct
    FROM {table}""" for table, schema in _SCHEMAS.items() for field in schema)

DISTINCT_PROFILE_SQL = _CLAIMS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(DISTINCT [{column}]) AS distinct_count,
           count(DISTINCT {column}) = count(*) AS is_key
    FROM {table}"""
    for table, columns in _DISTINCT_COUNT_COLUMNS.items()
    for column in columns
)

CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value,
           count(*) AS row_count
    FROM {table} GROUP BY {column}"""
    for table, columns in CATEGORY_COLUMNS.items()
    for column in columns
)

JOIN_COVERAGE_SQL = _CLAIMS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{join_key}' AS link, '{status}' AS status, count(DISTINCT {join_key}) AS ids,
           count(claimid) AS claims, coalesce(sum(inscclaimamtreimbursed), 0) AS reimbursed
    FROM all_claims FULL JOIN (SELECT {join_key}, true AS listed FROM {table}) USING ({join_key})
    WHERE {condition}"""
    for join_key, table in (("beneid", "beneficiaries"), ("provider", "providers"))
    for status, condition in (
        ("matched", "listed AND claimid IS NOT NULL"),
        ("unlisted", "listed IS NULL"),
        ("unused", "claimid IS NULL"),
    )
)
