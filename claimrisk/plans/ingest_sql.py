"""DuckDB SQL equivalents of the CSV validation and ingestion jobs."""

from pyspark.sql.types import StructType

from claimrisk.plans.shared_sql import CLAIM_FIELDS
from claimrisk.schema import (
    BENEFICIARIES_SCHEMA,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROVIDERS_SCHEMA,
)

_LINES_WITH_HEADER = """(
    SELECT *, line_no = min(line_no) OVER file AS is_header,
           list_transform(first(fields) OVER file, lambda name: lower(name)) AS header
    FROM (
        SELECT folder, file_name, line_no, [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM delivery_lines)
    WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_no)
)"""

_IS_DATE = """(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND {0} NOT LIKE '0000%' AND try_cast({0} AS DATE) IS NOT NULL)"""
_PARSERS = {
    "string": "CASE WHEN {0} NOT IN ('', 'NA', 'None') THEN {0} END",
    "date": f"CASE WHEN {_IS_DATE} THEN try_cast({{0}} AS DATE) END",
    "double": r"""CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END""",
    "int": r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.0+)?') THEN try_cast({0} AS INT) END",
}


def _typed_lines_sql(schema: StructType, folders: str) -> str:
    column_exprs = ", ".join(
        _PARSERS[field.dataType.simpleString()].format(
            f"fields[list_position(header, '{field.name}')]"
        )
        + f" AS {field.name}"
        for field in schema
    )
    return f"""(
        SELECT folder, file_name, line_no, len(fields) = len(header) AS well_formed, {column_exprs}
        FROM {_LINES_WITH_HEADER} WHERE NOT is_header AND folder IN ({folders})
    )"""


CLAIM_LINES = f"""(
    SELECT *, well_formed AND claimid || beneid || provider IS NOT NULL AS good
    FROM {_typed_lines_sql(INPATIENT_SCHEMA, "'inpatient', 'outpatient'")}
)"""

DELIVERED_CLAIMS_SQL = f"""
SELECT (folder = 'inpatient')::INT AS inpatient, {CLAIM_FIELDS}
FROM {CLAIM_LINES} WHERE good
QUALIFY row_number() OVER (PARTITION BY folder, claimid ORDER BY file_name, line_no) = 1
"""

DELIVERED_BENEFICIARIES_SQL = f"""
SELECT {", ".join(BENEFICIARIES_SCHEMA.names)}
FROM {_typed_lines_sql(BENEFICIARIES_SCHEMA, "'beneficiaries'")} WHERE well_formed AND beneid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY beneid ORDER BY file_name, line_no) = 1
"""

DELIVERED_PROVIDERS_SQL = f"""
SELECT DISTINCT provider, NULL::INT AS label
FROM {_typed_lines_sql(PROVIDERS_SCHEMA, "'providers'")} WHERE well_formed AND provider IS NOT NULL
"""

FILE_VALIDATION_SQL = f"""
WITH files AS (
    SELECT folder, file_name, header,
           count(*) - 1 AS data_lines,
           count(*) FILTER (len(fields) != len(header)) AS ragged_lines,
           CASE folder WHEN 'inpatient' THEN {INPATIENT_SCHEMA.names}
                       WHEN 'outpatient' THEN {OUTPATIENT_SCHEMA.names}
                       WHEN 'beneficiaries' THEN {BENEFICIARIES_SCHEMA.names}
                       WHEN 'providers' THEN ['provider']
                       ELSE [] END AS required
    FROM {_LINES_WITH_HEADER} GROUP BY folder, file_name, header)
SELECT folder, file_name,
       coalesce(array_to_string(
           list_sort([name FOR name IN required IF NOT list_contains(header, name)]), ','), '')
           AS missing_columns,
       len([name FOR name IN header IF NOT list_contains(required, name)])::INT AS extra_columns,
       data_lines, ragged_lines,
       CASE WHEN len(required) = 0 THEN 'unknown_folder'
            WHEN NOT list_has_all(header, required) THEN 'missing_columns'
            WHEN data_lines = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM files
"""

INFERRED_TYPES_SQL = rf"""
WITH cells AS (
    SELECT folder, is_header, unnest(header) AS column_name, unnest(fields) AS cell
    FROM {_LINES_WITH_HEADER} WHERE len(fields) = len(header)),
kinds AS (
    SELECT folder, column_name,
           CASE WHEN is_header THEN 'header'
                WHEN cell IN ('', 'NA', 'None') THEN 'missing'
                WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})') THEN 'integer'
                WHEN regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})\.[0-9]+') THEN 'decimal'
                WHEN {_IS_DATE.format("cell")} THEN 'date'
                ELSE 'text' END AS kind
    FROM cells)
SELECT folder, column_name,
       CASE list_sort(list(DISTINCT kind) FILTER (kind NOT IN ('header', 'missing')))
            WHEN ['integer'] THEN 'bigint'
            WHEN ['decimal'] THEN 'double'
            WHEN ['decimal', 'integer'] THEN 'double'
            WHEN ['date'] THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind = 'missing') AS missing_values,
       count(*) FILTER (kind = 'integer') AS integer_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'date') AS date_values,
       count(*) FILTER (kind = 'text') AS text_values
FROM kinds GROUP BY folder, column_name
"""
