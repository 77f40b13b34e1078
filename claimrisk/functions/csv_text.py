"""Expressions for splitting CSV lines and strictly parsing their fields.

Spark's CSV reader applies one schema by position to all files and doesn't expose a line's field
count. Here each incoming file has its own column order, and lines with the wrong number of fields
must be counted and quarantined. Every function takes the name of a string column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

VALUE_KINDS = ("missing", "integer", "decimal", "date", "text")

# Null markers used in the source files.
_MISSING = "('', 'NA', 'None')"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_NUMBER = r"\A-?[0-9]++(?:\.0++)?\z"
_PLAIN_INTEGER = r"\A-?(?:0|[1-9][0-9]{0,17})\z"
_PLAIN_DECIMAL = r"\A-?(?:0|[1-9][0-9]{0,17})\.[0-9]++\z"


def split_fields(line_col: str) -> Column:
    """Split a CSV record into fields, preserving quotes. A blank line yields one field."""
    return F.expr(f"""if(contains({line_col}, '"'),
               regexp_extract_all(concat({line_col}, ','), r'{_FIELD}', 1),
               split({line_col}, ','))""")


def _unquote_sql(column: str) -> str:
    inner_sql = f"substr({column}, 2, length({column}) - 2)"
    return f"""if({column} LIKE '"%"', replace({inner_sql}, '""', '"'), {column})"""


def unquote(column: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.expr(_unquote_sql(column))


def header_names(fields_col: str) -> Column:
    """Convert the ``split_fields`` output for a header line to lowercase column names."""
    return F.expr(f"transform({fields_col}, field -> lower({_unquote_sql('field')}))")


def _parse_date_sql(column: str) -> str:
    return f"if({column} RLIKE r'{_DATE}', try_cast({column} AS date), NULL)"


def parse_as(column: str, data_type: DataType) -> Column:
    """Parse unquoted text as ``data_type`` without trimming; missing or invalid values are null.

    Dates must be valid ``yyyy-MM-dd`` dates. Numbers are ASCII digits with an optional minus sign
    and fraction. Integers must be whole and in range, so ``66.0`` and ``0066`` both parse as 66.
    """
    if isinstance(data_type, StringType):
        return F.expr(f"if({column} IN {_MISSING}, NULL, {column})")
    if isinstance(data_type, DateType):
        return F.expr(_parse_date_sql(column))
    if isinstance(data_type, DoubleType):
        as_double = f"try_cast({column} AS double)"
        is_finite = (
            f"(octet_length({column}) < 300 OR abs({as_double}) < double('inf'))"
        )
        return F.expr(
            f"if({column} RLIKE r'{_NUMBER}' AND {is_finite}, {as_double}, NULL)"
        )
    if isinstance(data_type, IntegralType):
        as_integer = (
            f"try_cast(substring_index({column}, '.', 1) AS {data_type.simpleString()})"
        )
        return F.expr(f"if({column} RLIKE r'{_WHOLE_NUMBER}', {as_integer}, NULL)")
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")


def infer_value_kind(column: str) -> Column:
    """Return the first match in ``VALUE_KINDS``. Leading zeros indicate a code, typed as text."""
    return F.expr(f"""CASE WHEN {column} IN {_MISSING} THEN 'missing'
                 WHEN {column} RLIKE r'{_PLAIN_INTEGER}' THEN 'integer'
                 WHEN {column} RLIKE r'{_PLAIN_DECIMAL}' THEN 'decimal'
                 WHEN {_parse_date_sql(column)} IS NOT NULL THEN 'date'
                 ELSE 'text' END""")
