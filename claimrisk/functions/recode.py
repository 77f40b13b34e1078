"""Encode the raw tables' categorical values as 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk.schema import CONDITIONS

MISSING_TOKEN = "None"


def present(column: str) -> Column:
    """Return 1 if the column is not null, else 0."""
    return F.expr(f"int(`{column}` IS NOT NULL)")


def equals(column: str, value: int) -> Column:
    """Return 1 if the column equals ``value``, else 0 (including for null)."""
    return F.expr(f"int(`{column}` <=> {value:d})")


def fraud_label() -> Column:
    """Return 1 for exactly ``Yes``, 0 for exactly ``No`` and null otherwise."""
    return F.expr("CASE potentialfraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END")


def renal_flag() -> Column:
    """Return 1 for ``Y``, 0 for ``0`` and null otherwise."""
    return F.expr("CASE renaldiseaseindicator WHEN 'Y' THEN 1 WHEN '0' THEN 0 END")


def condition_flags() -> dict[str, Column]:
    """Recode 2 ("no") to 0 in each chronic condition column."""
    return {name: F.expr(f"if({name} = 2, 0, {name})") for name in CONDITIONS}


def chronic_count() -> Column:
    """Count the patient's chronic conditions; works before or after ``condition_flags``."""
    return F.expr(" + ".join(f"int({name} <=> 1)" for name in CONDITIONS))


def fill_null_token(column: str, token: str = MISSING_TOKEN) -> Column:
    """Cast the column to string and replace nulls with ``token``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(token))


def fill_null_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))
