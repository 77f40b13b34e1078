"""Ratio expressions with explicit division-by-zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.try_divide(part * 100.0, total)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on null input or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
