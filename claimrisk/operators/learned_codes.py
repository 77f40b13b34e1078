"""Claim flags and provider features for diagnosis and physician codes learned from data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions import slots
from claimrisk.schema import CLAIM_KEY, DIAGNOSIS_CODE_COLUMNS, PHYSICIAN_ROLES

# Each item becomes a column. The usual share thresholds of 1% and 0.2% yield at most 2,500 items.
MAX_ITEMS = 10_000

_PREFIXES = {"diagnosis": "diag", "physician": "phy"}
_FALLBACK_COLUMNS = ("none_diagcode", "other_diagcode", "none_phy")


def _column_name(kind: str, item: str) -> str:
    """Derive a deterministic column name from the kind and item, hashing non-standard codes."""
    if re.fullmatch("[A-Z0-9]{1,20}", item):
        return f"{_PREFIXES[kind]}_{item.lower()}"
    return f"{_PREFIXES[kind]}__{hashlib.sha256(item.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class LearnedCodes:
    """Mapping of each feature column, including fallback columns, to its ``kind`` and ``item``."""

    columns: Mapping[str, tuple[str, str]]

    @classmethod
    def of(cls, codes_df: DataFrame, max_items: int = MAX_ITEMS) -> LearnedCodes:
        """Build the mapping from a DataFrame of ``kind`` (diagnosis or physician) and ``item``."""
        items = sorted(
            map(tuple, codes_df.select("kind", "item").limit(max_items + 1).collect())
        )
        if len(items) > max_items:
            raise InputError(
                f"over {max_items} items cannot each be a column; raise the shares"
            )
        fallback_columns = {name: ("rest", name) for name in _FALLBACK_COLUMNS}
        return cls({_column_name(*item): item for item in items} | fallback_columns)

    def _of_kind(self, target_kind: str) -> dict[str, str]:
        return {
            name: item
            for name, (kind, item) in self.columns.items()
            if kind == target_kind
        }

    def flag(self, claims: DataFrame) -> DataFrame:
        """Return each claim's key and provider with a 0/1 flag for every feature column."""
        diagnoses = self._of_kind("diagnosis")
        flags = {
            **slots.code_flags(DIAGNOSIS_CODE_COLUMNS, diagnoses),
            **slots.code_flags(PHYSICIAN_ROLES, self._of_kind("physician")),
            "none_diagcode": 1 - slots.any_non_null(DIAGNOSIS_CODE_COLUMNS),
            "other_diagcode": slots.has_other_code(
                DIAGNOSIS_CODE_COLUMNS, diagnoses.values()
            ),
            "none_phy": 1 - slots.any_non_null(PHYSICIAN_ROLES),
        }
        return claims.withColumns(flags).select(*CLAIM_KEY, "provider", *self.columns)

    def totals(self, flagged_claims: DataFrame) -> DataFrame:
        """Compute ``claim_count`` and the sum of each flag per provider."""
        sums = (F.expr(f"sum({name}) AS {name}") for name in self.columns)
        return flagged_claims.groupBy("provider").agg(
            F.count("*").alias("claim_count"), *sums
        )

    def per_item(self, totals: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Unpivot ``totals`` to one row per provider, ``kind`` and ``item``, including zeros."""
        kinds, items = (
            F.lit(list(values))[F.col("at")] for values in zip(*self.columns.values())
        )
        counts = F.posexplode(F.array(*self.columns)).alias("at", "claims")
        return totals.select("provider", counts, *passthrough_columns).select(
            "provider",
            kinds.alias("kind"),
            items.alias("item"),
            "claims",
            *passthrough_columns,
        )
