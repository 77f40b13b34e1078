"""Code vocabularies for flag columns, and the provider feature sets derived from them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import TypeVar

from claimrisk.errors import InputError
from claimrisk.schema import (
    ANNUAL_AMOUNT_COLUMNS,
    COVERAGE_MONTH_COLUMNS,
    DEDUCTIBLE,
    REIMBURSED,
)

Code = TypeVar("Code", str, int)

# Frequently billed ICD-9 diagnoses. Each gets a flag column in the cleaned claims.
FLAGGED_DIAGNOSES = tuple("""
    4019 25000 2724 V5869 4011 42731 V5861 2720 2449 4280 53081 41401 496 2859
    41400 78079 5990 28521 3051 2809 311 73300 58881 71590 5859 V4581 2722
    """.split())
# The eight most common of those diagnoses, which are also counted per provider.
TOP_DIAGNOSES = ("V5869", "V5861", "2724", "4011", "2449", "4019", "25000", "42731")
# Frequently billed ICD-9 procedures.
TOP_PROCEDURES = (4019, 9904, 2724, 8154, 66, 3893, 3995, 4516, 3722, 8151, 8872)
# Patient state codes that are counted per provider.
TOP_STATES = (5, 10, 33, 45, 14, 39)

DEGREE_FEATURES = ("patient_connections", "attphys_connections")
BASE_SUM_FEATURES = (
    "deceased",
    "has_admit_code",
    "inpatient",
    "has_procedure",
    "procedure_count",
    "diagnosis_count",
    "renal",
    "duplicate",
)
MEAN_FEATURES = (
    REIMBURSED,
    DEDUCTIBLE,
    "treatment_days",
    "claim_days",
    "age",
    "gender_flag",
    "num_chronic",
    *COVERAGE_MONTH_COLUMNS,
    *ANNUAL_AMOUNT_COLUMNS,
)

NUM_TOP_PHYSICIANS = 10
PHYSICIAN_FEATURES = (
    *(f"phy_{rank}" for rank in range(1, NUM_TOP_PHYSICIANS + 1)),
    "none_phy",
    "other_diagcode",
)
FEATURE_SETS = ("full", "no_death", "procedures", "diagnoses", "physicians")


def map_flag_columns(prefix: str, codes: Iterable[Code]) -> dict[str, Code]:
    """Map flag column names to codes, e.g. ``diag_v5869`` to ``V5869`` for the prefix ``diag``."""
    code_by_column: dict[str, Code] = {}
    for code in codes:
        column = f"{prefix}_{re.sub('[^a-z0-9]', '_', str(code).lower())}"
        if code_by_column.setdefault(column, code) != code:
            raise InputError(
                f"codes {code_by_column[column]!r} and {code!r} would share the column {column}"
            )
    return code_by_column


@dataclass(frozen=True)
class Vocabulary:
    """The diagnoses, procedures, states and physicians used for flags and provider features.

    If ``physicians`` is empty, the most frequent physicians in the data are used.
    """

    flagged_diagnoses: tuple[str, ...] = FLAGGED_DIAGNOSES
    main_diagnoses: tuple[str, ...] = TOP_DIAGNOSES
    procedures: tuple[int, ...] = TOP_PROCEDURES
    states: tuple[int, ...] = TOP_STATES
    physicians: tuple[str, ...] = ()

    @property
    def diagnosis_flags(self) -> dict[str, str]:
        """Mapping of column name to code for each claim-level diagnosis flag."""
        return map_flag_columns("diag", (*self.flagged_diagnoses, *self.main_diagnoses))

    @property
    def procedure_flags(self) -> dict[str, int]:
        return map_flag_columns("proc", self.procedures)

    @property
    def state_flags(self) -> dict[str, int]:
        return map_flag_columns("state", self.states)

    @property
    def sum_features(self) -> tuple[str, ...]:
        """The claim columns that are summed per provider."""
        diagnoses = map_flag_columns("diag", self.main_diagnoses)
        return (
            *BASE_SUM_FEATURES,
            *diagnoses,
            *self.procedure_flags,
            *self.state_flags,
        )

    def features(self, feature_set: str = "full") -> tuple[str, ...]:
        """Return the ordered feature names for one of ``FEATURE_SETS``."""
        if feature_set not in FEATURE_SETS:
            raise InputError(
                f"unknown feature set {feature_set!r}; choose from {FEATURE_SETS}"
            )
        if feature_set == "physicians":
            return self.features("diagnoses") + PHYSICIAN_FEATURES
        excluded_prefixes = {
            "full": (),
            "no_death": ("deceased",),
            "procedures": ("state_",),
            "diagnoses": ("state_", "proc_"),
        }[feature_set]
        all_features = (
            "claim_count",
            *DEGREE_FEATURES,
            *self.sum_features,
            *MEAN_FEATURES,
        )
        return tuple(
            name for name in all_features if not name.startswith(excluded_prefixes)
        )


DEFAULT_VOCABULARY = Vocabulary()
FEATURES = DEFAULT_VOCABULARY.features()
