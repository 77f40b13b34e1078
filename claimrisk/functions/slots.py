"""Expressions over slots: the numbered diagnosis, procedure and physician columns of a claim.

They avoid higher-order array functions, which would disable whole-stage code generation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk.schema import ADMIT_CODE, DIAGNOSIS_CODE_COLUMNS, PROCEDURE_CODE_COLUMNS

MASK_PREFIX = "_mask_"

_FLAGS_PER_MASK = 62


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns``, including duplicate codes."""
    return F.expr(" + ".join(f"int(`{col}` IS NOT NULL)" for col in columns))


def any_non_null(columns: Sequence[str]) -> Column:
    """Return 1 if any of ``columns`` is not null, else 0."""
    return F.expr(f"int(coalesce({', '.join(columns)}) IS NOT NULL)")


def code_flags(
    columns: Sequence[str], codes: Mapping[str, str | int]
) -> dict[str, Column]:
    """Build a flag for each named code: 1 if any of ``columns`` equals it, else 0."""
    code_array, true = F.array(*columns), F.lit(True)
    return {
        name: F.array_contains(code_array, code).eqNullSafe(true).cast("int")
        for name, code in codes.items()
    }


def _mask_layout(names: Iterable[str]) -> dict[str, tuple[str, ...]]:
    """Map each bitmask column to its flag names, least significant bit first."""
    return {
        MASK_PREFIX + batch[0]: batch
        for batch in itertools.batched(names, _FLAGS_PER_MASK)
    }


def code_masks(
    columns: Sequence[str], codes: Mapping[str, str | int]
) -> dict[str, Column]:
    """Pack ``code_flags`` into bitmasks, which are far cheaper to shuffle than flags or slots."""
    masks, zero = {}, F.lit(0)
    for mask_col, names in _mask_layout(codes).items():
        bits = F.lit(2 ** np.arange(len(names), dtype=np.int64))
        code_to_bit = F.map_from_arrays(F.lit([codes[name] for name in names]), bits)
        matched_bits = (
            F.coalesce(F.try_element_at(code_to_bit, col), zero) for col in columns
        )
        masks[mask_col] = reduce(Column.bitwiseOR, matched_bits)
    return masks


def unpack_flags(codes: Mapping[str, str | int]) -> dict[str, Column]:
    """Unpack the 0/1 flags from bitmasks built by ``code_masks`` with the same ``codes``."""
    return {
        name: F.expr(f"if({mask_col} & {1 << bit}L = 0, 0, 1)")
        for mask_col, names in _mask_layout(codes).items()
        for bit, name in enumerate(names)
    }


def distinct_codes(columns: Sequence[str], without: Iterable[str] = ()) -> Column:
    """Return an array of the distinct non-null values in ``columns``, excluding ``without``."""
    return F.array_except(
        F.array(*columns), F.lit([None, *without]).cast("array<string>")
    )


def has_other_code(columns: Sequence[str], codes: Iterable[str]) -> Column:
    """Return 1 if any of ``columns`` has a non-null value outside ``codes``, else 0."""
    return (F.size(distinct_codes(columns, without=codes)) > 0).cast("int")


def code_signature() -> Column:
    """Build a compact, collision-free string key for a claim's billing codes.

    The key encodes every diagnosis and procedure column by position, and whether an admission code
    is present. Diagnoses are free text, so they are length-prefixed to avoid delimiter collisions.
    """
    parts = [
        f"concat(octet_length({col}), ':', {col})" for col in DIAGNOSIS_CODE_COLUMNS
    ]
    parts += [f"string({col})" for col in PROCEDURE_CODE_COLUMNS]
    parts_sql = ", ".join(f"coalesce({part}, '')" for part in parts)
    return F.expr(
        f"concat_ws(',', {parts_sql}, if({ADMIT_CODE} IS NULL, '', 'admitted'))"
    )
