"""Deterministic pseudo-random values computed by hashing a seed and a row key.

Unlike ``rand``, they don't depend on row order, cluster size or task retries. ``purpose`` salts
the hash so that different uses of the same seed are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_FRACTION_BITS = 53


def random_long(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}/{seed}"), *key_cols)


def random_index(
    size: Column | int, seed: int, purpose: str, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer in ``[0, size)``."""
    return F.pmod(random_long(seed, purpose, *key_cols), F.lit(size))


def random_fraction(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(
        random_long(seed, purpose, *key_cols), 64 - _FRACTION_BITS
    )
    return bits / float(2**_FRACTION_BITS)
