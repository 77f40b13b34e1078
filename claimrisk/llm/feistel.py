"""Keyed pseudorandom permutations of [0, n), as column expressions that need no lookup table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk.llm.corpus import let

_ROUNDS = 6


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``[0, size)`` determined by ``key``.

    A Feistel network permutes the smallest near-square grid that holds ``size`` values (Black and
    Rogaway 2002). Out-of-range results are re-encrypted until they are in range (cycle walking). A
    walk visits each out-of-range value at most once and there are fewer than sqrt(size) of them, so
    walks are rare, have an exact upper bound, and take linear time in total.
    """
    width = F.ceil(F.sqrt(size))
    height = integer_divide(size + width - 1, width)
    max_steps = width * height - size

    def apply_round(value: Column, round_number: Column) -> Column:
        left = integer_divide(value, height)
        right = value % height
        return (
            width * right
            + (left + F.pmod(F.xxhash64(key, round_number, right), width)) % width
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), value, apply_round)

    def walk_step(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(initial: Column) -> Column:
        return F.when(initial < size, initial).otherwise(
            F.aggregate(F.sequence(F.lit(1), max_steps), initial, walk_step)
        )

    return let(encrypt(index.cast("bigint")), cycle_walk)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
