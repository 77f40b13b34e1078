"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from claimrisk.sources.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 24
# Per-entry overhead of a broadcast hash table: length fields, a pointer and unused slots.
_BYTES_PER_ENTRY = 48
# A hash's top bits select one of 2**20 64-bit words; its lowest six select a bit in that word.
_WORD_BITS = 20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that was just aggregated to one row per key.

    Adaptive query execution splits a skewed key across tasks, but only if both sides of the join
    come directly from a shuffle. An aggregate is already partitioned by its key and would skip that
    shuffle, so it is rebalanced first. Materialized tables do not need rebalancing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(table.hint("rebalance"), keys, how)


def outer_lookup_join(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Full outer join ``rows`` to ``tables``, a mapping of unique join key to materialized table.

    Spark supports neither skew splitting nor broadcasting for a full outer join, so this left joins
    each table and then appends its unmatched rows.
    """
    joined_df = rows
    for key, table in tables.items():
        joined_df = joined_df.join(table, key, "left")
    for key, table in tables.items():
        unmatched_df = table.join(rows.select(key).distinct(), key, "left_anti")
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on a value's in-memory size in bytes."""
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case _:
            payload_bytes = zero
    return _BYTES_PER_FIELD + F.coalesce(payload_bytes, zero)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate an upper bound on each row's in-memory size in bytes."""
    return sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in table.schema
    )


def fits_broadcast(table: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan ``table`` and check whether its estimated in-memory size is at most ``limit`` bytes."""
    return (table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0) <= limit


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits in ``limit`` bytes."""
    return F.broadcast(table) if fits_broadcast(table, limit) else table


def _keys_fit_broadcast(keys: DataFrame, limit: int) -> bool:
    """Check whether the hash table the driver would build for ``keys`` fits in ``limit`` bytes.

    Each key is stored twice: once as the hash key and once as the row.
    """
    return (
        keys.agg(F.sum(2 * estimate_row_bytes(keys) + _BYTES_PER_ENTRY)).first()[0] or 0
    ) <= limit


def hashes_fit_broadcast(num_hashes: int, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether ``num_hashes`` 64-bit hashes fit in ``limit`` bytes of memory."""
    return num_hashes * _BYTES_PER_FIELD <= limit


def _prefilter_by_bitmap(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` may match a ``_hash``, using a size-bounded broadcast bitmap."""

    def get_word_index(hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 64 - _WORD_BITS)

    bits = F.expr("bit_or(shiftleft(1L, int(_hash & 63))) AS _bits")
    bitmap = hashes.groupBy(get_word_index(F.col("_hash")).alias("_word")).agg(bits)
    is_set = F.bit_get("_bits", key_hash.bitwiseAND(63).cast("int")) == 1
    return rows.join(
        F.broadcast(bitmap),
        (get_word_index(key_hash) == F.col("_word")) & is_set,
        "left_semi",
    )


def filter_by_key_hash(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Keep the ``rows`` whose ``xxhash64`` of ``key`` is in the single-column ``hashes`` table.

    Intended for cases where few rows match. If ``can_broadcast`` (see ``hashes_fit_broadcast``),
    rows are filtered without a shuffle. Otherwise a bitmap drops most of them before the shuffle,
    and the rest go through a shuffle hash join, which avoids a sort.
    """
    hashes = hashes.toDF("_hash")
    key_hash = F.xxhash64(*key)
    if can_broadcast:
        return rows.join(F.broadcast(hashes), key_hash == F.col("_hash"), "left_semi")
    rebalanced_hashes = hashes.distinct().hint("rebalance").hint("shuffle_hash")
    return _prefilter_by_bitmap(rows, key_hash, hashes).join(
        rebalanced_hashes, key_hash == F.col("_hash"), "left_semi"
    )


def filter_matching_rows(
    rows: DataFrame, table: DataFrame, key: str, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in the materialized ``table``.

    Intended for cases where nearly all rows match. If a hash table of the lookup keys would exceed
    ``limit`` bytes, the unmatched keys are computed from distinct keys and removed with an anti
    join instead. The rows are shuffled only if the unmatched keys are also too large to broadcast.
    """
    keys = table.select(key)
    if _keys_fit_broadcast(keys, limit):
        return rows.join(F.broadcast(keys), key, "left_semi")
    # Force a sort-merge left join. Spark would otherwise broadcast these keys based on their
    # compressed size, and would push an anti join below the distinct.
    flagged_keys = keys.withColumn("_matched", F.lit(True)).hint("merge")
    joined_keys = rows.select(key).distinct().join(flagged_keys, key, "left")
    unmatched_keys = materialize(
        joined_keys.filter("_matched IS NULL").select(key), "stray-keys"
    )
    non_null_rows = rows.filter(F.col(key).isNotNull())
    return non_null_rows.join(
        broadcast_if_small(unmatched_keys, limit), key, "left_anti"
    )
