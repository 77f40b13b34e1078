"""Deterministically shuffle the corpus into shards with equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED, random_long
from claimrisk.llm.corpus import row_key, unpacked, join_rows
from claimrisk.llm.feistel import permute_index, integer_divide
from claimrisk.operators.ranking import with_rank
from claimrisk.sources.scratch import materialize
from claimrisk.sources.sinks import replacing, create_writer


def assign_shards(
    docs: DataFrame, num_shards: int = 16, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows are ranked by ascending ``doc_id``, and a Feistel permutation maps each rank to a position.
    Positions are assigned to shards round-robin, so row counts differ by at most one and shard and
    slot can be derived from the rank alone. Only keys are sorted; texts are shuffled once.

    Null ids sort first, and ties are broken by a row digest. Every row gets its own slot, including
    duplicates. Identical texts are distributed like any other rows.
    """
    if num_shards < 1:
        raise InputError("there must be at least one shard")
    # Duplicate rows are interchangeable, so any materialized unique id works as a tiebreaker.
    keys_df = docs.select(
        row_key(docs).alias("key"), F.monotonically_increasing_id().alias("serial")
    )
    ranked_df = with_rank(materialize(keys_df, "row-keys"), [], ["key", "serial"])
    position = permute_index(
        F.col("rank") - 1, F.col("rank_total"), random_long(seed, "shards")
    )
    return unpacked(
        join_rows(ranked_df.select("key", position.alias("position")), docs),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=integer_divide(F.col("position"), num_shards),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Reading a shard's files in name order yields its rows in slot order. Multiple tasks can write
    to the same shard.
    """
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with replacing(spark, path) as target_path:
        create_writer(sorted_df).partitionBy("shard").parquet(target_path)
    return spark.read.schema(sharded_df.schema).parquet(path)
