"""Tests for Feistel permutations and the shard assignment built on them."""

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from claimrisk.llm.feistel import permute_index
from claimrisk.llm.queries import shard_assignments
from claimrisk.llm.sharding import assign_shards, write_shards
from tests.llm.texts import bag, corpus, reference_cycle_walk


def _global_positions(assigned_df, num_shards: int) -> list[int]:
    assignments = bag(assigned_df, "shard", "slot").elements()
    return sorted(slot * num_shards + shard for shard, slot in assignments)


def test_permutation_matches_reference_implementation(spark):
    permuted_df = spark.range(1_000).select(
        permute_index(F.col("id"), F.lit(1_000), F.lit(7))
    )
    key = (7).to_bytes(4, "little")
    assert [position for (position,) in permuted_df.collect()] == [
        reference_cycle_walk(n, 1_000, key) for n in range(1_000)
    ]


def test_permutation_is_bijective_for_each_domain_size(spark):
    sizes_df = spark.range(1, 131).union(spark.range(5003, 5004)).toDF("size")
    indices_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    permuted_pdf = indices_df.withColumn(
        "to", permute_index(F.col("index"), F.col("size"), F.lit(1))
    ).toPandas()
    for size, group in permuted_pdf.groupby("size"):
        assert sorted(group.to) == list(range(size))
    largest_permutation = (
        permuted_pdf[permuted_pdf["size"] == 5003].sort_values("index").to.to_numpy()
    )
    assert abs(np.corrcoef(largest_permutation, np.arange(5003))[0, 1]) < 0.05
    assert (
        abs(np.corrcoef(largest_permutation[1:], largest_permutation[:-1])[0, 1]) < 0.05
    )


def test_large_domains_do_not_overflow(spark):
    size = 2**61 + 1
    permuted_df = spark.range(size - 500, size).select(
        permute_index(F.col("id"), F.lit(size), F.lit(1))
    )
    positions = {position for (position,) in permuted_df.collect()}
    assert len(positions) == 500 and 0 <= min(positions) and max(positions) < size


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = corpus(spark, [(3 * i, "same text") for i in range(200)])
    baseline = bag(assign_shards(docs_df, 7), "doc_id", "shard", "slot")
    assert (
        bag(assign_shards(docs_df.repartition(5), 7), "doc_id", "shard", "slot")
        == baseline
    )
    assert (
        bag(assign_shards(docs_df, 7, seed=1), "doc_id", "shard", "slot") & baseline
    ).total() < 10


def test_edge_case_rows_get_unique_slots_and_preserve_columns(odd, empty):
    assigned_df = assign_shards(odd, 4)
    assert _global_positions(assigned_df, 4) == list(range(odd.count()))
    assert bag(assigned_df.drop("shard", "slot")) == bag(odd.drop("shard"))
    assert assign_shards(empty).isEmpty()


def test_written_shards_are_sorted_by_slot(odd, tmp_path):
    assigned_df = assign_shards(odd.select("doc_id", "text"), 3)
    assert bag(
        write_shards(assigned_df, f"{tmp_path}/out"), *assigned_df.columns
    ) == bag(assigned_df)
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("out/shard=*/*.parquet")):
        slots_by_shard[file.parent] += pd.read_parquet(file).slot.tolist()
    assert sorted(slots_by_shard.values()) == [
        [0, 1, 2, 3],
        [0, 1, 2, 3, 4],
        [0, 1, 2, 3, 4],
    ]


def test_shard_assignments_include_size_and_checksum(spark, small_tables):
    assigned_df = shard_assignments(spark, small_tables)
    texts = (
        pd.read_parquet(f"{small_tables}/documents.parquet").set_index("doc_id").text
    )
    encoded = texts.str.encode("utf-8")
    expected = {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    }
    assert set(bag(assigned_df, "doc_id", "size", "text_crc32")) == expected
    assert _global_positions(assigned_df, 16) == list(range(len(texts)))
