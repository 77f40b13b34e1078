"""Test circulant MinHash, and near-duplicate clustering against an all-pairs comparison."""

import itertools
import random

import duckdb
import numpy as np
import pytest

from claimrisk.llm.minhash import CirculantMinHash, SimilarityRule
from claimrisk.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimrisk.llm.queries import near_duplicates
from claimrisk.llm.queries_sql import NEAR_DUPLICATES_SQL
from tests.llm.texts import bag, corpus, prose, words_of
from tests.support import assert_same_rows


def _brute_force_clusters(texts: list[str]) -> set:
    doc_words = [[word.lower() for word in words_of(text)] for text in texts]
    shingles = [
        set(zip(*(words[i:] for i in range(min(5, len(words)))))) for words in doc_words
    ]
    groups = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            0
            < 75 * len(shingles[a] | shingles[b])
            <= 100 * len(shingles[a] & shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return {(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)}


def _make_edge_case_texts() -> list[str]:
    """Build near-threshold copies, a long transitive chain and distinct texts sharing a passage."""
    rng, texts = random.Random(4), []
    for copy_index in range(150):
        words = prose(1, 100).split()
        for position in rng.sample(range(100), rng.randint(1, 4)):
            words[position] = f"edit{copy_index}"
        texts.append(" ".join(words))
    chain_words = prose(2, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [f"{prose(3, 60)} {prose(100 + n, rng.randint(5, 30))}" for n in range(80)]
    texts += [prose(5, size + 4) for size in (100, 75, 56)]
    texts += [
        "Two  Words",
        "two\nwords",
        "two words too",
        "É b",
        "é b",
        "a b c d e f",
        "a b c d e",
    ]
    rng.shuffle(texts)
    return texts


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    small_minhash = CirculantMinHash(6, seed=1, dimensions=16)
    members = np.array([1, 5, 30], np.uint64)
    indices = small_minhash.scatter[members % 16]
    expected = [
        np.roll(small_minhash.values, -shift)[indices].min() for shift in range(6)
    ]
    assert list(small_minhash.signature(members)) == expected
    minhash = CirculantMinHash(2000, seed=1)
    hashes = np.random.default_rng(2).integers(0, 2**63, 2000).astype(np.uint64)
    matches = minhash.signature(hashes[:1500]) == minhash.signature(hashes[500:])
    assert matches.mean() == pytest.approx(0.5, abs=0.04)


def test_groups_match_brute_force(spark):
    texts = _make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        corpus(spark, enumerate(texts)), broadcast_bytes=0
    )
    assert set(bag(groups_df)) == _brute_force_clusters(texts)


def test_groups_match_brute_force_with_single_lsh_bucket(spark):
    class SingleBucketRule(SimilarityRule):
        def _buckets(self, signatures):
            return np.zeros((len(signatures), 1), np.int64)

    texts = _make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        corpus(spark, enumerate(texts)), SingleBucketRule()
    )
    assert set(bag(groups_df)) == _brute_force_clusters(texts)


def test_handles_edge_case_rows(odd, empty):
    groups = bag(find_near_duplicate_groups(odd), "doc_id", "component_id", "kept")
    expected = bag(
        odd.selectExpr("doc_id", "if(doc_id = 8, 7, doc_id)", "NOT doc_id <=> 8")
    )
    assert groups == expected
    assert find_near_duplicate_groups(empty).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd):
    null_id_df = odd.filter("doc_id = 9").selectExpr(
        "bigint(NULL) AS doc_id", "* EXCEPT (doc_id)"
    )
    expected = dict.fromkeys(bag(odd.filter("NOT doc_id <=> 8")), 1)
    assert bag(drop_near_duplicates(odd.union(null_id_df))) == expected


def test_sample_documents_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(near_duplicates(spark, medium_tables), expected)
