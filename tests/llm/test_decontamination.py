"""Test contamination detection against a brute-force comparison of all document-item pairs."""

import random
import re

import pandas as pd
import pytest

from claimrisk.llm import decontamination
from claimrisk.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from claimrisk.llm.queries import benchmark_contamination
from tests.llm.texts import bag, corpus, prose

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "contaminated", "n_items", "item_id", "containment")


def _words(text: str) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def _shingles(words: list[str], length: int) -> set:
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def _brute_force_contamination(docs, items) -> set:
    item_shingles = {item_id: _shingles(_words(text), 5) for item_id, text in items}
    results = set()
    for doc_id, text in docs:
        words = _words(text)
        doc_shingles = set().union(
            *(_shingles(words, length) for length in range(1, 6))
        )
        scores = [
            (len(item & doc_shingles) / len(item), -item_id)
            for item_id, item in item_shingles.items()
        ]
        matches = [score for score in scores if score[0] >= 0.75]
        score, item_id = max(matches, default=(0.0, None))
        results.add((doc_id, bool(matches), len(matches), item_id and -item_id, score))
    return results


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_detects_items_of_all_sizes_at_containment_threshold(spark, broadcast_bytes):
    rng = random.Random(1)
    items = [
        (size, prose(size, size + 4))
        for size in (1, 2, 3, 4, 8, 9, 16, 17, 40, 64, 300)
    ]
    docs = [(0, f"{prose(7000, 40_000)} “{items[4][1].upper()}”, {items[8][1]}")]
    for size, text in items:
        words = text.split()
        for n_missing in (0, size // 4, size // 4 + 1):
            start = rng.randint(0, n_missing)
            passage = " ".join(words[start : len(words) - n_missing + start])
            docs += [
                (len(docs), passage),
                (len(docs) + 1, f"{prose(-size, 1)}x {passage}\nend"),
            ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    rule = ContainmentRule(75, 5, broadcast_bytes)
    result_df = find_contamination(corpus(spark, docs), benchmark_df, rule)
    assert set(bag(result_df, *RESULT_COLUMNS)) == _brute_force_contamination(
        docs, items
    )


def test_detects_short_and_cjk_items_in_long_documents(spark):
    question = "哪一条河流经过这座古老的城市中心"
    items = [(size, prose(size, size, "qu xe zo wy")) for size in range(1, 6)] + [
        (6, question)
    ]
    passages = [text for _, text in items] + [text[:-1] for _, text in items]
    passages += [f"请问{question}呢", question[:9]]
    docs = list(
        enumerate(
            f"{prose(1, 900)}, {passage}. {prose(2, 900)}" for passage in passages
        )
    )
    result_df = find_contamination(
        corpus(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    results = set(bag(result_df, *RESULT_COLUMNS))
    assert results == _brute_force_contamination(docs, items)
    assert {row[0] for row in results if row[1]} == {0, 1, 2, 3, 4, 5, 11, 12}


def test_shared_template_does_not_generate_candidate_pairs(spark):
    template, rule = prose(0, 13), ContainmentRule()
    items = [
        (n, f"{template} {prose(n, 4 + n % 20, 'qu xe zo wy pi fa')}")
        for n in range(500)
    ]
    docs = [
        (n, f"{prose(n, 30)} {template} {prose(n + 1, 30)}") for n in range(1, 2000)
    ]
    sketches = decontamination._sketch_items(
        spark.createDataFrame(items, ITEMS_SCHEMA), rule
    )
    hash_bounds = decontamination._compute_hash_bounds(sketches, rule)
    pairs_df = decontamination._candidates(
        corpus(spark, [*docs, items[19]]), sketches, hash_bounds, rule
    )
    assert 1 <= pairs_df.count() <= 5


def test_handles_edge_case_documents_and_items(spark, odd, empty):
    duplicate_text = prose(-7, 20)
    null_id_text = prose(9003, 12)
    items = [
        (5, duplicate_text),
        (4, duplicate_text),
        (None, null_id_text),
        (1, None),
        (2, "?!"),
        (3, "lowest"),
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(odd, benchmark_df)
    assert result_df.count() == odd.count()
    expected = {
        (7, True, 1, 4, 1.0): 2,
        (8, True, 1, 4, 1.0): 1,
        (None, True, 1, None, 1.0): 1,
    }
    expected |= {(5, True, 1, 4, 1.0): 1, (-(2**63), True, 1, 3, 1.0): 1}
    assert bag(result_df.where("contaminated"), *RESULT_COLUMNS) == expected
    clean_df = odd.where("text IS NULL OR doc_id > 0 AND doc_id NOT IN (5, 7, 8)")
    assert bag(drop_contaminated(odd, benchmark_df)) == bag(clean_df)
    assert bag(drop_contaminated(odd, benchmark_df.limit(0))) == bag(odd)
    assert find_contamination(empty, benchmark_df).isEmpty()


def test_sample_documents_match_brute_force(spark, medium_tables):
    docs = pd.read_parquet(f"{medium_tables}/documents.parquet")[["doc_id", "text"]]
    items = pd.read_parquet(f"{medium_tables}/benchmark.parquet")
    expected = _brute_force_contamination(docs.to_numpy(), items.to_numpy())
    assert any(row[1] for row in expected)
    assert set(bag(benchmark_contamination(spark, medium_tables))) == expected
