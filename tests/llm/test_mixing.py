"""Test source mixing: word targets, shard allocation, and block and document outputs."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from claimrisk.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    list_sources,
    mix_sources,
    allocate_shard_blocks,
)
from claimrisk.llm.queries import source_mix, build_standard_mix
from tests.llm.texts import (
    bag,
    corpus,
    make_edge_case_rows,
    reference_xxhash64,
    reference_cycle_walk,
    words_of,
)

RECIPE = MixConfig(block_words=16, shards=4)
WEIGHTS = {"a": 3, "b": 1, None: 2}


def test_redistributes_shortfall_from_capped_sources():
    # Of 1,500 words, a's share of 750 is capped at 200; c's new share of 867 is capped at 700.
    sizes = {"a": 100, "b": 550, "c": 350}
    weights = {"a": 3, "b": 1, "c": 2}
    assert compute_capped_targets(sizes, weights, MixConfig()) == {
        "a": 200,
        "b": 600,
        "c": 700,
    }
    assert compute_capped_targets(sizes, {"a": 1}, MixConfig()) == {
        "a": 200,
        "b": 0,
        "c": 0,
    }


def test_shard_counts_meet_quotas_with_multinomial_variance():
    counts = allocate_shard_blocks([60_001, 0, 30_000, 10_000], 100, seed=1)
    assert counts.sum(axis=0).tolist() == [60_001, 0, 30_000, 10_000]
    assert set(counts.sum(axis=1)) == {1000, 1001}
    assert counts[:, 0].std() == pytest.approx((1000 * 0.6 * 0.4) ** 0.5, rel=0.25)


@pytest.fixture(scope="module")
def numbered(spark):
    """Build documents of "doc_id/position" words: 160 in source a, 1,010 in b, 430 in null."""
    sizes = (
        [("a", 40)] * 4 + [("b", 3)] * 70 + [("b", 800), (None, 0)] + [(None, 43)] * 10
    )
    rows = [
        (
            doc_id,
            "\n".join(f"{doc_id}/{position}" for position in range(size)),
            None,
            source,
        )
        for doc_id, (source, size) in enumerate(sizes)
    ]
    return corpus(spark, rows)


def test_blocks_documents_and_usage_are_consistent(numbered):
    mix = mix_sources(
        numbered, WEIGHTS, MixConfig(volume=1.0, block_words=16, shards=4)
    )
    usage = mix.usage().toPandas().fillna("null")
    assert usage.groupby("source").taken.sum().to_dict() == {
        "a": 320,
        "b": 427,
        "null": 853,
    }

    blocks = mix.blocks().collect()
    block_words = [
        [word for _, text in block.passages for word in text.split()]
        for block in blocks
    ]
    assert (
        max(map(len, block_words)) == 16
        and sum(len(words) < 16 for words in block_words) <= 3
    )
    positions = sorted(block.slot * 4 + block.shard for block in blocks)
    assert positions == list(range(len(blocks)))
    ordered_sources = [
        block.source for block in sorted(blocks, key=lambda block: block[:2])
    ]
    assert np.mean([a != b for a, b in zip(ordered_sources, ordered_sources[1:])]) > 0.4

    word_counts = Counter(word for words in block_words for word in words)
    assert max(word_counts.values()) == 2
    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == word_counts
    )
    words_per_doc = Counter(
        int(word.partition("/")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(dict(zip(usage.doc_id, usage.taken)))


def _reference_draw_order(
    rows: list, source: str | None, config: MixConfig
) -> list[str]:
    """Return one source's words in sampling order across all epochs."""

    def packing_sort_key(row) -> int:
        values = (None if value is None else str(value) for value in row)
        hash_inputs = [
            part
            for value in values
            for part in (value, bytes([value is None, 0, 0, 0]))
        ]
        hash_halves = (
            reference_xxhash64(half, *hash_inputs) for half in ("high", "low")
        )
        return reference_xxhash64(f"packing/{config.seed}", row.doc_id, *hash_halves)

    source_rows = sorted(
        (row for row in rows if row.source == source), key=packing_sort_key
    )
    words = [word for row in source_rows for word in row.text.split()]
    blocks = list(itertools.batched(words, config.block_words))
    sampled_blocks = []
    n_full_blocks = len(words) // config.block_words
    for epoch in range(config.epochs):
        key = reference_xxhash64(f"blocks/{config.seed}", source, epoch)
        sampled_blocks += [
            blocks[reference_cycle_walk(i, n_full_blocks, key)]
            for i in range(n_full_blocks)
        ] + blocks[n_full_blocks:]
    return list(itertools.chain(*sampled_blocks))


def test_sampled_words_match_reference(numbered):
    config = MixConfig(volume=1.0, block_words=16, shards=4)
    rows = numbered.collect()
    targets = {"a": 320, "b": 427, None: 853}
    samples = (
        _reference_draw_order(rows, source, config)[:target]
        for source, target in targets.items()
    )
    expected = list(itertools.chain(*samples))
    mix = mix_sources(numbered, WEIGHTS, config)
    actual = (word for row in mix.documents().collect() for word in row.text.split())
    assert Counter(actual) == Counter(expected)
    words_per_doc = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    assert words_per_doc == Counter(int(word.partition("/")[0]) for word in expected)


def test_mix_depends_on_seed_but_not_partitioning(numbered):
    baseline = bag(mix_sources(numbered, WEIGHTS, RECIPE).usage())
    assert (
        bag(mix_sources(numbered.repartition(5), WEIGHTS, RECIPE).usage()) == baseline
    )
    reseeded_config = MixConfig(block_words=16, shards=4, seed=1)
    assert bag(mix_sources(numbered, WEIGHTS, reseeded_config).usage()) != baseline


def test_counts_all_edge_case_rows_and_preserves_fully_sampled_texts(odd, empty):
    assert list_sources(odd) == ["a", "b", "Ä", None]
    mix = mix_sources(odd, dict.fromkeys(list_sources(odd), 1), MixConfig(volume=2))
    sizes = [(row[0], len(words_of(row[1]))) for row in make_edge_case_rows()]
    expected = Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert bag(mix.usage(), "doc_id", "size", "taken") == expected
    nonblank_df = odd.where(odd.text.rlike(r"\S"))
    assert bag(mix.documents()) == bag(nonblank_df.union(nonblank_df))
    assert build_standard_mix(empty).usage().isEmpty()
    assert bag(
        build_standard_mix(odd.where("text IS NULL")).usage(), "target", "taken"
    ) == {(0, 0): 2}


def test_sample_sources_meet_their_targets(spark, medium_tables):
    rows = source_mix(spark, medium_tables).toPandas()
    assert len(rows) == len(pd.read_parquet(f"{medium_tables}/documents.parquet"))
    source_totals = rows.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert ((source_totals.taken - source_totals.target).abs() <= 0.5).all()
    assert (rows.taken <= 2 * rows["size"]).all()
