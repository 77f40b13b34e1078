"""Test equality checks with Merkle roots and edit localization with Merkle trees."""

from hashlib import blake2b

import pytest
from pyspark.sql import functions as F

from claimrisk.llm.fingerprints import compare_versions, merkle_tree, with_fingerprints
from tests.llm.texts import bag, corpus, prose

LINES = [
    f"{prose(seed, 5)} \U0001f600. {prose(-seed - 500, 7)}." for seed in range(200)
]


def _changes(spark, old: str | None, new: str | None):
    versions_df = spark.createDataFrame([(old, new)], "text string, new string")
    return compare_versions(versions_df, "new").first().new_changes


def test_roots_match_iff_texts_are_equal(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        ". ",
        "a",
        "a\n",
        "a. ",
        "a\nb",
        "b\na",
        "a. b",
        "a.\nb",
        "a\n\nb",
    ]
    result_df = with_fingerprints(
        corpus(spark, [(0, text) for text in [None, *texts, *texts]])
    )
    roots = bag(result_df.fillna(""), "text", "fingerprint")
    assert len(roots) == len({root for _, root in roots}) == len(texts)


def test_localizes_edit_to_changed_sentence(spark):
    old, sentence = "\n".join(LINES), prose(120, 5)
    new = old.replace(sentence, "other words")
    changes = _changes(spark, old, new)
    assert [old[start:end] for start, end in changes.removed] == [
        f"{sentence} \U0001f600. "
    ]
    assert [new[start:end] for start, end in changes.added] == [
        "other words \U0001f600. "
    ]
    assert 0.99 < changes.likeness < 1


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    old = "\n".join(LINES)
    new = "\n".join(["One more. At the top", *LINES])
    assert _changes(spark, old, new)[1:] == ([], [(0, 21)])
    trees = (
        spark.range(1).select(merkle_tree(F.lit(old)), merkle_tree(F.lit(new))).first()
    )
    old_hashes, new_hashes = (
        {bytes(tree.sections[i + 8 : i + 24]) for i in range(0, len(tree.sections), 24)}
        for tree in trees
    )
    assert len(old_hashes) > 30 and len(old_hashes - new_hashes) <= 1


@pytest.mark.parametrize(("ending", "space"), [("! ", " "), (" ", " "), ("", "")])
def test_small_edit_yields_small_diff_regardless_of_punctuation(spark, ending, space):
    syllables = "ba ko ri mu te sa" if space else "山 水 火 木 金 土"
    sentences = [prose(seed, 12, syllables).replace(" ", space) for seed in range(100)]
    old = ending.join(sentences)
    changes = _changes(
        spark, old, old.replace(sentences[9], f"new{space}{sentences[9]}")
    )
    assert 0.9 < changes.likeness < 1
    assert any(start <= old.index(sentences[9]) < end for start, end in changes.added)


def test_root_is_nested_hash_of_sections_paragraphs_and_phrases(spark):
    def digest(level: bytes, *parts: bytes) -> bytes:
        return blake2b(b"".join(parts), digest_size=16, person=level).digest()

    paragraph_hash = digest(b"paragraph", digest(b"", b"No! "), digest(b"", b"Why?\n"))
    root = spark.range(1).select(merkle_tree(F.lit("No! Why?"))).first()[0].root
    assert root == digest(b"root", digest(b"section", paragraph_hash)).hex()


def test_similarity_counts_duplicates_and_ranges_from_0_to_1(spark):
    assert _changes(spark, None, "") == (1.0, [], [])
    assert _changes(spark, "one", "other") == (0.0, [(0, 3)], [(0, 5)])
    assert _changes(spark, "ab\nab\nab", "ab").likeness == 0.5


def test_preserves_input_columns_for_edge_case_rows(odd, empty):
    result_df = with_fingerprints(odd)
    assert bag(result_df.drop("tree", "fingerprint")) == bag(odd.drop("tree"))
    assert len(bag(result_df, "fingerprint")) == len(bag(odd, "text")) - 1
    assert with_fingerprints(empty).isEmpty()
