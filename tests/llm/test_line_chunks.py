"""Test content-defined chunking, and chunk deduplication against a reference implementation."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimrisk.llm import line_chunks
from claimrisk.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from claimrisk.llm.queries import texts_without_repeated_chunks
from tests.llm.texts import bag, corpus, prose, words_of
from tests.support import as_dict

PASSAGE = [prose(seed, 4) for seed in range(60)]


def _make_unique_lines(seed: int, count: int) -> list[str]:
    return [prose(1000 * seed + i, 5) for i in range(count)]


def _collect_chunks(
    docs_df, config: ChunkingConfig = ChunkingConfig()
) -> dict[int, list[tuple]]:
    rows = docs_df.select(
        "doc_id", "text", config.spans(F.split("text", "\n"))
    ).collect()
    split_docs = ((doc_id, text.split("\n"), spans) for doc_id, text, spans in rows)
    return {
        doc_id: [tuple(lines[start:end]) for start, end in spans]
        for doc_id, lines, spans in split_docs
    }


def _reference_dedup_pass(docs_df) -> dict[int, str]:
    """Deduplicate without chunking; windows of up to six non-blank lines cover longer repeats."""
    first_ends, results = {}, {}
    for doc_id, text in sorted(docs_df.select("doc_id", "text").collect()):
        lines, duplicate_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for position, start in enumerate(nonblank_indices):
            for end in (last + 1 for last in nonblank_indices[position : position + 6]):
                run = "\n".join(lines[start:end])
                is_passage = end - start > 1 or len(words_of(run)) > 50
                if is_passage and first_ends.setdefault(run, (doc_id, end)) <= (
                    doc_id,
                    start,
                ):
                    duplicate_indices.update(range(start, end))
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return results


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, reach=2)]
)
def test_chunk_boundaries_are_shift_resistant(spark, chunking):
    texts = {
        shift: _make_unique_lines(shift, shift) + PASSAGE + _make_unique_lines(9, 3)
        for shift in range(1, 8)
    }
    rows = [(shift, "\n".join(lines)) for shift, lines in texts.items()]
    chunks = _collect_chunks(corpus(spark, rows), chunking)
    for shift, lines in texts.items():
        assert list(itertools.chain(*chunks[shift])) == lines
        assert min(map(len, chunks[shift])) > chunking.reach
    assert sum(map(len, set.intersection(*map(set, chunks.values())))) >= 45


@pytest.mark.parametrize("colliding", [False, True])
def test_removes_only_later_duplicates_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: F.lit(0))
    texts = [
        _make_unique_lines(1, 3) + PASSAGE + PASSAGE,
        _make_unique_lines(2, 4) + PASSAGE,
        _make_unique_lines(3, 9),
        _make_unique_lines(3, 9),
    ]
    texts += [["one line"], ["one line"], ["", " ", ""], ["", " ", ""]]
    docs_df = corpus(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    result_df = remove_repeated_chunks(
        docs_df, broadcast_bytes=0 if colliding else 2**26
    )
    assert as_dict(result_df, "doc_id", "text") == _reference_dedup_pass(docs_df)
    lines_removed = as_dict(result_df, "doc_id", "lines_removed")
    assert min(lines_removed[0], lines_removed[1]) > 45
    assert [lines_removed[n] for n in range(2, 8)] == [0, 9, 0, 0, 0, 0]
    lines_in_chunks = as_dict(result_df, "doc_id", "lines_in_chunks")
    assert lines_in_chunks[3] == 9 and 50 < lines_in_chunks[1] <= lines_removed[
        1
    ] == len(PASSAGE)


def test_blank_lines_neither_form_nor_split_duplicate_passages(spark):
    expected_by_input = {
        "one\n\nSummary\n\ntwo\n \nthree": "one\n\nSummary\n\ntwo\n \nthree",
        "four\n\nSummary\n\nfive six seven": "four\n\nSummary\n\nfive six seven",
        "eight\ntwo\n \nthree\n\nnine": "eight\n\nnine",
        "x\n\nx\n\nx": "x\n\nx\n\nx",
        "ten\nfive six seven": "ten",
    }
    result_df = remove_repeated_chunks(
        corpus(spark, enumerate(expected_by_input)), short_line_words=2
    )
    assert as_dict(result_df, "doc_id", "text") == dict(
        enumerate(expected_by_input.values())
    )


def test_fully_removes_short_duplicate_passages_in_any_context(spark):
    rows, expected = [], {}
    for size in range(2, 7):
        for copy_index, (before, after) in enumerate(
            itertools.product(range(4), repeat=2)
        ):
            doc_id = 100 * size + copy_index
            context = _make_unique_lines(doc_id, before + after)
            text = "\n".join(
                context[:before] + _make_unique_lines(size, size) + context[before:]
            )
            rows.append((doc_id, text))
            expected[doc_id] = (
                ["\n".join(context), 1, size] if copy_index else [text, 0, 0]
            )
    result_df = remove_repeated_chunks(corpus(spark, rows))
    actual = result_df.select(
        "doc_id", "text", "chunks_removed", "lines_removed"
    ).collect()
    assert {doc_id: rest for doc_id, *rest in actual} == expected


def test_merges_overlapping_duplicates_and_preserves_first_occurrence(spark):
    expected_by_input = {
        "aaa": "aaa",
        "bbbbb": "bb",
        "cdcdcd": "cd",
        "xaaay": "xy",
        "aacdzbb": "z",
    }
    result_df = remove_repeated_chunks(
        corpus(spark, enumerate(map("\n".join, expected_by_input)))
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "\n".join(lines) for lines in expected_by_input.values()
    ]
    assert [row.chunks_removed for row in rows] == [0, 1, 1, 1, 2]
    assert [row.lines_removed for row in rows] == [0, 3, 4, 3, 6]


@pytest.mark.parametrize("colliding", [False, True])
def test_deduplicates_single_lines_over_fifty_words(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: F.lit(0))
    long, short = prose(1, 51), prose(2, 50)
    expected_by_input = {
        f"{long}\n{long}\n{long}\na\n{short}": f"{long}\na\n{short}",
        f"b\n{long}\nc\n{short}": f"b\nc\n{short}",
        long: "",
        long.upper(): long.upper(),
    }
    result_df = remove_repeated_chunks(corpus(spark, enumerate(expected_by_input)))
    assert as_dict(result_df, "doc_id", "text") == dict(
        enumerate(expected_by_input.values())
    )


def test_edge_case_and_duplicate_rows_are_unchanged(odd, empty):
    duplicated_df = odd.union(odd)
    result_df = remove_repeated_chunks(duplicated_df)
    assert bag(
        result_df.drop("chunks_removed", "lines_removed", "lines_in_chunks")
    ) == bag(duplicated_df)
    assert remove_repeated_chunks(empty).isEmpty()


def test_sample_documents_match_reference(spark, medium_tables):
    path = f"{medium_tables}/documents.parquet"
    result = as_dict(
        texts_without_repeated_chunks(spark, medium_tables), "doc_id", "text"
    )
    assert result == _reference_dedup_pass(spark.read.parquet(path))
    assert result != dict(pd.read_parquet(path)[["doc_id", "text"]].to_numpy())
