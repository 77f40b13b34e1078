"""Test lossless round trips of the block format and compare token files with tokenizer output."""

import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimrisk.errors import InputError
from claimrisk.llm.frames import DOCUMENT_DTYPE, TokenFile, encode_file
from claimrisk.llm.queries import VOCABULARY, tokenized_documents
from claimrisk.llm.token_files import read_token_files, write_token_files
from claimrisk.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.llm.texts import bag, corpus, make_edge_case_rows

NO_DOCUMENTS = np.zeros(0, DOCUMENT_DTYPE)


def _expected_token_bytes(texts, vocabulary: str = VOCABULARY) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4").tobytes() for ids in encoded]


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(1, 100), st.data())
def test_any_token_id_range_round_trips(count, bits, percentile, data):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2**bits, count).astype(np.uint32)
    ids[rng.random(count) < 0.05] = data.draw(st.sampled_from([0, 300, 2**32 - 1]))
    token_file = TokenFile(encode_file(NO_DOCUMENTS, ids, percentile))
    start, end = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert np.array_equal(token_file.ids(0, count), ids)
    assert np.array_equal(token_file.ids(start, end), ids[start:end])


def test_outliers_do_not_increase_block_bit_width():
    ids = (40_000 + np.arange(600_000) % 16).astype(np.uint32)
    ids[::50] = 2**31
    content = encode_file(NO_DOCUMENTS, ids)
    assert len(content) < 0.75 * len(ids) < len(encode_file(NO_DOCUMENTS, ids, 100)) / 5
    assert np.array_equal(TokenFile(content).ids(0, len(ids)), ids)
    with pytest.raises(InputError, match="not a token file"):
        TokenFile(content[1:])


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_tokenization(vocabulary):
    edge_case_chars = " \n\t\x0b\x1c\x85\xa0\u2028\u0301\u200b"
    fragments = [*edge_case_chars, *"aB1'Σİ漢!", "'s", "<|endoftext|>", "the"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 30, 2000)]
    texts.append("a \x01 b\x01")
    encoder = Encoder(
        Path(resolve_vocabulary_path(vocabulary)).read_text(encoding="utf-8"), 2
    )
    ids, token_counts = encoder.encode(pa.array(texts))
    actual = [
        tokens.tobytes() for tokens in np.split(ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == _expected_token_bytes(texts, vocabulary)


def test_edge_case_rows_are_stored_in_id_order_and_orphan_files_are_ignored(
    spark, odd, tmp_path
):
    path = f"{tmp_path}/tökens 1"
    for _ in range(2):
        tokens_df = write_token_files(
            odd, path, resolve_vocabulary_path(VOCABULARY), text_bytes=1000
        )
    rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    expected = Counter(zip(doc_ids, _expected_token_bytes(texts)))
    assert Counter((row.doc_id, row.ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [*sorted(filter(None, doc_ids)), None, None]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    files = sorted(Path(path).glob("files/*.pfor"))
    shutil.copy(files[0], files[0].with_stem("left-by-a-lost-task"))
    assert len(files) > 2 and bag(read_token_files(spark, path)) == Counter(rows)


def test_task_count_scales_with_input_size_without_changing_token_ids(spark, tmp_path):
    num_docs = spark.sparkContext.defaultParallelism + 4
    docs_df = corpus(spark, [(doc_id, "word " * 2_000) for doc_id in range(num_docs)])
    path = f"{tmp_path}/out"
    vocabulary = resolve_vocabulary_path(VOCABULARY)
    tokens_df = write_token_files(docs_df, path, vocabulary, task_bytes=10_000)
    assert bag(tokens_df, "ids") == {
        tuple(_expected_token_bytes(["word " * 2_000])): num_docs
    }
    assert (
        len({file.name.partition("-")[0] for file in Path(path).glob("files/*.pfor")})
        == num_docs
    )


def test_empty_input_produces_no_tokens(empty, tmp_path):
    assert write_token_files(
        empty, f"{tmp_path}/out", resolve_vocabulary_path(VOCABULARY)
    ).isEmpty()


def test_tokenized_documents_include_offsets_and_checksums(spark, small_tables):
    docs_pdf = pd.read_parquet(f"{small_tables}/documents.parquet").sort_values(
        "doc_id"
    )
    token_bytes = _expected_token_bytes(docs_pdf.text)
    token_counts = [len(encoded) // 4 for encoded in token_bytes]
    expected = list(
        zip(
            docs_pdf.doc_id,
            np.cumsum(token_counts) - token_counts,
            token_counts,
            map(zlib.crc32, token_bytes),
        )
    )
    assert sorted(tokenized_documents(spark, small_tables).collect()) == expected
