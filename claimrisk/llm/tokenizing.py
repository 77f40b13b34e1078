"""Encode batches of texts as token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimrisk.errors import InputError
from claimrisk.llm.batches import (
    iter_text_batches,
    concat_ranges,
    segment_sums,
    split_words,
    start_offsets,
)

_ENCODE_BATCH_SIZE = 2**18
_WORDS_PER_LINE = 256
_SEPARATOR = "\x01"
# The cache keeps the first words seen, which tend to be frequent. It uses about 70 MB when full.
_WORD_CACHE_SIZE = 1_500_000
_SPACING_PROBE = " It's  a\tTest,\n\nof\r\n12 spaced\x0b\x0cwords . "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError("name the folder of the vocabularies, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts without special tokens, and appends ``end_id`` to each.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words
    separately. Each distinct word is then encoded once and cached across batches, which is much
    faster.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        text_ids = self._each([_SPACING_PROBE])[0]
        word_ids = self._each(_SPACING_PROBE.split())[0]
        self._separator, (separator_length,) = self._each([_SEPARATOR])
        self._by_word = (
            word_suffix and separator_length == 1 and np.array_equal(text_ids, word_ids)
        )
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def _each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), lengths

    def _line(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string, falling back to ``_each`` on a separator clash."""
        ids, _ = self._each([f" {_SEPARATOR} ".join([*words, ""])])
        separator_idx = np.flatnonzero(ids == self._separator)
        if len(separator_idx) != len(words):
            return self._each(words)
        return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1

    def _each_word(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts = range(0, len(words) + 1, _WORDS_PER_LINE)
        lines = (words.slice(start, _WORDS_PER_LINE) for start in starts)
        ids, lengths = zip(
            *(self._line(line.to_numpy(False).tolist()) for line in lines)
        )
        return np.concatenate(ids), np.concatenate(lengths)

    def _word_by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_batches = [split_words(batch) for batch in iter_text_batches(texts)]
        num_cached = len(self._words)
        distinct_words = (
            words.distinct.cast(pa.large_string()) for words in word_batches
        )
        merged = pa.concat_arrays([self._words, *distinct_words]).dictionary_encode()
        new_ids, new_lengths = self._each_word(merged.dictionary[num_cached:])
        ids = np.append(self._ids, new_ids)
        lengths = np.append(self._lengths, new_lengths)
        self._words = merged.dictionary[:_WORD_CACHE_SIZE]
        self._lengths = lengths[:_WORD_CACHE_SIZE]
        self._ids = ids[: self._lengths.sum()]

        starts = start_offsets(lengths)
        merged_codes = merged.indices.to_numpy()[num_cached:]
        for words in word_batches:
            codes = merged_codes[words.codes]
            merged_codes = merged_codes[len(words.distinct) :]
            yield ids[concat_ranges(starts[codes], lengths[codes])], segment_sums(
                lengths[codes], words.counts
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null ``texts`` and the token count per text."""
        if self._by_word:
            encoded = self._word_by_word(texts)
        else:
            encoded = (
                self._each(batch.to_pylist())
                for batch in iter_text_batches(texts, _ENCODE_BATCH_SIZE)
            )
        terminated_ids, token_counts = [], []
        for ids, counts in encoded:
            terminated_ids.append(np.insert(ids, np.cumsum(counts), self._end_id))
            token_counts.append(counts + 1)
        return np.concatenate(terminated_ids), np.concatenate(token_counts)
