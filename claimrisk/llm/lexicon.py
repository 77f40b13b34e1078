"""Vocabulary of the words and character n-grams that a text classifier has embeddings for."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimrisk.llm.batches import EncodedWords, concat_ranges, start_offsets, utf8_bytes

# An n-gram of up to eight bytes, including word boundaries, packs directly into a 64-bit key.
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 8

_WORDS_PER_BATCH = 50_000

# Feature selection thresholds: minimum lift (frequency under label 1 relative to label 0) and
# minimum log-likelihood ratio. Weaker features would only let the network memorize documents.
_LEAST_LIFT, _LEAST_EVIDENCE = 8.0, 10.0


def _iter_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of ``words`` in batches of (n-gram keys, word indices)."""
    for batch_start in range(0, len(words), _WORDS_PER_BATCH):
        data, lengths = utf8_bytes(words[batch_start : batch_start + _WORDS_PER_BATCH])
        padded = np.full((lengths + 2).sum() + _LONGEST_GRAM, ord(" "), np.uint64)
        padded[concat_ranges(start_offsets(lengths + 2) + 1, lengths)] = data
        word_ids = np.repeat(np.arange(len(lengths)), lengths + 2)
        remaining_bytes = np.cumsum(lengths + 2)[word_ids] - np.arange(len(word_ids))
        keys = np.zeros(len(word_ids), np.uint64)
        for size in range(1, _LONGEST_GRAM + 1):
            keys = keys << np.uint64(8) | padded[size - 1 :][: len(keys)]
            if size >= _SHORTEST_GRAM:
                valid_starts = np.flatnonzero(remaining_bytes >= size)
                yield keys[valid_starts], batch_start + word_ids[valid_starts]


def _lookup_indices(values: np.ndarray | pa.Array, vocab: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=vocab).fill_null(-1).to_numpy()


def _iter_known_ngrams(
    words: pa.Array, vocab: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, word_ids in _iter_ngrams(words):
        gram_ids = _lookup_indices(keys, vocab)
        yield gram_ids[gram_ids >= 0], word_ids[gram_ids >= 0]


def _select_top_features(
    counts: np.ndarray, totals: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and strengths of the features most associated with label 1."""
    expected = totals[:, None] / totals.sum() * counts.sum(axis=0)
    scores = (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
    scores[counts[1] / totals[1] < _LEAST_LIFT * counts[0] / totals[0]] = 0
    top_indices = np.argsort(-scores, kind="stable")[:max_features]
    top_indices = top_indices[scores[top_indices] >= _LEAST_EVIDENCE]
    return top_indices, np.log(scores[top_indices] / _LEAST_EVIDENCE)


class LexiconEntries(NamedTuple):
    """Each word's vocabulary index (-1 if out of vocabulary) and its slice of n-gram indices."""

    words: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    gram_counts: np.ndarray

    def of(self, codes: np.ndarray) -> LexiconEntries:
        counts = self.gram_counts[codes]
        gram_ids = self.grams[concat_ranges(self.gram_starts[codes], counts)]
        return LexiconEntries(
            self.words[codes], gram_ids, start_offsets(counts), counts
        )

    @property
    def gram_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.words)), self.gram_counts)


@dataclass(frozen=True)
class Lexicon:
    """Selected words and n-grams, with each one's association with label 1 at selection time."""

    words: pa.Array
    grams: pa.Array
    word_strengths: np.ndarray
    gram_strengths: np.ndarray

    @classmethod
    def learn(
        cls, texts: EncodedWords, labels: np.ndarray, max_features: int
    ) -> Lexicon:
        """Select the words and n-grams associated with label 1, up to ``max_features`` of each."""
        doc_freqs = np.zeros((2, len(texts.distinct)))
        for label, codes in zip(labels, np.split(texts.codes, np.cumsum(texts.counts))):
            doc_freqs[label, codes] += 1
        totals = doc_freqs.sum(axis=1) + 1
        top_words, word_strengths = _select_top_features(
            doc_freqs, totals, max_features
        )

        recurring_words = texts.distinct.filter(pa.array(doc_freqs[1] > 1))
        keys = pa.chunked_array(
            [pc.unique(keys) for keys, _ in _iter_ngrams(recurring_words)], pa.uint64()
        )
        candidates = keys.unique()
        counts = np.zeros((2, len(candidates)))
        for gram_ids, word_ids in _iter_known_ngrams(texts.distinct, candidates):
            counts += [
                np.bincount(gram_ids, row[word_ids], len(candidates))
                for row in doc_freqs
            ]
        top_grams, gram_strengths = _select_top_features(counts, totals, max_features)
        return cls(
            texts.distinct.take(top_words),
            candidates.take(top_grams),
            word_strengths,
            gram_strengths,
        )

    def entries(self, words: pa.Array) -> LexiconEntries:
        batches = [np.array(batch) for batch in _iter_known_ngrams(words, self.grams)]
        gram_ids, word_ids = np.concatenate(
            [np.zeros((2, 0), np.int64), *batches], axis=1
        )
        counts = np.bincount(word_ids, minlength=len(words))
        gram_ids = gram_ids[np.argsort(word_ids, kind="stable")]
        return LexiconEntries(
            _lookup_indices(words, self.words), gram_ids, start_offsets(counts), counts
        )
