"""Word shingles, circulant MinHash signatures (Li and Li 2022) and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.llm.batches import (
    iter_text_batches,
    concat_ranges,
    mix64,
    split_words,
    start_offsets,
)

# Size of the shingle hash space. A collision can add a candidate but never decides a match.
_DIMENSIONS = 2**20
_SHINGLES_PER_BATCH = 512


class CirculantMinHash:
    """MinHash that derives the whole signature from two permutations.

    The first permutes a set's elements across the dimensions. Signature value k is the minimum
    that the second, circularly shifted by k positions, assigns to any of those elements.
    """

    def __init__(
        self, num_hashes: int, seed: int, dimensions: int = _DIMENSIONS
    ) -> None:
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(dimensions).astype(np.int32)
        self.values = rng.permutation(dimensions).astype(np.int32)
        wrapped = np.resize(self.values, dimensions + num_hashes - 1)
        self._shifts = sliding_window_view(wrapped, num_hashes)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.scatter[hashes % np.uint64(len(self.scatter))]
        min_values = np.full(self._shifts.shape[1], len(self.values), dtype=np.int32)
        for batch_start in range(0, len(indices), _SHINGLES_PER_BATCH):
            rows = self._shifts[
                indices[batch_start : batch_start + _SHINGLES_PER_BATCH]
            ]
            np.minimum(min_values, rows.min(axis=0), out=min_values)
        return min_values


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased; a
    shorter text is a single shingle. Texts are candidates if their signatures agree in any of
    ``bands`` LSH bands of ``rows`` values. With the defaults, a pair at exactly 75% shares no band
    with probability 2e-6, and a pair at 80% with probability 5e-9.
    """

    percent: int = 75
    words: int = 5
    bands: int = 48
    rows: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.words, self.bands, self.rows) < 1:
            raise InputError(
                "percent must be from 1 to 100 and the other settings at least 1"
            )

    def _hash_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes."""
        for batch in iter_text_batches(texts):
            vocab, codes, counts = split_words(pc.ascii_lower(batch))
            word_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
            )
            # Zero-pad each text so that a short one still fills its single shingle.
            starts = start_offsets(counts + self.words)
            padded = np.zeros(len(codes) + (len(counts) + 1) * self.words, np.uint64)
            padded[concat_ranges(starts, counts)] = word_hashes[codes]
            hashes = padded[: -self.words]
            for offset in range(1, self.words):
                hashes = mix64(hashes) + padded[offset : offset - self.words]
            sizes = np.maximum(counts - self.words + 1, counts > 0)
            for start, size in zip(starts, sizes):
                shingles = np.sort(hashes[start : start + size])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit LSH bucket."""
        banded = signatures.reshape(-1, self.bands, self.rows)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets + banded[:, :, row].astype(np.uint64))
        return buckets.view(np.int64)

    def sketch(self, text: Column) -> Column:
        """Return the shingle set ``size`` and LSH ``buckets`` of a non-null text."""

        @F.arrow_udf("size bigint, buckets array<bigint>")
        def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            minhash = CirculantMinHash(self.bands * self.rows, self.seed)
            for texts in batches:
                sizes = np.zeros(len(texts), np.int64)
                signatures = np.zeros((len(texts), self.bands * self.rows), np.int32)
                for row, hashes in enumerate(self._hash_sets(texts)):
                    sizes[row], signatures[row] = len(hashes), minhash.signature(hashes)
                buckets = pa.array(
                    list(self._buckets(signatures)), pa.list_(pa.int64())
                )
                yield pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])

        return compute_sketches(text)

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return the hashes of a non-null text's distinct shingles."""

        @F.arrow_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            hash_sets = [hashes.view(np.int64) for hashes in self._hash_sets(texts)]
            return pa.array(hash_sets, pa.list_(pa.int64()))

        return hash_shingles(text)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def links(self, text: Column | str, other: Column | str) -> Column:
        """Check whether two non-blank texts match, using exact Jaccard on unhashed shingles."""

        def iter_matches(left_texts: pa.Array, right_texts: pa.Array) -> Iterator[bool]:
            prev_right = right_set = None
            for left, right in zip(left_texts, right_texts):
                if right != prev_right:
                    prev_right = right
                    right_set = self._shingles(right.as_py())
                left_set = self._shingles(left.as_py())
                overlap = len(left_set & right_set)
                yield 100 * overlap >= self.percent * (
                    len(left_set) + len(right_set) - overlap
                )

        @F.arrow_udf("boolean")
        def is_match(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(iter_matches(left_texts, right_texts), pa.bool_())

        return is_match(F.encode(text, "UTF-8"), F.encode(other, "UTF-8"))
