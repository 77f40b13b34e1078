"""Find and collapse periodic runs of words, which are typical of looping generators and spam.

In a run of period q, at least q consecutive words equal the words q positions later. That range
contains a full aligned block of any size up to q / 2. At each scale, blocks of b words are thus
matched by convolution against the window 2b to 4b words ahead, then extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.llm.batches import (
    EncodedWords,
    iter_text_batches,
    segment_sums,
    mix64,
    split_words,
    start_offsets,
)
from claimrisk.llm.convolution import occurrences
from claimrisk.llm.corpus import packed, unpacked, text_or_empty

MIN_RUN_LENGTH = 12

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_VALUES_PER_BATCH = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


def _iter_scales(shortest: int, max_text_length: int) -> Iterator[tuple[int, range]]:
    """Yield each block size with the periods it detects. The first covers all shorter periods."""
    min_repeated_words = (shortest + 1) // 2
    size = 2 ** (((min_repeated_words + 1) // 2).bit_length() - 1)
    min_period = 1
    while 2 * min_period <= max_text_length:
        yield size, range(min_period, 4 * size)
        size, min_period = 2 * size, 4 * size


class _WordSequence:
    """Concatenated word codes for a batch of texts, with a unique sentinel after each text."""

    def __init__(self, words: EncodedWords) -> None:
        sentinels = len(words.distinct) + np.arange(len(words.counts))
        self.codes = np.insert(
            words.codes.astype(np.int64), np.cumsum(words.counts), sentinels
        )
        self._reach = self._distances_to_next_use(words.counts + 1)
        self._powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
        terms = mix64(self.codes.astype(np.uint64)) * self._powers
        self._hashes = np.cumsum(np.pad(terms, (1, 0)))

    def _distances_to_next_use(self, lengths: np.ndarray) -> np.ndarray:
        keys = np.sort(self.codes << 32 | np.arange(len(self.codes)))
        positions = keys & (2**32 - 1)
        text_ids = np.repeat(np.arange(len(lengths)), lengths)
        has_next = (np.diff(keys >> 32) == 0) & (np.diff(text_ids[positions]) == 0)
        distances = np.full(len(keys), np.iinfo(np.int64).max)
        distances[positions[:-1][has_next]] = np.diff(positions)[has_next]
        return distances

    def seeds(self, size: int, periods: range) -> np.ndarray:
        """Return starts (row 0) and periods (row 1) of aligned blocks repeating within ``periods``.

        A block cannot match if one of its words does not recur soon enough, so it is filtered out
        before the convolution.
        """
        block_distances = self._reach[: len(self.codes) // size * size].reshape(
            -1, size
        )
        starts = size * np.flatnonzero((block_distances < periods.stop).all(axis=1))
        width = 2 ** (len(periods) + size - 2).bit_length()
        batch_size = max(1, _VALUES_PER_BATCH // width)
        results = [np.zeros((2, 0), np.int64)]
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            blocks = self.codes[np.arange(size)[:, None] + batch]
            windows = self.codes.take(
                np.arange(width)[:, None] + batch + periods.start, mode="clip"
            )
            shifts, columns = occurrences(blocks, windows)
            matches = np.stack([batch[columns], shifts + periods.start])
            results.append(matches[:, shifts < len(periods)])
        return np.concatenate(results, axis=1)

    def _may_recur(
        self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        in_bounds = (starts >= 0) & (ends + periods <= len(self.codes))
        span_hashes, shifted_hashes = (
            self._hashes.take(ends + shift, mode="clip")
            - self._hashes.take(starts + shift, mode="clip")
            for shift in (0, periods)
        )
        return in_bounds & (span_hashes * self._powers[periods - 1] == shifted_hashes)

    def outer_limits(self, seeds: np.ndarray, size: int) -> np.ndarray:
        """Extend each chain of adjacent seeds maximally and return its start, end and period.

        Binary search over rolling hashes finds the bounds in logarithmic time. A hash collision
        can only make them too wide.
        """
        blocks, periods = seeds[:, np.lexsort(seeds)]
        is_head = (np.diff(blocks, prepend=-1) != size) | (
            np.diff(periods, prepend=0) != 0
        )
        starts = blocks[is_head]
        ends = blocks[np.roll(is_head, -1)] + size
        periods = periods[is_head]
        for step in size >> np.arange(1, size.bit_length()):
            starts -= step * self._may_recur(starts - step, starts, periods)
            ends += step * self._may_recur(ends, ends + step, periods)
        return np.stack([starts, ends + periods, periods])

    def periodic_parts(
        self, start: int, end: int, period: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the exactly periodic spans within a candidate range from ``outer_limits``."""
        is_mismatch = (
            self.codes[start : end - period] != self.codes[start + period : end]
        )
        mismatches = (start + np.flatnonzero(is_mismatch)).tolist()
        for left, right in zip([start - 1, *mismatches], [*mismatches, end - period]):
            yield left + 1, right + period


def find_word_runs(words: EncodedWords, shortest: int = MIN_RUN_LENGTH) -> np.ndarray:
    """Return each run's text index, start, length and period, sorted by text, start and period."""
    sequence = _WordSequence(words)
    periods_by_span = {}
    for size, periods in _iter_scales(shortest, words.counts.max(initial=0)):
        bounds = sequence.outer_limits(sequence.seeds(size, periods), size)
        is_long_enough = bounds[1] - bounds[0] >= np.maximum(shortest, 2 * bounds[2])
        for start, end, period in bounds.T[is_long_enough].tolist():
            # Periods are visited in ascending order, so a run's minimal period precedes multiples.
            if (start, end) in periods_by_span and period % periods_by_span[
                start, end
            ] == 0:
                continue
            for run_start, run_end in sequence.periodic_parts(start, end, period):
                if run_end - run_start >= max(shortest, 2 * period):
                    periods_by_span.setdefault((run_start, run_end), period)
    runs = sorted(
        (start, period, end) for (start, end), period in periods_by_span.items()
    )
    starts, periods, ends = np.array(runs, np.int64).reshape(-1, 3).T
    text_starts = start_offsets(words.counts + 1)
    text_ids = np.searchsorted(text_starts, starts, side="right") - 1
    return np.stack([text_ids, starts - text_starts[text_ids], ends - starts, periods])


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.pad(np.cumsum(lengths), (1, 0)).astype(np.int32), values
    )


def _find_and_collapse_runs(texts: pa.Array, shortest: int) -> pa.Array:
    words = split_words(texts)
    text_ids, starts, lengths, periods = find_word_runs(words, shortest)
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )

    run_starts = start_offsets(words.counts)[text_ids] + starts
    n_bins = len(words.codes) + 1
    opened, closed = (
        np.bincount(run_starts + offset, minlength=n_bins)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(opened - closed)[:-1] == 0
    kept_words = words.distinct.cast(pa.string()).take(words.codes[keep_mask])
    collapsed = pc.binary_join(
        _lists(kept_words, segment_sums(keep_mask, words.counts)), " "
    )
    runs = _lists(runs, np.bincount(text_ids, minlength=len(texts)))
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, shortest: int = MIN_RUN_LENGTH) -> DataFrame:
    """Add a ``runs`` column, sorted by start and period, and a ``collapsed`` text column.

    Each run has a zero-based ``start``, a ``length`` and a minimal ``period``, all measured in
    words. A run spans at least ``shortest`` words and two periods, and cannot be extended on either
    side. Runs may overlap or nest. Words are split on ASCII whitespace and compared exactly.

    ``collapsed`` drops the words after the first period of each run and joins the rest with single
    spaces. Null or blank texts have no runs and collapse to an empty string. No shuffle is needed,
    and task memory is bounded by the batch size and the longest text.
    """
    if shortest < 2:
        raise InputError(f"a run has at least two words, not {shortest}")

    @F.arrow_udf(_RESULT_SCHEMA)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(batch, shortest)
                for batch in iter_text_batches(texts)
            ]
        )

    packed_df = packed(docs, found=periodic_runs(text_or_empty()))
    return unpacked(
        packed_df, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )
