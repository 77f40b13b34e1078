"""NumPy and Arrow helpers for processing batches of texts on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**21

# Per-row overhead: even an empty text needs working memory for one padded window.
_BYTES_PER_ROW = 256

_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


def iter_text_batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of non-null ``texts``, each of about ``size`` bytes.

    Texts are never split, so a long text can push its batch over ``size``.
    """
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    boundaries = np.flatnonzero(np.diff(start_offsets(row_sizes) // size)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integer ``values``; segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and the byte length of each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to one space."""
    data, lengths = utf8_bytes(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE[data]
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[start_offsets(lengths)[lengths > 0]] = True
    offsets = np.concatenate([[0], np.cumsum(segment_sums(keep_mask, lengths))])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
    word_counts = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Windows(NamedTuple):
    """Overlapping windows over sequences concatenated into one array."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    size: int

    def part(self, index: slice | np.ndarray) -> Windows:
        return Windows(
            self.owners[index], self.starts[index], self.lengths[index], self.size
        )

    def groups(self, batch_size: int) -> Iterator[Windows]:
        """Yield batches of ``batch_size`` windows to bound memory regardless of sequence length."""
        for start in range(0, len(self.starts), batch_size):
            yield self.part(slice(start, start + batch_size))

    def filled(self) -> np.ndarray:
        """Return a mask of the non-padding positions (rows) in each window (column)."""
        return np.arange(self.size)[:, None] < self.lengths

    def gather(self, values: np.ndarray, pad_value: int) -> np.ndarray:
        """Gather ``values`` into a padded matrix with a row per position and column per window."""
        if not len(values):
            return np.full((self.size, len(self.starts)), pad_value, dtype=values.dtype)
        gathered = values.take(np.arange(self.size)[:, None] + self.starts, mode="clip")
        gathered[~self.filled()] = pad_value
        return gathered


def sliding_windows(lengths: np.ndarray, size: int, overlap: int) -> Windows:
    """Build windows of ``size`` that fully cover each sequence. An empty sequence gets one."""
    stride = size - overlap
    window_counts = np.maximum(-(-(lengths - overlap) // stride), 1)
    seq_ids = np.repeat(np.arange(len(lengths)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    window_lengths = np.minimum(lengths[seq_ids] - offsets, size)
    return Windows(
        seq_ids, start_offsets(lengths)[seq_ids] + offsets, window_lengths, size
    )
