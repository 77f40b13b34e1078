"""Token file format using patched frame-of-reference (PFOR) blocks (Zukowski et al. 2006).

All numbers are little-endian. The file layout is:

    magic       8 bytes, ``PFORTOK1``
    counts      uint64 document count, uint64 token count
    documents   per document: int64 id, uint64 token count, uint8 null-id flag
    index       uint64 offset of each block, relative to the first block
    blocks      128 ids each; the last block is padded by repeating its last id

Each block has a header with its minimum id (uint32), bit width (uint8), exception count (uint8) and
high bytes per exception (uint8). Next come the packed low bits of all 128 deltas from the minimum,
then the position (uint8) and remaining high bits of each delta that exceeds the bit width.
"""

from __future__ import annotations

import numpy as np

from claimrisk.errors import InputError
from claimrisk.llm.batches import concat_ranges, start_offsets

BLOCK_SIZE = 128
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u8"), ("is_null", "?")])

_MAGIC = b"PFORTOK1"
_HEADER_DTYPE = np.dtype(
    [("lowest", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BLOCKS_PER_BATCH = 2048


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _range_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _exception_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and size of the exception section within each block."""
    patch_offsets = _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_SIZE // 8
    )
    return patch_offsets, headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )


def _stored_byte_mask(headers: np.ndarray, block_indices: np.ndarray) -> np.ndarray:
    """Return a mask of which of each exception's five bytes (position, high bits) are stored."""
    return np.arange(5) <= headers["high_bytes"][block_indices, None]


def _pack_blocks(blocks: np.ndarray, percentile: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of token ids, returning the packed bytes and each block's byte length."""
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["lowest"] = blocks.min(axis=1)
    deltas = blocks - headers["lowest"][:, None]
    rank = -(-percentile * BLOCK_SIZE // 100) - 1
    headers["width"] = widths = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = -(-_bit_length(high_bits.max(axis=1)) // 8)

    patch_offsets, patch_sizes = _exception_layout(headers)
    starts = start_offsets(patch_offsets + patch_sizes)
    data = np.zeros((patch_offsets + patch_sizes).sum(), np.uint8)
    data[_range_indices(starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(len(headers), -1)
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        bits = np.unpackbits(deltas[mask].view(np.uint8), bitorder="little")
        low_bits = np.packbits(bits.reshape(-1, 32)[:, :width], bitorder="little")
        data[
            _range_indices(
                starts[mask] + _HEADER_DTYPE.itemsize, width * BLOCK_SIZE // 8
            ).ravel()
        ] = low_bits
    block_indices, positions = np.nonzero(high_bits)
    high_bytes = high_bits[block_indices, positions].view(np.uint8).reshape(-1, 4)
    patches = np.column_stack([positions.astype(np.uint8), high_bytes])
    data[concat_ranges(starts + patch_offsets, patch_sizes)] = patches[
        _stored_byte_mask(headers, block_indices)
    ]
    return data, patch_offsets + patch_sizes


def _unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the token ids of the blocks at the byte offsets ``starts``."""
    headers = (
        data[_range_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE).ravel()
    )
    widths = headers["width"].astype(np.int64)
    ids = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        low_bits = data[
            _range_indices(
                starts[mask] + _HEADER_DTYPE.itemsize, width * BLOCK_SIZE // 8
            )
        ]
        bits = np.zeros((len(low_bits) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(low_bits, bitorder="little").reshape(-1, width)
        ids[mask] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )
    patch_offsets, patch_sizes = _exception_layout(headers)
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    patches = np.zeros((len(block_indices), 5), np.uint8)
    patches[_stored_byte_mask(headers, block_indices)] = data[
        concat_ranges(starts + patch_offsets, patch_sizes)
    ]
    high_bits = np.ascontiguousarray(patches[:, 1:]).view("<u4").ravel()
    ids[block_indices, patches[:, 0]] |= high_bits << headers["width"][block_indices]
    return ids + headers["lowest"][:, None]


def encode_file(documents: np.ndarray, ids: np.ndarray, percentile: int = 90) -> bytes:
    """Encode ``DOCUMENT_DTYPE`` records and their token ids as a token file.

    Each block's bit width is chosen to fit at least ``percentile``% of its deltas.
    """
    padding = np.repeat(ids[-1:], -len(ids) % BLOCK_SIZE)
    blocks = (
        np.concatenate([ids, padding]).astype("<u4", copy=False).reshape(-1, BLOCK_SIZE)
    )
    lengths = np.zeros(len(blocks), np.int64)
    parts = []
    for batch_start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _BLOCKS_PER_BATCH)
        data, lengths[batch] = _pack_blocks(blocks[batch], percentile)
        parts.append(data)
    counts = np.array([len(documents), len(ids)], "<u8")
    index = start_offsets(lengths).astype("<u8")
    return b"".join(
        [_MAGIC, *(part.tobytes() for part in (counts, documents, index, *parts))]
    )


class TokenFile:
    """Random-access reader for a token file held in bytes or a memory map."""

    def __init__(self, content: bytes) -> None:
        if content[: len(_MAGIC)] != _MAGIC:
            raise InputError("this is not a token file")
        num_documents, self.tokens = np.frombuffer(
            content, "<u8", 2, len(_MAGIC)
        ).tolist()
        offset = len(_MAGIC) + 16
        self.documents = np.frombuffer(content, DOCUMENT_DTYPE, num_documents, offset)
        offset += self.documents.nbytes
        self._index = np.frombuffer(
            content, "<u8", -(-self.tokens // BLOCK_SIZE), offset
        )
        self._data = np.frombuffer(content, np.uint8)[offset + self._index.nbytes :]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, decoding only the blocks needed."""
        starts = self._index[start // BLOCK_SIZE : -(-end // BLOCK_SIZE)].astype(
            np.int64
        )
        ids = np.zeros((len(starts), BLOCK_SIZE), "<u4")
        for batch_start in range(0, len(starts), _BLOCKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _BLOCKS_PER_BATCH)
            ids[batch] = _unpack_blocks(self._data, starts[batch])
        return ids.ravel()[start % BLOCK_SIZE :][: end - start]
