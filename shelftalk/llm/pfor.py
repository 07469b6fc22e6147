"""Vectorized patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values stores its minimum and bit-packs the deltas from it at a width that fits 90% of them. The high
bits of the few larger deltas are stored in an exception list. Block layout (sizes in bytes, all little-endian):

    minimum (4) | width (1) | number of exceptions (1) | bytes per exception (1)
    low bits: one bit plane of all 128 deltas per bit of the width (16 each)
    exception positions (1 each) | exception high bits
"""

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's size. The last block is padded with the last value."""
    blocks = (
        np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    headers["width"] = _bit_length(
        np.sort(deltas, axis=1)[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    high_bits = deltas >> headers["width"][:, None]
    headers["n_exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    data = np.zeros(layout.sizes.sum(), np.uint8)
    data[_span_indices(layout.starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width, block_ids, offsets in layout.low_bits():
        data[offsets] = _pack(deltas[block_ids], width)
    rows, columns = np.nonzero(high_bits)
    data[layout.exception_places] = columns
    for byte_index, mask, offsets in layout.high_bytes():
        data[offsets] = high_bits[rows[mask], columns[mask]] >> 8 * byte_index & 0xFF
    return data, layout.sizes


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at byte offsets ``starts``. The first block must be at offset 0 of ``data``."""
    headers = (
        data[_span_indices(starts, _HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .reshape(-1)
    )
    layout = _BlockLayout(headers)
    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for width, block_ids, offsets in layout.low_bits():
        blocks[block_ids] = _unpack(data[offsets], width)
    rows = layout.exception_blocks
    columns = data[layout.exception_places]
    for byte_index, mask, offsets in layout.high_bytes():
        shifts = headers["width"][rows[mask]] + 8 * byte_index
        blocks[rows[mask], columns[mask]] |= data[offsets].astype(np.uint32) << shifts
    return (blocks + headers["minimum"][:, None]).reshape(-1)


class _BlockLayout:
    """Byte offsets of each section of contiguous blocks, derived from their headers."""

    def __init__(self, headers: np.ndarray):
        self._widths, counts, sizes = (
            headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
        )
        self.sizes = (
            _HEADER_DTYPE.itemsize + _PLANE_BYTES * self._widths + counts * (1 + sizes)
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.exception_blocks = block_ids = np.repeat(np.arange(len(headers)), counts)
        exception_indices = (
            np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
        )
        list_offsets = (
            self.starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * self._widths
        )[block_ids]
        self.exception_places = list_offsets + exception_indices
        self._high_sizes = sizes[block_ids]
        self._high_starts = (
            list_offsets + counts[block_ids] + exception_indices * self._high_sizes
        )

    def low_bits(self):
        """Yield each nonzero bit width, the blocks that use it, and the offsets of their packed bytes."""
        for width in np.unique(self._widths[self._widths > 0]).tolist():
            block_ids = np.flatnonzero(self._widths == width)
            yield width, block_ids, _span_indices(
                self.starts[block_ids] + _HEADER_DTYPE.itemsize, _PLANE_BYTES * width
            )

    def high_bytes(self):
        """Yield each byte index of the high bits, a mask of the exceptions that store that byte, and its offsets."""
        for byte_index in range(self._high_sizes.max(initial=0)):
            mask = self._high_sizes > byte_index
            yield byte_index, mask, self._high_starts[mask] + byte_index


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    octets = [
        (blocks >> shift).astype(np.uint8).reshape(-1) for shift in range(0, width, 8)
    ]
    planes = [
        np.packbits(octets[bit // 8] & 1 << bit % 8, bitorder="little")
        for bit in range(width)
    ]
    return np.hstack([plane.reshape(-1, _PLANE_BYTES) for plane in planes])


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    planes = packed.reshape(-1, width, _PLANE_BYTES)
    octets = np.zeros((4, len(packed) * BLOCK_SIZE), np.uint8)
    for bit in range(width):
        octets[bit // 8] |= np.unpackbits(planes[:, bit], bitorder="little") * np.uint8(
            1 << bit % 8
        )
    return np.stack(octets, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
