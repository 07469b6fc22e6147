"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word and its 23
one-bit neighbours decode to at most six codewords, called its *nearby* codewords. So if two words differ in at most one
bit, each one's codeword is among the other's nearby codewords.

A fingerprint is split into two 23-bit segments and two 9-bit tails. For any three differing bits, one of the
``LAYOUTS`` has none of them in its exact bit ranges and at most one in each fuzzy segment. Every key has at least 30
bits, so unrelated fingerprints rarely collide, even among billions.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

MAX_DISTANCE = 3
WORD_BITS = 23
_CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6
_LAYOUT_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class BitRange(NamedTuple):
    """A contiguous range of bits in a fingerprint."""

    shift: int
    bits: int

    @property
    def mask(self) -> int:
        """The bitmask that selects this range."""
        return (2**self.bits - 1) << self.shift


class KeyLayout(NamedTuple):
    """A key format: the codeword indices of the ``fuzzy`` segments and the raw bits of the ``exact`` ranges."""

    fuzzy: tuple[BitRange, ...]
    exact: tuple[BitRange, ...]


SEGMENTS = (BitRange(0, WORD_BITS), BitRange(WORD_BITS, WORD_BITS))
TAILS = (BitRange(46, 9), BitRange(55, 9))
LAYOUTS = (
    # No tail bits differ: one segment differs in at most one bit.
    *(KeyLayout((segment,), TAILS) for segment in SEGMENTS),
    # One tail bit differs: the other tail matches, and either each segment differs in at most one bit or one matches.
    *(KeyLayout(SEGMENTS, (tail,)) for tail in TAILS),
    *(KeyLayout((), (segment, tail)) for segment in SEGMENTS for tail in TAILS),
    # Two or more tail bits differ: one segment matches and the other differs in at most one bit.
    *(KeyLayout((fuzzy,), (exact,)) for fuzzy, exact in (SEGMENTS, SEGMENTS[::-1])),
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield its nearby codewords, nearest first."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)],
        np.uint64,
    )
    corrections = error_patterns[np.argsort(_syndromes(error_patterns))]
    bit_flips = np.array(bit_masks, np.uint64)
    neighbour_corrections = (
        corrections[_syndromes(corrections[:, None] ^ bit_flips)] ^ bit_flips
    )
    nearby = (
        dict.fromkeys([nearest, *others])
        for nearest, others in zip(corrections.tolist(), neighbour_corrections.tolist())
    )
    return np.array(
        [
            (list(masks) * _MAX_NEARBY_CODEWORDS)[:_MAX_NEARBY_CODEWORDS]
            for masks in nearby
        ],
        np.uint64,
    )


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word, nearest first. A word with only one nearby codeword repeats it."""
    return (words[:, None] ^ _CORRECTIONS[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the keys of unsigned fingerprints, as parallel arrays of fingerprint, key and home key flag.

    A *home key* uses only the nearest codewords. If two fingerprints are within ``MAX_DISTANCE`` bits, the keys of one
    include a home key of the other. The relation is symmetric, so keys smaller than the home key can be skipped.
    """
    indices = {
        segment: nearby_indices((fingerprints & segment.mask) >> segment.shift)
        << segment.shift
        for segment in SEGMENTS
    }
    layout_results = []
    for layout_index, layout in enumerate(LAYOUTS):
        keys = (fingerprints & sum(bit_range.mask for bit_range in layout.exact))[
            :, None
        ]
        for segment in layout.fuzzy:
            keys = np.hstack([keys | nearby[:, None] for nearby in indices[segment].T])
        home_keys = keys[:, :1]
        keys = np.sort(keys, axis=1)
        is_first_occurrence = np.hstack(
            [np.ones_like(home_keys, bool), keys[:, 1:] != keys[:, :-1]]
        )
        rows, columns = np.nonzero(is_first_occurrence & (keys >= home_keys))
        selected_keys = keys[rows, columns]
        layout_results.append(
            (
                fingerprints[rows],
                selected_keys
                ^ np.uint64(layout_index * _LAYOUT_HASH_MULTIPLIER % 2**64),
                selected_keys == home_keys[rows, 0],
            )
        )
    source_fingerprints, keys, is_home = map(
        np.concatenate, zip(*layout_results, strict=True)
    )
    return source_fingerprints, keys, is_home
