"""NumPy implementation of the MinHash band hashes in ``line_minhash``, avoiding a per-shingle hash aggregation."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Small enough for a batch's hashes to stay in the CPU cache while they are scanned once per permutation.
_CHARS_PER_BATCH = 2**16
# The odd integer nearest to 2 ** 64 divided by the golden ratio, and the two SplitMix64 multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_NO_SHINGLE = np.iinfo(np.uint64).max


def compute_band_hashes(
    lines: Sequence[str],
    seeds: np.ndarray,
    shingle_chars: int,
    n_bands: int,
    n_rows: int,
) -> pa.ListArray:
    """Return one hash per band for each line, using the line's seed. A band is null if all of its bins are empty."""
    padded = [line.ljust(shingle_chars, "\n") for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    min_hashes = np.empty((len(padded), n_bands, n_rows), np.uint64)
    _, batch_starts = np.unique(
        np.cumsum(lengths) // _CHARS_PER_BATCH, return_index=True
    )
    for start, stop in pairwise([*batch_starts, len(padded)]):
        hashes = _hash_windows(
            "".join(padded[start:stop]),
            seeds[start:stop],
            lengths[start:stop],
            shingle_chars,
        )
        min_hashes[start:stop] = _min_hash_per_bin(
            hashes, lengths[start:stop], shingle_chars, n_bands, n_rows
        )
    buckets = _mix_bits(
        min_hashes + np.arange(n_bands, dtype=np.uint64)[:, None] * _GOLDEN_GAMMA
    ).sum(axis=2)
    values = pa.array(
        buckets.view(np.int64).ravel(),
        mask=(min_hashes == _NO_SHINGLE).all(axis=2).ravel(),
    )
    return pa.ListArray.from_arrays(np.arange(len(padded) + 1) * n_bands, values)


def _hash_windows(
    joined_lines: str, seeds: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Hash the window of ``width`` code points at each offset in ``joined_lines``, using the seed of its line."""
    code_points = np.frombuffer(
        (joined_lines + "\n" * width).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    hashes = np.repeat(_mix_bits(seeds.astype(np.uint64) + _GOLDEN_GAMMA), lengths)
    for offset in range(width):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _GOLDEN_GAMMA
    return _mix_bits(hashes)


def _min_hash_per_bin(
    hashes: np.ndarray, lengths: np.ndarray, width: int, n_bands: int, n_rows: int
) -> np.ndarray:
    """Return the minimum hash per line, band and row. Two bands share a permutation, each using half of the bins."""
    n_lines = len(lengths)
    n_permutations = (n_bands + 1) // 2
    n_bins = 2 * n_rows
    bin_indices = np.repeat(np.arange(n_lines) * n_bins, lengths) + (
        (hashes.view(np.int64) & 0xFFFF) * n_bins >> 16
    )
    # Windows that cross a line boundary are not valid shingles, so send them to an extra bin that is discarded.
    bin_indices[np.cumsum(lengths)[:, None] - np.arange(1, width)] = n_lines * n_bins
    min_hashes = np.full((n_permutations, n_lines * n_bins + 1), _NO_SHINGLE, np.uint64)
    for permutation_mins in min_hashes:
        np.minimum.at(permutation_mins, bin_indices, hashes)
        hashes *= _GOLDEN_GAMMA
    by_line = min_hashes[:, :-1].reshape(n_permutations, n_lines, n_bins).swapaxes(0, 1)
    return by_line.reshape(n_lines, 2 * n_permutations, n_rows)[:, :n_bands]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a SplitMix64-style finalizer in place, so that each output bit depends on all input bits."""
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    values ^= values >> 31
    return values
