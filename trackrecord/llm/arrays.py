"""NumPy helpers for ragged arrays, stored as contiguous groups in one flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers one-to-one to uniform unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every group."""
    offsets = group_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    sums = np.zeros(len(sizes), dtype or values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, group_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, sizes = find_runs(sorted_values)
    return sorted_values[starts], sizes


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
