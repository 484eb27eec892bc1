"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last one."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the exact integer sum of the values in each group."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log(window_size)) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_interval], running_max_end[np.roll(is_new_interval, -1)]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with SplitMix64 and its standard constants. Each seed gives a permutation of the 64-bit integers."""
    hashes = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))
