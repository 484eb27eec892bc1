"""Compact windows: group all long subsequences of a text by min-hash, in linear space.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's token hashes, every subsequence
that contains a node and lies within that node's subtree has the node's hash as its minimum. Only about
2n/t of the n nodes have subtrees of at least t tokens.
"""

import numpy as np

from hallscope.llm.arrays import splitmix64

# Hash ties are broken by position times this odd multiplier, which keeps the tree shallow for repetitive text.
_TIE_BREAK_MULTIPLIER = 0x9E3779B1
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash the shingle starting at each word. Hashes of shingles that run past the end of a text are invalid."""
    hashes = word_hashes.copy()
    for shift in range(1, shingle_words):
        hashes[:-shift] = splitmix64(hashes[:-shift]) ^ word_hashes[shift:]
    return hashes


def find_cartesian_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, node, stop) for each Cartesian subtree of at least ``min_width`` tokens in the given ranges.

    All trees are built together, level by level, by splitting each range at its minimum. Ranges must be
    disjoint and ascending, and the first must start at 0.
    """
    base_offsets = np.repeat(starts, np.diff(starts, append=len(hashes)))
    tie_breakers = (np.arange(len(hashes)) - base_offsets).astype(
        np.uint64
    ) * np.uint64(_TIE_BREAK_MULTIPLIER)
    keys = np.append(
        (hashes & ~_LOW_32_BITS_MASK) | (tie_breakers & _LOW_32_BITS_MASK), np.uint64(0)
    )
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := stops - starts >= min_width).any():
        starts, stops = starts[is_wide], stops[is_wide]
        min_keys = np.minimum.reduceat(keys, np.column_stack((starts, stops)).ravel())[
            ::2
        ]
        nodes = base_offsets[starts] + (
            min_keys * np.uint64(pow(_TIE_BREAK_MULTIPLIER, -1, 2**32))
            & _LOW_32_BITS_MASK
        ).astype(np.int64)
        levels.append(np.stack((starts, nodes, stops)))
        starts = np.column_stack((starts, nodes + 1)).ravel()
        stops = np.column_stack((nodes, stops)).ravel()
    return tuple(np.hstack(levels))
