"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard of text.

Sorting follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). PLCP construction follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from hallscope.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
)

_UNFILLED = -1
_MAX_SCAN_BATCH = 1 << 16
_MIN_COMPARISONS = 1 << 13


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of the bytes in ``data``, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data.astype(np.int32) + 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``symbols``, which must be positive except for a trailing zero sentinel."""
    is_s_type = _classify_suffix_types(symbols)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    sa = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[_stable_sort_with_indices(symbols[lms_positions])[1]],
    )
    sorted_lms = sa.compress(is_lms[sa])
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if ranks.max(initial=0) + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    packed = (symbols.astype(np.int64) << 32) | np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix. The last suffix is S-type."""
    run_bounds = run_offsets(symbols)
    run_symbols = symbols[run_bounds[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_bounds)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which extends from one LMS position to the next."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[lms_indices]
    differs = run_start_mask(lengths)
    ties = np.flatnonzero(~differs)
    current, previous = (
        symbols[concat_ranges(sorted_lms[indices], lengths[ties] + 1)]
        for indices in (ties, ties - 1)
    )
    differs[ties] = np.logical_or.reduceat(
        current != previous, lengths_to_offsets(lengths[ties] + 1)[:-1]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(differs) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes left to right from ``sorted_lms``, then the S-type suffixes right to left."""
    sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    bucket_offsets = lengths_to_offsets(sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    sa = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    lms_runs = run_offsets(symbols[sorted_lms])
    sa[
        concat_ranges(
            bucket_offsets[symbols[sorted_lms[lms_runs[:-1]]] + 1] - np.diff(lms_runs),
            np.diff(lms_runs),
        )
    ] = sorted_lms
    run_bounds = run_offsets(symbols)
    _induce_pass(
        sa, np.roll(symbols * ~is_s_type, 1), bucket_offsets[:-1].copy(), run_bounds
    )
    sa[1:][is_s_slot[1:]] = _UNFILLED
    _induce_pass(
        sa[::-1],
        np.roll(symbols * is_s_type, 1),
        len(symbols) - bucket_offsets[1:],
        run_bounds,
    )
    return sa


def _induce_pass(
    sa: np.ndarray,
    prev_symbols: np.ndarray,
    bucket_heads: np.ndarray,
    run_bounds: np.ndarray,
) -> None:
    """Scan ``sa`` and insert each suffix's predecessor at the head of bucket ``prev_symbols[suffix]``, if nonzero.

    Slots up to the next unfilled one are processed as one batch. They can no longer change, so the
    result matches a sequential scan. Within runs of a single symbol (``run_bounds``), each step would
    only fill the slots for the next step, so those steps are batched too.
    """
    cursor, batch_size = 0, 64
    while cursor < len(sa):
        batch = sa[cursor : cursor + batch_size]
        if batch[first_unfilled := batch.argmin()] == _UNFILLED:
            batch = batch[:first_unfilled]
        cursor = cursor + len(batch)
        batch_size = min(max(batch_size // 2, 4 * len(batch), 64), _MAX_SCAN_BATCH)
        buckets = prev_symbols.take(batch)
        inducing_indices = buckets.nonzero()[0]
        buckets, sort_order = _stable_sort_with_indices(buckets[inducing_indices])
        indices = np.arange(len(buckets))
        slots = (
            bucket_heads[buckets]
            + indices
            - np.maximum.accumulate(indices * run_start_mask(buckets))
        )
        sa[slots] = batch[inducing_indices[sort_order]] - 1
        np.maximum.at(bucket_heads, buckets, slots + 1)
        for symbol in buckets[slots == cursor]:
            next_suffixes = sa[cursor : bucket_heads[symbol]].astype(np.int64)
            n_steps = (
                next_suffixes
                - run_bounds[run_bounds.searchsorted(next_suffixes, "right") - 1]
            ).min()
            run_suffixes = (next_suffixes - np.arange(1, n_steps + 1)[:, None]).ravel()
            sa[bucket_heads[symbol] : bucket_heads[symbol] + len(run_suffixes)] = (
                run_suffixes
            )
            bucket_heads[symbol] += len(run_suffixes)
            cursor += len(run_suffixes)


def compute_plcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the preceding suffix in ``sa``.

    Only irreducible values, where the two suffixes are preceded by different bytes, are computed by
    comparison. Every other value is one less than the value at the previous position.
    """
    n = len(data)
    predecessors = np.full(n, n, np.int32)
    predecessors[sa[1:]] = sa[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    uint64_view = np.ndarray(
        n + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    match_ends = np.zeros(n, np.int32)
    pending = suffix_pos = np.flatnonzero(~is_reducible)
    prev_pos = predecessors[pending]
    while len(pending):
        # Compare more bytes per iteration as the number of pending comparisons shrinks.
        block_size = 8 * max(_MIN_COMPARISONS // len(pending), 1)
        offsets = np.arange(0, block_size, 8)[:, None]
        diff_bits = (
            uint64_view[np.minimum(suffix_pos + offsets, n)]
            ^ uint64_view[np.minimum(prev_pos + offsets, n)]
        )
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // 8
        match_lengths = np.where(diff_bits == 0, block_size, offsets + equal_bytes).min(
            axis=0
        )
        match_ends[pending] = suffix_pos + (
            match_lengths := np.minimum(
                match_lengths, n - np.maximum(suffix_pos, prev_pos)
            )
        )
        active = np.flatnonzero(match_lengths == block_size)
        pending = pending[active]
        suffix_pos = suffix_pos[active] + block_size
        prev_pos = prev_pos[active] + block_size
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)
