"""A wavelet matrix over token ids, based on Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).

Plane 0 stores the most significant bit of every id. Each later plane stores the next bit, after the
ids have been stably partitioned by the previous bit, zeros first. Tracing a position through the planes
reads its id, and tracing a range counts an id's occurrences. Both take one rank operation per plane.
"""

import numpy as np

from hallscope.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Reorder ids in chunks of this size so that the index arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class BitPlane:
    """A rank/select bit vector in 512-bit blocks, with a cumulative popcount per block."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.n_ones = int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = 64 - np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        popcounts = np.bitwise_count(
            self._blocks[blocks] << excess_bits.astype(np.uint64)
        )
        return self._ones_before[blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            blocks * _BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[blocks]]
            % _BLOCK_BITS
        )


class WaveletMatrix:
    """A sequence of ids, packed to the bit width of the largest, that can be queried without unpacking."""

    def __init__(self, packed_planes: np.ndarray, length: int):
        self.packed_planes = packed_planes
        self.length = length
        self._planes = [BitPlane(plane) for plane in packed_planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of unsigned integers."""
        length, max_id = len(ids), int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8),
            np.uint8,
        )
        for shift, plane in zip(reversed(range(len(planes))), planes):
            zeros, ones = [], []
            for start in range(0, length + 1, _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                bits = (chunk & (1 << shift)) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 : start // 8 + len(packed)] = packed
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            ids = np.concatenate(zeros + ones)
        return cls(planes, length)

    def _descend(self, plane: BitPlane, positions: np.ndarray, bits) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.n_ones + ranks, positions - ranks)

    def _last_range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Return the range that the occurrences of ``token`` in ``[start, stop)`` map to after the last plane."""
        if not 0 <= token < 1 << len(self._planes):
            return np.zeros(2, np.int64)
        bounds = np.clip([start, max(start, stop)], 0, self.length)
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = self._descend(plane, bounds, token >> shift & 1)
        return bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"positions must lie below {self.length}")
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = 2 * ids + bits
            positions = self._descend(plane, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        low, high = self._last_range(
            token, start, self.length if stop is None else stop
        )
        return int(high - low)

    def occurrences(
        self, token: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the positions of ``token`` in ``[start, stop)``, in ascending order."""
        positions = np.arange(
            *self._last_range(token, start, self.length if stop is None else stop)
        )
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token >> shift & 1
            positions = plane.select(
                bit, positions - bit * (self.length - plane.n_ones)
            )
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the original sequence by inverting each plane's partitioning, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            zeros, ones = np.split(ids, [self.length - plane.n_ones])
            ones |= 1 << shift
            ids = np.empty_like(ids)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                packed = plane.packed[start // 8 : (start + _CHUNK_SIZE) // 8]
                bits = np.unpackbits(packed, count=len(chunk), bitorder="little").view(
                    bool
                )
                zero_indices = np.flatnonzero(~bits)
                one_indices = np.flatnonzero(bits)
                chunk[zero_indices], chunk[one_indices] = (
                    zeros[: len(zero_indices)],
                    ones[: len(one_indices)],
                )
                zeros = zeros[len(zero_indices) :]
                ones = ones[len(one_indices) :]
        return ids
