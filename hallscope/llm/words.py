"""Vectorised word splitting that avoids allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from hallscope.llm.arrays import lengths_to_offsets
from hallscope.llm.tasks import to_binary_array, flatten_binary


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


class WordBatch:
    """The words of a binary column, split on ASCII whitespace and with ASCII letters lowercased.

    Words are indexed across the whole batch: text ``i`` contains words ``bounds[i]`` (inclusive) to
    ``bounds[i + 1]`` (exclusive). ``starts`` and ``ends`` are byte offsets within each word's own text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_binary(texts)
        in_word = ~((data == ord(" ")) | is_between(data, "\t", "\r"))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.bounds)
        base_offsets = np.repeat(text_offsets[:-1], self.counts)
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets
        self._letters = data[in_word]
        self._letters += is_between(self._letters, "A", "Z") * np.uint8(
            ord("a") - ord("A")
        )
        self._letter_bounds = lengths_to_offsets(ends - starts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words, each followed by one space, and return the bytes and the word offsets."""
        joined = np.insert(self._letters, self._letter_bounds[1:], ord(" "))
        return joined.tobytes(), self._letter_bounds + np.arange(
            len(self._letter_bounds)
        )

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words' 64-bit hashes and each word's index into them."""
        encoded = to_binary_array(
            self._letters, self._letter_bounds
        ).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        hashes, indices = self.dictionary()
        return hashes[indices]
