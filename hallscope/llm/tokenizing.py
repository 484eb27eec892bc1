"""Cached tokenisation whose cost scales with the vocabulary of a corpus rather than its length.

Texts are split into chunks at boundaries that no token crosses. Each distinct chunk is encoded once
per worker, and repeated chunks are filled in with an Arrow ``take``. Token ids are stored as binary
values of packed little-endian unsigned 32-bit integers; read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hallscope.llm.arrays import lengths_to_offsets
from hallscope.llm.tasks import to_binary_array, flatten_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
_CHUNKS_PER_CALL = 256


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class Vocabulary:
    """A tokenizer's JSON file, broadcast so executors need no local copy. Its size is independent of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def load(self, factory: Callable):
        """Return ``factory(definition)``, built once per Python worker and cached across tasks."""
        cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(cache["definition"])
        return cache[factory.__name__]


def build_safe_split_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a byte-pair lookup table of safe split points: before a word's leading space, and between a letter and punctuation."""
    token_bytes = [token.encode() for token in added_tokens]
    word_lead_bytes = sorted(
        set(range(256)) - _WHITESPACE_LEAD_BYTES - {token[0] for token in token_bytes}
    )
    split_table = np.zeros((256, 256), np.uint8)
    split_table[np.ix_(list(b" \n"), word_lead_bytes)] = _BEFORE_PAIR
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _WITHIN_PAIR
    for first, second in chain.from_iterable(map(pairwise, token_bytes)):
        split_table[first, second] = 0
    return split_table.ravel()


class ChunkEncoder:
    """Encodes binary columns with ``encode_chunks``, caching up to ``capacity`` short chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], EncodedBatch],
        cuts: np.ndarray,
        capacity: int = 690_000,
    ):
        self._encode_chunks = encode_chunks
        self._cuts = cuts
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts. Invalid UTF-8 is treated as the replacement character."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        split_codes = (
            self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
            * ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= split_codes == _BEFORE_PAIR
        is_boundary[1:-1] |= split_codes == _WITHIN_PAIR
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        ids, offsets = self._encode_chunks(
            [chunks[index].decode(errors="replace") for index in cache_misses]
        )
        # Frequent chunks tend to be cached early, so evict the newest entries first (LIFO).
        for _ in range(
            min(len(self._known), len(self._known) + len(cache_misses) - self._capacity)
        ):
            self._known.popitem()
        for index, packed in zip(
            cache_misses,
            to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets).to_numpy(
                zero_copy_only=False
            ),
        ):
            encoded[index] = packed
            if len(chunks[index]) <= 64:
                self._known[chunks[index]] = packed
        return encoded


def _concat_id_lists(id_lists: list[list[int]]) -> EncodedBatch:
    return np.fromiter(
        chain.from_iterable(id_lists), TOKEN_ID_DTYPE
    ), lengths_to_offsets(np.fromiter(map(len, id_lists), int))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> EncodedBatch:
    batches = (
        texts[start : start + _CHUNKS_PER_CALL]
        for start in range(0, len(texts), _CHUNKS_PER_CALL)
    )
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return _concat_id_lists([encoding.ids for encoding in encodings])


def _encode_joined(
    tokenizer: Tokenizer, marker: str, marker_id: int, chunks: list[str]
) -> EncodedBatch:
    """Encode chunks joined by ``marker``. Twice as fast as :func:`_encode_each`, but the tokenizer must drop whitespace."""
    batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
    ids, _ = _encode_each(
        tokenizer,
        [
            marker.join([*chunks[start : start + _CHUNKS_PER_CALL], ""])
            for start in batch_starts
        ],
    )
    marker_positions = np.flatnonzero(ids == marker_id)
    if len(marker_positions) != len(chunks):
        return _encode_each(tokenizer, chunks)
    return np.delete(ids, marker_positions), np.append(
        0, marker_positions - np.arange(len(marker_positions))
    )


def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that matches the ``tokenizers`` library, without truncation, padding or special tokens.

    The fast paths are validated against short combinations of letters, digits, punctuation and
    whitespace. If they would change the token ids, the encoder falls back to encoding whole texts.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    split_table = build_safe_split_table(added_tokens)
    encode_each = partial(_encode_each, tokenizer)
    marker = " \x01 "
    strategies = [encode_each]
    if len(marker_ids := encode_each([marker])[0]) == 1:
        strategies.insert(0, partial(_encode_joined, tokenizer, marker, marker_ids[0]))
    fragments = ["The", "é", "'s", "42", ".", " ", "\n", "　", *added_tokens[:2]]
    samples = [
        "".join(combination) + " end" for combination in product(fragments, repeat=3)
    ]
    expected = encode_each(samples)
    sample_array = pa.array(samples, pa.binary())
    for strategy in strategies:
        if all(
            map(
                np.array_equal,
                (encoder := ChunkEncoder(strategy, split_table)).encode(sample_array),
                expected,
            )
        ):
            return encoder
    return ChunkEncoder(encode_each, np.zeros_like(split_table))


def append_end_id(encoded: EncodedBatch, end_id: int) -> EncodedBatch:
    """Append ``end_id`` to the token ids of each text."""
    ids, offsets = encoded
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
