"""Speculative byte-level BPE encoding with verification, plus decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy
longest match therefore proposes an encoding, all adjacent pairs are verified in one vectorized pass,
and only words with an invalid pair fall back to iterative merging.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

from hallscope.llm.arrays import concat_ranges, run_offsets
from hallscope.llm.corpus import doc_id, text_bytes
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    to_binary_array,
    flatten_binary,
    map_batches,
    split_batches_by_bytes,
)
from hallscope.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    EncodedBatch,
    Vocabulary,
    build_safe_split_table,
)

# The regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE_RANK = 2**31 - 1
# Words up to this many bytes use vectorized merging, one merge per word per step. Longer words each use a heap.
_SHORT_WORD_THRESHOLD = 96


def _get_token_bytes_by_id(definition: dict) -> dict[int, bytes]:
    """Map each token id in the model's vocabulary to its bytes."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    return {
        token: text.translate(byte_decoder).encode("latin-1")
        for text, token in definition["model"]["vocab"].items()
    }


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class MergeTable:
    """Array-backed BPE model: a token trie, merges indexed by pair, and each token's left and right child."""

    def __init__(
        self, bytes_by_id: dict[int, bytes], merges: list[tuple[int, int, int]]
    ):
        self._n_tokens = max(bytes_by_id) + 1
        lefts, rights, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(lefts * self._n_tokens + rights)
        id_by_bytes = {piece: token for token, piece in bytes_by_id.items()}
        self._of_byte = np.array([id_by_bytes[bytes([byte])] for byte in range(256)])

        merged_ids, ranks = np.unique(self._merged, return_index=True)
        self._made_at, self._lefts, self._rights = np.full((3, self._n_tokens), -1)
        self._made_at[merged_ids], self._lefts[merged_ids], self._rights[merged_ids] = (
            ranks,
            lefts[ranks],
            rights[ranks],
        )
        # A token may be proposed only if running BPE on its own bytes builds it from those two children.
        lefts = lefts[ranks]
        rights = rights[ranks]
        is_reachable = np.isin(np.arange(self._n_tokens), self._of_byte)
        is_valid_merge = np.maximum(self._made_at[lefts], self._made_at[rights]) < ranks
        self._made_at[merged_ids[~is_valid_merge]] = -1
        is_valid_merge &= self._stay_apart(lefts, rights, 0)
        while (
            frontier := is_valid_merge
            & is_reachable[lefts]
            & is_reachable[rights]
            & ~is_reachable[merged_ids]
        ).any():
            is_reachable[merged_ids[frontier]] = True

        reachable_tokens = {
            piece: token for piece, token in id_by_bytes.items() if is_reachable[token]
        }
        prefixes = list(
            dict.fromkeys(
                piece[: n + 1] for piece in reachable_tokens for n in range(len(piece))
            )
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self._trie = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._at_node = np.array(
            [reachable_tokens.get(prefix, -1) for prefix in prefixes]
        )

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(lefts * self._n_tokens + rights) & _NO_MERGE_RANK

    def _stay_apart(
        self, lefts: np.ndarray, rights: np.ndarray, min_rank: int
    ) -> np.ndarray:
        """Undo each pair's merges in reverse rank order and check that no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(lefts), bool)
        pair_idx = np.arange(len(lefts))
        while len(pair_idx):
            is_compatible[pair_idx] = passed = self._ranks(lefts, rights) >= min_rank
            active = np.flatnonzero(
                passed & (np.maximum(self._made_at[lefts], self._made_at[rights]) >= 0)
            )
            pair_idx = pair_idx[active]
            lefts = lefts[active]
            rights = rights[active]
            # When ranks tie, the leftmost merge is applied first.
            undo_left = self._made_at[lefts] > self._made_at[rights]
            min_rank = np.where(
                undo_left, self._made_at[lefts], self._made_at[rights] + 1
            )
            lefts = np.where(undo_left, self._rights[lefts], lefts)
            rights = np.where(undo_left, rights, self._lefts[rights])
        return is_compatible

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return whether each token pair's concatenated bytes encode back to the same pair."""
        return self._stay_apart(lefts, rights, _NO_MERGE_RANK)

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run greedy longest match on concatenated words and return the token starting at each byte, or -1."""
        starts = positions = np.arange(len(data))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.full(len(data), -1)
        longest_match, match_ends = np.empty((2, len(data)), np.int64)
        while len(starts):
            nodes = self._trie.get_indexer(nodes * 256 + data[positions])
            positions = positions + 1
            matched = np.flatnonzero((nodes >= 0) & (self._at_node[nodes] >= 0))
            longest_match[starts[matched]], match_ends[starts[matched]] = (
                self._at_node[nodes[matched]],
                positions[matched],
            )
            active = np.flatnonzero((nodes >= 0) & (positions < word_ends[starts]))
            starts = starts[active]
            positions = positions[active]
            nodes = nodes[active]
        tokens = np.full(len(data), -1)
        positions = offsets[:-1]
        while len(positions):
            tokens[positions] = longest_match[positions]
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return tokens

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Return the exact BPE encoding of concatenated words, which must all be non-empty."""
        tokens = self.propose(data, offsets)
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.flatnonzero(tokens >= 0)
        pair_idx = np.flatnonzero(word_ids[positions[:-1]] == word_ids[positions[1:]])
        failed = np.unique(
            word_ids[
                positions[
                    pair_idx[
                        ~self.compatible(
                            tokens[positions[pair_idx]], tokens[positions[pair_idx + 1]]
                        )
                    ]
                ]
            ]
        )
        positions = concat_ranges(offsets[failed], lengths[failed])
        tokens[positions] = self._of_byte[data[positions]]
        self._merge_side_by_side(
            tokens,
            positions[lengths[word_ids[positions]] <= _SHORT_WORD_THRESHOLD],
            word_ids,
        )
        for word_id in failed[lengths[failed] > _SHORT_WORD_THRESHOLD]:
            self._merge_by_heap(tokens[offsets[word_id] : offsets[word_id + 1]])
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions].astype(TOKEN_ID_DTYPE), np.searchsorted(
            positions, offsets
        )

    def _merge_side_by_side(
        self, tokens: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> None:
        while len(positions):
            offsets = run_offsets(word_ids[positions])
            ranks = self._ranks(tokens[positions], tokens[np.roll(positions, -1)])
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            ranks, best_idx = np.divmod(
                np.minimum.reduceat(
                    (ranks << 32) | np.arange(len(positions)), offsets[:-1]
                ),
                2**32,
            )
            has_merge = ranks < _NO_MERGE_RANK
            (
                tokens[positions[best_idx[has_merge]]],
                tokens[positions[best_idx[has_merge] + 1]],
            ) = (self._merged[ranks[has_merge]], -1)
            positions = positions.compress(
                np.repeat(has_merge, np.diff(offsets)) & (tokens[positions] >= 0)
            )

    def _merge_by_heap(self, word: np.ndarray) -> None:
        tokens, n = word.tolist(), len(word)
        next_pos = list(range(1, n + 1))
        prev_pos = list(range(-1, n))
        candidates = zip(
            self._ranks(word[:-1], word[1:]).tolist(), range(n), tokens, tokens[1:]
        )
        heapify(
            heap := [
                candidate for candidate in candidates if candidate[0] < _NO_MERGE_RANK
            ]
        )
        while heap:
            rank, pos, left, right = heappop(heap)
            if (
                tokens[pos] != left
                or next_pos[pos] == n
                or tokens[next_pos[pos]] != right
            ):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair_key = (
                    tokens[left_pos] * self._n_tokens + tokens[right_pos]
                    if left_pos >= 0 and right_pos < n
                    else -1
                )
                if pair_key in self._pairs:
                    heappush(
                        heap,
                        (
                            self._pairs.get_loc(pair_key),
                            left_pos,
                            tokens[left_pos],
                            tokens[right_pos],
                        ),
                    )
        word[:] = tokens


def _compile_pretokenize_pattern() -> regex.Pattern:
    """Compile ``_PRETOKENIZE_PATTERN`` to match tokenizers, which treats characters newer than its Unicode tables as symbols."""
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) == "Cn"
    )
    new_chars = "".join(regex.findall(r"[\p{L}\p{N}]", unassigned))
    unrecognized = pre_tokenizers.Split(
        Regex(r"[\p{L}\p{N}]+"), "removed"
    ).pre_tokenize_str(new_chars)
    code_points = np.array(
        [ord(char) for piece, _ in unrecognized for char in piece] or [sys.maxunicode]
    )
    runs = run_offsets(code_points - np.arange(len(code_points)))
    excluded = "".join(
        f"{chr(first)}-{chr(last)}"
        for first, last in zip(code_points[runs[:-1]], code_points[runs[1:] - 1])
    )
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--[{excluded}]]",
            _PRETOKENIZE_PATTERN,
        ),
        regex.V1,
    )


def _encode_chunks(
    merges: MergeTable, pattern: regex.Pattern, added: dict[str, int], chunks: list[str]
) -> EncodedBatch:
    added_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
    )

    def split_with_added_tokens(chunk: str) -> list[str]:
        return [
            word
            for part in added_pattern.split(chunk)
            for word in ([part] if part in added else pattern.findall(part))
        ]

    split = (
        split_with_added_tokens
        if added_pattern.search("".join(chunks))
        else pattern.findall
    )
    words = pa.array(list(map(split, chunks)), pa.large_list(pa.large_binary()))
    encoded = to_binary_array(*merges.encode(*flatten_binary(words.values)))
    if split is split_with_added_tokens:
        added_encodings = {
            text.encode(): np.array(token, TOKEN_ID_DTYPE).tobytes()
            for text, token in added.items()
        }
        encoded = pa.array(
            list(
                map(added_encodings.get, words.values.to_pylist(), encoded.to_pylist())
            ),
            pa.large_binary(),
        )
    ids, offsets = flatten_binary(encoded)
    return (
        ids.view(TOKEN_ID_DTYPE),
        offsets[words.offsets.to_numpy()] // TOKEN_ID_DTYPE.itemsize,
    )


def speculative_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder from the JSON definition of a byte-level BPE tokenizer."""
    config = json.loads(definition)
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = MergeTable(
        _get_token_bytes_by_id(config),
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
    )
    return ChunkEncoder(
        partial(_encode_chunks, merges, _compile_pretokenize_pattern(), added),
        build_safe_split_table(added),
    )


def token_bytes(definition: str) -> pa.Array:
    """Return token bytes indexed by id, with a trailing empty entry for out-of-vocabulary ids."""
    config = json.loads(definition)
    _validate_byte_level_bpe(config)
    bytes_by_id = _get_token_bytes_by_id(config) | {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _encode_batches(vocabulary: Vocabulary, batches: Batches) -> Iterator[BatchColumns]:
    for batch in split_batches_by_bytes(batches):
        ids, offsets = vocabulary.load(speculative_encoder).encode(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Iterator[BatchColumns]:
    for batch in split_batches_by_bytes(batches):
        (ids, offsets), bytes_by_id = flatten_binary(batch["text"]), vocabulary.load(
            token_bytes
        )
        data, token_offsets = flatten_binary(
            bytes_by_id.take(np.minimum(ids.view(TOKEN_ID_DTYPE), len(bytes_by_id) - 1))
        )
        texts = to_binary_array(
            data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        yield dict(zip(batch.column_names, batch.columns)) | {
            "text": [text.decode(errors="replace") for text in texts]
        }


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and binary ``ids``, without a shuffle.

    The ids match those of the tokenizers library. No BOS or EOS tokens are added, but a special token
    that appears literally in the text is encoded as its id. Null or empty text produces no ids, and
    neither texts nor words are truncated. Rows are encoded independently, regardless of ``doc_id``.
    Empty input produces empty output. Other columns are ignored.
    """
    encode = partial(
        _encode_batches, Vocabulary(documents.sparkSession, tokenizer_path)
    )
    return map_batches(
        documents.select(doc_id(), text_bytes()),
        encode,
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY",
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's binary ``ids`` into ``text``, replacing ``ids`` and any existing ``text`` column.

    Special tokens are included in the output. Null ids decode to an empty string, unknown ids are
    skipped, and invalid UTF-8 bytes become the replacement character.
    """
    input_df = encoded.withColumn("text", coalesce("ids", lit(b""))).drop("ids")
    schema = StructType([*input_df.drop("text").schema]).add("text", "string")
    return map_batches(
        input_df,
        partial(_decode_batches, Vocabulary(encoded.sparkSession, tokenizer_path)),
        schema,
    )
