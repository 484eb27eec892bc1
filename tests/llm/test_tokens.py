"""Tests for BPE, token shards and packing, validated against the tokenizers library run on unsplit texts."""

import hashlib
import json
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from hallscope.llm import token_shards
from hallscope.llm.bpe import decode_documents, encode_documents, speculative_encoder
from hallscope.llm.packing import PackingConfig, assemble_sequences, pack_documents
from hallscope.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    balanced_packing,
    bpe_round_trip,
    wavelet_shards,
)
from hallscope.llm.token_shards import Shard, write_token_shards
from hallscope.llm.tokenizing import library_encoder, resolve_tokenizer_path
from hallscope.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    library,
    read_stored_rows,
)

TEXT_FRAGMENTS = [
    *[
        "The",
        " quick",
        "brown",
        "aaaa",
        "'s",
        "'LL",
        "'",
        "12",
        "３",
        ".",
        "!!",
        "<",
        "|",
        "-" * 9,
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        "é",
        "é",
        "̸",
        "ΟΔΟΣ",
        "日本",
        "🙂",
    ],
    *["࢏", "\U00011de0", "\x00", "\x01", "\x1c", "<|endoftext|>", "<|startoftext|>"],
]


@cache
def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_encodings_match(build_encoder, tokenizer_json, texts):
    ids, offsets = build_encoder(tokenizer_json).encode(pa.array(texts, pa.binary()))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for text, (start, stop), encoding in zip(
        texts, pairwise(offsets), expected, strict=True
    ):
        assert ids[start:stop].tolist() == encoding.ids, repr(text)


@pytest.mark.parametrize(
    "build, name",
    [
        (speculative_encoder, BYTE_TOKENIZER),
        (library_encoder, BYTE_TOKENIZER),
        (library_encoder, WORD_TOKENIZER),
    ],
)
def test_encoders_match_library_on_edge_case_texts(build, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)
    ]
    texts += [
        "a" * 5000,
        " " * 700 + "x",
        "".join(rng.choices("etaoinsh", k=20_000)),
        "=" * 333,
    ]
    assert_encodings_match(build, Path(resolve_tokenizer_path(name)).read_text(), texts)


@pytest.mark.parametrize("seed", range(4))
def test_speculative_encoder_matches_library_on_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = {}
    while len(merges) < 25:
        if len("".join(pair := (rng.choice(tokens), rng.choice(tokens)))) <= 6:
            tokens.append(merges.setdefault(pair, "".join(pair)))
    vocab = dict.fromkeys(sorted(pre_tokenizers.ByteLevel.alphabet()) + tokens)
    merge_order = rng.sample(list(merges), len(merges)) if seed % 2 else list(merges)
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)}, merge_order
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = [
        "".join(rng.choices("ab", k=rng.choice([2, 3, 5, 8, 13, 150])))
        for _ in range(1000)
    ]
    assert_encodings_match(speculative_encoder, tokenizer.to_str(), texts)


def test_unsupported_tokenizer_is_rejected_or_encodes_unsplit_texts():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_encodings_match(
        library_encoder, json.dumps(tokenizer_config), ["One, two.\nThree", ""]
    )
    with pytest.raises(ValueError, match="byte-level"):
        speculative_encoder(json.dumps(tokenizer_config))


def test_bpe_round_trip_matches_library(spark, small_data):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(small_data)
        for ids in [library_ids(BYTE_TOKENIZER, text)]
    ]
    assert sort_rows(bpe_round_trip(spark, small_data).collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (9, "a  <|endoftext|> b")], []])
def test_encodes_and_decodes_edge_case_rows(spark, rows):
    encoded_df = encode_documents(
        documents(spark, rows), path := resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    decoded_rows = decode_documents(
        encoded_df.selectExpr("doc_id", "ids", "ids AS copy", "1 AS text"), path
    ).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, packed(library_ids(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in rows
    )


def test_decode_handles_invalid_and_null_ids(spark):
    ids = [library_ids(BYTE_TOKENIZER, "🙂")[0], 99_999, 50_256, 64]
    input_df = spark.createDataFrame([(packed(ids),), (None,)], "ids BINARY")
    expected = library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    assert sort_rows(
        decode_documents(input_df, resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
    ) == sort_rows([[expected], [""]])


@pytest.mark.parametrize(
    "length, n_ids",
    [(0, 5), (1, 1), (512, 2), (1000, 7), (70_000, 50_000), (300, 2**20)],
)
def test_wavelet_matrix_queries_match_plain_array(length, n_ids):
    ids = np.random.default_rng(0).integers(n_ids, size=length).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, -1, n_ids, 2**40, *ids[:5].tolist()}:
        positions = np.flatnonzero(ids.astype(int) == token).tolist()
        assert matrix.occurrences(token).tolist() == positions
        assert matrix.count(token, 3, 600) == sum(
            3 <= position < 600 for position in positions
        )


def test_wavelet_shards_returns_expected_offsets_and_checksums(spark, small_data):
    rows = [
        (doc_id, [*library_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in sorted(read_stored_rows(small_data))
    ]
    start_offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, ids), start in zip(rows, start_offsets)
    ]
    assert sort_rows(wavelet_shards(spark, small_data).collect()) == sort_rows(expected)


def test_read_count_and_search_across_multiple_shards(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_args = (
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        200,
    )
    shards = write_token_shards(*write_args)
    doc_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert shards.manifest.count() > 4
    assert [row.doc_id for row in doc_rows] == [
        -6,
        1,
        2,
        3,
        4,
        5,
        7,
        7,
        7,
        2**62,
        None,
        None,
    ]
    expected = [
        (doc_id, packed([*library_ids(WORD_TOKENIZER, text), 1]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.ids) for row in doc_rows) == sort_rows(expected)
    flat_tokens = [
        (row.doc_id, offset, token)
        for row in doc_rows
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    eos_occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(flat_tokens)
        if token == 1
    ]
    assert sorted(shards.occurrences(1).collect()) == eos_occurrences
    assert dict(shards.counts([1, 77_777]).collect()) == {
        1: len(eos_occurrences),
        77_777: 0,
    }
    assert sorted(shards.between(20, 1500).collect()) == [
        (position, *flat_tokens[position]) for position in range(20, 1500)
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(*write_args)
    # Deliberately corrupt the shard by flipping a bit in its last byte.
    content = next(tmp_path.glob("shards/*.wm")).read_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-1] + bytes([content[-1] ^ 1]))


def test_start_offsets_are_contiguous_across_thousands_of_tasks(spark):
    files = [
        (f"{task:08d}-{n:06d}", 1 + task % 7 + n)
        for task in range(0, 12_000, 37)
        for n in range(task % 3)
    ]
    start_offsets = accumulate((n_tokens for _, n_tokens in files), initial=0)
    offsets_df = token_shards.with_start_offsets(
        spark.createDataFrame(files[::-1], "file STRING, n_tokens BIGINT")
    )
    assert sort_rows(offsets_df.collect()) == sort_rows(
        (*file, start) for file, start in zip(files, start_offsets)
    )


def test_task_failure_after_write_leaves_no_orphaned_shards(
    spark, tmp_path, monkeypatch
):
    original_write_files = token_shards._write_files

    def write_then_fail_first_attempt(*args):
        yield from original_write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_shards, "_write_files", write_then_fail_first_attempt)
    shards = write_token_shards(
        documents(spark, EDGE_CASE_ROWS[:9]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        200,
    )
    assert {path.name for path in tmp_path.glob("shards/*")} == {
        row.file for row in shards.manifest.collect()
    }
    assert shards.documents().count() == 9


def test_sharding_and_packing_handle_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert write_token_shards(empty_df, str(tmp_path), path, 1).documents().count() == 0
    assert pack_documents(empty_df, path, 1).count() == 0


def assert_no_gaps(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_longest_first_into_lowest_cost_sequence_with_capacity():
    # After placing 6 and 4 + 3, the sequence with more tokens has the lower cost (32 vs. 42).
    placements = PackingConfig(capacity=10, attention_parity=1).place([3, 6, 2, 4])
    assert placements == [
        (1, 0, 6, 0, 0),
        (3, 0, 4, 1, 0),
        (0, 0, 3, 1, 4),
        (2, 0, 2, 1, 7),
    ]
    assert PackingConfig(10, min_gap=2).place([7, 7, 6])[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]
    assert PackingConfig(10, min_gap=4).place([7, 7, 6])[2:] == [(2, 0, 6, 2, 0)]


def test_balanced_packing_packs_each_token_once_with_little_padding(spark, medium_data):
    chunks = balanced_packing(spark, medium_data).collect()
    ids_by_doc = {
        doc_id: [*library_ids(BYTE_TOKENIZER, text), 1]
        for doc_id, text in read_stored_rows(medium_data)
    }
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            packed(ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.995 * 2048 * len(
        assert_no_gaps(chunks, 2048)
    )


def test_packs_and_assembles_edge_case_rows_across_multiple_pools(spark):
    chunks_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        1,
        PackingConfig(256),
        300,
    )
    chunks = chunks_df.collect()
    n_tokens = sum(
        len(library_ids(BYTE_TOKENIZER, text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert sum(assert_no_gaps(chunks, 256).values()) == n_tokens
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, 256, pad_id=7).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    assert all(
        row.ids[4 * sum(row.lengths) :] == packed([7] * (256 - sum(row.lengths)))
        for row in sequences.values()
    )
