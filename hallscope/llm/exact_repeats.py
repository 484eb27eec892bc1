"""Exact substring deduplication using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so text is partitioned by content. Each window
of ``min_bytes`` bytes has an anchor (minimizer): the minimum hash of its shorter k-grams. Equal windows
have equal anchors, so text is routed to shards by anchor, and text whose anchor occurs once in the
corpus is not shuffled at all. Hashes are only used for routing; all removals compare the actual bytes.

An anchor that is too frequent for one shard is salted across several. Those shards forward one copy of
each distinct window to another pass with longer k-grams, until no anchor is too frequent. The result
is therefore exact, and shard size does not grow with the number of duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hallscope.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
    splitmix64,
    sliding_minimum,
)
from hallscope.llm.corpus import KEY_TYPE, document_key, text_bytes
from hallscope.llm.spans import with_text_join_hint, remove_spans
from hallscope.llm.steps import Step
from hallscope.llm.suffix_array import compute_plcp, build_suffix_array
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    to_binary_array,
    limit_duplicates,
    flatten_binary,
    map_batches,
    split_batches_by_bytes,
    rebatch_by_group,
)

_RUNS_SCHEMA = f"anchor BIGINT, recurs BOOLEAN, key {KEY_TYPE}, start INT, first INT, n_windows INT"
_PIECES_SCHEMA = (
    f"shard BIGINT, is_split BOOLEAN, key {KEY_TYPE}, start INT, text BINARY"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, start INT, end INT, text BINARY"

_HASH_BLOCK_SIZE = 1 << 16
# Anchors with few runs are routed by a text region that contains them, so near-duplicates are shuffled in long pieces.
_SMALL_RUN_COUNT = 24
_HOME_SHARD_BYTES = 8192


def _find_anchor_runs(
    min_bytes: int, slack: int, seed: int, batches: Batches
) -> Iterator[BatchColumns]:
    """Yield runs of consecutive windows that share an anchor; ``recurs`` is set if it repeats within the run."""
    gram_size = min_bytes - slack
    base = int(splitmix64(np.array([256]), seed)[0]) | 1
    byte_hashes = splitmix64(np.arange(256), seed)
    max_block_size = _HASH_BLOCK_SIZE + min_bytes
    powers, inverse_powers = (
        np.cumprod(np.full(max_block_size, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    for batch in split_batches_by_bytes(batches, 4 << 20):
        data, offsets = flatten_binary(batch["text"])
        boundaries = np.union1d(offsets, offsets - min_bytes + 1)
        for block_start in range(0, len(data) - min_bytes + 1, _HASH_BLOCK_SIZE):
            block = data[block_start : block_start + _HASH_BLOCK_SIZE + min_bytes - 1]
            prefix_sums = np.append(
                np.uint64(0), np.cumsum(byte_hashes.take(block) * powers[: len(block)])
            )
            gram_hashes = splitmix64(
                (prefix_sums[gram_size:] - prefix_sums[:-gram_size])
                * inverse_powers[: len(prefix_sums) - gram_size]
            ).view(np.int64)
            anchors = sliding_minimum(gram_hashes, slack + 1)
            block_boundaries = boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(anchors)]
                    )
                )
            ]
            splits = np.union1d(run_offsets(anchors), block_boundaries - block_start)
            n_parts = -(-np.diff(splits) // min_bytes)
            splits = np.append(
                np.repeat(splits[:-1], n_parts) + concat_ranges(0, n_parts) * min_bytes,
                splits[-1],
            )
            rows = np.searchsorted(offsets, block_start + splits[:-1], "right") - 1
            in_bounds = block_start + splits[:-1] + min_bytes <= offsets[rows + 1]
            rows = rows[in_bounds]
            run_starts = splits[:-1][in_bounds]
            run_ends = splits[1:][in_bounds]
            anchor_positions = np.flatnonzero(gram_hashes[: len(anchors)] == anchors)
            yield {
                "anchor": anchors[run_starts],
                "recurs": np.searchsorted(anchor_positions, run_starts)
                < np.searchsorted(anchor_positions, run_ends - 1),
                "key": batch["key"].take(rows),
                "start": batch["start"].take(rows),
                "first": block_start + run_starts - offsets[rows],
                "n_windows": run_ends - run_starts,
            }


def _route_runs(runs: DataFrame, max_runs: int) -> Step:
    """Assign a shard to each run whose anchor occurs more than once, and collect these ``routes`` per text."""
    home_shard = F.min(
        xxhash64("key", "start", floor(col("first") / _HOME_SHARD_BYTES))
    )
    repeated_anchors = Step(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("n_runs"),
            F.max("recurs").alias("recurs"),
            home_shard.alias("home"),
        )
        .filter("n_runs > 1 OR recurs")
        .drop("recurs")
    )
    n_runs = col("n_runs")
    salt = pmod(xxhash64("anchor", "key", "start", "first"), ceil(n_runs / max_runs))
    shard = when(n_runs <= min(_SMALL_RUN_COUNT, max_runs), col("home")).otherwise(
        xxhash64("anchor", salt)
    )
    route = struct(
        "first",
        "n_windows",
        shard.alias("shard"),
        (n_runs > max_runs).alias("is_split"),
    )
    candidate_runs = runs.join(repeated_anchors.rows, "anchor")
    routes = Step(
        candidate_runs.groupBy("key", "start").agg(
            sort_array(collect_set(route)).alias("routes")
        )
    )
    repeated_anchors.drop()
    return routes


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    joined = b"".join(
        data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    return to_binary_array(
        np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts)
    )


def _emit_shard_pieces(min_bytes: int, batches: Batches) -> Iterator[BatchColumns]:
    """Yield the bytes covered by the routed runs, merging adjacent runs for the same shard into one piece."""
    # Identical rows share a key and therefore a result, so copies beyond the second can be skipped.
    for batch in split_batches_by_bytes(limit_duplicates(batches, 2, "start"), 1 << 17):
        data, offsets = flatten_binary(batch["text"])
        rows = np.repeat(
            np.arange(batch.num_rows), batch["routes"].value_lengths().to_numpy()
        )
        run_starts, n_windows, shards, is_split = map(
            np.asarray, batch["routes"].flatten().flatten()
        )
        starts = offsets[rows] + run_starts
        is_piece_start = (
            run_start_mask(shards)
            | run_start_mask(rows)
            | (starts != np.roll(starts + n_windows, 1))
        )
        ends = np.minimum(starts + n_windows + min_bytes - 1, offsets[rows + 1])[
            np.roll(is_piece_start, -1)
        ]
        yield {
            "shard": shards[is_piece_start],
            "is_split": is_split[is_piece_start],
            "key": batch["key"].take(rows[is_piece_start]),
            "start": batch["start"].to_numpy()[rows[is_piece_start]]
            + run_starts[is_piece_start],
            "text": _slice_byte_ranges(
                data, np.minimum(starts[is_piece_start], ends), ends
            ),
        }


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over concatenated texts: the starts of repeated windows, and of each window's first occurrence.

    Equal windows are contiguous in the suffix array, with common prefixes of at least ``width``. Windows
    that cross the end of a text also appear in those ranges, but are ignored.
    """
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        compute_plcp(data, suffix_array)[suffix_array] < width, dtype=np.int32
    )
    in_bounds = (
        np.repeat(offsets[1:] - width, np.diff(offsets)) >= np.arange(len(data))
    )[suffix_array]
    window_starts = suffix_array.compress(in_bounds)
    group_offsets = run_offsets(group_ids.compress(in_bounds))
    is_repeated, is_first = np.zeros((2, len(data)), bool)
    is_repeated[window_starts] = np.repeat(
        np.diff(group_offsets) > 1, np.diff(group_offsets)
    )
    is_first[np.minimum.reduceat(window_starts, group_offsets[:-1])] = True
    return is_repeated, is_first


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Batches
) -> Iterator[BatchColumns]:
    """Yield repeated spans (null ``text``) and the pieces of split shards that need another pass (non-null ``text``)."""
    for batch in rebatch_by_group(batches, "shard", shard_bytes):
        data, offsets = flatten_binary(batch["text"])
        is_repeated, is_first = find_repeated_windows(data, offsets, min_bytes)
        needs_next_pass = is_first & np.repeat(
            np.asarray(batch["is_split"]), np.diff(offsets)
        )
        for mask in (is_repeated, needs_next_pass):
            splits = np.union1d(run_offsets(mask), offsets)
            starts = splits[:-1][mask[splits[:-1]]]
            ends = splits[1:][mask[splits[:-1]]] + min_bytes - 1
            rows = np.searchsorted(offsets, starts, "right") - 1
            shifts = batch["start"].to_numpy()[rows] - offsets[rows]
            text = (
                _slice_byte_ranges(data, starts, ends)
                if mask is needs_next_pass
                else None
            )
            yield {
                "key": batch["key"].take(rows),
                "start": starts + shifts,
                "end": ends + shifts,
                "text": text,
            }


def find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_runs: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) whose union is exactly the repeated windows of each binary ``text``."""
    pieces = texts.withColumn("start", lit(0))
    slack = min_bytes * 3 // 4
    span_dfs = []
    for seed in count():
        runs = Step(
            map_batches(
                pieces, partial(_find_anchor_runs, min_bytes, slack, seed), _RUNS_SCHEMA
            )
        )
        routes = _route_runs(runs.rows, max_runs)
        runs.drop()
        routed = pieces.join(with_text_join_hint(routes.rows), ["key", "start"])
        shard_pieces = map_batches(
            routed, partial(_emit_shard_pieces, min_bytes), _PIECES_SCHEMA
        )
        shards = shard_pieces.repartition("shard").sortWithinPartitions("shard")
        matches = Step(
            map_batches(
                shards, partial(_search_shards, min_bytes, shard_bytes), _MATCHES_SCHEMA
            )
        ).rows
        routes.drop()
        span_dfs.append(matches.filter("text IS NULL").drop("text"))
        pieces = matches.filter("text IS NOT NULL").drop("end")
        slack = slack // 20
        if pieces.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def remove_exact_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    max_runs: int = 256,
    shard_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches
    never cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal
    removed ``spans`` and the ``kept`` bytes, which may be split inside a multi-byte character. ``max_runs``
    and ``shard_bytes`` limit the work per suffix array and do not affect the result.

    Null text is treated as empty, and long texts are not truncated. Every row is a separate document,
    even if its id is null or duplicated, so identical rows are repeats of each other. Empty input
    produces empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if min_bytes < 1 or max_runs < 2:
        raise ValueError("min_bytes must be at least 1 and max_runs at least 2")
    texts = documents.select(document_key(), text_bytes())
    deduplicated = remove_spans(
        texts, find_repeated_spans(texts, min_bytes, max_runs, shard_bytes)
    )
    return deduplicated.select("key.doc_id", "n_bytes", "n_removed", "spans", "kept")
