"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. For each of several hash functions, group a document's subsequences into compact windows.
2. Join each window to the earliest one with the same min-hash, so duplicates add one row each, not one per pair.
3. Emit a candidate passage where the intervals of enough hash functions overlap in both documents.
4. Verify candidates by the Jaccard similarity of their shingles, and trim them to the matching range.

The earliest window of a min-hash may contain only a fragment of what two later documents share. The
affected subsequences are therefore matched by content digest, so that no exact duplicate is missed.
Every window that is not yet fully removed is then compared with all distinct earlier windows with the same
min-hash, in tiles of bounded size. Sufficiently similar windows are merged into regions of their documents,
and linked regions form a connected component (``family``). Within a component, step 4 compares each region with
every earlier one that could still remove a word from it. Only windows and regions are shuffled, never their pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hallscope.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from hallscope.llm.compact_windows import find_cartesian_windows, hash_shingles
from hallscope.llm.components import connected_components
from hallscope.llm.corpus import KEY_TYPE, document_key, text_bytes
from hallscope.llm.spans import with_text_join_hint, remove_spans
from hallscope.llm.steps import Step
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    limit_duplicates,
    flatten_binary,
    map_batches,
    split_batches_by_bytes,
    rebatch_by_group,
)
from hallscope.llm.words import WordBatch
from hallscope.session import get_shuffle_partitions

_WINDOWS_SCHEMA = (
    f"signature BIGINT, hash_no TINYINT, key {KEY_TYPE}, start INT, last INT, end INT"
)
_MATCHES_SCHEMA = f"{_WINDOWS_SCHEMA}, source_id BIGINT, similarity DOUBLE, digest BINARY, content BIGINT"
_RELATED_WINDOWS_SCHEMA = (
    f"key {KEY_TYPE}, start INT, end INT, circle BIGINT, is_open BOOLEAN"
)
_PASSAGES_SCHEMA = (
    f"key {KEY_TYPE}, start INT, end INT, source_id BIGINT, similarity DOUBLE"
)
# Windows with the same signature are hashed into blocks of about this size. Each pair of blocks forms a tile.
_BLOCK_WINDOWS = 8192
# Typical size of a window's excerpt, used to split a component's regions into blocks of comparable byte size.
_WINDOW_BYTES = 512
# Maximum number of candidate shingles compared in one batch.
_SHINGLES_PER_BATCH = 1 << 18
# Floating-point tolerance, so that a range exactly on the threshold is not rejected.
_EPSILON = 1e-6
# Bytes of context verified on each side of a candidate, since a passage may continue without a hash collision.
_EXCERPT_MARGIN = 64


@dataclass(frozen=True)
class PassageSearchConfig:
    """Criteria for a repeated passage, and the number of min-hashes to compute and to match for a candidate."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 4
    min_collisions: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_collisions <= self.n_hashes < 128
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and 1 <= min_collisions <= n_hashes < 128"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0, up to 1")

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1


def _compute_minhash_windows(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[BatchColumns]:
    """Yield the compact windows of each document under each hash function.

    A window's shortest subsequences begin between the byte offsets ``start`` and ``last``, and extend up to ``end``.
    """
    for batch in split_batches_by_bytes(limit_duplicates(batches, 1)):
        words = WordBatch(batch["text"])
        shingles = hash_shingles(words.hashes(), search.shingle_words)
        for hash_no in range(search.n_hashes):
            hashes = splitmix64(shingles, hash_no)
            stops = words.bounds[1:] - search.shingle_words + 1
            starts, nodes, stops = find_cartesian_windows(
                hashes, words.bounds[:-1], stops, search.width
            )
            first_starts = np.maximum(starts, nodes - search.width + 1)
            last_starts = np.minimum(nodes, stops - search.width)
            yield {
                "signature": hashes[nodes].view(np.int64),
                "hash_no": np.full(len(nodes), hash_no),
                "key": batch["key"].take(
                    np.searchsorted(words.bounds, nodes, "right") - 1
                ),
                "start": words.starts[first_starts],
                "last": words.starts[last_starts],
                "end": words.ends[last_starts + search.min_words - 1],
            }


def _find_signature_collisions(windows: DataFrame) -> Step:
    """Join each later window to the earliest window with the same signature, as ``source``."""
    locations = windows.select(
        "signature", "hash_no", struct("key", "start", "last", "end").alias("place")
    )
    groups = locations.groupBy("signature").agg(
        F.min("place").alias("source"), count("*").alias("n_alike")
    )
    earliest = Step(groups.filter("n_alike > 1"))
    later_windows = locations.join(earliest.rows, "signature").filter("place != source")
    collisions = Step(
        later_windows.selectExpr(
            "place.*", "signature", "hash_no", "source", "n_alike > 2 AS has_peers"
        )
    )
    earliest.drop()
    return collisions


def _find_candidates(collisions: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Find candidate passages with a sweep-line interval join over each pair of documents.

    The intervals of one hash function never overlap, so only its latest interval can be open where another
    begins. Overlapping collisions form a chain, which is a candidate if at least ``min_collisions`` of them
    overlap at some point.
    """
    # The leading hash gives the sort a prefix to compare, which struct keys lack.
    pair_cols = ["pair_hash", "key", "source_key"]
    pair_window = Window.partitionBy(*pair_cols).orderBy(
        "start", "hash_no", "source_start"
    )
    running_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)

    def overlaps(previous_col: Callable[[str], Column], end_field: str) -> Column:
        """Check whether an earlier collision's intervals, ending at ``end_field``, overlap this row's in both texts."""
        return (
            (previous_col(end_field) >= col("start"))
            & (previous_col(f"source_{end_field}") >= col("source_start"))
            & (previous_col("source_start") <= col(f"source_{end_field}"))
        )

    def get_latest_value(hash_no: int, name: str) -> Column:
        return F.last(
            when(col("hash_no") == hash_no, col(name)), ignorenulls=True
        ).over(running_window)

    n_open = sum(
        when(overlaps(partial(get_latest_value, n), "last"), 1).otherwise(0)
        for n in range(search.n_hashes)
    )
    overlaps_previous = overlaps(lambda name: lag(name).over(pair_window), "end")
    return (
        collisions.withColumns(
            {
                f"source_{name}": col("source")[name]
                for name in ("key", "start", "last", "end")
            }
        )
        .filter("key != source_key")
        .withColumn("pair_hash", xxhash64("key", "source_key"))
        .withColumns(
            {"n_open": n_open, "breaks": when(overlaps_previous, 0).otherwise(1)}
        )
        .withColumn("chain", F.sum("breaks").over(running_window))
        .groupBy(*pair_cols, "chain")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end", "n_open")),
        )
        .filter(col("n_open") >= search.min_collisions)
    )


def _similarity(passage: np.ndarray, source: np.ndarray) -> float:
    """Return the Jaccard similarity between a passage and the matching segment of the source."""
    if passage.tobytes() in source.tobytes():
        return 1.0
    passage_set = set(passage.tolist())
    source_list = source.tolist()
    hits = np.flatnonzero([shingle in passage_set for shingle in source_list])
    hit_stops = np.searchsorted(hits, hits + len(passage))
    densest = np.argmax(hit_stops - np.arange(len(hits)))
    segments = (
        set(source_list[hits[first] : hits[last] + 1])
        for first, last in ((0, -1), (densest, hit_stops[densest] - 1))
    )
    return max(
        len(passage_set & segment) / len(passage_set | segment) for segment in segments
    )


def _similarity_upper_bound(
    shingle_set: frozenset, source: np.ndarray, width: int
) -> float:
    """Return an upper bound on :func:`_similarity` for passages of at least ``width`` shingles with this shingle set."""
    source_list = source.tolist()
    if (n_shared := len(shingle_set.intersection(source_list))) == len(shingle_set):
        return 1.0
    hits = np.flatnonzero([shingle in shingle_set for shingle in source_list])
    n_hits = (np.searchsorted(hits, hits + width) - np.arange(len(hits))).max()
    segments = zip(hits.tolist(), hits[n_hits - 1 :].tolist())
    return n_shared / min(
        len(shingle_set.union(source_list[first : last + 1]))
        for first, last in segments
    )


def _find_split_point(shared_positions: np.ndarray, width: int) -> int:
    """Return the index after the widest gap. Long ranges split near the middle if possible, to keep splitting O(n log n)."""
    gaps = np.diff(shared_positions)
    margin = len(shared_positions) // 4
    if len(shared_positions) > 16 * width and gaps[margin:-margin].max() > 1:
        return margin + np.argmax(gaps[margin:-margin]) + 1
    return np.argmax(gaps) + 1


def _split_ranges(
    target: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield similar ranges by testing the whole target and recursively splitting failed ranges at a gap or in half."""
    if len(target) >= search.width and target.tobytes() in source.tobytes():
        yield 0, len(target), 1.0
        return
    source_set = set(source.tolist())
    pending = [np.flatnonzero([shingle in source_set for shingle in target.tolist()])]
    while pending:
        shared = pending.pop()
        if (
            len(shared) < search.threshold * search.width
            or (length := shared[-1] + 1 - shared[0]) < search.width
        ):
            continue
        start = shared[0]
        middle = (length - search.width + 1) // 2
        is_dense = len(shared) >= search.threshold * length
        if (
            is_dense
            and (similarity := _similarity(target[start : start + length], source))
            >= search.threshold
        ):
            yield start, start + length, similarity
        elif len(shared) < length:
            pending += np.split(shared, [_find_split_point(shared, search.width)])
        elif middle:
            pending += [shared[: middle + search.width - 1], shared[middle:]]


def _find_dense_ranges(
    shared: np.ndarray, n_source_only: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return the shortest and longest range worth verifying from each shared shingle, as indices into ``shared``.

    ``n_source_only`` is the cumulative count of source-only shingles at each shared shingle. Its differences give
    the union size of any range, which is exact if neither text repeats a shingle and both have them in the same order.
    """
    indices = np.arange(len(shared))
    shortest = np.searchsorted(shared, shared + search.width - 1)
    scores = indices - search.threshold * (
        shared
        + lengths_to_offsets(np.abs(np.diff(n_source_only)) * (np.diff(shared) > 1))
    )
    n_trailing = np.searchsorted(
        np.maximum.accumulate(scores[::-1]), scores - 1 + search.threshold - _EPSILON
    )
    longest = len(shared) - 1 - n_trailing
    shortest_ranges = np.stack((indices, shortest))
    longest_ranges = np.stack((indices, longest))
    firsts, lasts = candidates = np.hstack(
        (
            shortest_ranges[:, shortest < len(shared)],
            longest_ranges[:, longest > shortest],
        )
    )
    return candidates[
        :, lasts + 1 - firsts >= search.threshold * (shared[lasts] + 1 - shared[firsts])
    ].T


def find_similar_ranges(
    target: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, stop, similarity) for passage-length ranges of target shingles that are similar to part of the source.

    A range begins and ends with a shared shingle, and ranges may overlap. Recursive splitting resolves most
    words. A sliding window covers the rest, so that a passage is found regardless of the surrounding text.
    """
    tail_words = search.shingle_words - 1
    is_kept = np.ones(len(target) + tail_words + 1, bool)
    for start, stop, similarity in _split_ranges(target, source, search):
        is_kept[start : stop + tail_words] = False
        yield start, stop, similarity
    if not is_kept[:-1].any():
        return
    order = np.argsort(source, kind="stable")
    source_starts, source_stops = (
        np.searchsorted(source[order], target, side) for side in ("left", "right")
    )
    shared = np.flatnonzero(source_starts < source_stops)
    if (
        len(shared) < search.threshold * search.width
        or not is_kept[shared[0] : shared[-1] + 1 + tail_words].any()
    ):
        return
    source_starts = order[source_starts[shared]]
    source_stops = order[source_stops[shared] - 1] + 1
    candidates = _find_dense_ranges(
        shared, np.cumsum(~np.isin(source, target))[source_starts], search
    )
    # Ranges of repetitive text have few distinct shingle sets, so cached upper bounds prune most of them.
    target_list, upper_bounds = target.tolist(), {}
    while len(candidates):
        # Among the ranges that contain the first remaining word, try the one that extends furthest first.
        kept_positions, (starts, ends) = np.flatnonzero(is_kept), shared[candidates].T
        next_kept = kept_positions[np.searchsorted(kept_positions, starts)]
        order = np.lexsort((-ends, next_kept))
        candidates = candidates[order[(next_kept <= ends + tail_words)[order]]]
        for first, last in candidates:
            candidates = candidates[1:]
            start = shared[first]
            stop = shared[last] + 1
            if (
                upper_bounds
                and upper_bounds.get(frozenset(target_list[start:stop]), 1.0)
                < search.threshold
            ):
                continue
            source_segment = source[
                source_starts[first : last + 1]
                .min() : source_stops[first : last + 1]
                .max()
            ]
            if (
                similarity := _similarity(target[start:stop], source_segment)
            ) >= search.threshold:
                is_kept[start : stop + tail_words] = False
                yield start, stop, similarity
                break
            if (
                len(shingle_set := frozenset(target_list[start:stop])) < search.width
                and shingle_set not in upper_bounds
            ):
                upper_bounds[shingle_set] = _similarity_upper_bound(
                    shingle_set, source_segment, search.width
                )


def _compare_with_excerpts(
    search: PassageSearchConfig,
    target: np.ndarray,
    word_ranges: zip,
    excerpts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each target range with its excerpt. Return the passages and a mask of where exact matches start."""
    excerpt_words = WordBatch(excerpts)
    tail_words = search.shingle_words - 1
    exact_search = replace(search, threshold=1.0)
    excerpt_shingles = hash_shingles(excerpt_words.hashes(), search.shingle_words)
    matches = []
    is_exact_match = np.zeros(len(target), bool)
    for index, (first, end) in enumerate(word_ranges):
        source = excerpt_shingles[
            excerpt_words.bounds[index] : excerpt_words.bounds[index + 1] - tail_words
        ]
        for start, stop, similarity in find_similar_ranges(
            target[first : end - tail_words], source, search
        ):
            matches.append(
                (index, start := first + start, first + stop + tail_words, similarity)
            )
            for low, high, _ in _split_ranges(
                target[start : first + stop], source, exact_search
            ):
                is_exact_match[start + low : start + high - search.width + 1] = True
    return (
        np.array(
            matches,
            [("number", int), ("first", int), ("stop", int), ("similarity", float)],
        ),
        is_exact_match,
    )


def _verify_batch(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Verify the candidates in a batch of documents.

    Output rows with a ``similarity`` are verified passages. Rows with a ``digest`` or ``signature`` still need matching.
    """
    words = WordBatch(batch["text"])
    word_hashes = words.hashes()
    word_rows = np.repeat(np.arange(batch.num_rows), words.counts)
    shingles = hash_shingles(word_hashes, search.shingle_words)
    packed_offsets = (word_rows << 32) + words.starts

    def to_word_indices(column: str, field: str, shift: int = 0) -> np.ndarray:
        rows = np.repeat(
            np.arange(batch.num_rows), batch[column].value_lengths().to_numpy()
        )
        return np.searchsorted(
            packed_offsets,
            (rows << 32) + batch[column].flatten().field(field).to_numpy() + shift,
        )

    def to_byte_spans(firsts: np.ndarray, stops: np.ndarray) -> BatchColumns:
        keys = batch["key"].take(word_rows[firsts])
        return {
            "key": keys,
            "start": words.starts[firsts],
            "end": words.ends[stops - 1],
        }

    candidates = batch["candidates"].flatten()
    word_ranges = zip(
        to_word_indices("candidates", "start"), to_word_indices("candidates", "end")
    )
    matches, is_exact_match = _compare_with_excerpts(
        search, shingles, word_ranges, candidates.field("quote")
    )
    source_ids = candidates.field("source_id").take(matches["number"])
    yield to_byte_spans(matches["first"], matches["stop"]) | {
        "source_id": source_ids,
        "similarity": matches["similarity"],
    }

    # Identical subsequences were already compared, unless both were joined to an earlier third window
    # under too many hash functions.
    firsts = to_word_indices("crowds", "start")
    lasts = to_word_indices("crowds", "last")
    n_peer_windows = np.bincount(
        concat_ranges(firsts, lasts + 1 - firsts), minlength=len(word_rows)
    )
    unresolved = np.flatnonzero(
        (n_peer_windows > search.n_hashes - search.min_collisions) & ~is_exact_match
    )
    hash_bytes = word_hashes.tobytes()
    size = search.min_words * word_hashes.itemsize
    digests = [
        xxhash.xxh3_128_digest(hash_bytes[offset : offset + size])
        for offset in (unresolved * word_hashes.itemsize).tolist()
    ]
    yield to_byte_spans(unresolved, unresolved + search.min_words) | {"digest": digests}

    peer_windows = batch["crowds"].flatten()
    word_ranges = np.stack(
        (
            to_word_indices("crowds", "start", -_EXCERPT_MARGIN),
            to_word_indices("crowds", "end", _EXCERPT_MARGIN),
        )
    )
    slices = (
        hash_bytes[low:high]
        for low, high in (word_ranges.T * word_hashes.itemsize).tolist()
    )
    content_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(
        np.int64
    )
    window_columns = {
        field.name: column
        for field, column in zip(peer_windows.type, peer_windows.flatten())
    }
    yield window_columns | {
        "key": batch["key"].take(word_rows[firsts]),
        "content": content_hashes,
    }


def _verify_batches(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[BatchColumns]:
    for batch in split_batches_by_bytes(batches, 1 << 19):
        yield from _verify_batch(search, batch)


def _source_excerpt() -> Column:
    """Extract a candidate's range of the source ``text``, plus a margin.

    Truncated ends get a sentinel byte that never occurs in text, so that a partial word cannot match.
    """
    start = greatest(col("source_start") - _EXCERPT_MARGIN, lit(0))
    end = col("source_end") + _EXCERPT_MARGIN
    prefix, suffix = (
        when(is_truncated, b"\xff").otherwise(b"")
        for is_truncated in (start > 0, end < F.length("text"))
    )
    return concat(prefix, substring("text", start + 1, end - start), suffix)


def _verify_candidates(
    texts: DataFrame, collisions: DataFrame, search: PassageSearchConfig
) -> Step:
    """Join each document to its candidates' source excerpts and its windows with peers, and run :func:`_verify_batch`."""
    padded_range = greatest(col("start") - _EXCERPT_MARGIN, lit(0)).alias("start"), (
        col("end") + _EXCERPT_MARGIN
    ).alias("end")
    candidate = struct(
        *padded_range,
        col("source_key.doc_id").alias("source_id"),
        _source_excerpt().alias("quote"),
    )
    with_source_text = texts.withColumnRenamed("key", "source_key").join(
        _find_candidates(collisions, search), "source_key"
    )
    window_struct = struct("signature", "hash_no", "start", "last", "end")
    peer_windows = collisions.filter("has_peers").select(
        "key", window_struct.alias("crowd")
    )
    candidates_by_doc = (
        with_source_text.select("key", candidate.alias("candidate"))
        .unionByName(peer_windows, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            collect_set("candidate").alias("candidates"),
            collect_list("crowd").alias("crowds"),
        )
    )
    return Step(
        map_batches(
            texts.join(candidates_by_doc, "key"),
            partial(_verify_batches, search),
            _MATCHES_SCHEMA,
        )
    )


def _prefilter_rows(
    is_shared: np.ndarray,
    is_kept: np.ndarray,
    rows: np.ndarray,
    search: PassageSearchConfig,
    credits: tuple | None = None,
) -> np.ndarray:
    """Return the rows with a long, dense shingle range that has shared endpoints and contains a word not yet removed.

    The arrays have one value per word, concatenated by row. Verification cannot remove more from any other row.
    ``credits`` optionally replaces the cumulative counts of shared shingles at range starts and range ends,
    for when not every shingle counts in full.
    """
    shared = np.flatnonzero(is_shared)
    kept_positions = np.append(
        np.flatnonzero(is_kept), len(rows) + search.shingle_words
    )
    min_ends = (
        np.maximum(
            shared + search.width,
            kept_positions[np.searchsorted(kept_positions, shared)]
            - search.shingle_words
            + 2,
        )
        - 1
    )
    rows = rows[shared]
    # The per-row penalty exceeds any score a row can gain, so no range crosses a row boundary.
    penalties = search.threshold * shared + rows * (
        2 * np.bincount(rows).max(initial=0) + 2
    )
    start_scores, end_scores = (
        credit - penalties for credit in credits or [np.arange(len(shared))] * 2
    )
    best_end_scores = np.append(np.maximum.accumulate(end_scores[::-1])[::-1], -np.inf)
    matching_rows = rows[
        best_end_scores[np.searchsorted(shared, min_ends)]
        >= start_scores - 1 + search.threshold - _EPSILON
    ]
    return matching_rows[run_start_mask(matching_rows)]


def _compute_prefilter_credits(
    target_positions: np.ndarray,
    source_positions: np.ndarray,
    rows: np.ndarray,
    search: PassageSearchConfig,
) -> tuple:
    """Compute ``credits`` for :func:`_prefilter_rows` that penalize source-only shingles, as Jaccard similarity does.

    The arrays give each shared shingle's position in both texts, ascending in both within each row. If the source
    is longer, a range is also compared with just a part of it, so each endpoint gets its most favorable credit.
    """
    indices = np.arange(len(rows))
    exact_credits = indices - search.threshold * (source_positions - indices)
    is_source_longer = np.zeros(rows[-1] + 1, bool)
    is_source_longer[
        rows[1:][
            (np.diff(source_positions) > np.diff(target_positions))
            & (np.diff(rows) == 0)
        ]
    ] = True
    if not is_source_longer.any():
        return exact_credits, exact_credits
    row_offsets = rows * (np.ptp(exact_credits) + 1)
    suffix_min = np.minimum.accumulate((exact_credits + row_offsets)[::-1])[::-1]
    prefix_max = np.maximum.accumulate(exact_credits + row_offsets)
    return tuple(
        np.where(is_source_longer[rows], bound - row_offsets, exact_credits)
        for bound in (suffix_min, prefix_max)
    )


def _is_dense_after_dedup(
    codes: np.ndarray,
    is_shared: np.ndarray,
    is_kept: np.ndarray,
    search: PassageSearchConfig,
) -> bool:
    """Apply the :func:`_prefilter_rows` test to one row, counting repeated shingles once, as Jaccard similarity does."""
    order = np.argsort(codes, kind="stable")
    previous_occurrence = np.empty(len(codes), int)
    previous_occurrence[order] = np.where(
        run_start_mask(codes[order]), -1, np.roll(order, 1)
    )
    lasts = np.flatnonzero(is_shared)
    n_kept = lengths_to_offsets(is_kept)
    firsts = lasts[lasts + search.width - 1 <= lasts[-1], None]
    is_first_occurrence = (previous_occurrence < firsts) & (
        firsts <= np.arange(len(codes))
    )
    n_shared = is_first_occurrence[:, lasts].cumsum(axis=1)
    n_distinct = is_first_occurrence.cumsum(axis=1)[:, lasts]
    is_eligible = (lasts + 1 - firsts >= search.width) & (
        n_kept[lasts + search.shingle_words] > n_kept[firsts]
    )
    return (is_eligible & (n_shared >= search.threshold * n_distinct - _EPSILON)).any()


class _TileIndex:
    """Inverted shingle index over the window or region excerpts of complete tiles, sorted by tile and document."""

    def __init__(self, search: PassageSearchConfig, batch: pa.RecordBatch):
        self.search, self.words = search, (words := WordBatch(batch["quote"]))
        row_indices = np.arange(batch.num_rows)
        tile_ids = batch["tile"].to_numpy()
        self.rows = np.repeat(row_indices, words.counts)
        self.shingles = hash_shingles(words.hashes(), search.shingle_words)
        data, offsets = flatten_binary(batch["quote"])
        is_start_truncated = data[offsets[:-1]] == 0xFF
        is_end_truncated = data[offsets[1:] - 1] == 0xFF
        self.firsts = words.bounds[:-1] + is_start_truncated
        self.sizes = (
            words.bounds[1:] - is_end_truncated - self.firsts - search.shingle_words + 1
        )
        self.origins = (
            np.maximum(batch["place"].field("start").to_numpy() - _EXCERPT_MARGIN, 0)
            - is_start_truncated
        )

        cuts = batch["cuts"].flatten()
        packed_offsets = (self.rows << 32) + words.starts
        shifts = np.repeat(
            (row_indices << 32) - self.origins,
            batch["cuts"].value_lengths().fill_null(0).to_numpy(),
        )
        cut_starts, cut_stops = (
            np.searchsorted(packed_offsets, shifts + cuts.field(side).to_numpy())
            for side in ("start", "end")
        )
        self.is_kept = np.asarray(batch["cuts"].is_valid())[self.rows]
        self.is_kept[concat_ranges(cut_starts, cut_stops - cut_starts)] = False

        doc_ids, text_hashes = batch["place"].field("key").flatten()
        key_columns = (tile_ids, doc_ids.fill_null(0), doc_ids.is_null(), text_hashes)
        is_new_document = np.any(
            [run_start_mask(np.asarray(column)) for column in key_columns], axis=0
        )
        self.n_earlier = np.maximum.accumulate(row_indices * is_new_document)
        self.codes = (
            pa.array(self.shingles ^ splitmix64(tile_ids)[self.rows])
            .dictionary_encode()
            .indices.to_numpy()
        )
        postings = np.sort((self.codes.astype(np.int64) << 32) + self.rows)
        is_first = run_start_mask(postings)
        self.has_repeats = (
            np.bincount(postings[~is_first] & 0xFFFFFFFF, minlength=batch.num_rows) > 0
        )
        postings = postings[is_first]
        self.holders = postings & 0xFFFFFFFF
        self.holder_bounds = run_offsets(postings >> 32)
        self.is_seen = (
            self.holders[self.holder_bounds[self.codes]] < self.n_earlier[self.rows]
        )
        self._slots = np.full(len(self.holder_bounds), -1)

    def suspects(self) -> np.ndarray:
        """Return the rows that pass the prefilter against the combined shingles of all earlier documents in their tile."""
        return _prefilter_rows(self.is_seen, self.is_kept, self.rows, self.search)

    def _extent(self, row: int) -> slice:
        return slice(self.firsts[row], self.firsts[row] + self.sizes[row])

    def _partners(self, row: int, is_kept: np.ndarray) -> np.ndarray:
        """Look up the candidate rows from earlier documents in the inverted index.

        A range around a remaining word has a shared shingle on each side, so probing the side with fewer postings suffices.
        """
        codes = self.codes[self._extent(row)]
        kept_positions = np.flatnonzero(is_kept)
        counts = (
            self.holder_bounds[codes + 1] - self.holder_bounds[codes]
        ) * self.is_seen[self._extent(row)]
        left_stops = np.minimum(kept_positions + 1, len(codes))
        right_starts = np.maximum(kept_positions - self.search.shingle_words + 1, 0)
        prefix_sums = lengths_to_offsets(counts)
        use_left = (
            prefix_sums[left_stops] <= prefix_sums[-1] - prefix_sums[right_starts]
        )
        counts[
            left_stops[use_left]
            .max(initial=0) : right_starts[~use_left]
            .min(initial=len(codes))
        ] = 0
        codes = np.unique(codes[counts > 0])
        posting_starts = self.holder_bounds[codes]
        posting_rows = self.holders[
            concat_ranges(
                posting_starts, self.holder_bounds[codes + 1] - posting_starts
            )
        ]
        return np.flatnonzero(np.bincount(posting_rows)[: self.n_earlier[row]])

    def _portions(self, row: int, candidates: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the candidates in chunks of increasing size, since the first few are often sufficient."""
        chunk_size = 32
        while len(candidates):
            cumulative_sizes = np.cumsum(
                self.sizes[candidates[:chunk_size]] + self.sizes[row]
            )
            chunk_size = max(1, np.searchsorted(cumulative_sizes, _SHINGLES_PER_BATCH))
            yield candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 4 * chunk_size

    def _hits(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the slot of each of the row's shingles, then the candidate index, slot and position of every match.

        Equal shingles share a slot.
        """
        codes = self.codes[self._extent(row)]
        sizes = self.sizes[candidates]
        self._slots[codes] = np.arange(len(codes))
        row_slots = self._slots[codes]
        candidate_slots = self._slots[
            self.codes[concat_ranges(self.firsts[candidates], sizes)]
        ]
        self._slots[codes] = -1
        positions = np.flatnonzero(candidate_slots >= 0)
        return (
            row_slots,
            np.repeat(np.arange(len(candidates)), sizes)[positions],
            candidate_slots[positions],
            positions,
        )

    def _close_ones(
        self,
        row: int,
        is_kept: np.ndarray,
        candidates: np.ndarray,
        both_ways: bool = False,
    ) -> np.ndarray:
        """Return the candidates that could remove more words from the row.

        Candidates are penalized for the row's shingles that they lack and, with ``both_ways``, for their extra shingles.
        """
        row_slots, candidate_indices, slots, positions = self._hits(row, candidates)
        is_shared, pattern_ids, credits = (
            np.zeros((len(candidates), len(is_kept)), bool),
            np.arange(len(candidates)),
            None,
        )
        is_shared[candidate_indices, slots] = True
        if self.has_repeats[row]:
            # Deduplicate candidates that match the same set of shingles, so each pattern is evaluated once.
            is_shared[:, : len(row_slots)] = is_shared[:, row_slots]
            patterns = is_shared.view(f"V{len(is_kept)}").ravel()
            _, unique_indices, pattern_ids = np.unique(
                patterns, return_index=True, return_inverse=True
            )
            is_shared = is_shared[unique_indices]
        elif both_ways and len(slots):
            is_monotonic = ~self.has_repeats[candidates]
            is_monotonic[
                candidate_indices[1:][
                    (np.diff(slots) <= 0) & (np.diff(candidate_indices) == 0)
                ]
            ] = False
            # Candidates that repeat or reorder shingles are not penalized for extra ones.
            match_rows, target_positions = np.nonzero(is_shared)
            source_deltas = np.ones(len(target_positions), int)
            source_deltas[is_monotonic[match_rows]] = np.diff(positions, prepend=-1)[
                is_monotonic[candidate_indices]
            ]
            credits = _compute_prefilter_credits(
                target_positions, np.cumsum(source_deltas), match_rows, self.search
            )
        rows = np.repeat(np.arange(len(is_shared)), len(is_kept))
        passing_ids = _prefilter_rows(
            is_shared.ravel(),
            np.tile(is_kept, len(is_shared)),
            rows,
            self.search,
            credits,
        )
        if self.has_repeats[row] and len(row_slots) ** 2 <= _SHINGLES_PER_BATCH:
            passing_ids = [
                pattern_id
                for pattern_id in passing_ids
                if _is_dense_after_dedup(
                    row_slots, is_shared[pattern_id], is_kept, self.search
                )
            ]
        passes_filter = np.zeros(len(is_shared), bool)
        passes_filter[passing_ids] = True
        return candidates[passes_filter[pattern_ids]]

    def _kept_words(self, row: int) -> np.ndarray:
        return self.is_kept[self.firsts[row] :][
            : self.sizes[row] + self.search.shingle_words - 1
        ]

    def circles(self) -> tuple[np.ndarray, np.ndarray]:
        """Cluster the rows linked by pairs that pass the prefilter.

        Return each row's cluster label (the cluster's first row) and whether the row has such a pair with an earlier row.
        """
        labels = np.arange(len(self.sizes))
        has_earlier_match = np.zeros(len(self.sizes), bool)
        for row in self.suspects().tolist():
            is_kept = self._kept_words(row)
            for chunk in self._portions(row, self._partners(row, is_kept)):
                chunk = chunk[labels[chunk] != labels[row]]
                if len(chunk) and len(
                    neighbors := self._close_ones(row, is_kept, chunk)
                ):
                    root, *other_labels = sorted(
                        {labels[row], *labels[neighbors].tolist()}
                    )
                    labels_view = labels[root : row + 1]
                    for label in other_labels:
                        labels_view[labels_view == label] = root
                    has_earlier_match[row] = True
        return labels, has_earlier_match

    def passages(self, row: int) -> Iterator[tuple]:
        """Yield (row, source row, start, end, similarity) for each passage that removes another word from the row."""
        row_slice = self._extent(row)
        is_kept = self._kept_words(row)
        tail_words = self.search.shingle_words - 1
        for candidates in self._portions(row, self._partners(row, is_kept)):
            is_filtered = False
            while len(candidates) and is_kept.any():
                if not is_filtered:
                    candidates = self._close_ones(
                        row, is_kept, candidates, both_ways=True
                    )
                    is_filtered = True
                    continue
                source_row = candidates[0]
                candidates = candidates[1:]
                source = self.shingles[self._extent(source_row)]
                for start, stop, similarity in find_similar_ranges(
                    self.shingles[row_slice], source, self.search
                ):
                    if is_kept[start : stop + tail_words].any():
                        is_kept[start : stop + tail_words] = is_filtered = False
                        first = row_slice.start + start
                        last = row_slice.start + stop + tail_words - 1
                        yield row, source_row, self.words.starts[
                            first
                        ], self.words.ends[last], similarity


def _link_similar_windows(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[BatchColumns]:
    """Yield each window that is linked to another in its tile, once per tile, with its cluster id as ``circle``."""
    for batch in rebatch_by_group(batches, "tile", 1 << 19):
        labels, has_earlier_match = _TileIndex(search, batch).circles()
        rows, tile_ids = (
            np.flatnonzero(np.bincount(labels)[labels] > 1),
            batch["tile"].to_numpy(),
        )
        local_labels = labels - np.searchsorted(tile_ids, tile_ids)
        cluster_ids = (splitmix64(tile_ids) + local_labels.astype(np.uint64)).view(
            np.int64
        )
        window_columns = {
            name: batch["place"].field(name).take(rows)
            for name in ("key", "start", "end")
        }
        yield window_columns | {
            "circle": cluster_ids[rows],
            "is_open": has_earlier_match[rows],
        }


def _verify_region_groups(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[BatchColumns]:
    for batch in rebatch_by_group(batches, "tile", 1 << 19):
        tile_index = _TileIndex(search, batch)
        keys = batch["place"].field("key")
        passages = chain.from_iterable(
            map(tile_index.passages, tile_index.suspects().tolist())
        )
        for chunk in batched(passages, 1 << 14):
            rows, source_rows, starts, ends, similarities = map(np.array, zip(*chunk))
            yield {
                "key": keys.take(rows),
                "start": starts + tile_index.origins[rows],
                "end": ends + tile_index.origins[rows],
                "source_id": keys.field("doc_id").take(source_rows),
                "similarity": similarities,
            }


def _with_run_ids(spans: DataFrame) -> DataFrame:
    """Add a ``run`` id to each maximal group of overlapping or adjacent spans in a document (gaps and islands)."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "breaks", when(previous_max_end >= col("start"), 0).otherwise(1)
    )
    return flagged_spans.withColumn("run", F.sum("breaks").over(doc_window))


def _merge_cut_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into ``cuts``, an array of spans to remove."""
    return (
        _with_run_ids(passages)
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "cut"
            )
        )
        .groupBy("key")
        .agg(collect_list("cut").alias("cuts"))
    )


def _overlapping_cuts() -> Column:
    """Filter a document's ``cuts`` to those that overlap the span from ``start`` to ``end``, plus the excerpt margin."""
    start = col("start") - _EXCERPT_MARGIN
    end = col("end") + _EXCERPT_MARGIN
    return F.filter(
        coalesce("cuts", array()),
        lambda cut: (cut["start"] < end) & (cut["end"] > start),
    )


def _deduplicate_windows(windows: DataFrame, cuts: DataFrame) -> Step:
    """Deduplicate fully removed windows by content, keeping the earliest. Keep all others, with their nearby ``cuts``."""
    start, end = col("start"), col("end")
    has_remaining_text = ~exists(
        coalesce("cuts", array()),
        lambda cut: (cut["start"] <= start) & (cut["end"] >= end),
    )
    location = struct("key", "start", "last", "end")
    return Step(
        windows.join(with_text_join_hint(cuts), "key", "left")
        .withColumns(
            {
                "cuts": when(has_remaining_text, _overlapping_cuts()),
                "open_place": when(has_remaining_text, location),
            }
        )
        .groupBy("content", "signature", "hash_no", "open_place", "cuts")
        .agg(F.min(location).alias("place"))
        .drop("content", "open_place")
    )


def _assign_tiles(texts: DataFrame, members: DataFrame, group_col: str) -> DataFrame:
    """Attach the excerpt at each member's ``place``, and partition the members by tile.

    Each group is hashed into ``n_blocks`` blocks. A tile is a pair of blocks, so any two members of a group share a tile.
    """
    excerpt_cols = {
        "key": col("place.key"),
        "source_start": col("place.start"),
        "source_end": col("place.end"),
    }
    n_blocks = col("n_blocks")
    block = pmod(xxhash64("place"), col("n_blocks"))
    other_blocks = F.filter(
        sequence(lit(0), n_blocks - 1), lambda other: (other != block) | (n_blocks == 1)
    )
    tile_ids = transform(
        other_blocks,
        lambda other: xxhash64(group_col, least(block, other), greatest(block, other)),
    )
    with_excerpts = texts.join(
        with_text_join_hint(members.withColumns(excerpt_cols)), "key"
    ).withColumn("quote", _source_excerpt())
    tiled = with_excerpts.select(
        explode(tile_ids).alias("tile"), "place", "cuts", "quote"
    )
    # Tiles are CPU-heavy for their size, so set the partition count explicitly to prevent size-based coalescing.
    return tiled.repartition(
        get_shuffle_partitions(texts.sparkSession), "tile"
    ).sortWithinPartitions("tile", "place")


def _find_related_windows(
    texts: DataFrame, windows: DataFrame, search: PassageSearchConfig
) -> Step:
    """Co-locate each window with non-null ``cuts`` and all earlier ones of its signature, and run :func:`_link_similar_windows`."""
    key = col("place.key")
    groups = windows.groupBy("signature").agg(
        F.min(key).alias("earliest"),
        F.max(when(col("cuts").isNotNull(), key)).alias("last_open"),
        ceil(count("*") / _BLOCK_WINDOWS).alias("n_blocks"),
    )
    candidate_groups = Step(groups.filter("last_open > earliest").drop("earliest"))
    members = windows.join(candidate_groups.rows, "signature").filter(
        key <= col("last_open")
    )
    related_windows = Step(
        map_batches(
            _assign_tiles(texts, members, "signature"),
            partial(_link_similar_windows, search),
            _RELATED_WINDOWS_SCHEMA,
        )
    )
    candidate_groups.drop()
    return related_windows


def _find_region_group_passages(
    texts: DataFrame,
    related_windows: DataFrame,
    cuts: DataFrame,
    search: PassageSearchConfig,
) -> Step:
    """Merge overlapping windows into regions, and compare the regions within each connected component of clusters."""
    regions = Step(
        _with_run_ids(related_windows)
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            bool_or("is_open").alias("is_open"),
            collect_set("circle").alias("circles"),
            F.min("circle").alias("node"),
        )
        .join(with_text_join_hint(cuts), "key", "left")
        .withColumn("cuts", when(col("is_open"), _overlapping_cuts()))
        .select(struct("key", "start", "end").alias("place"), "cuts", "node", "circles")
    )
    components = connected_components(regions.rows.select("node", explode("circles")))
    members = regions.rows.join(components, "node", "left").withColumn(
        "family", coalesce("component_id", "node")
    )
    n_bytes = F.sum(col("place.end") - col("place.start") + 2 * _EXCERPT_MARGIN)
    n_blocks = least(ceil(n_bytes / (_BLOCK_WINDOWS * _WINDOW_BYTES)), count("*"))
    block_counts = Step(members.groupBy("family").agg(n_blocks.alias("n_blocks")))
    tiled = _assign_tiles(texts, members.join(block_counts.rows, "family"), "family")
    passages = Step(
        map_batches(tiled, partial(_verify_region_groups, search), _PASSAGES_SCHEMA)
    )
    regions.drop()
    block_counts.drop()
    return passages


def _compute_passages(documents: DataFrame, search: PassageSearchConfig) -> DataFrame:
    texts = documents.select(document_key(), text_bytes())
    windows = Step(
        map_batches(texts, partial(_compute_minhash_windows, search), _WINDOWS_SCHEMA)
    )
    collisions = _find_signature_collisions(windows.rows)
    windows.drop()
    first_pass = _verify_candidates(texts, collisions.rows, search)
    collisions.drop()

    unresolved = first_pass.rows.dropna(subset="digest")
    digest_groups = unresolved.groupBy("digest").agg(
        F.min("key").alias("earliest"), count("*").alias("n_alike")
    )
    duplicate_digests = Step(digest_groups.filter("n_alike > 1"))
    exact_duplicates = unresolved.join(duplicate_digests.rows, "digest").filter(
        "key != earliest"
    )
    exact_duplicates = exact_duplicates.select(
        "key", "start", "end", col("earliest.doc_id").alias("source_id"), lit(1.0)
    )
    columns = ["key", "start", "end", "source_id", "similarity"]
    initial_passages = Step(
        first_pass.rows.dropna(subset="similarity")
        .select(columns)
        .union(exact_duplicates)
    )
    cuts = Step(_merge_cut_spans(initial_passages.rows))
    distinct_windows = _deduplicate_windows(
        first_pass.rows.dropna(subset="signature"), cuts.rows
    )
    first_pass.drop()
    duplicate_digests.drop()

    related_windows = _find_related_windows(texts, distinct_windows.rows, search)
    distinct_windows.drop()
    region_passages = _find_region_group_passages(
        texts, related_windows.rows, cuts.rows, search
    )
    passages = Step(initial_passages.rows.union(region_passages.rows))
    for step in (initial_passages, cuts, related_windows, region_passages):
        step.drop()
    return passages.rows


def find_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the passages that :func:`remove_repeated_passages` removes, as byte ranges that may overlap.

    Each row has ``doc_id``, ``start``, ``end``, the ``source_id`` of an earlier document and the verified ``similarity``.
    """
    return (
        _compute_passages(documents, search)
        .select("key.doc_id", "start", "end", "source_id", "similarity")
        .distinct()
    )


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each document the passages that are similar to one in a document with a smaller id.

    Each result row has ``doc_id``, ``n_bytes``, ``n_removed`` bytes, the removed ``spans`` and the remaining ``text``.
    Words are delimited by ASCII whitespace and compared case-insensitively for A to Z, and only whole
    words are removed. Repetition within a single document is not removed.

    Null text is treated as empty, text shorter than a passage is never changed, and long text is searched in full.
    Null ids sort first, and a hash of the text breaks ties between equal ids. Duplicate rows count as one document:
    each is returned with the same result. Empty input gives empty output. Other columns are ignored.
    """
    texts = documents.select(document_key(), text_bytes())
    deduplicated = remove_spans(texts, _compute_passages(documents, search))
    return deduplicated.select(
        "key.doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


def drop_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the documents with all their columns, with ``text`` deduplicated as in :func:`remove_repeated_passages`.

    Documents that have all their words removed are dropped. Null text stays null.
    """
    passthrough_struct = (
        struct("*").withField("text", substring("text", 0, 0)).alias("row")
    )
    deduplicated = remove_spans(
        documents.select(document_key(), text_bytes(), passthrough_struct),
        _compute_passages(documents, search),
    )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    retained = deduplicated.filter(
        (col("n_removed") == 0) | text.rlike(r"[^\x20\x09-\x0D]")
    )
    return retained.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
