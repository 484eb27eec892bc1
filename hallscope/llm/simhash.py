"""Near-duplicate document detection using SimHash and multi-index hashing.

Fingerprints follow Charikar (2002). The search follows Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012): two nearby fingerprints are within a smaller distance in
at least one segment, so it is enough to probe a small Hamming ball around each segment.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hallscope.llm.arrays import concat_ranges
from hallscope.llm.components import with_component_ids
from hallscope.llm.corpus import KEY_TYPE, document_key, text_bytes
from hallscope.llm.steps import Step
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    map_batches,
    split_batches_by_bytes,
)
from hallscope.llm.words import WordBatch
from hallscope.operators.keys import first_per_key

_HASH_SEED = 42


def _fingerprint_batches(
    shingle_words: int, batches: Batches
) -> Iterator[BatchColumns]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    for batch in split_batches_by_bytes(batches):
        words = WordBatch(batch["text"])
        joined_text, word_offsets = words.spaced()
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        rows, first_words = np.repeat(
            np.arange(batch.num_rows), n_shingles
        ), concat_ranges(words.bounds[:-1], n_shingles)
        spans = zip(
            word_offsets[first_words].data,
            (word_offsets[first_words + widths[rows]] - 1).data,
        )
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined_text[a:b], _HASH_SEED) for a, b in spans),
            "<u8",
            len(rows),
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=batch.num_rows * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield {"key": batch["key"], "fingerprint": majority_bits.view("<i8").ravel()}


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document ``key`` and 64-bit ``fingerprint``, the bits set in over half of its shingle hashes.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words have fingerprint zero.
    """
    texts = documents.select(document_key(), text_bytes())
    return map_batches(
        texts,
        partial(_fingerprint_batches, shingle_words),
        f"key {KEY_TYPE}, fingerprint BIGINT",
    )


def _build_bit_masks(bit_sets) -> Column:
    unsigned_masks = [sum(1 << bit for bit in bits) for bits in bit_sets]
    return lit(np.array(unsigned_masks, np.uint64).view(np.int64))


def _hamming_ball_masks(bits, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return _build_bit_masks(
        flipped_bits
        for size in range(radius + 1)
        for flipped_bits in combinations(bits, size)
    )


def find_hamming_pairs(
    nodes: DataFrame,
    max_distance: int = 2,
    n_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose fingerprints are within Hamming distance ``max_distance``.

    ``nodes`` holds one ``node`` per distinct ``fingerprint``. A pair appears once per matching segment.
    Buckets larger than ``max_bucket_size`` are never scanned: their probes also enumerate the remaining
    bits and join on the full fingerprint. The default is the size at which that becomes cheaper, so the
    work per fingerprint is bounded however skewed the corpus is, and no pair is missed.
    """
    if not 1 <= n_segments <= max_distance + 1:
        raise ValueError("n_segments must lie between 1 and max_distance + 1")
    segments = [
        range(a, b)
        for a, b in pairwise(64 * n // n_segments for n in range(n_segments + 1))
    ]
    remaining_bits = [
        [bit for bit in range(64) if bit not in segment] for segment in segments
    ]
    # Pigeonhole principle: if every segment's distance exceeded its radius, the total would exceed max_distance.
    radii = [(max_distance - index) // n_segments for index in range(n_segments)]
    max_bucket_size = max_bucket_size or sum(
        comb(len(remaining_bits[0]), size) for size in range(max_distance + 1)
    )

    fingerprint = col("fingerprint")
    flips = col("flips")
    segment = col("segment")
    entries = nodes.select(
        "node",
        "fingerprint",
        posexplode(_build_bit_masks(segments)).alias("segment", "mask"),
    )
    entries = entries.withColumn("bucket", fingerprint.bitwiseAND(col("mask"))).drop(
        "mask"
    )
    # Probe only from the higher bucket to the lower, so neighbouring buckets are compared once.
    probes = (
        entries.withColumn(
            "flips", explode(array(*map(_hamming_ball_masks, segments, radii))[segment])
        )
        .filter(col("bucket").bitwiseXOR(flips) <= col("bucket"))
        .withColumn("bucket", col("bucket").bitwiseXOR(flips))
    )
    join_keys = ["segment", "bucket"]
    skewed_buckets = Step(
        entries.groupBy(*join_keys).count().filter(col("count") > max_bucket_size)
    ).rows
    if not skewed_buckets.isEmpty():
        is_skewed = col("count").isNotNull()
        extra_masks = array(
            *(_hamming_ball_masks(bits, max_distance) for bits in remaining_bits)
        )[segment]
        extra_masks = F.filter(
            extra_masks, lambda mask: bit_count(mask) + bit_count(flips) <= max_distance
        )
        entries = entries.join(skewed_buckets, join_keys, "left").withColumn(
            "whole", when(is_skewed, fingerprint).otherwise(0)
        )
        probes = (
            probes.join(skewed_buckets, join_keys, "left")
            .withColumn("more", explode_outer(when(is_skewed, extra_masks)))
            .withColumn(
                "whole",
                coalesce(fingerprint.bitwiseXOR(flips).bitwiseXOR(col("more")), lit(0)),
            )
        )
        join_keys = [*join_keys, "whole"]
    lookup_df = entries.select(
        *join_keys, col("node").alias("other"), fingerprint.alias("found")
    )
    distance = bit_count(fingerprint.bitwiseXOR(col("found")))
    is_canonical_pair = (flips != 0) | (col("found") < fingerprint)
    return (
        probes.join(lookup_df, join_keys)
        .filter((distance <= max_distance) & is_canonical_pair)
        .select("node", "other")
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = Step(compute_fingerprints(documents, shingle_words)).rows
    nodes = Step(
        fingerprints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    ).rows
    nodes = nodes.withColumn("node", col("fingerprint"))
    components = with_component_ids(
        nodes, find_hamming_pairs(nodes, max_distance, max_distance // 2 + 1)
    )
    return fingerprints.join(
        components.select("fingerprint", "root", "component_id"), "fingerprint"
    )


def find_simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search, so exact duplicates add rows but no pairs. Null texts
    and texts without words share fingerprint zero and are matched like any other. Every row is returned and
    grouped by its own text, even if its id is duplicated or null. ``component_id`` is null if all ids in the
    component are null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _cluster_fingerprints(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_simhash_groups`, with all its columns.

    Ties are broken by a hash of the row's content. A row with a null id is kept only if all ids in
    its group are null.
    """
    min_id_rows = _cluster_fingerprints(documents, shingle_words, max_distance).filter(
        "key.doc_id <=> component_id"
    )
    canonical_keys = min_id_rows.groupBy("root").agg(
        F.min("key").alias("key"), (count("*") > 1).alias("is_tied")
    )
    canonical_keys = Step(canonical_keys.drop("root")).rows
    canonical_df = documents.select(document_key(), struct("*").alias("row")).join(
        canonical_keys, "key"
    )
    if not canonical_keys.filter("is_tied").isEmpty():
        resolved_ties = first_per_key(
            canonical_df.filter("is_tied"),
            ["key"],
            [xxhash64(col("row").cast("string"))],
        )
        canonical_df = canonical_df.filter("NOT is_tied").unionByName(resolved_ties)
    return canonical_df.select("row.*")
