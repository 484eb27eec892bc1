import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hallscope.llm.components import connected_components
from hallscope.llm.queries import simhash_components
from hallscope.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_simhash_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    replace_words,
    reference_connected_components,
    make_random_text,
    read_stored_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    edges = [
        (x, y)
        for (_, x), (_, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= 2
    ]
    roots = reference_connected_components(
        [fingerprint for _, fingerprint in fingerprints], edges
    )
    min_id_by_root = {
        roots[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            row for row in fingerprints if row[0] is not None
        )[::-1]
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def test_query_matches_brute_force(spark, medium_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_simhash_groups(
            read_stored_rows(medium_data)
        )
    ]
    assert sort_rows(simhash_components(spark, medium_data).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, replace_words(make_random_text(1, 3000), n * 50)) for n in range(30)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in find_simhash_groups(
            documents(spark, rows)
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_simhash_groups(rows))
    assert len({fingerprint for _, fingerprint, group in actual if group == 100}) > 3


@pytest.mark.parametrize(
    "distance, n_segments, max_bucket",
    [(2, 2, None), (2, 2, 3), (3, 2, None), (5, 3, None)],
)
def test_finds_all_hamming_pairs_including_in_skewed_buckets(
    spark, distance, n_segments, max_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    bit_positions = [0, 1, 2, 20, 21, 31, 32, 42, 43, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
        for _ in range(300)
    ]
    fingerprints = list({rng.choice(centres) ^ mask for mask in flip_masks})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "node BIGINT, fingerprint BIGINT"
    )
    actual = {
        tuple(sorted(edge))
        for edge in find_hamming_pairs(
            fingerprints_df, distance, n_segments, max_bucket
        ).collect()
    }
    assert actual == {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
        if (x ^ y).bit_count() <= distance
    }


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
        (7000, 6000),
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a BIGINT, b BIGINT").repartition(7)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    input_df = documents(spark, [*EDGE_CASE_ROWS, (8, make_random_text(7, 120))])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in (1, 4, 5, -6, 7, 7, None, 2**62)
    )


def test_handles_empty_input(spark):
    assert (
        find_simhash_groups(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
