import numpy as np
import pytest

from hallscope.llm import cross_polytope
from hallscope.llm.cross_polytope import (
    CrossPolytopeIndex,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from hallscope.llm.queries import embedding_duplicates
from tests.llm.corpora import sort_rows, reference_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS point", "2 AS n_links", "3 AS kept"
    )


def assert_matches_all_pairs(spark, vectors, labels, **options):
    vec_ids = range(len(vectors))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vec_ids), dtype=bool)
    )
    components = reference_connected_components(
        vec_ids, np.argwhere(np.triu(adjacency)).tolist()
    )
    input_df = make_embeddings_df(
        spark, list(zip(vec_ids, vectors.tolist(), labels.tolist()))
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in vec_ids
    ]
    assert sort_rows(
        find_near_duplicate_vectors(input_df, **options).collect()
    ) == sort_rows(expected)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("length", [8, 64, 384])
def test_recall_at_threshold_is_high_and_improves_with_multiprobe(length):
    vectors, noise = np.random.default_rng(0).normal(size=(2, 1500, length))
    vectors = l2_normalize(vectors)
    neighbours = 0.98 * vectors + (1 - 0.98**2) ** 0.5 * l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    buckets, neighbour_buckets = map(
        CrossPolytopeIndex().buckets, (vectors, neighbours)
    )
    probe_hits = (
        (buckets == neighbour_buckets[:, :, :1])
        | (neighbour_buckets == buckets[:, :, :1])
    ).any(axis=2)
    assert probe_hits.any(axis=1).mean() > 0.995
    assert probe_hits.mean() > 1.5 * (buckets == neighbour_buckets)[:, :, 0].mean()


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_edge_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(60, 64)))[
        np.minimum(rng.integers(100, size=400), 59)
    ]
    vectors = centres + rng.normal(size=(400, 64)) * rng.uniform(
        0.005, 0.025, size=(400, 1)
    )
    vectors[:40], labels = vectors[40:50].repeat(4, axis=0), rng.integers(2, size=400)
    assert_matches_all_pairs(spark, vectors, labels, tile_size=tile_size)


def test_adjacent_cliques_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(2)
    angles = np.concatenate(
        [
            rng.normal(0, 0.01, 150),
            rng.normal(0.19, 0.01, 100),
            rng.uniform(-0.4, 0.6, 150),
        ]
    )
    plane = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    vectors = np.column_stack((np.cos(angles), np.sin(angles))) @ plane
    vectors[:40] = vectors[145:155].repeat(4, axis=0)
    index = CrossPolytopeIndex(n_tables=16)
    assert_matches_all_pairs(
        spark,
        vectors,
        rng.integers(2, size=400),
        index=index,
        tile_size=16,
        crowd_size=4,
    )


def test_skips_pairwise_comparison_within_dense_cluster(spark, monkeypatch):
    def spy_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_tiles = cross_polytope._tiles
    monkeypatch.setattr(cross_polytope, "_tiles", spy_tiles)
    noise_scale = np.where(np.arange(1000) < 997, 0.008, 0.018)[:, None]
    vectors = (
        l2_normalize(rng.normal(size=(1, 64)))
        + rng.normal(size=(1000, 64)) * noise_scale
    )
    assert_matches_all_pairs(spark, vectors, np.zeros(1000, int), tile_size=16)
    index = CrossPolytopeIndex()
    assert 0 < tile_row_counts[0] < len(vectors) * index.n_tables * index.n_probes


@pytest.mark.parametrize("crowd_size", [64, 1])
def test_handles_edge_case_rows(spark, crowd_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (23, [1.0, 2.0], 1),
    ]
    singletons += [(24, [-1.0, -2.0], 0), (None, [1.0, 2.0], 0)]
    duplicates = [
        (30, [1.0, 2.0], 0),
        (31, [1e-200, 2e-200], 0),
        (32, [1e200, 2e200], 0),
        (32, [1e200, 2e200], 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, singletons + duplicates), crowd_size=crowd_size
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_unrelated_vectors_are_all_kept(spark, small_data):
    assert {
        (row.n_links, row.kept)
        for row in embedding_duplicates(spark, small_data).collect()
    } == {(0, True)}


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0
