from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hallscope.llm import passages as passage_search
from hallscope.llm.arrays import splitmix64
from hallscope.llm.compact_windows import find_cartesian_windows, hash_shingles
from hallscope.llm.passages import (
    drop_repeated_passages,
    find_passages,
    remove_repeated_passages,
)
from hallscope.llm.queries import repeated_passages
from hallscope.llm.words import WordBatch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    documents,
    replace_words,
    make_random_text,
    read_stored_rows,
    split_words,
)


def get_remaining_words(spark, rows):
    return {
        row.doc_id: row.text.split()
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }


@pytest.mark.parametrize("n_types", [1, 3, 1000])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(n_types):
    hashes = splitmix64(np.random.default_rng(0).integers(n_types, size=150))
    starts = np.array([0, 70, 75, 75])
    stops = np.array([66, 71, 71, 146])
    windows = list(zip(*find_cartesian_windows(hashes, starts, stops, 10)))
    for start, stop in zip(starts, stops):
        for first in range(start, stop):
            for end in range(first + 10, stop + 1):
                covering_nodes = [
                    node
                    for low, node, high in windows
                    if low <= first <= node < end <= high
                ]
                assert hashes[covering_nodes].tolist() == [hashes[first:end].min()]


def test_query_removes_all_exact_repeats_and_only_previously_seen_text(
    spark, medium_data
):
    spans_by_doc = {
        row.doc_id: row.spans for row in repeated_passages(spark, medium_data).collect()
    }
    seen_passages, seen_shingles = set(), set()
    for doc_id, text in sorted(read_stored_rows(medium_data)):
        words, removed_spans = split_words(text), spans_by_doc[doc_id]
        offsets = [
            match.start()
            for match in WORD_PATTERN.finditer(text.encode().decode("latin-1"))
        ]
        is_removed = [
            any(start <= offset < end for start, end in removed_spans)
            for offset in offsets
        ]
        passage_hashes = [
            hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
        ]
        assert all(
            all(is_removed[i : i + 50])
            for i, passage_hash in enumerate(passage_hashes)
            if passage_hash in seen_passages
        )
        for start, end in removed_spans:
            removed_words = split_words(text.encode()[start:end].decode())
            is_seen = [
                tuple(removed_words[i : i + 5]) in seen_shingles
                for i in range(len(removed_words) - 4)
            ]
            assert len(removed_words) >= 50 and sum(is_seen) >= 0.8 * len(is_seen)
        seen_passages.update(passage_hashes)
        seen_shingles.update(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_applies_length_and_similarity_thresholds(spark):
    def make_padded_row(doc_id, passage):
        return (
            doc_id,
            f"{make_random_text(doc_id, 70)} {passage} {make_random_text(doc_id + 500, 70)}",
        )

    long_passage = make_random_text(1001, 200)
    min_length_passage = make_random_text(1002, 50)
    short_passage = make_random_text(1003, 49)
    rows = [
        make_padded_row(1, long_passage),
        make_padded_row(2, min_length_passage),
        make_padded_row(3, short_passage),
        make_padded_row(4, short_passage),
    ]
    rows += [make_padded_row(5, replace_words(long_passage, *range(0, 200, 12)))]
    duplicate_rows = [
        make_padded_row(6, replace_words(long_passage, 40, 100, 160)),
        make_padded_row(7, min_length_passage.upper()),
        make_padded_row(8, long_passage.replace(" ", " new ", 1)),
    ]
    actual = get_remaining_words(spark, rows + duplicate_rows)
    assert all(actual[doc_id] == text.split() for doc_id, text in rows)
    assert all(
        actual[doc_id] == make_padded_row(doc_id, "")[1].split() for doc_id in (6, 7)
    )
    assert len(actual[8]) <= 142


def test_finds_near_duplicates_at_threshold(spark):
    sources = [(n, make_random_text(n, 50)) for n in range(200)]
    matches = find_passages(
        documents(
            spark,
            sources + [(n + 1000, replace_words(text, 25)) for n, text in sources],
        )
    ).collect()
    assert all(
        row.source_id == row.doc_id - 1000 and row.similarity == pytest.approx(41 / 51)
        for row in matches
    )
    assert len(matches) >= 0.9 * len(sources)


def test_finds_passage_adjacent_to_heavily_edited_span(spark):
    def reference_remaining_words(text, source):
        words = text.split()
        text_shingles, source_shingles = (
            [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
            for tokens in (words, source.split())
        )
        matching_positions = [
            i
            for i, shingle in enumerate(text_shingles)
            if shingle == source_shingles[i]
        ]
        removed_positions = set()
        for first, last in combinations(matching_positions, 2):
            text_set = set(text_shingles[first : last + 1])
            source_set = set(source_shingles[first : last + 1])
            if (
                last + 5 - first >= 50
                and len(text_set & source_set) / len(text_set | source_set) >= 0.8
            ):
                removed_positions.update(range(first, last + 5))
        return [word for i, word in enumerate(words) if i not in removed_positions]

    positions = [40, 80, *range(120, 220, 12)]
    # In the third text, the first 46 words are part of a similar 98-word passage, but not of any similar 50-word passage.
    edits = [
        positions,
        [219 - position for position in positions],
        [46, 51, *range(98, 220, 12)],
    ]
    sources = [make_random_text(n, 220) for n in (1, 2, 3)]
    texts = [
        replace_words(source, *positions) for source, positions in zip(sources, edits)
    ]
    actual = get_remaining_words(spark, list(enumerate(sources + texts)))
    assert actual == dict(
        enumerate(
            [*map(str.split, sources), *map(reference_remaining_words, texts, sources)]
        )
    )
    assert actual[3] == texts[0].split()[132:]


def test_finds_duplicate_despite_earlier_fragments(spark):
    words = make_random_text(1, 60).split()
    distractors = [
        (
            i,
            f"{make_random_text(i + 100, 60)} {' '.join(words[i : i + 5])} {make_random_text(i + 200, 60)}",
        )
        for i in range(56)
    ]
    actual = get_remaining_words(
        spark,
        [
            *distractors,
            *(
                (n, f"{make_random_text(n, 20)} {' '.join(words)}")
                for n in range(1000, 1040)
            ),
        ],
    )
    assert all(actual[doc_id] == text.split() for doc_id, text in distractors)
    assert [len(actual[doc_id]) for doc_id in range(1000, 1040)] == [80] + [20] * 39


def test_finds_near_duplicate_despite_fragments_and_low_similarity_variant(spark):
    words = (passage := make_random_text(1, 140)).split()
    distractors = [
        (i, f"{make_random_text(i + 200, 60)} {' '.join(words[i : i + 20])}")
        for i in range(0, 130, 10)
    ]
    distractors.append((500, replace_words(passage, *range(5, 140, 18))))
    near_duplicate = replace_words(passage, 45, 95).replace("edit95", "two words")
    actual = get_remaining_words(
        spark, [*distractors, (1000, passage), (1001, near_duplicate)]
    )
    assert actual == {doc_id: text.split() for doc_id, text in distractors} | {
        1000: words,
        1001: [],
    }


def make_shingle_fragments(texts):
    """Yield one document per text that contains all of its shingles, separated by random filler."""
    for n, words in enumerate(map(str.split, texts)):
        fragments = (
            f"{' '.join(words[i : i + 5])} {make_random_text(10_000 + 200 * n + i, 50)}"
            for i in range(len(words) - 4)
        )
        yield n, " ".join(fragments)


def compute_min_hashes(text):
    shingles = hash_shingles(WordBatch(pa.array([text.encode()])).hashes(), 5)[:-4]
    return np.array([splitmix64(shingles, hash_index).min() for hash_index in range(4)])


def test_finds_near_duplicates_when_earlier_documents_contain_all_their_shingles(spark):
    texts = [make_random_text(n, 50) for n in range(100)]
    rows = [*make_shingle_fragments(texts), *enumerate(texts, 1000)]
    near_duplicates = [
        (2000 + n, replace_words(text, 5 + n % 40)) for n, text in enumerate(texts)
    ]
    actual = get_remaining_words(spark, rows + near_duplicates)
    assert all(actual[doc_id] == text.split() for doc_id, text in rows)
    # MinHash only guarantees a comparison for pairs that collide under at least two hash functions.
    candidate_ids = [
        doc_id
        for (doc_id, text), source in zip(near_duplicates, texts)
        if sum(compute_min_hashes(text) == compute_min_hashes(source)) >= 2
    ]
    assert (
        len(candidate_ids) >= 0.9 * len(near_duplicates)
        and [doc_id for doc_id in candidate_ids if actual[doc_id]] == []
    )


@pytest.mark.parametrize("block_windows", [7, 1000])
def test_finds_near_duplicate_of_each_overlapping_variant(
    spark, monkeypatch, block_windows
):
    monkeypatch.setattr(passage_search, "_BLOCK_WINDOWS", block_windows)
    texts = [
        f"{make_random_text(n + 100, 6)} {make_random_text(1, 38)} {make_random_text(n + 200, 6)}"
        for n in range(30)
    ]
    rows = [
        (n, f"{make_random_text(n + 300, 30)} {text} {make_random_text(n + 400, 30)}")
        for n, text in enumerate(texts)
    ]
    near_duplicates = [
        (
            n,
            f"{make_random_text(n, 30)} {replace_words(text, 7)} {make_random_text(n + 100, 30)}",
        )
        for n, text in enumerate(texts, 1000)
    ]
    expected = rows + [
        (n, f"{make_random_text(n, 30)} {make_random_text(n + 100, 30)}")
        for n, _ in near_duplicates
    ]
    assert get_remaining_words(spark, rows + near_duplicates) == {
        doc_id: text.split() for doc_id, text in expected
    }


def make_near_duplicates(n_copies, seed=0):
    """Yield copies of one text, each with a few words replaced, deleted, inserted or repeated."""
    rng = np.random.default_rng(seed)
    for doc_id in range(n_copies):
        words = make_random_text(1, 130).split()
        for i in rng.integers(10, 120, size=5).tolist():
            new_word, word = f"new{doc_id}x{i}", words[i]
            words[i : i + 1] = [
                [new_word],
                [new_word],
                [new_word],
                [],
                [new_word, word],
                words[i - 6 : i + 1],
            ][rng.integers(6)]
        yield doc_id, " ".join(words)


def test_intermediate_row_counts_grow_linearly_with_edited_copies(spark, monkeypatch):
    row_counts = []

    class RowCountingStep(passage_search.Step):
        def __init__(self, df):
            super().__init__(df)
            row_counts.append(self.rows.count())

    monkeypatch.setattr(passage_search, "Step", RowCountingStep)
    rows = [
        (
            n,
            replace_words(
                make_random_text(1, 130), *range(20, 130, 24), mark=f"edit{n}x"
            ),
        )
        for n in range(150)
    ]
    get_remaining_words(spark, rows)
    n_windows, *downstream_counts = row_counts
    assert max(downstream_counts) <= n_windows + 130 * len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_words_removed_from_cluster_match_all_pairs_verification(seed):
    config = passage_search.PassageSearchConfig()
    texts = [text.encode() for _, text in make_near_duplicates(60, seed)]
    shingles = [
        hash_shingles(WordBatch(pa.array([text])).hashes(), 5)[:-4] for text in texts
    ]
    expected = [np.ones(len(doc_shingles) + 4, bool) for doc_shingles in shingles]
    for earlier, later in combinations(range(len(texts)), 2):
        for start, stop, _ in passage_search.find_similar_ranges(
            shingles[later], shingles[earlier], config
        ):
            expected[later][start : stop + 4] = False
    locations = [
        {"key": {"doc_id": n, "text_hash": 0}, "start": 0} for n in range(len(texts))
    ]
    removed_spans = pa.array(
        [[]] * len(texts), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    batch = pa.record_batch(
        {
            "tile": [0] * len(texts),
            "place": locations,
            "cuts": removed_spans,
            "quote": texts,
        }
    )
    tile_index = passage_search._TileIndex(config, batch)
    assert [
        passage for row in tile_index.suspects() for passage in tile_index.passages(row)
    ]
    assert tile_index.is_kept.tolist() == np.concatenate(expected).tolist()


@pytest.mark.parametrize(
    ("period", "is_similar"), [(30, False), (40, False), (45, True)]
)
def test_periodic_texts_require_few_comparisons(monkeypatch, period, is_similar):
    calls = []
    original_similarity = passage_search._similarity
    monkeypatch.setattr(
        passage_search,
        "_similarity",
        lambda *pair: calls.append(pair) or original_similarity(*pair),
    )
    texts = (
        " ".join([line] * 20).encode()
        for line in (
            make_random_text(1, period),
            replace_words(make_random_text(1, period), 12),
        )
    )
    text_shingles, source_shingles = (
        hash_shingles(WordBatch(pa.array([text])).hashes(), 5)[:-4] for text in texts
    )
    assert (
        bool(
            list(
                passage_search.find_similar_ranges(
                    text_shingles, source_shingles, passage_search.PassageSearchConfig()
                )
            )
        )
        == is_similar
    )
    assert len(calls) < 50


def test_preserves_edge_case_columns_and_drops_emptied_documents(spark):
    periodic_row = (20, " ".join([make_random_text(3, 10)] * 30))
    input_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            periodic_row,
            (30, f" {make_random_text(7, 120)}\n"),
            (31, f"{make_random_text(9, 120)} ü"),
        ],
    )
    deduplicated_df = drop_repeated_passages(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [(*row, "key") for row in [*EDGE_CASE_ROWS, periodic_row, (31, " ü")]]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "key").collect()
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert get_remaining_words(spark, []) == {}
