import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hallscope.llm.exact_repeats import remove_exact_repeats
from hallscope.llm.queries import suffix_array_repeats
from hallscope.llm.suffix_array import compute_plcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    replace_words,
    make_random_text,
    read_stored_rows,
)


def reference_repeat_removal(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                is_removed[i : i + window_size] = True
        n_spans = int((np.diff(is_removed.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(text), int(is_removed.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


def run_repeat_removal(spark, rows, *args):
    result = remove_exact_repeats(documents(spark, rows), *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in result
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"ab", b"abaab", b"\xff"]), max_size=60
    ),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, n_repeats):
    text = b"".join(parts) * n_repeats
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert (suffix_array := build_suffix_array(data)).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert compute_plcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_long_runs_and_periodic_text():
    n = 1_000_000
    assert np.array_equal(
        build_suffix_array(np.frombuffer(b"a" * n, np.uint8)), np.arange(n)[::-1]
    )
    assert np.array_equal(
        build_suffix_array(np.frombuffer(b"a" * n + b"b", np.uint8)), np.arange(n + 1)
    )
    assert np.array_equal(
        build_suffix_array(np.frombuffer(b"ab" * n, np.uint8))[:n],
        np.arange(0, 2 * n, 2)[::-1],
    )


def test_query_matches_brute_force_window_counts(spark, small_data):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in reference_repeat_removal(read_stored_rows(small_data), 400)
    ]
    assert sort_rows(suffix_array_repeats(spark, small_data).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_boundaries_and_overlaps(spark):
    text = make_random_text(1, 400)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (10, text[:399]),
            (11, text[:399]),
            (12, f"x{text[400:800]}y"),
            (13, f"z{text[400:800]}"),
        ],
        *[(14, text[1000:1200]), (15, text[1200:1400]), (16, text[1000:1400])],
        *[
            (17, "a" * 400),
            (18, "b" * 401),
            (19, "é" * 3000),
            (20, (text[1500:1550] * 10)[:460]),
        ],
    ]
    assert run_repeat_removal(spark, rows) == sort_rows(
        reference_repeat_removal(rows, 400)
    )


@pytest.mark.parametrize("max_runs, shard_bytes", [(256, 1 << 21), (8, 500)])
def test_splitting_frequent_anchors_preserves_results(spark, max_runs, shard_bytes):
    rng = random.Random(0)
    shared_text = make_random_text(2, 30)
    rows = [
        (
            n,
            f"{make_random_text(rng.randrange(50), 9)} {replace_words(shared_text, rng.randrange(60))} {make_random_text(n, 9)}",
        )
        for n in range(90)
    ]
    assert run_repeat_removal(spark, rows, 60, max_runs, shard_bytes) == sort_rows(
        reference_repeat_removal(rows, 60)
    )


def test_handles_empty_input(spark):
    assert run_repeat_removal(spark, []) == []
