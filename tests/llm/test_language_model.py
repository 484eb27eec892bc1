import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hallscope.llm.language_model import LanguageModel, score_documents
from hallscope.llm.parcels import decode_varints, encode_varints
from hallscope.llm.queries import pitman_yor_scores
from hallscope.llm.restaurants import (
    PitmanYor,
    Seating,
    sample_table_counts,
    log_stirling_numbers,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    read_stored_rows,
    split_words,
)

FAST_MODEL = LanguageModel(burn_in=0, n_samples=1)


def reference_base_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*split_words(text), ""]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_base_matches(actual, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-10
        )


class ReferenceGibbsSampler:
    """Sequential Chinese restaurant process Gibbs sampler that stores explicit tables and reseats one customer at a time."""

    def __init__(self, levels, n_types):
        self.levels = levels
        self.uniform = 1 / (n_types + 1)
        self.rng = random.Random(0)
        self.tables = defaultdict(list)
        self.n_customers = Counter()
        self.n_tables = Counter()

    def weights(self, word, context):
        level = self.levels[len(context)]
        parent_prob = self.chance(word, context[1:]) if context else self.uniform
        new_table_weight = (
            level.strength + level.discount * self.n_tables[context]
        ) * parent_prob
        return [size - level.discount for size in self.tables[word, context]] + [
            new_table_weight
        ]

    def chance(self, word, context):
        return sum(self.weights(word, context)) / (
            self.levels[len(context)].strength + self.n_customers[context]
        )

    def move(self, word, context, delta):
        tables = self.tables[word, context]
        weights = self.weights(word, context) if delta > 0 else tables
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        n_tables_before = len(tables)
        tables[:] = filter(
            None,
            (size + delta * (i == table_index) for i, size in enumerate([*tables, 0])),
        )
        self.n_customers[context] += delta
        self.n_tables[context] += len(tables) - n_tables_before
        if context and len(tables) != n_tables_before:
            self.move(word, context[1:], delta)


def make_markov_text(seed, n_words):
    rng, words = random.Random(seed), [0]
    for _ in range(n_words):
        words.append((3 * words[-1] + int(rng.paretovariate(0.8))) % 120)
    return " ".join(f"w{word}" for word in words[1:])


def test_varints_round_trip():
    values = np.concatenate(
        [2 ** np.arange(63) - 1, 2 ** np.arange(63), [-1, -(2**63)], np.arange(70_000)]
    )
    assert decode_varints(encode_varints(values)[0]).tolist() == values.tolist()


@pytest.mark.parametrize("customers", [2, 40, 512, 513, 1500])
@pytest.mark.parametrize("pull", [0.3, 20.0, 150.0, 5000.0])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    counts = np.arange(customers + 1)
    weights = log_stirling_numbers(customers, 0.8)[customers] + counts * math.log(pull)
    weights = np.exp(weights - weights.max())
    mean = np.average(counts, weights=weights)
    std = np.average((counts - mean) ** 2, weights=weights) ** 0.5
    samples = sample_table_counts(
        np.random.default_rng(0), np.full(8000, customers), np.full(8000, pull), 0.8
    )
    assert samples.mean() == pytest.approx(
        mean, rel=0.025
    ) and samples.std() == pytest.approx(std, rel=0.2, abs=0.02)


@pytest.mark.parametrize("order", [2, 3])
def test_parallel_sweeps_match_sequential_gibbs_sampler(spark, order):
    rows = [(n, make_markov_text(n, 60)) for n in range(50)]
    levels = [PitmanYor(0.6), PitmanYor(0.7), PitmanYor(0.8)][:order]

    def extract_ngrams(docs):
        padded = [["^"] * (order - 1) + text.split() + [""] for _, text in docs]
        return [
            (tokens[i], tuple(tokens[i - order + 1 : i]))
            for tokens in padded
            for i in range(order - 1, len(tokens))
        ]

    train_ngrams = extract_ngrams(rows[10:])
    held_out_ngrams = extract_ngrams(rows[:10])
    sampler = ReferenceGibbsSampler(levels, len({word for word, _ in train_ngrams}))
    probs = []
    for sweep in range(25):
        for ngram in train_ngrams:
            for delta in (-1, 1) if sweep else (1,):
                sampler.move(*ngram, delta)
        probs.append([sampler.chance(*ngram) for ngram in held_out_ngrams])
    scored_df = score_documents(
        documents(spark, rows),
        col("doc_id") < 10,
        LanguageModel(levels),
        unit_bytes=1000,
    )
    actual = sum(row.score for row in scored_df.collect() if row.held_out)
    assert actual == pytest.approx(
        np.log10(np.mean(probs[15:], axis=0)).sum(), rel=0.01
    )


def test_predict_assigns_discounted_mass_to_parent_distribution():
    process = PitmanYor(discount=0.5, strength=1.0)
    parent_probs = np.array([0.2, 0.3, 0.5])
    probs = process.predict(
        Seating(np.array([3, 1, 0]), np.array([2, 1, 0]), 4, 3), parent_probs
    )
    assert probs == pytest.approx([0.5, 0.25, 0.25])
    assert process.predict(
        Seating(np.zeros(3), np.zeros(3), 0, 0), parent_probs
    ) == pytest.approx(parent_probs)


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_data
):
    actual = pitman_yor_scores(spark, medium_data).collect()
    assert_base_matches(
        actual,
        reference_base_scores(
            read_stored_rows(medium_data),
            lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2,
        ),
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        score_documents(
            documents(spark, EDGE_CASE_ROWS, n), col("doc_id") < 2, FAST_MODEL
        ).collect()
        for n in (1, 5)
    )
    assert_base_matches(
        single_partition,
        reference_base_scores(
            EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id < 2
        ),
    )
    assert sort_rows(single_partition) == sort_rows(multi_partition) and all(
        -math.inf < row.score < 0 for row in single_partition
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_documents(
        documents(spark, [(1, "two words")]), lit(True), FAST_MODEL
    ).collect()
    assert sort_rows(untrained_scores) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), lit(False), FAST_MODEL).count() == 0
