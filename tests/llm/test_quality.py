import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hallscope.llm.quality import (
    QualityPolicy,
    binomial_cdf,
    calibrate_thresholds,
    drop_low_quality,
    evaluate_document_quality,
    compute_quality_metrics,
)
from hallscope.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    documents,
    make_random_text,
    read_stored_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def reference_binomial_cdf(successes, trials, prob):
    def log_pmf(k):
        return (
            math.log(math.comb(trials, k))
            + k * math.log(prob)
            + (trials - k) * math.log1p(-prob)
        )

    return math.fsum(math.exp(log_pmf(k)) for k in range(successes + 1))


def test_query_matches_reference_metrics_and_keeps_good_documents(spark, medium_data):
    actual = quality_verdicts(spark, medium_data).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        reference_quality_metrics(*row) for row in read_stored_rows(medium_data)
    )
    labels = dict(
        spark.read.parquet(f"{medium_data}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rejections_by_label = Counter(
        labels.get(row.doc_id) for row in actual if not row.kept and not row.base_failed
    )
    assert (
        rejections_by_label[1] == 0
        and rejections_by_label[0] > 10
        and not any(row.kept and row.base_failed for row in actual)
    )


def test_unlabelled_edge_case_rows_fall_back_to_base_checks(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a\n\na\n \n \na\r\na"),
        (21, "x x x x"),
        (22, "a b c A b c a b c"),
        (23, "<#*$%&|> " * 50),
    ]
    input_df = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    labels_df = spark.createDataFrame([(None, 1), (7, None), (7, 5)], LABELS_SCHEMA)
    expected = [reference_quality_metrics(*row) for row in rows]
    evaluated_df = evaluate_document_quality(input_df, labels_df).select(
        *BASE_COLUMNS, "kept", "risk_bound"
    )
    assert sort_rows(evaluated_df.collect()) == sort_rows(
        (*row, not row[-1], None) for row in expected
    )
    filtered_df = drop_low_quality(input_df, labels_df)
    assert filtered_df.dtypes == input_df.dtypes and filtered_df.count() == sum(
        not row[-1] for row in expected
    )
    assert drop_low_quality(input_df.limit(0), labels_df).count() == 0


def test_binomial_cdf_matches_reference(spark):
    cases = [
        (0, 0, 0.05),
        (0, 150, 0.05),
        (3, 400, 0.05),
        (20, 20, 0.5),
        (900, 20_000, 0.05),
        (700, 1000, 0.01),
    ]
    input_df = spark.createDataFrame(cases, "hits BIGINT, trials BIGINT, chance DOUBLE")
    actual = [
        row[0]
        for row in input_df.select(binomial_cdf(*map(col, input_df.columns))).collect()
    ]
    assert actual == pytest.approx(
        [reference_binomial_cdf(*case) for case in cases], rel=1e-9
    )


def test_calibrates_per_stratum_thresholds_within_risk_bound(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(4060):
        lang, is_good = (
            "rare" if doc_id >= 4000 else [None, "code"][doc_id % 2]
        ), rng.random() < 0.6
        # Good code also contains symbols, and overlaps so much with bad code that only the false rejection limit constrains the cutoff.
        n_symbols = (
            rng.randrange(20 if lang == "code" else 2)
            if is_good
            else rng.randrange(12, 24)
        )
        rows.append(
            (doc_id, make_random_text(doc_id, 60) + "#" * n_symbols, lang, int(is_good))
        )
    input_df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, quality INT"
    )
    labels_df = input_df.filter("doc_id >= 2000")
    policy = QualityPolicy(max_false_rejection=0.1, n_steps=40)
    thresholds = {
        row.stratum.name: row
        for row in calibrate_thresholds(
            compute_quality_metrics(input_df), labels_df, policy
        ).collect()
    }
    assert thresholds.keys() == {None, "code"}
    assert (
        thresholds[None].cutoffs["symbols"]
        < 12 / 60
        < 18 / 60
        <= thresholds["code"].cutoffs["symbols"]
    )
    for row in thresholds.values():
        assert row.risk_bound <= 0.1
        assert reference_binomial_cdf(
            row.good_rejected, row.n_good, row.risk_bound
        ) == pytest.approx(0.05 / (31 * 3), rel=1e-6)
    is_kept = dict(
        evaluate_document_quality(input_df, labels_df, policy)
        .select("doc_id", "kept")
        .collect()
    )
    for lang in (None, "code"):
        held_out_is_kept = [
            is_kept[doc_id]
            for doc_id, _, stratum, is_good in rows[:2000]
            if is_good and stratum == lang
        ]
        assert sum(held_out_is_kept) >= 0.9 * len(held_out_is_kept)
    assert not any(
        is_kept[doc_id]
        for doc_id, _, lang, is_good in rows
        if lang is None and not is_good
    )


def test_duplicates_of_one_good_document_yield_no_thresholds(spark):
    rows = [(n, make_random_text(0, 60), "en", 1) for n in range(500)] + [
        (-1, make_random_text(1, 60) + "#" * 99, "en", 0)
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, quality INT"
    )
    assert (
        calibrate_thresholds(compute_quality_metrics(input_df), input_df).count() == 0
    )
