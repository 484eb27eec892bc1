"""Document quality rules with thresholds calibrated to bound the false-rejection rate.

Candidate configurations are fixed before any label is seen: every subset of the rules, at each step of
a threshold grid from lenient to strict. Each candidate is tested per stratum on a labelled holdout
set, following Angelopoulos et al., "Learn then Test" (2021). The implementation uses only built-in
Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    bit_count,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    getbit,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hallscope.functions.distributions import binomial_pmf, binomial_support
from hallscope.llm.corpus import doc_id, text_or_empty
from hallscope.llm.steps import Step
from hallscope.operators.keys import first_per_key

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``measure / per`` exceeds a threshold between ``lenient`` and ``strict``."""

    name: str
    measure: str
    per: str
    lenient: float
    strict: float

    def ratio(self) -> Column:
        """Return the ratio that is compared with the threshold."""
        return col(self.measure) / greatest(self.per, lit(1))

    def ladder(self, n_steps: int) -> Column:
        """Return geometrically spaced candidate thresholds, from lenient to strict."""
        factor = (self.strict / self.lenient) ** (1 / max(n_steps - 1, 1))
        return array(*(lit(self.lenient * factor**step) for step in range(n_steps)))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.7, 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.48, 0.2),
    QualityRule("capitals", "n_capitals", "word_chars", 0.6, 0.08),
    QualityRule("word_length", "word_chars", "n_words", 14.0, 7.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for the base checks and the statistical guarantee of the calibrated rules.

    With probability ``confidence`` over the labelled sample, and in all strata simultaneously, the
    rules reject at most a ``max_false_rejection`` fraction of the good documents that pass the base checks.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Sequence[QualityRule] = QUALITY_RULES
    n_steps: int = 12
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie strictly between 0 and 1"
            )


def _sorted_ngrams(words: Column) -> Column:
    n_ngrams = greatest(size(words) - (_REPEAT_NGRAM_SIZE - 1), lit(0))
    shifted = [
        F.slice(words, shift + 1, n_ngrams).alias(f"word{shift}")
        for shift in range(_REPEAT_NGRAM_SIZE)
    ]

    def build_ngram(parts: Column, position: Column) -> Column:
        text = concat_ws(
            " ", *(parts[f"word{shift}"] for shift in range(_REPEAT_NGRAM_SIZE))
        )
        return struct(text.alias("text"), position.alias("place"))

    return sort_array(transform(arrays_zip(*shifted), build_ngram))


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Duplicates are adjacent in the sorted input, so a long text takes O(n log n) time and needs no shuffle.
    """
    adjacent_pairs = arrays_zip(
        ngrams.alias("this"), F.slice(ngrams, 2, size(ngrams)).alias("next")
    )
    duplicate_pairs = F.filter(
        adjacent_pairs, lambda pair: pair["this"]["text"] == pair["next"]["text"]
    )

    def get_word_positions(pair: Column) -> Column:
        return array(
            *(
                pair[side]["place"] + shift
                for side in ("this", "next")
                for shift in range(_REPEAT_NGRAM_SIZE)
            )
        )

    return size(array_distinct(flatten(transform(duplicate_pairs, get_word_positions))))


def compute_quality_metrics(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, ``METRIC_COLUMNS``, ``base_failed`` and the original ``row``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` those that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once.
    """
    stratum = struct(col(policy.stratum).cast("string").alias("name")).alias("stratum")
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    n_words = col("n_words")
    base_failed = (n_words < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
    )
    return (
        documents.select(doc_id(), stratum, text_or_empty(), struct("*").alias("row"))
        .withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .withColumn("windows", _sorted_ngrams(col("words")))
        .withColumns({name: metric.cast("bigint") for name, metric in metrics.items()})
        .select(
            "doc_id",
            "stratum",
            xxhash64("text").alias("text_hash"),
            *METRIC_COLUMNS,
            "row",
        )
        .withColumn("base_failed", base_failed)
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return P(X <= ``successes``) by summing the binomial PMF over all but 1e-30 of its mass."""
    support_min, support_max = binomial_support(trials, probability, 1e-30)
    outcomes = sequence(least(support_min, successes), least(support_max, successes))
    return aggregate(
        outcomes, lit(0.0), lambda acc, k: acc + binomial_pmf(k, trials, probability)
    )


def binomial_upper_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the smallest p for which P(X <= ``successes``) <= ``alpha``."""

    def bisect_bound(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(0.5, step)
        return when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(40)), lit(1.0), bisect_bound)


def _aggregate_holdout_counts(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count distinct good and bad labelled texts by stratum and by the first step at which each rule rejects them."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max("quality").alias("quality"))
    )

    def first_failing_step(rule: QualityRule) -> Column:
        return size(
            F.filter(rule.ladder(policy.n_steps), lambda cutoff: rule.ratio() <= cutoff)
        )

    return (
        metrics_df.filter(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy(
            "stratum",
            "text_hash",
            array(*map(first_failing_step, policy.rules)).alias("first_steps"),
        )
        .agg((F.max("quality") == 1).alias("is_good"))
        .groupBy("stratum", "first_steps")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def calibrate_thresholds(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return per-rule ``cutoffs`` and test statistics for each ``stratum`` that has a certified candidate.

    A candidate is certified if the exact binomial test rules out a false-rejection rate above the
    limit. The significance level is split evenly over strata and rule subsets (Bonferroni). Threshold
    steps need no further correction: they are nested, so they form a fixed-sequence test. The certified
    candidate that maximises bad minus good rejections is selected, with ties going to the most lenient.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored. Duplicate
    texts are not independent samples, so they count once, as good if any of their labels is good.
    """
    holdout = Step(_aggregate_holdout_counts(metrics_df, labels, policy)).rows
    n_subsets = 2 ** len(policy.rules) - 1
    alpha = (1 - policy.confidence) / (
        n_subsets * max(holdout.select("stratum").distinct().count(), 1)
    )

    def filter_to_subset(values: Column) -> Column:
        return F.filter(values, lambda _, index: getbit("subset", index) == 1)

    is_rejected = (array_min(filter_to_subset(col("first_steps"))) <= col("step")).cast(
        "int"
    )
    candidates = (
        holdout.withColumn("subset", explode(sequence(lit(1), lit(n_subsets))))
        .withColumn("step", explode(sequence(lit(0), lit(policy.n_steps - 1))))
        .groupBy("stratum", "subset", "step")
        .agg(
            *(F.sum(label).alias(f"n_{label}") for label in ("good", "bad")),
            *(
                F.sum(col(label) * is_rejected).alias(f"{label}_rejected")
                for label in ("good", "bad")
            ),
        )
    )
    good_rejected = col("good_rejected")
    n_good = col("n_good")
    gain = col("bad_rejected") - col("good_rejected")
    p_value = binomial_cdf(good_rejected, n_good, lit(policy.max_false_rejection))
    cumulative_window = Window.partitionBy("stratum", "subset").orderBy("step")
    tested = candidates.withColumn("p_value", p_value).withColumn(
        "p_value", F.max("p_value").over(cumulative_window)
    )
    certified = tested.filter((col("p_value") <= alpha) & (gain > 0))
    best = first_per_key(
        certified,
        ["stratum"],
        [gain.desc(), good_rejected, "step", bit_count("subset"), "subset"],
    )
    rule_names = array(*(lit(rule.name) for rule in policy.rules))
    cutoffs = array(
        *(rule.ladder(policy.n_steps)[col("step")] for rule in policy.rules)
    )
    return best.select(
        "stratum",
        map_from_arrays(filter_to_subset(rule_names), filter_to_subset(cutoffs)).alias(
            "cutoffs"
        ),
        *("n_good", "good_rejected", "n_bad", "bad_rejected", "p_value"),
        binomial_upper_bound(good_rejected, n_good, alpha).alias("risk_bound"),
    )


def _with_quality_flags(
    metrics_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    metrics_df = Step(metrics_df).rows
    thresholds = Step(
        calibrate_thresholds(metrics_df, labels, policy).select(
            "stratum", "cutoffs", "risk_bound"
        )
    ).rows
    failures = [
        when(rule.ratio() > try_element_at("cutoffs", lit(rule.name)), rule.name)
        for rule in policy.rules
    ]
    return (
        metrics_df.join(thresholds, "stratum", "left")
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def evaluate_document_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept``, ``failed_rules`` and stratum ``risk_bound``.

    A null or empty text has no words and fails the base checks. Long texts are never truncated.
    Null is treated as a separate stratum. If there are too few labels to certify a candidate, only the base
    checks apply and ``risk_bound`` is null. A ratio equal to its threshold passes. Every row is evaluated,
    including those with null or duplicate ids, and empty input gives empty output. Other columns are ignored.
    """
    flagged_df = _with_quality_flags(
        compute_quality_metrics(documents, policy).drop("row"), labels, policy
    )
    return flagged_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, with all their original columns."""
    return (
        _with_quality_flags(compute_quality_metrics(documents, policy), labels, policy)
        .filter("kept")
        .select("row.*")
    )
