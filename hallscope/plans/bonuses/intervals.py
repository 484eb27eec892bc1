"""Control bands, confidence intervals and central intervals for bonus counts and odds."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_add,
    try_divide,
    when,
)

from hallscope.defaults import BENCHMARK_SETTING
from hallscope.functions.dates import month_start, format_month
from hallscope.functions.distributions import (
    binomial_pmf,
    binomial_stddev,
    binomial_support,
)
from hallscope.functions.rates import divide_if_positive
from hallscope.schemas import SEAT_KEY
from hallscope.session import get_shuffle_partitions
from hallscope.sources.model_specs import get_setting_probabilities
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

CENTRAL_LEVELS = (50, 60, 70, 80, 90)
MAX_SIGMA = 4


def _filter_played_results(results: DataFrame) -> DataFrame:
    return results.filter((col("game") > 0) & (col("bb") >= 0) & (col("rb") >= 0))


def _spin_and_hit_aggregates() -> list[Column]:
    return [F.sum("game").alias("spins"), (F.sum("bb") + F.sum("rb")).alias("hits")]


def bonus_sigma_bands(
    spark: SparkSession, data: TableSource, *, setting_no: int = BENCHMARK_SETTING
) -> DataFrame:
    """Check whether each machine's bonus count is within one to four standard deviations of a setting's mean.

    These are control bands: a machine far outside them has not been running on that setting. Returns
    one row per machine and band, aggregated over all days on which the machine was played.
    """
    tables = Tables(spark, data)
    spins = col("spins")
    hit_prob = col("chance")
    margin = col("n_sigma") * col("sigma")
    return (
        tables.with_model(_filter_played_results(tables["results"]))
        .join(
            get_setting_probabilities(tables["model_specs"], setting_no, "total_odds"),
            "model_name",
        )
        .groupBy(*SEAT_KEY, "model_name", "chance")
        .agg(*_spin_and_hit_aggregates())
        .select(
            *SEAT_KEY,
            "model_name",
            explode(sequence(lit(1), lit(MAX_SIGMA))).alias("n_sigma"),
            "spins",
            "hits",
            (spins * hit_prob).alias("mu"),
            binomial_stddev(spins, hit_prob).alias("sigma"),
        )
        .withColumns(
            {"low_count": col("mu") - margin, "high_count": col("mu") + margin}
        )
        .withColumns(
            {
                "best_odds": divide_if_positive("spins", "high_count"),
                "worst_odds": divide_if_positive("spins", "low_count"),
                "inside": col("hits").between(col("low_count"), col("high_count")),
            }
        )
    )


def bonus_odds_confidence(
    spark: SparkSession, data: TableSource, *, level_pct: int = 90
) -> DataFrame:
    """Compute a confidence interval for each machine's monthly bonus probability, also expressed as odds.

    This shows how uncertain the odds remain after a month of play. The interval uses the normal approximation
    and is not clipped, so ``worst_odds`` is null for a machine with few bonuses.
    """
    hit_prob, spins = col("prob"), col("spins")
    margin = NormalDist().inv_cdf((100 + level_pct) / 200) * col("std_error")
    return (
        _filter_played_results(Tables(spark, data)["results"])
        .filter(try_add("bb", "rb") <= col("game"))
        .groupBy(*SEAT_KEY, "model_id", month_start().alias("month"))
        .agg(*_spin_and_hit_aggregates())
        .withColumns({"month": format_month("month"), "prob": col("hits") / spins})
        .withColumn("std_error", sqrt(hit_prob * (1 - hit_prob) / spins))
        .withColumns({"low_prob": hit_prob - margin, "high_prob": hit_prob + margin})
        .withColumns(
            {
                "best_odds": divide_if_positive(lit(1.0), "high_prob"),
                "worst_odds": divide_if_positive(lit(1.0), "low_prob"),
            }
        )
    )


def bonus_central_intervals(
    spark: SparkSession, data: TableSource, *, setting_no: int = BENCHMARK_SETTING
) -> DataFrame:
    """Compute exact central intervals of big bonus counts per observed spin count, and count the days within them.

    Results are pre-aggregated into a frequency table, so the CDF is computed once per model and spin
    count regardless of the number of machines.
    """
    tables = Tables(spark, data)
    frequencies = materialize(
        tables.with_model(
            tables["results"].filter((col("game") > 0) & (col("bb") >= 0))
        )
        .join(
            get_setting_probabilities(tables["model_specs"], setting_no, "bb_odds"),
            "model_name",
        )
        .groupBy("model_name", "chance", "game", "bb")
        .count()
    )
    param_cols = ["chance", "game"]
    spins = col("game")
    hit_prob = col("chance")
    hits = col("hits")
    tail_probs = {level: (100 - level) / 200 for level in CENTRAL_LEVELS}
    # The mass below this range is lost at double precision; counts above it exceed every requested quantile.
    min_hits, _ = binomial_support(spins, hit_prob, tail=1e-18)
    _, max_hits = binomial_support(spins, hit_prob, tail=min(tail_probs.values()))
    cdf_window = (
        Window.partitionBy(*param_cols)
        .orderBy("hits")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def quantile(cumulative_prob: float) -> Column:
        return F.min(when(col("cumulative") >= cumulative_prob, hits))

    # These rows are small but expensive to process, so repartition before exploding them.
    bounds = (
        frequencies.select(*param_cols)
        .repartition(get_shuffle_partitions(spark), *param_cols)
        .distinct()
        .withColumn("hits", explode(sequence(min_hits, max_hits)))
        .withColumn("probability", binomial_pmf(hits, spins, hit_prob))
        .withColumn("cumulative", F.sum("probability").over(cdf_window))
        .groupBy(*param_cols)
        .agg(
            *(
                quantile(tail).alias(f"low{level}")
                for level, tail in tail_probs.items()
            ),
            *(
                quantile(1 - tail).alias(f"high{level}")
                for level, tail in tail_probs.items()
            ),
        )
    )

    def summarize_interval(level: int) -> Column:
        low = col(f"low{level}")
        high = col(f"high{level}")
        return struct(
            lit(level).alias("level_pct"),
            F.max(low).alias("low_count"),
            F.max(high).alias("high_count"),
            try_divide(spins, F.max(high)).alias("best_odds"),
            try_divide(spins, F.max(low)).alias("worst_odds"),
            F.sum("count").alias("n_results"),
            F.sum(when(col("bb").between(low, high), col("count")).otherwise(0)).alias(
                "n_inside"
            ),
        )

    return (
        frequencies.join(bounds.hint("shuffle_hash"), param_cols)
        .groupBy("model_name", *param_cols)
        .agg(array(*map(summarize_interval, CENTRAL_LEVELS)).alias("intervals"))
        .select("model_name", "game", inline("intervals"))
    )
