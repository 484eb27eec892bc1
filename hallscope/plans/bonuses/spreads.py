"""Theoretical and observed distributions of bonus counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from hallscope.defaults import BENCHMARK_SETTING, MIN_SPINS
from hallscope.functions.distributions import (
    binomial_pmf,
    binomial_stddev,
    binomial_support,
)
from hallscope.functions.rates import sum_columns, zero_if_negligible
from hallscope.session import get_shuffle_partitions
from hallscope.sources.model_specs import (
    get_published_settings,
    get_setting_probabilities,
)
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

# Number of empty bins that pad each side of the observed range of counts.
_MARGIN = 5


def bonus_count_distribution(
    spark: SparkSession,
    data: TableSource,
    *,
    spin_counts: Sequence[int] = (1000, 2000, 3000, 4000, 5000),
    n_sigma: int = 4,
) -> DataFrame:
    """Compute the exact probability of each plausible bonus count for every model, setting and spin count.

    The result is a lookup table for judging how unusual a count is. It covers ``n_sigma`` standard
    deviations on either side of the mean.
    """
    spins = col("spins")
    hit_prob = col("chance")
    mu = col("mu")
    margin = n_sigma * col("sigma")
    hit_range = sequence(
        greatest(floor(mu - margin), lit(0)), least(floor(mu + margin), spins)
    )
    return (
        get_published_settings(Tables(spark, data)["model_specs"])
        .dropna(subset=["total_odds"])
        .withColumn("chance", 1 / col("total_odds"))
        .withColumn("spins", explode(lit(list(spin_counts)).cast("array<bigint>")))
        .withColumns(
            {"mu": spins * hit_prob, "sigma": binomial_stddev(spins, hit_prob)}
        )
        .withColumn("hits", explode(hit_range))
        .withColumn("probability", binomial_pmf(col("hits"), spins, hit_prob))
        .select(
            "model_name", "setting_no", "spins", "hits", "mu", "sigma", "probability"
        )
    )


def bonus_histogram(
    spark: SparkSession, data: TableSource, *, n_bins: int = 20
) -> DataFrame:
    """Build equal-width density histograms of each model's daily big and regular bonus counts.

    Each histogram spans the model's observed counts on played days and includes empty bins, so a
    faulty counter shows up as an isolated outlier bin.
    """
    histogram_key = ["model_id", "counter_name"]
    frequencies = materialize(
        Tables(spark, data)["results"]
        .filter(col("game") > 0)
        .unpivot("model_id", ["bb", "rb"], "counter_name", "value")
        .filter(col("value") >= 0)
        .groupBy(*histogram_key, "value")
        .agg(count("*").alias("n_results"))
    )
    value_ranges = frequencies.groupBy(*histogram_key).agg(
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("span"),
        F.sum("n_results").alias("n_all"),
    )
    # If all values are equal, centre a range of width 1 on that value so it falls in the middle bin.
    is_constant = col("span") == 0
    unclamped_bin = expr(
        f"(CAST(value - low AS DECIMAL(19)) * {n_bins}) div greatest(span, 1)"
    )
    bin_no = (
        when(is_constant, n_bins // 2)
        .otherwise(least(unclamped_bin, lit(n_bins - 1)))
        .cast("int")
    )
    bin_counts = (
        frequencies.join(value_ranges, histogram_key)
        .groupBy(*histogram_key, bin_no.alias("bin_no"))
        .agg(*sum_columns("n_results"))
    )

    bin_width = greatest("span", lit(1)) / n_bins
    bin_low = (
        col("low") - when(is_constant, 0.5).otherwise(0.0) + col("bin_no") * bin_width
    )
    n_results = zeroifnull("n_results")
    return (
        value_ranges.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
        .join(bin_counts, [*histogram_key, "bin_no"], "left")
        .select(
            *histogram_key,
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + bin_width).alias("bin_high"),
            n_results.alias("n_results"),
            (n_results / bin_width / col("n_all")).alias("density"),
        )
    )


def bonus_observed_vs_expected(
    spark: SparkSession,
    data: TableSource,
    *,
    setting_no: int = BENCHMARK_SETTING,
    min_spins: int = MIN_SPINS,
) -> DataFrame:
    """Compare each model's observed big bonus distribution with the one expected under a setting.

    Only days with at least ``min_spins`` spins are included. The expected distribution is a mixture of
    binomials, one per distinct spin count, weighted by the frequency of that spin count.
    """
    tables = Tables(spark, data)
    spins = col("game")
    hit_prob = col("chance")
    hits = col("hits")
    frequencies = materialize(
        tables.with_model(
            tables["results"].filter((spins >= min_spins) & col("bb").between(0, spins))
        )
        .join(
            get_setting_probabilities(tables["model_specs"], setting_no, "bb_odds"),
            "model_name",
        )
        .groupBy("model_name", "chance", "game", col("bb").alias("hits"))
        .agg(count("*").alias("n_results"))
    )
    observed = frequencies.groupBy("model_name", "hits").agg(*sum_columns("n_results"))
    # Terms outside this support are too small to affect any share that is reported as nonzero.
    support = sequence(*binomial_support(spins, hit_prob, tail=1e-28))
    # These rows are small but expensive to process, so repartition before exploding them.
    expected = (
        frequencies.repartition(get_shuffle_partitions(spark), "model_name", "game")
        .groupBy("model_name", "chance", "game")
        .agg(*sum_columns("n_results"))
        .withColumn("hits", explode(support))
        .groupBy("model_name", "hits")
        .agg(
            F.sum(col("n_results") * binomial_pmf(hits, spins, hit_prob)).alias(
                "n_expected"
            )
        )
    )
    padded_range = sequence(
        greatest(F.min("hits") - _MARGIN, lit(0)), F.max("hits") + _MARGIN
    )
    return (
        frequencies.groupBy("model_name")
        .agg(F.sum("n_results").alias("n_all"), padded_range.alias("shown"))
        .withColumn("hits", explode("shown"))
        .join(observed, ["model_name", "hits"], "left")
        .join(expected, ["model_name", "hits"], "left")
        .fillna(0, ["n_results", "n_expected"])
        .select(
            "model_name",
            "hits",
            "n_results",
            (col("n_results") / col("n_all")).alias("observed_share"),
            zero_if_negligible(col("n_expected") / col("n_all")).alias(
                "expected_share"
            ),
        )
    )
