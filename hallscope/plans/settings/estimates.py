"""Estimate each machine-day's setting from published model specs, and evaluate the estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, get, least, lit

from hallscope.defaults import MIN_SPINS
from hallscope.functions.rates import estimate_grape_odds, zero_if_negligible
from hallscope.operators import posterior
from hallscope.operators.tracking import track_beliefs
from hallscope.schemas import UNIT_DAY_KEY
from hallscope.sources.model_specs import (
    SETTINGS,
    constants_or_default,
    parse_specs,
    get_published_settings,
)
from hallscope.sources.setting_labels import get_known_settings
from hallscope.sources.tables import TableSource, Tables


def setting_table(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the published odds and payout constants as one typed row per model and setting.

    Every estimate depends on these manually maintained values, so use this table to check for typos: an
    unparseable value is null, and may make its setting unusable.
    """
    return get_published_settings(Tables(spark, data)["model_specs"])


def inferred_grape_odds(spark: SparkSession, data: TableSource) -> DataFrame:
    """Infer the odds of a grape (a small prize with no counter) from each machine-day's net medals.

    Returns three estimates: for players who ignore cherries, for players who aim at them, and with default
    constants as a fallback for models that publish none.
    """
    tables = Tables(spark, data)
    return (
        tables.with_model(tables["results"])
        .join(parse_specs(tables["model_specs"]), "model_name", "left")
        .select(
            "result_id",
            "model_name",
            estimate_grape_odds("constants").alias("grape_off"),
            estimate_grape_odds("constants", cherry_aimed=True).alias("grape_on"),
            estimate_grape_odds(constants_or_default()).alias("grape_default"),
        )
    )


def setting_posterior(
    spark: SparkSession,
    data: TableSource,
    *,
    min_spins: int = MIN_SPINS,
    cherry_aimed: bool = False,
) -> DataFrame:
    """Compute the posterior probability of each setting for every machine-day, or all 0 if it cannot be scored.

    The likelihood compares regular bonuses, total bonuses and inferred grapes with each setting's published odds.
    Scoring requires at least ``min_spins`` spins, both bonus counts and a model with published odds.
    """
    tables = Tables(spark, data)
    return posterior.score(
        tables.with_model(tables["results"]),
        tables["model_specs"],
        min_spins,
        cherry_aimed,
    ).select(
        "result_id",
        col("posterior").isNotNull().alias("scored"),
        *(
            (posterior.percent(setting) / 100.0).alias(f"p{setting}")
            for setting in SETTINGS
        ),
        posterior.five_more().alias("five_more"),
    )


def posterior_calibration(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare the estimated high-setting probability with the known settings, in ten equal-width bins.

    In a well-calibrated bin, ``high_share`` is close to ``mean_five_more``. Machine-days with
    conflicting labels are excluded.
    """
    tables = Tables(spark, data)
    labelled = tables["results"].join(
        get_known_settings(tables["setting_labels"]), list(UNIT_DAY_KEY)
    )
    is_high = col("known_setting").isin(*posterior.HIGH_SETTINGS).cast("int")
    p_high = posterior.five_more()
    bin_index = least(floor(posterior.high_setting_percent() / 10), lit(9)).cast("int")
    return (
        posterior.score_eligible_days(labelled, tables["models"], tables["model_specs"])
        .groupBy("model_name", bin_index.alias("band_no"))
        .agg(
            count("*").alias("n_results"),
            F.sum(is_high).alias("n_high"),
            avg(is_high).alias("high_share"),
            avg(p_high).alias("mean_five_more"),
            avg((p_high - is_high) ** 2).alias("brier"),
        )
    )


def unit_setting_tracking(
    spark: SparkSession, data: TableSource, *, keep_chance: float = 0.5
) -> DataFrame:
    """Track each machine's high-setting probability across consecutive scored days.

    ``keep_chance`` is the probability that a hall leaves a setting unchanged overnight; otherwise the next
    day's setting is assumed to be any of the six.
    """
    tables = Tables(spark, data)
    scored = posterior.score_eligible_days(
        tables["results"], tables["models"], tables["model_specs"]
    )
    p_high = sum(get("belief", setting - 1) for setting in posterior.HIGH_SETTINGS)
    return track_beliefs(scored, keep_chance).select(
        *UNIT_DAY_KEY, "chain_day", zero_if_negligible(p_high).alias("p_high")
    )
