"""Analyses of hall settings: distribution, day-to-day carryover and position on the floor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    lag,
    least,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from hallscope.defaults import MODEL_FAMILY, MAX_BONUS_MEDALS, MAX_SPINS
from hallscope.functions.dates import Period
from hallscope.functions.rates import (
    MEDALS_PER_SPIN,
    payout_ratio,
    sum_columns,
    zero_if_negligible,
)
from hallscope.operators.keys import first_per_key
from hallscope.operators.mixture import fit_setting_mixture
from hallscope.operators.posterior import (
    high_setting_percent,
    percent,
    score,
    score_eligible_days,
)
from hallscope.operators.ranking import with_ranks
from hallscope.schemas import SEAT_KEY, UNIT_DAY_KEY
from hallscope.sources.model_specs import get_published_settings
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

# Minimum probability of setting 5 or 6, in percent, to classify a machine-day as high.
HIGH_SETTING_THRESHOLD_PERCENT = 50


def _get_scored_days(tables: Tables) -> DataFrame:
    return score_eligible_days(
        tables["results"], tables["models"], tables["model_specs"]
    )


def _fraction_sort_keys(numerator: str, denominator: str) -> tuple[Column, Column]:
    """Encode a small fraction to 32 decimal places as two integer sort keys that preserve its exact order."""
    scale = f"CAST({10**16} AS DECIMAL(17))"
    return (
        expr(f"({numerator} * {scale}) div {denominator}"),
        expr(f"(({numerator} * {scale}) % {denominator} * {scale}) div {denominator}"),
    )


def hall_high_setting_ranking(
    spark: SparkSession, data: TableSource, *, family: str = MODEL_FAMILY
) -> DataFrame:
    """Rank each prefecture's halls by mean probability of setting 6, and report their mean spin count.

    Use this to choose a hall to visit. Means are compared as exact fractions, and ties share a rank.
    """
    tables = Tables(spark, data)
    hall_stats = (
        score(tables.with_model(tables["results"], family), tables["model_specs"])
        .groupBy("hall_id")
        .agg(
            count("*").alias("n_results"),
            *sum_columns("game"),
            count("posterior").alias("n_scored"),
            F.sum(percent(6)).alias("p6"),
            F.sum(high_setting_percent()).alias("five_more"),
        )
        .filter(col("n_scored") > 0)
        .join(tables["halls"], "hall_id")
    )
    descending_keys = [-sort_key for sort_key in _fraction_sort_keys("p6", "n_scored")]
    return with_ranks(
        materialize(hall_stats), ["prefecture_id"], prefecture_rank=descending_keys
    ).select(
        "hall_id",
        "hall_name",
        "prefecture_id",
        "n_results",
        (col("game") / col("n_results")).alias("mean_game"),
        "n_scored",
        *(
            (col(name) / (100 * col("n_scored"))).alias(f"mean_{name}")
            for name in ("p6", "five_more")
        ),
        col("prefecture_rank").cast("int"),
    )


def setting_carryover(
    spark: SparkSession,
    data: TableSource,
    *,
    high_from_percent: int = HIGH_SETTING_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute how often each hall keeps an estimated high setting overnight, or raises a low one.

    This indicates whether yesterday's high-setting machine is worth playing again. Only pairs of
    consecutive scored days on the same machine are counted.
    """
    machine_window = Window.partitionBy(*SEAT_KEY, "model_id").orderBy("play_date")
    is_consecutive = datediff("play_date", lag("play_date").over(machine_window)) == 1
    was_high = col("was_high")
    is_high = col("is_high")
    return (
        _get_scored_days(Tables(spark, data))
        .withColumn("is_high", high_setting_percent() >= high_from_percent)
        .withColumn(
            "was_high", when(is_consecutive, lag("is_high").over(machine_window))
        )
        .filter(was_high.isNotNull())
        .groupBy("hall_id")
        .agg(
            count("*").alias("n_pairs"),
            count_if(was_high & is_high).alias("high_high"),
            count_if(was_high & ~is_high).alias("high_low"),
            count_if(~was_high & is_high).alias("low_high"),
            count_if(~was_high & ~is_high).alias("low_low"),
            try_divide(count_if(was_high & is_high), count_if(was_high)).alias(
                "keep_share"
            ),
            try_divide(count_if(~was_high & is_high), count_if(~was_high)).alias(
                "raise_share"
            ),
        )
    )


def adjacent_high_runs(
    spark: SparkSession,
    data: TableSource,
    *,
    high_from_percent: int = HIGH_SETTING_THRESHOLD_PERCENT,
    min_units: int = 3,
) -> DataFrame:
    """Find runs of consecutively numbered machines that were all classified as high on the same day.

    Uses the gaps-and-islands technique: the seat number minus the seat's rank among high machines
    is constant within a run, so it serves as the grouping key.
    """
    hall_day_key = ["hall_id", "play_date"]
    high_units = materialize(
        _get_scored_days(Tables(spark, data))
        .select(
            *UNIT_DAY_KEY, "game", "medals", high_setting_percent().alias("percent")
        )
        .filter(col("percent") >= high_from_percent)
    )
    return (
        with_ranks(high_units, hall_day_key, place=["unit_no"])
        .groupBy(*hall_day_key, (col("unit_no") - col("place")).alias("run"))
        .agg(
            F.min("unit_no").alias("first_unit"),
            F.max("unit_no").alias("last_unit"),
            count("*").alias("n_units"),
            *sum_columns("game", "medals"),
            (avg("percent") / 100).alias("mean_five_more"),
        )
        .filter(col("n_units") >= min_units)
        .drop("run")
    )


def hall_setting_mix(
    spark: SparkSession, data: TableSource, *, iterations: int = 20
) -> DataFrame:
    """Estimate each hall's setting distribution by reweighting its machine-day likelihoods.

    A single-day estimate assumes a uniform prior, which overrates halls that mostly use low settings.
    Each iteration uses the previous iteration's weights as its prior.
    """
    mixtures = fit_setting_mixture(_get_scored_days(Tables(spark, data)), iterations)
    return mixtures.select("*", posexplode("weights").alias("index", "weight")).select(
        "hall_id",
        (col("index") + 1).alias("setting_no"),
        "n_scored",
        zero_if_negligible(get("first_weights", "index")).alias("first_weight"),
        zero_if_negligible(col("weight")).alias("weight"),
    )


def _has_plausible_counters() -> Column:
    """Check that counters are in range, losses are at most the wager, and wins at most the wager plus bonus payouts."""
    bb = zeroifnull("bb")
    rb = zeroifnull("rb")
    wagered = col("game") * MEDALS_PER_SPIN
    return (
        col("game").between(1, MAX_SPINS)
        & (least(bb, rb) >= 0)
        & (greatest(bb, rb) <= col("game"))
        & col("medals").between(
            -wagered, wagered + (bb.cast("double") + rb) * MAX_BONUS_MEDALS
        )
    )


def payout_implied_setting(
    spark: SparkSession, data: TableSource, *, period: Period | None = None
) -> DataFrame:
    """For each hall and model, find the setting whose published payout is nearest to the observed payout.

    Unlike the estimates from bonus counts, this includes days that players abandoned early.
    Played days with implausible counters or medals are excluded and counted in ``n_left_out``.
    Halls that report no medals for a model, and models without published payouts, are omitted.
    """
    tables = Tables(spark, data)
    is_plausible = col("is_possible")
    played_days = tables.results(period).filter(
        (col("game") != 0) & col("medals").isNotNull()
    )
    totals = (
        tables.with_model(
            played_days.withColumn("is_possible", _has_plausible_counters())
        )
        .withColumns(
            {name: when(is_plausible, col(name)) for name in ("game", "medals")}
        )
        .groupBy("hall_id", "model_name")
        .agg(
            count_if(is_plausible).alias("n_results"),
            count_if(~is_plausible).alias("n_left_out"),
            *sum_columns("game", "medals"),
            bool_or(col("medals") != 0).alias("shown"),
        )
        .filter("shown")
        .drop("shown")
        .withColumn("paid_pct", payout_ratio() * 100)
    )
    published = get_published_settings(tables["model_specs"]).dropna(
        subset=["payout_pct"]
    )
    distance_order = [F.abs(col("paid_pct") - col("payout_pct")), "setting_no"]
    nearest = first_per_key(
        totals.join(published, "model_name"), ["hall_id", "model_name"], distance_order
    )
    return nearest.select(
        *totals.columns, "setting_no", col("payout_pct").alias("published_pct")
    )
