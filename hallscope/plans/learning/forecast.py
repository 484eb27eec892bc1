"""Forecast, before a hall opens, which machines will have a high spin count and a high payout."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    rint,
    weekday,
    when,
    zeroifnull,
)

from hallscope.defaults import HOLDOUT_START, MIN_SPINS
from hallscope.functions.dates import day_last_digit
from hallscope.plans.learning.linear import linear_score
from hallscope.plans.learning.quality import report_quality
from hallscope.schemas import SEAT_KEY
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, create_run_folder, resolve_output_folder

# Historical hit rates are smoothed with a prior of this rate, weighted as this many results.
_PRIOR_HIT_RATE = 0.1
_PRIOR_WEIGHT = 50

_FEATURES = ["digit_record", "weekday_record", "model_record", "last_hit", "last_spins"]


def _is_hit() -> Column:
    """Check for at least ``MIN_SPINS`` spins and a 105% payout (a net gain of 1/20 of the 3 medals bet per spin)."""
    is_high_payout = (
        col("medals").cast("decimal(20)") * 20 >= col("game").cast("decimal(20)") * 3
    )
    return coalesce((col("game") >= MIN_SPINS) & is_high_payout, lit(False))


def _historical_log_odds(*partition_cols: Column | str) -> Column:
    """Return the smoothed log-odds of a hit over all earlier days in the partition, rounded to one decimal."""
    history_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("play_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_hits = (
        zeroifnull(F.sum("n_hits").over(history_window))
        + _PRIOR_HIT_RATE * _PRIOR_WEIGHT
    )
    n_results = zeroifnull(F.sum("n_results").over(history_window)) + _PRIOR_WEIGHT
    return rint(log(n_hits / (n_results - n_hits)) * 10) / 10


def _with_features(results: DataFrame, full_day_spins: int) -> DataFrame:
    """Build the label and features for each result. Features use only earlier days, to avoid leakage.

    Historical hit rates are running sums over daily counts, so their window size is bounded by the number of dates.
    """
    labelled = results.withColumn("hit", _is_hit())

    def count_daily_hits(*keys: str) -> DataFrame:
        return labelled.groupBy(*keys).agg(
            count("*").alias("n_results"), count_if("hit").alias("n_hits")
        )

    hall_day_key = ["hall_id", "play_date"]
    model_day_key = ["hall_id", "model_id", "play_date"]
    hall_features = count_daily_hits(*hall_day_key).select(
        *hall_day_key,
        _historical_log_odds("hall_id", day_last_digit()).alias("digit_record"),
        _historical_log_odds("hall_id", weekday("play_date")).alias("weekday_record"),
    )
    model_features = count_daily_hits(*model_day_key).select(
        *model_day_key,
        _historical_log_odds("hall_id", "model_id").alias("model_record"),
    )

    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("play_date", "result_id")

    def lag_or_zero(value: Column) -> Column:
        return zeroifnull(
            when(
                lag("play_date").over(seat_window) < col("play_date"),
                lag(value).over(seat_window),
            )
        )

    spin_bucket = least(
        greatest(floor(col("game") / 1000), lit(0)), lit(full_day_spins // 1000)
    )
    return (
        labelled.withColumns(
            {
                "last_hit": lag_or_zero(col("hit").cast("int")),
                "last_spins": lag_or_zero(spin_bucket),
            }
        )
        .join(
            model_features.join(hall_features, hall_day_key, "left").hint("merge"),
            model_day_key,
        )
        .select("result_id", "play_date", "hit", *_FEATURES)
    )


def _fit_hit_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the hit probability as a column expression, so scoring needs no vectors."""
    if train_df.isEmpty():
        return lit(_PRIOR_HIT_RATE)
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(assembled)
    return 1 / (
        1 + exp(-linear_score(_FEATURES, model.coefficients.toArray(), model.intercept))
    )


def next_day_hit_forecast(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    full_day_spins: int = 10_000,
) -> DataFrame:
    """Train on the days before ``holdout_start`` and predict the hit probability of each holdout result.

    A hit is a machine-day with at least ``MIN_SPINS`` spins and a payout of at least 105%. Features use
    only earlier days: the historical hit rates of the hall and the model, and the seat's previous
    result, with its spin count capped at ``full_day_spins``.

    Features have low cardinality, so the training data is aggregated into weighted rows in one
    pass and the logistic regression iterates over only those rows. Holdout evaluation metrics are
    written to a numbered run folder under ``hit_forecast``.
    """
    features_df = materialize(
        _with_features(Tables(spark, data)["results"], full_day_spins)
    )
    is_holdout = col("play_date") >= holdout_start
    train_df = materialize(
        features_df.filter(~is_holdout)
        .groupBy(col("hit").cast("double").alias("label"), *_FEATURES)
        .count()
    )
    forecasts = features_df.filter(is_holdout).select(
        "result_id", "play_date", "hit", _fit_hit_probability(train_df).alias("p_hit")
    )
    run_folder = create_run_folder(
        spark, f"{resolve_output_folder(spark, out_dir)}/hit_forecast"
    )
    report_quality(forecasts, "p_hit", col("hit"), f"{run_folder}/quality")
    return forecasts
