"""Supervised classification of machine settings, including for machine models without published odds."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from hallscope.defaults import HOLDOUT_START, MAX_SPINS
from hallscope.operators.posterior import HIGH_SETTINGS
from hallscope.plans.learning.linear import linear_score
from hallscope.plans.learning.quality import report_quality
from hallscope.schemas import UNIT_DAY_KEY
from hallscope.sources.model_specs import SETTINGS
from hallscope.sources.setting_labels import get_known_settings
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, create_run_folder, resolve_output_folder

_BONUS_COLUMNS = ("bb", "rb")
_FEATURES = ["spins", "log_spins", "net_medals", "extra_bb", "extra_rb"]


def _clip(value: Column, limit: int) -> Column:
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def _fit_and_save_baseline_rates(
    training_results: DataFrame, max_spins: int, path: str
) -> DataFrame:
    """Compute each machine model's bonuses per spin from valid rows, save them, and return the reloaded copy."""
    baseline_rates = (
        training_results.filter(
            col("game").between(greatest(*_BONUS_COLUMNS), max_spins)
        )
        .groupBy("model_id")
        .agg(
            *(
                (F.sum(name) / F.sum("game")).alias(f"usual_{name}")
                for name in _BONUS_COLUMNS
            )
        )
    )
    baseline_rates.write.parquet(path)
    return baseline_rates.sparkSession.read.schema(baseline_rates.schema).parquet(path)


def _with_features(
    results: DataFrame,
    baseline_rates: DataFrame,
    max_spins: int,
    max_medals: int,
    max_extra_bonuses: int,
) -> DataFrame:
    """Add clipped features for spins, net medals and bonus counts relative to the machine model's baseline."""
    spins = _clip(col("game"), max_spins)
    features = {
        "spins": spins,
        "log_spins": log(spins),
        "net_medals": _clip(col("medals"), max_medals),
    }
    for name in _BONUS_COLUMNS:
        features[f"extra_{name}"] = _clip(
            col(name) - spins * col(f"usual_{name}"), max_extra_bonuses
        )
    return results.join(baseline_rates, "model_id", "left").withColumns(features)


def _train_and_save_model(
    training_data: DataFrame, path: str
) -> LogisticRegressionModel:
    """Fit the model, save it, and return the reloaded copy."""
    assembled_data = VectorAssembler(
        inputCols=_FEATURES, outputCol="features"
    ).transform(training_data)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=50, tol=1e-5
    )
    estimator.fit(assembled_data).save(path)
    return LogisticRegressionModel.load(path)


def _with_setting_probabilities(
    feature_rows: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add softmax probabilities as ``chances``, using column expressions, which are far faster than ML vectors."""
    classes = range(model.numClasses)
    coefficients = model.coefficientMatrix.toArray()
    margins = [
        linear_score(_FEATURES, coefficients[index], model.interceptVector[index])
        for index in classes
    ]
    weights = [exp(get("margins", index) - array_max("margins")) for index in classes]
    total_weight = sum(get("weights", index) for index in classes)
    return (
        feature_rows.withColumn("margins", array(*margins))
        .withColumn("weights", array(*weights))
        .withColumn(
            "chances",
            array(*(get("weights", index) / total_weight for index in classes)),
        )
    )


def setting_classifier(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    max_spins: int = MAX_SPINS,
    max_medals: int = 6_000,
    max_extra_bonuses: int = 30,
) -> DataFrame:
    """Train on labelled results before ``holdout_start`` and predict settings from that date onward.

    The multinomial logistic regression model is saved with its holdout metrics in a numbered folder
    under ``setting_classifier``, and the reloaded copy is used for scoring. Without training data,
    all settings are assigned equal probability.

    Feature values beyond the three limits come from faulty counters and are clipped so that they do not
    distort the fit. Results with more than ``max_spins`` are scored but excluded from the baseline rates.
    """
    tables = Tables(spark, data)
    run_dir = create_run_folder(
        spark, f"{resolve_output_folder(spark, out_dir)}/setting_classifier"
    )
    is_holdout = col("play_date") >= holdout_start
    eligible_results = tables["results"].filter(
        (col("game") > 0)
        & (col("bb") >= 0)
        & (col("rb") >= 0)
        & col("medals").isNotNull()
    )
    # Use a shuffle hash join: labels grow with the results, ruling out a broadcast, and it avoids sorting the far larger results.
    results_with_labels = eligible_results.join(
        get_known_settings(tables["setting_labels"]).hint("shuffle_hash"),
        list(UNIT_DAY_KEY),
        "left",
    )
    baseline_rates = _fit_and_save_baseline_rates(
        eligible_results.filter(~is_holdout), max_spins, f"{run_dir}/usual_rates"
    )
    feature_rows = _with_features(
        results_with_labels, baseline_rates, max_spins, max_medals, max_extra_bonuses
    )
    label = (col("known_setting") - 1).alias("label")
    training_data = materialize(
        feature_rows.filter(~is_holdout & col("known_setting").isNotNull()).select(
            label, *_FEATURES
        )
    )

    if training_data.isEmpty():
        scored_rows = feature_rows.filter(is_holdout).withColumn(
            "chances", lit([1 / len(SETTINGS)] * len(SETTINGS))
        )
    else:
        scored_rows = _with_setting_probabilities(
            feature_rows.filter(is_holdout),
            _train_and_save_model(training_data, f"{run_dir}/model"),
        )
    p_high = sum(zeroifnull(get("chances", setting - 1)) for setting in HIGH_SETTINGS)
    predictions = materialize(
        scored_rows.select(
            "result_id",
            "known_setting",
            array_position("chances", array_max("chances"))
            .cast("int")
            .alias("predicted_setting"),
            least(p_high, lit(1.0)).alias("p_high"),
        )
    )
    report_quality(
        predictions,
        "p_high",
        col("known_setting").isin(*HIGH_SETTINGS),
        f"{run_dir}/quality",
    )
    return predictions
