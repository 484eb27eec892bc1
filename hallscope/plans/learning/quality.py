"""Evaluate predicted probabilities on holdout data."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from hallscope.functions.rates import round_half_even
from hallscope.storage import materialize

logger = logging.getLogger(__name__)


def report_quality(
    predictions: DataFrame, probability_col: str, outcome: Column, path: str
) -> None:
    """Log the ROC AUC and write it to ``path`` as JSON, along with calibration metrics.

    Rows with a null ``outcome`` are ignored. The rest are binned in one pass by probability, rounded to
    four decimals. The ROC curve is computed from the bins, which avoids sorting the individual rows.
    """
    predicted = col("predicted")
    label = col("label")
    score_bins = materialize(
        predictions.select(
            col(probability_col).alias("predicted"),
            outcome.cast("double").alias("label"),
        )
        .dropna()
        .groupBy(round_half_even(predicted, 4).alias("score"), label)
        .agg(
            count("*").alias("n_rows"),
            F.sum(predicted).alias("predicted"),
            F.sum((predicted - label) ** 2).alias("squared_error"),
        )
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="n_rows", numBins=0
    ).evaluate(score_bins)
    logger.info(
        "%s: area under the ROC curve on held-out rows is %.3f",
        probability_col,
        roc_auc,
    )
    n_rows = F.sum("n_rows")
    score_bins.agg(
        zeroifnull(n_rows).alias("n_rows"),
        when(F.min(label) < F.max(label), roc_auc).alias("roc_auc"),
        (F.sum(predicted) / n_rows).alias("mean_predicted"),
        (F.sum(label * col("n_rows")) / n_rows).alias("true_share"),
        (F.sum("squared_error") / n_rows).alias("brier"),
    ).write.json(path)
