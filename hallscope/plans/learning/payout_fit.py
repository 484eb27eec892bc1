"""Estimate each model's payout per bonus and per spin, which few manufacturers publish."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from hallscope.defaults import MAX_SPINS
from hallscope.functions.rates import MEDALS_PER_SPIN
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

# Maps each payout coefficient to the counter column it multiplies.
_TERMS = {"pay_bb": "bb", "pay_rb": "rb", "pay_spin": "game"}
# To reject near-singular matrices, the determinant must exceed this fraction of the product of the diagonal.
_MIN_CONDITION = 1e-6


def _moment_column_name(left: str, right: str) -> str:
    return "_by_".join(sorted([left, right]))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 matrix of summed products between the counters and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [col(_moment_column_name(row, column)) for column in columns]
        for row in _TERMS.values()
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def payout_constants_fit(
    spark: SparkSession, data: TableSource, *, min_results: int = 30
) -> DataFrame:
    """Fit the medals paid per big bonus, regular bonus and spin by least squares, for all models at once.

    The first pass aggregates each model's normal equations, which are solved with Cramer's rule. A second pass
    computes the residuals, since deriving them from the sums would cause catastrophic cancellation for a close fit.
    """
    counters = list(_TERMS.values())
    medals_bet = col("game") * MEDALS_PER_SPIN
    is_plausible = (
        col("game").between(1, MAX_SPINS)
        & (col("bb") >= 0)
        & (col("rb") >= 0)
        & (col("medals") != 0)
        & col("medals").between(-medals_bet, medals_bet)
    )
    valid_results = (
        Tables(spark, data)["results"]
        .filter(is_plausible)
        .withColumn("paid", col("medals") + medals_bet)
    )

    pairs = combinations_with_replacement([*counters, "paid"], 2)
    moments = [
        F.sum(col(left).cast("double") * col(right)).alias(
            _moment_column_name(left, right)
        )
        for left, right in pairs
    ]
    bb_sum_sq, rb_sum_sq, game_sum_sq = (
        col(_moment_column_name(name, name)) for name in counters
    )
    can_fit = (col("n_results") >= min_results) & (
        col("determinant") > _MIN_CONDITION * bb_sum_sq * rb_sum_sq * game_sum_sq
    )

    def solve_coefficient(counter: str) -> Column:
        numerator = _determinant(
            ["paid" if name == counter else name for name in counters]
        )
        return when(col("fitted"), try_divide(numerator, "determinant"))

    coefficients = materialize(
        valid_results.groupBy("model_id")
        .agg(count("*").alias("n_results"), *moments)
        .withColumn("determinant", _determinant(counters))
        .withColumn("fitted", can_fit)
        .select(
            "model_id",
            "n_results",
            "fitted",
            *(
                solve_coefficient(counter).alias(name)
                for name, counter in _TERMS.items()
            )
        )
    )
    residual = col("paid") - sum(
        col(name) * col(counter) for name, counter in _TERMS.items()
    )
    rmse_by_model = (
        valid_results.join(coefficients, "model_id")
        .groupBy("model_id")
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )
    return coefficients.join(rmse_by_model, "model_id")
