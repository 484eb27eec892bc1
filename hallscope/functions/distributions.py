"""Log-factorials and binomial probabilities, accurate for counts of any size.

The binomial PMF follows C. Loader, "Fast and Accurate Computation of Binomial Probabilities" (2000).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

_HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)

# At or above this count, two terms of Stirling's continued fraction are as accurate as the lookup table.
_STIRLING_SERIES_THRESHOLD = 128
_LOG_FACTORIALS = [math.lgamma(n + 1) for n in range(_STIRLING_SERIES_THRESHOLD)]
_STIRLING_ERRORS = [0.0] + [
    _LOG_FACTORIALS[n] - ((n + 0.5) * math.log(n) - n + _HALF_LOG_TWO_PI)
    for n in range(1, _STIRLING_SERIES_THRESHOLD)
]


def _lookup_or_fallback(table: list[float], count: Column, fallback: Column) -> Column:
    lookup_array = expr(f"array({', '.join(f'{value!r}D' for value in table)})")
    return when(count >= _STIRLING_SERIES_THRESHOLD, fallback).otherwise(
        get(lookup_array, count.try_cast("int"))
    )


def _stirling_series(count: Column) -> Column:
    return try_divide(count, 12.0 * count * count + 0.4)


def _stirling_error(count: Column) -> Column:
    return _lookup_or_fallback(_STIRLING_ERRORS, count, _stirling_series(count))


def log_factorial(count: Column) -> Column:
    """Return ln(count!) for an integer count, or null if it is negative."""
    stirling_approx = (
        (count + 0.5) * log(count) - count + _HALF_LOG_TWO_PI + _stirling_series(count)
    )
    return _lookup_or_fallback(_LOG_FACTORIALS, count, stirling_approx)


def _deviance(count: Column, mean: Column) -> Column:
    residual = count - mean
    return count * log1p(try_divide(residual, mean)) - residual


def binomial_pmf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the binomial PMF at ``successes``. ``probability`` must be strictly between 0 and 1."""
    failures = trials - successes
    exponent = (
        _stirling_error(trials)
        - _stirling_error(successes)
        - _stirling_error(failures)
        - _deviance(successes, trials * probability)
        - _deviance(failures, trials * (1 - probability))
    )
    interior_pmf = exp(exponent) * sqrt(
        try_divide(trials, 2 * math.pi * successes * failures)
    )
    return (
        when((successes < 0) | (failures < 0), 0.0)
        .when(successes == 0, exp(trials * log1p(-probability)))
        .when(failures == 0, F.pow(probability, trials))
        .otherwise(interior_pmf)
    )


def binomial_stddev(trials: Column, probability: Column) -> Column:
    """Return the standard deviation of the number of successes."""
    return sqrt(trials * probability * (1 - probability))


def binomial_support(
    trials: Column, probability: Column, tail: float
) -> tuple[Column, Column]:
    """Return lower and upper bounds on the count, each with at most ``tail`` probability mass beyond it.

    The bounds come from Bernstein's inequality, so they hold for any number of trials.
    """
    neg_log_tail = -math.log(tail)
    variance = trials * probability * (1 - probability)
    half_width = neg_log_tail / 3 + sqrt(
        neg_log_tail**2 / 9 + 2 * neg_log_tail * variance
    )
    mean = trials * probability
    return greatest(floor(mean - half_width), lit(0)), least(
        ceil(mean + half_width), trials
    )
