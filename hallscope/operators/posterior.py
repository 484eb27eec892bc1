"""Estimate the hidden setting of a machine-day from its counters.

Regular bonuses, total bonuses and inferred grapes are modelled as Poisson counts whose means come
from each setting's published odds. With a uniform prior, the posterior is the normalised likelihood.
A count of k hits in g spins at odds x contributes this term to a setting's log-likelihood:

    [k ln(g) - ln(k!)]  -  k ln(x)  -  g / x

The bracketed term is the same for all settings and is computed once per day; ln(x) and 1/x are
computed once per model. Scoring is therefore a join with the model coefficients plus a few
multiplications per row, with no shuffle or Python UDF. Each setting uses its own scalar columns
rather than an array element, which keeps the computation within whole-stage code generation.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from hallscope.defaults import MIN_SPINS
from hallscope.functions.distributions import log_factorial
from hallscope.functions.rates import (
    total_bonuses,
    estimate_grape_odds,
    round_half_even,
)
from hallscope.operators.columns import with_columns_evaluated_once
from hallscope.sources.model_specs import SETTINGS, constants_or_default, parse_specs

HIGH_SETTINGS = (5, 6)

# Below this log-likelihood, the likelihood underflows a double, meaning the counters fit no setting.
MIN_LOG_LIKELIHOOD = -745.0

# Added to every likelihood in a pooled estimate, so counters that fit no setting give a uniform posterior.
LIKELIHOOD_FLOOR = 1e-10

# Maps each daily count column to the SQL template for its coefficient in the log-likelihood of setting {n}.
_COEFFICIENTS = {
    "_regulars": "-ln(settings[{n} - 1].rb_odds)",
    "_bonuses": "-ln(settings[{n} - 1].total_odds)",
    "_grapes": "-ln(settings[{n} - 1].grape_odds)",
    "_spins": "-1 / settings[{n} - 1].rb_odds - 1 / settings[{n} - 1].total_odds",
    "_grape_spins": "-1 / settings[{n} - 1].grape_odds",
}


def _expand_per_setting(*templates: str) -> list[str]:
    """Render each SQL template once per setting, substituting the setting number for {n}."""
    return [
        template.format(n=setting_no)
        for template in templates
        for setting_no in SETTINGS
    ]


def _sum_over_settings(prefix: str, settings: tuple[int, ...] = SETTINGS) -> Column:
    return expr(" + ".join(f"{prefix}_{setting_no}" for setting_no in settings))


def _build_model_coefficients(model_specs: DataFrame) -> DataFrame:
    """Return each ``model_name`` with its ``constants`` and a ``<count>_<n>`` coefficient per count and setting."""
    coefficients = _expand_per_setting(
        *(
            f"{formula} AS {count_col}_{{n}}"
            for count_col, formula in _COEFFICIENTS.items()
        )
    )
    return parse_specs(model_specs).selectExpr("model_name", "constants", *coefficients)


def _with_log_likelihoods(
    df: DataFrame, grape_odds_col: str, min_spins: int
) -> DataFrame:
    """Add ``_log_<n>``, which is null if the setting is unusable, there are too few spins or a count is invalid.

    Where ``grape_odds_col`` is null or 0, the grape spin count is set to 0, which drops the grape term.
    """
    with_counts = df.withColumn(
        "_grapes", rint(try_divide("game", grape_odds_col))
    ).withColumns(
        {
            "_regulars": col("rb").cast("double"),
            "_bonuses": total_bonuses(),
            "_grapes": coalesce("_grapes", lit(0.0)),
            "_spins": when(col("game") >= min_spins, col("game").cast("double")),
            "_grape_spins": when(col("_grapes").isNull(), 0.0).otherwise(col("game")),
        }
    )
    hit_counts = [col(name) for name in ("_regulars", "_bonuses", "_grapes")]
    shared_term = log("_spins") * reduce(add, hit_counts) - reduce(
        add, map(log_factorial, hit_counts)
    )
    setting_term = " + ".join(
        f"{count_col} * {count_col}_{{n}}" for count_col in _COEFFICIENTS
    )
    return with_columns_evaluated_once(with_counts, _shared=shared_term).selectExpr(
        "*", *_expand_per_setting(f"_shared + {setting_term} AS _log_{{n}}")
    )


def _with_posterior(df: DataFrame, min_spins: int) -> DataFrame:
    """Add the ``posterior``, subtracting the maximum log-likelihood before exponentiating to avoid underflow."""
    weighted = (
        _with_log_likelihoods(df, "grape_odds", min_spins)
        .withColumn("_best", greatest(*_expand_per_setting("_log_{n}")))
        .selectExpr(
            "*",
            *_expand_per_setting("coalesce(exp(_log_{n} - _best), 0D) AS _weight_{n}"),
        )
        .withColumn("_scale", try_divide(lit(1.0), _sum_over_settings("_weight")))
    )
    probabilities = array(*map(expr, _expand_per_setting("_weight_{n} * _scale")))
    return with_columns_evaluated_once(
        weighted, posterior=when(col("_best") >= MIN_LOG_LIKELIHOOD, probabilities)
    )


def score(
    machine_days: DataFrame,
    model_specs: DataFrame,
    min_spins: int = MIN_SPINS,
    cherry_aimed: bool = False,
) -> DataFrame:
    """Add inferred ``grape_odds`` and the ``posterior`` to machine-days that have a ``model_name``.

    The posterior holds the six unrounded probabilities, or null if the day cannot be scored: too
    few spins, missing bonus counts, no usable setting, or counters that fit no setting.
    """
    with_coefficients = machine_days.join(
        _build_model_coefficients(model_specs), "model_name", "left"
    )
    with_grape_odds = with_coefficients.withColumn(
        "grape_odds", estimate_grape_odds("constants", cherry_aimed)
    )
    return _with_posterior(with_grape_odds, min_spins).select(
        *machine_days.columns, "grape_odds", "posterior"
    )


def rescore(
    machine_days: DataFrame, model_specs: DataFrame, min_spins: int = MIN_SPINS
) -> DataFrame:
    """Add the ``posterior`` as :func:`score` does, using the existing ``grape_odds`` column."""
    with_coefficients = machine_days.join(
        _build_model_coefficients(model_specs), "model_name", "left"
    )
    return _with_posterior(with_coefficients, min_spins).select(
        *machine_days.columns, "posterior"
    )


def score_eligible_days(
    results: DataFrame,
    models: DataFrame,
    model_specs: DataFrame,
    min_spins: int = MIN_SPINS,
) -> DataFrame:
    """Score results and drop those with no posterior. Most are filtered out early, at the scan or in the join."""
    eligible = (
        results.filter(col("game") >= min_spins)
        .dropna(subset=["bb", "rb"])
        .join(models, "model_id")
    )
    with_grape_odds = eligible.join(
        _build_model_coefficients(model_specs), "model_name"
    ).withColumn("grape_odds", estimate_grape_odds("constants"))
    scored = _with_posterior(with_grape_odds, min_spins).select(
        *eligible.columns, "posterior"
    )
    return scored.filter(col("posterior").isNotNull())


def percent(setting_no: int) -> Column:
    """Return a setting's probability as an integer percentage, or 0 for an unscored day."""
    return expr(f"coalesce(int(rint(posterior[{setting_no - 1}] * 100)), 0)")


def high_setting_percent() -> Column:
    """Return the sum of the high settings' individually rounded percentages."""
    return reduce(add, map(percent, HIGH_SETTINGS))


def five_more() -> Column:
    """Return the probability of setting 5 or 6, rounded as in reports."""
    return high_setting_percent() / 100.0


def with_pooled_estimate(
    counters: DataFrame,
    model_specs: DataFrame,
    model_col: str,
    min_spins: int = MIN_SPINS,
) -> DataFrame:
    """Add ``inferred_odds`` and ``five_more`` to counters that may be aggregated over many machines.

    Each row is scored against the spec of the model named in ``model_col``, falling back to default
    constants if it has none. The grape term is always included, ``LIKELIHOOD_FLOOR`` is added to the
    likelihood of every usable setting, and only the final probability is rounded.
    """
    with_coefficients = counters.join(
        _build_model_coefficients(model_specs).withColumnRenamed(
            "model_name", model_col
        ),
        model_col,
        "left",
    )
    with_grape_odds = with_coefficients.withColumn(
        "inferred_odds", estimate_grape_odds(constants_or_default())
    )
    likelihood = "coalesce(if(_grape_spins > 0, exp(_log_{n}), NULL), 0D)"
    is_usable = "_spins_{n} + _grape_spins_{n} IS NOT NULL"
    weighted = _with_log_likelihoods(
        with_grape_odds, "inferred_odds", min_spins
    ).selectExpr(
        "*",
        *_expand_per_setting(
            f"if({is_usable}, {likelihood} + {LIKELIHOOD_FLOOR}, 0D) AS _weight_{{n}}"
        ),
    )
    high_setting_prob = when(
        col("game") >= min_spins,
        try_divide(
            _sum_over_settings("_weight", HIGH_SETTINGS), _sum_over_settings("_weight")
        ),
    )
    return weighted.select(
        *counters.columns,
        "inferred_odds",
        zeroifnull(round_half_even(high_setting_prob, 2)).alias("five_more"),
    )
