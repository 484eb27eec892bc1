"""Estimate each hall's mixture of settings from its machine-days using expectation-maximisation (EM).

The E-step computes each machine-day's responsibilities over the settings, proportional to weight times
likelihood, and the M-step sets the weights to the mean responsibilities. A hall that fits in one task
runs all iterations there after a single shuffle. Larger halls stay distributed, and each iteration is
a join with the current weights followed by an aggregation.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, get

from hallscope.operators.skew import apply_by_group_size
from hallscope.sources.model_specs import SETTINGS
from hallscope.storage import materialize

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEIGHTS_SCHEMA = "hall_id BIGINT, n_scored BIGINT, first_weights ARRAY<DOUBLE>, weights ARRAY<DOUBLE>"


def _fit_per_group(machine_days: DataFrame, iterations: int) -> DataFrame:
    def fit_hall(hall_table: pa.Table) -> pa.Table:
        likelihoods = (
            hall_table["posterior"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(hall_table.num_rows, -1)
        )
        first_weights = weights = likelihoods.mean(axis=0)
        for _ in range(iterations - 1):
            weighted_likelihoods = likelihoods * weights
            weights = (
                weighted_likelihoods / weighted_likelihoods.sum(axis=1, keepdims=True)
            ).mean(axis=0)
        return pa.table(
            {
                "hall_id": hall_table["hall_id"][:1],
                "n_scored": [hall_table.num_rows],
                "first_weights": [first_weights],
                "weights": [weights],
            }
        )

    return machine_days.groupBy("hall_id").applyInArrow(fit_hall, _WEIGHTS_SCHEMA)


def _fit_distributed(machine_days: DataFrame, iterations: int) -> DataFrame:
    setting_indices = range(len(SETTINGS))
    first_weights = array(*(avg(get("posterior", index)) for index in setting_indices))
    weights_df = machine_days.groupBy("hall_id").agg(
        count("*").alias("n_scored"),
        first_weights.alias("first_weights"),
        first_weights.alias("weights"),
    )
    weighted_likelihoods = [
        get("weights", index) * get("posterior", index) for index in setting_indices
    ]
    updated_weights = array(
        *(avg(term / sum(weighted_likelihoods)) for term in weighted_likelihoods)
    )
    for _ in range(iterations - 1):
        weights_df = (
            machine_days.join(materialize(weights_df), "hall_id")
            .groupBy("hall_id", "n_scored", "first_weights")
            .agg(updated_weights.alias("weights"))
        )
    return weights_df


def fit_setting_mixture(scored_df: DataFrame, iterations: int) -> DataFrame:
    """Fit each hall's six setting weights from a uniform start, returning them after the first and last iterations."""
    return apply_by_group_size(
        materialize(scored_df.select("hall_id", "posterior")),
        ["hall_id"],
        ordinary=lambda df: _fit_per_group(df, iterations),
        oversized=lambda df: _fit_distributed(df, iterations),
    )
