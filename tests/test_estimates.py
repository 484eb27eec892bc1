"""Tests for iterative and approximate jobs, validated against exact computations in plain Python."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hallscope import plans
from hallscope.definitions import build_sql_definition
from hallscope.session import MAX_GROUP_ROWS
from tests.helpers import (
    MODEL,
    assert_same_rows,
    parse_date,
    with_row_ids,
    run_sql,
    make_spec_body,
    collect_sorted_tuples,
    write_tables,
)


def compute_exact_posteriors(data: str) -> dict[tuple, np.ndarray]:
    """Return the unrounded setting probabilities for each scored (hall, unit, model, date)."""
    posteriors = defaultdict(lambda: np.zeros(6))
    for row in run_sql(data, build_sql_definition("setting_likelihoods")).to_pylist():
        posteriors[row["hall_id"], row["unit_no"], row["model_id"], row["play_date"]][
            row["setting_no"] - 1
        ] = row["q"]
    return dict(posteriors)


def test_posterior_is_normalised_product_of_three_poisson_likelihoods(spark, tmp_path):
    unscorable = [
        (4999, 25, 22, 1150),
        (6000, None, 22, 1150),
        (6000, 25, 22, -15000),
        (6000, 25, 22, 40000),
    ]
    counters = [(6000, 25, 22, 1150), *unscorable]
    data = write_tables(
        tmp_path,
        results=with_row_ids(
            (1, 1, unit, parse_date("2026-03-01"), *values)
            for unit, values in enumerate(counters)
        ),
        model_specs=[(MODEL, make_spec_body())],
    )

    def poisson_pmf(count: int, odds: float) -> float:
        return math.exp(
            count * math.log(6000 / odds) - 6000 / odds - math.lgamma(count + 1)
        )

    grape_count = round(
        6000 / round(8 * 6000 / (1150 + 18000 - 25 * 240.5 - 22 * 96 - 6000 * 0.47), 2)
    )
    likelihoods = [
        poisson_pmf(22, 470 - 36 * n)
        * poisson_pmf(47, 177.25 - 9 * n)
        * poisson_pmf(grape_count, 6.2 - 0.07 * n)
        for n in range(1, 7)
    ]
    expected = [round(likelihood / sum(likelihoods), 2) for likelihood in likelihoods]
    scored_row, *unscored_rows = collect_sorted_tuples(
        plans.setting_posterior(spark, data)
    )
    assert scored_row == (1, True, *expected, round(expected[4] + expected[5], 2))
    assert [row[1:] for row in unscored_rows] == [(False, *[0.0] * 7)] * 4


@pytest.mark.parametrize(
    "max_rows", [20, 10**6], ids=["large halls spread", "halls within tasks"]
)
def test_setting_mix_matches_reference_em(spark, setting, awkward_data, max_rows):
    setting(MAX_GROUP_ROWS, max_rows)
    posteriors, expected = compute_exact_posteriors(awkward_data), []
    for hall in {key[0] for key in posteriors}:
        hall_posteriors = [
            posterior for key, posterior in posteriors.items() if key[0] == hall
        ]
        weight_history = [np.full(6, 1 / 6)]
        for _ in range(20):
            weight_history.append(
                np.mean(
                    [
                        weight_history[-1]
                        * posterior
                        / (weight_history[-1] @ posterior)
                        for posterior in hall_posteriors
                    ],
                    axis=0,
                )
            )
        first_weights, final_weights = (
            np.where(weights < 1e-12, 0, weights)
            for weights in (weight_history[1], weight_history[20])
        )
        expected += [
            (hall, n + 1, len(hall_posteriors), first_weights[n], final_weights[n])
            for n in range(6)
        ]
    assert max(row[2] for row in expected) > 20 > min(row[2] for row in expected)
    assert_same_rows(plans.hall_setting_mix(spark, awkward_data).collect(), expected)


@pytest.mark.parametrize("batch_rows", [1, 3, 10000])
def test_setting_tracking_matches_reference_forward_filter(
    spark, setting, awkward_data, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    filter_states, expected = {}, []
    for (*machine_key, play_date), posterior in sorted(
        compute_exact_posteriors(awkward_data).items()
    ):
        chain_length, previous_belief = filter_states.get(
            (*machine_key, play_date - timedelta(days=1)), (0, None)
        )
        belief = (
            posterior
            if previous_belief is None
            else posterior * (0.5 * previous_belief + 0.5 / 6)
        )
        belief = belief / belief.sum()
        filter_states[*machine_key, play_date] = chain_length + 1, belief
        expected.append(
            (
                *machine_key[:2],
                play_date,
                chain_length + 1,
                (
                    high_setting_prob
                    if (high_setting_prob := belief[4:].sum()) >= 1e-12
                    else 0.0
                ),
            )
        )
    assert max(row[3] for row in expected) > 3
    assert_same_rows(
        plans.unit_setting_tracking(spark, awkward_data).collect(), expected
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def aggregate_by_model_and_month(
    data: str, measures: str, condition: str = "true"
) -> dict[tuple, list]:
    statement = f"""
        SELECT model_id, coalesce(strftime(play_date, '%Y-%m'), 'total'), {measures}
        FROM results WHERE {condition} GROUP BY model_id, ROLLUP (strftime(play_date, '%Y-%m'))"""
    return {
        (model, month): values
        for model, month, *values in zip(*run_sql(data, statement).to_pydict().values())
    }


def test_approx_percentile_rank_error_is_within_one_percent(spark, data):
    groups = aggregate_by_model_and_month(
        data, "list(medals ORDER BY medals)", "game > 0 AND medals IS NOT NULL"
    )
    rows = collect_sorted_tuples(plans.medal_quantiles_approx(spark, data))
    assert len(rows) == 5 * len(groups)
    assert rows == sorted(rows, key=lambda row: (*row[:2], row[4], row[2]))
    for model, month, pct, row_count, medals in rows:
        (values,) = groups[model, month]
        ranks = np.flatnonzero(np.array(values) == medals) + 1
        assert (
            row_count == len(values)
            and np.abs(ranks - row_count * pct / 100).min() <= 0.01 * row_count + 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    groups = aggregate_by_model_and_month(
        data, "count(*), count(DISTINCT (hall_id, unit_no)), count(DISTINCT hall_id)"
    )
    rows = collect_sorted_tuples(plans.distinct_units_approx(spark, data))
    assert len(rows) == len(groups)
    for model, month, row_count, *estimates in rows:
        assert row_count == groups[model, month][0]
        assert estimates == pytest.approx(groups[model, month][1:], rel=0.03)
