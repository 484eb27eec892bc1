"""Test each job on a few synthetic rows, with expected results computed by hand or in plain Python."""

import json
import math
from datetime import date
from itertools import accumulate

import pytest

from hallscope import plans
from tests.helpers import (
    MODEL,
    assert_same_rows,
    make_timestamp,
    with_row_ids,
    make_page_html,
    make_spec_body,
    collect_sorted_tuples,
    write_tables,
)

SECOND_MODEL = "ポポランB"
TABLES = {
    "halls": [(1, "一号店", 1), (2, "Two_店", 1), (3, "two%", 1)],
    "models": [(1, MODEL), (2, SECOND_MODEL), (3, "other")],
    "model_specs": [
        (MODEL, make_spec_body(constants=False)),
        (SECOND_MODEL, make_spec_body()),
    ],
    "area_maps": [
        (
            "一号店_area_map.json",
            json.dumps([{"area": "a", "start": n, "end": n + 8} for n in (1, 11)]),
        )
    ],
}

# Daily counters with enough spins to identify setting 6 and setting 1, respectively, with near certainty.
HIGH_SETTING_COUNTERS = {"game": 254_000, "bb": 1061, "rb": 1000}
LOW_SETTING_COUNTERS = {"game": 868_000, "bb": 3160, "rb": 2000}
# Per-spin probabilities of a big bonus and of any bonus at setting 5.
BIG, ANY = 1 / 245.5, 1 / 132.25


def march(day: int) -> date:
    return date(2026, 3, day)


def february(day: int) -> date:
    return date(2026, 2, day)


def result(
    unit, play_date=march(1), medals=0, *, hall=1, model=1, game=100, bb=0, rb=0
) -> tuple:
    return hall, model, unit, play_date, game, bb, rb, medals


def binomial(hits: int, spins: int, probability: float) -> float:
    return (
        math.comb(spins, hits) * probability**hits * (1 - probability) ** (spins - hits)
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given results and tables and collects the selected columns (default: all) as sorted tuples."""

    def run_job(job, results=(), columns: str = "", **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / job.__name__, **TABLES | tables, results=with_row_ids(results)
        )
        return collect_sorted_tuples(job(spark, data_dir), *columns.split())

    return run_job


def test_sigma_bands(run):
    results = [
        result(1, game=600, bb=9, rb=1),
        result(1, march(2), game=400, bb=4),
        result(1, march(3), bb=None),
    ]
    mu = 1000 * ANY
    sigma = math.sqrt(1000 * ANY * (1 - ANY))
    actual = run(
        plans.bonus_sigma_bands,
        results,
        "n_sigma hits low_count best_odds worst_odds inside",
    )
    lower_bounds = {n: mu - n * sigma for n in (1, 2, 3, 4)}
    expected = [
        (n, 14, low, 1000 / (2 * mu - low), 1000 / low if n < 3 else None, n > 2)
        for n, low in lower_bounds.items()
    ]
    assert_same_rows(actual, expected)


def test_confidence_intervals(run):
    results = [
        result(1, bb=15, rb=5),
        result(1, march(2), bb=101),
        result(2),
        result(3, rb=-1),
    ]
    low = 0.2 - 0.04 * 1.6448536269514722
    high = 0.2 + 0.04 * 1.6448536269514722
    actual = run(
        plans.bonus_odds_confidence,
        results,
        "unit_no std_error low_prob high_prob best_odds worst_odds",
    )
    assert_same_rows(
        actual,
        [(1, 0.04, low, high, 1 / high, 1 / low), (2, 0.0, 0.0, 0.0, None, None)],
    )


def test_central_intervals_are_exact_quantiles(run):
    bb_counts_by_spins = {100: [0], 5000: [13, 17, 20, 28, 40]}
    expected = []
    for spins, counts in bb_counts_by_spins.items():
        cdf = list(accumulate(binomial(hits, spins, BIG) for hits in range(60)))
        for level in (50, 60, 70, 80, 90):
            low, high = (
                sum(cum_prob < quantile for cum_prob in cdf)
                for quantile in (0.5 - level / 200, 0.5 + level / 200)
            )
            n_inside = sum(low <= bb <= high for bb in counts)
            expected.append(
                (spins, level, low, high, spins / low if low else None, n_inside)
            )
    results = [
        result(bb, game=spins, bb=bb)
        for spins, counts in bb_counts_by_spins.items()
        for bb in counts
    ]
    actual = run(
        plans.bonus_central_intervals,
        results,
        "game level_pct low_count high_count worst_odds n_inside",
    )
    assert_same_rows(actual, expected)


def test_count_distribution_is_binomial_within_four_sigma(run):
    expected = [
        (spins, hits, binomial(hits, spins, ANY))
        for spins in range(1000, 5001, 1000)
        for hits in range(80)
        if -1
        < hits - spins * ANY + (four_sigma := 4 * math.sqrt(spins * ANY * (1 - ANY)))
        <= 2 * four_sigma
    ]
    actual = run(
        plans.bonus_count_distribution,
        columns="spins hits probability",
        model_specs=[(MODEL, make_spec_body([5]))],
    )
    assert_same_rows(actual, expected)


def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(run):
    results = [
        result(n, bb=bb, rb=3) for n, bb in enumerate([0, 1, 2, 40, -1, None])
    ] + [result(9, game=0, bb=99)]
    bins = run(
        plans.bonus_histogram, results, "counter_name bin_no bin_low n_results density"
    )
    expected = [
        ("bb", 0, 0.0, 2, 0.25),
        ("bb", 1, 2.0, 1, 0.125),
        ("bb", 19, 38.0, 1, 0.125),
        ("rb", 10, 3.0, 6, 20.0),
    ]
    assert len(bins) == 40
    assert_same_rows([row for row in bins if row[3]], expected)


def test_expected_distribution_is_mixture_of_daily_binomials(run):
    results = [
        result(1, game=5000, bb=3),
        result(2, game=8000, bb=30),
        result(3, game=4999, bb=90),
    ]
    mixture_pmf = [
        (binomial(hits, 5000, BIG) + binomial(hits, 8000, BIG)) / 2
        for hits in range(36)
    ]
    actual = run(
        plans.bonus_observed_vs_expected, results, "hits observed_share expected_share"
    )
    assert_same_rows(
        actual,
        [
            (hits, 0.5 * (hits in (3, 30)), share)
            for hits, share in enumerate(mixture_pmf)
        ],
    )


def test_grape_odds_use_model_constants_with_fallback_to_defaults(run):
    counters = {"game": 1000, "bb": 2, "rb": 1}
    results = [result(1, medals=47, model=model, **counters) for model in (2, 3, 9)]
    results += [
        result(2, medals=medals, model=2, **counters) for medals in (None, -1953, -2953)
    ]
    assert run(
        plans.inferred_grape_odds, results, "result_id grape_off grape_on grape_default"
    ) == [
        (1, 4.0, 3.96, 4.0),
        (2, None, None, 3.98),
        (4, None, None, None),
        (5, None, 400.0, None),
        (6, -8.0, -8.16, -8.0),
    ]


def test_adjacent_high_run_ends_at_gap_or_low_setting_seat(run):
    results = [
        result(unit, medals=None, hall=9, **HIGH_SETTING_COUNTERS)
        for unit in (1, 2, 3, 5, 6, 8, 9)
    ] + [result(4, hall=9, **LOW_SETTING_COUNTERS)]
    assert run(plans.adjacent_high_runs, results) == [
        (9, march(1), 1, 3, 3, 762_000, 0, 1.0)
    ]


def test_carryover_excludes_pairs_with_missing_or_unscored_day(run):
    counters_by_day = {
        1: HIGH_SETTING_COUNTERS,
        2: HIGH_SETTING_COUNTERS,
        3: LOW_SETTING_COUNTERS,
        4: {},
        5: HIGH_SETTING_COUNTERS,
        7: HIGH_SETTING_COUNTERS,
        8: LOW_SETTING_COUNTERS,
    }
    results = [
        result(1, march(day), **counters) for day, counters in counters_by_day.items()
    ]
    assert run(plans.setting_carryover, results) == [(1, 3, 1, 2, 0, 0, 1 / 3, None)]


def test_halls_with_equal_means_have_same_rank(run):
    results = [
        result(1, hall=hall, **HIGH_SETTING_COUNTERS) for hall in (1, 2, 3, 9)
    ] + [result(2, **LOW_SETTING_COUNTERS), result(2, hall=2, game=None)]
    columns = "hall_id n_results mean_game n_scored mean_p6 prefecture_rank"
    actual = run(plans.hall_high_setting_ranking, results, columns)
    assert actual == [
        (1, 2, 561_000, 2, 0.5, 3),
        (2, 2, 127_000, 1, 1.0, 1),
        (3, 1, 254_000, 1, 1.0, 1),
    ]


def test_calibration_excludes_conflicting_labels(run):
    settings_by_unit = {1: [6, 6, 0], 2: [1, None], 3: [5, 6], 4: [2]}
    labels = [
        (1, unit, march(1), setting)
        for unit, settings in settings_by_unit.items()
        for setting in settings
    ]
    results = [
        result(unit, **(LOW_SETTING_COUNTERS if unit == 4 else HIGH_SETTING_COUNTERS))
        for unit in settings_by_unit
    ]
    actual = run(plans.posterior_calibration, results, setting_labels=labels)
    assert actual == [(MODEL, 0, 1, 0, 0.0, 0.0, 0.0), (MODEL, 9, 2, 1, 0.5, 1.0, 0.5)]


def test_implied_setting_ignores_invalid_results(run):
    valid_results = [
        result(1, medals=-600, game=1000),
        result(2, medals=620, game=100, bb=3),
    ]
    invalid_results = [
        result(3, medals=9, game=65_535),
        result(4, medals=99_999),
        result(5, medals=-301),
        result(6, bb=65_535),
    ]
    actual = run(
        plans.payout_implied_setting,
        [*valid_results, *invalid_results, result(7, medals=None), result(1, hall=2)],
    )
    assert_same_rows(actual, [(1, MODEL, 2, 4, 1100, 20, 100 + 20 / 33, 3, 101.5)])


def test_day_pivot_aggregates_across_months_and_rate_grid_includes_all_models(run):
    results = [
        result(1, february(1), 60),
        result(1),
        result(1, march(2), 30, model=3, game=0),
    ]
    actual = run(
        plans.model_day_wide, results, "model_label day_1 day_2 day_31 all_days"
    )
    assert actual == [
        ("other", None, None, None, None),
        ("total", 1.1, None, None, 1.15),
        (MODEL, 1.1, None, None, 1.1),
    ]
    assert max(run(plans.rate_grid, results, "n_results mean_medals")) == (3, 30.0)


def test_picks_are_three_installed_seats_with_lowest_weekly_payout(run):
    results = [
        result(unit, march(8), medals)
        for unit, medals in [(1, 5), (2, None), (3, 0), (4, 1)]
    ]
    results += [
        result(1, march(2), -9),
        result(4, march(1), -99),
        result(5, march(7), -99),
    ]
    actual = run(
        plans.next_day_picks, results, "pick_no unit_no prior n_days pick_date"
    )
    assert actual == [
        (1, 1, -4, 2, march(9)),
        (2, 2, 0, 1, march(9)),
        (3, 3, 0, 1, march(9)),
    ]


def test_daily_rates_are_null_when_undefined(run):
    results = [
        result(1, medals=-30, bb=2, rb=-1),
        result(2, medals=5, game=0),
        result(3, medals=None, bb=None, rb=4),
    ]
    actual = run(
        plans.unit_bonus_rates, results, "unit_no bb_prob rb_prob total_prob medal_rate"
    )
    assert actual == [
        (1, 0.02, -0.01, 0.01, 0.9),
        (2, None, None, None, None),
        (3, None, 0.04, None, None),
    ]


def test_corner_position_counts_active_seats_within_each_range(run):
    results = [
        result(1, medals=36),
        result(5, medals=-30),
        result(9),
        result(11),
        result(12),
        result(99, medals=500),
    ]
    assert run(
        plans.corner_position_rate, results, "corner_pos n_units medal_rate"
    ) == [(1, 4, 1.03), (2, 1, 0.9)]


def test_unit_number_can_match_multiple_patterns(run):
    results = [result(-11, medals=30), result(1, march(2)), result(2, medals=-30)]
    assert run(
        plans.unit_number_evidence,
        results,
        "pattern_name n_results medal_rate other_rate",
    ) == [
        *[("date_match", 1, 1.1, 0.95), ("doubled", 1, 1.1, 0.95)],
        *[("ends_1", 2, 1.05, 0.9), ("ends_2", 1, 0.9, 1.05)],
    ]


def test_reinstalled_model_starts_new_spell_and_resets_age(run):
    model_by_date = {
        february(1): 1,
        february(2): 2,
        february(8): 2,
        february(9): 2,
        march(3): 2,
        march(4): 2,
        march(5): 1,
    }
    results = [
        result(1, play_date, model=model)
        for play_date, model in reversed(model_by_date.items())
    ]
    assert run(
        plans.unit_model_spells,
        results,
        "spell_no model_id last_date replaced_on n_results",
    ) == [
        (1, 1, february(1), february(2), 1),
        (2, 2, march(4), march(5), 5),
        (3, 1, march(5), None, 1),
    ]
    actual = run(plans.new_machine_rate, results, "age_band n_results")
    assert actual == [
        ("first_month", 2),
        ("first_week", 3),
        ("later", 1),
        ("original", 1),
    ]


def test_coverage_jobs_handle_missing_dates(run):
    results = [
        result(1, march(18), None, model=9, game=None),
        result(1, march(21), 30),
        result(2, march(21), model=2),
    ]
    missing = run(plans.missing_dates, results, "hall_id missing_date n_missing")
    assert len(missing) == 233 + 2 * 235 and missing[228:233] == [
        (1, march(day), 233) for day in (17, 19, 20, 22, 23)
    ]
    actual = run(plans.backfill_worklist, results, "gap_start days_ago period_days")
    assert actual == [(march(19), 4, 2), (march(22), 1, 2)]
    actual = run(plans.stored_days, results, "play_date n_rows n_models medal_rate")
    assert actual == [(march(18), 1, 1, None), (march(21), 2, 2, 1.05)]
    assert run(plans.extract_summary, results)[:2] == [
        (1, 2, march(21), march(21), 1, 2, [MODEL, SECOND_MODEL], ["a"]),
        (2, 0, None, None, 0, 0, [], []),
    ]


def test_short_days_have_fewer_rows_than_preceding_and_following_days(run):
    row_counts = {1: [2, 5, 5, 2, 2, 5, 5, 3], 2: [40, 40, 37, 40, 20, 20, 20]}
    hall_days = [
        (hall, march(day), n_rows)
        for hall in row_counts
        for day, n_rows in enumerate(row_counts[hall], 1)
    ]
    results = [
        result(unit, play_date, hall=hall)
        for hall, play_date, n_rows in hall_days
        for unit in range(n_rows)
    ]
    assert run(plans.short_days, results) == [
        (1, march(4), 2, 5, 3),
        (1, march(5), 2, 5, 3),
    ]


def test_report_periods_span_year_boundary(run):
    results = [
        result(1, date(2025, 12, 31)),
        result(2, date(2025, 12, 31)),
        result(1, date(2025, 7, 30)),
    ]
    assert run(
        plans.report_period_coverage,
        results,
        "period_name start_date end_date days_expected n_rows",
    ) == [
        ("half_year", date(2025, 7, 1), date(2026, 1, 1), 185, 3),
        ("history", date(2025, 11, 24), date(2026, 1, 1), 39, 2),
        ("predict", date(2025, 11, 25), date(2026, 1, 1), 38, 2),
        ("rate", date(2025, 7, 31), date(2025, 12, 31), 154, 2),
        ("two_months", date(2025, 12, 1), date(2026, 1, 31), 62, 2),
    ]


def test_audit_counts_each_data_quality_issue(run):
    results = [
        result(1, medals=-301, model=9),
        result(2, medals=-300, bb=-1),
        result(3, medals=1, game=0),
    ]
    results += [result(4), result(5, game=None), result(1, medals=1, hall=9)]
    expected = [
        (1, "2026-03", True, 5, 1, 1, 1, 1, 1, 1),
        (9, "2026-03", False, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert run(plans.store_audit, results) == expected


def test_worklist_entries_resolve_to_halls_and_due_dates(run):
    entries = [
        (None, "TWO", 1, 2),
        ("", "o%", 0, 5),
        ("北県", "Two", 1, 1),
        ("北県", "Two_店", 2, 1),
        (None, "", 1, 0),
    ]
    worklist = with_row_ids((*entry, None) for entry in entries)
    assert run(plans.hall_lookup, hall_worklist=worklist) == [
        *[
            (1, "fragment", 2, 2, "Two_店"),
            (2, "fragment", 1, 3, "two%"),
            (3, "exact", 0, None, "Two"),
        ],
        *[(4, "exact", 1, 2, "Two_店"), (5, "fragment", 3, 1, "一号店")],
    ]
    actual = run(
        plans.worklist_due_days, [result(1, march(23), hall=2)], hall_worklist=worklist
    )
    assert actual == [(2, march(22), 2, 1, 0, True), (2, march(23), 1, 1, 1, False)]


def test_second_source_is_reconciled_with_stored_results(run):
    def make_snapshot(snapshot_id: int, hour: int, game: int) -> tuple:
        return (
            snapshot_id,
            1,
            march(1),
            make_timestamp(hour),
            None,
            [f"{unit} {game} 0 0 0 -- -- --" for unit in (1, 2, 3, 4)],
        )

    results = [result(1), result(2, medals=5), result(3, rb=None)]
    snapshots = [make_snapshot(1, 2, 100), make_snapshot(2, 1, 9)]
    actual = run(
        plans.second_source_reconcile,
        results,
        "unit_no status medals_diff rb_diff",
        unit_lists=snapshots * 2,
    )
    assert actual[:2] == [(1, "equal", 0, 0), (2, "differs", -5, 0)]
    assert actual[2:] == [(3, "incomplete", 0, None), (4, "not_stored", None, None)]


def test_page_url_and_title_are_parsed_independently(run):
    url = "https://halldata.example/2026-3-9-a-%e5-data-b-data/#top"
    pages = [
        (url, make_page_html("2026/03/09 A&amp;B", [])),
        (url, make_page_html("2026/13/45 C", [])),
        ("elsewhere", None),
    ]
    assert run(
        plans.page_identity,
        saved_pages=with_row_ids(
            ("北県", url, make_timestamp(0), html) for url, html in pages
        ),
    ) == [
        (1, "2026-03-09", "A_%E5_DATA_B", "2026-03-09", "A&B", True),
        (2, "2026-03-09", "A_%E5_DATA_B", "2026-13-45", "C", False),
        (3, None, None, None, None, None),
    ]
