"""Tests for analysis jobs on small inputs with hand-computed expected results."""

from hallscope import plans
from tests.helpers import (
    MODEL,
    parse_date,
    make_timestamp,
    with_row_ids,
    make_spec_body,
    collect_sorted_tuples,
    write_tables,
)

MODELS = [(1, MODEL), (2, "other")]


def test_backtest_ranks_units_by_previous_week(spark, tmp_path):
    medals_by_date = {
        "03-15": [900, 0, 0],
        "03-16": [-5, 20, -10],
        "03-22": [0, 0, 5],
        "03-23": [1, 2, 3],
    }
    results = [
        (1, 1, unit, parse_date(f"2026-{month_day}"), 100, 0, 0, value)
        for month_day, values in medals_by_date.items()
        for unit, value in enumerate(values, 1)
    ]
    results += [
        (1, 2, 9, parse_date(f"2026-{month_day}"), 100, 0, 0, 7)
        for month_day in medals_by_date
    ]
    data = write_tables(tmp_path, models=MODELS, results=with_row_ids(results))

    def collect_rankings(**options) -> list[tuple]:
        backtest_df = plans.rank_backtest(
            spark, data, base_days=1, family=MODEL, **options
        )
        return collect_sorted_tuples(
            backtest_df.filter("date_label = '2026-03-23'"),
            "rank_pos",
            "unit_no",
            "prior",
            "medals",
        )

    assert collect_rankings() == [(1, 1, -5, 1), (2, 3, -5, 3), (3, 2, 20, 2)]
    assert collect_rankings(drop_last_unit=True) == [(1, 1, -5, 1), (3, 2, 20, 2)]


def test_floor_plan_draft_splits_ranges_on_model_change_but_not_on_unit_gaps(
    spark, tmp_path
):
    model_by_unit = {1: 1, 2: 1, 5: 1, 6: 2, 7: 1}
    results = [
        (1, model, unit, parse_date("2026-03-02"), 0, 0, 0, 0)
        for unit, model in model_by_unit.items()
    ]
    results.append((1, 2, 3, parse_date("2026-03-01"), 0, 0, 0, 0))
    draft_df = plans.floor_plan_draft(
        spark, write_tables(tmp_path, models=MODELS, results=with_row_ids(results))
    )
    ranges = collect_sorted_tuples(
        draft_df, "start_unit", "end_unit", "model_name", "n_units"
    )
    assert ranges == [(1, 5, MODEL, 3), (6, 6, "other", 1), (7, 7, MODEL, 1)]


def test_alias_suggestion_picks_model_with_most_distinct_machine_days(spark, tmp_path):
    play_date = parse_date("2026-03-01")
    captures = [
        ("ﾎﾟﾎﾟ", [1, 2]),
        *[("ﾎﾟﾎﾟ", [3])] * 3,
        (MODEL, [1]),
        (None, [1]),
        ("never stored", [8]),
    ]
    data = write_tables(
        tmp_path,
        models=MODELS,
        results=with_row_ids(
            (1, model, unit, play_date, 0, 0, 0, 0)
            for unit, model in {1: 1, 2: 1, 3: 2}.items()
        ),
        unit_lists=with_row_ids(
            (
                1,
                play_date,
                make_timestamp(1),
                name,
                [f"{unit} 0 0 0 0 -- -- --" for unit in units],
            )
            for name, units in captures
        ),
    )
    assert collect_sorted_tuples(plans.alias_suggestions(spark, data)) == [
        ("ﾎﾟﾎﾟ", MODEL, 2, 2 / 3, None)
    ]


def test_implied_setting_has_nearest_published_payout(spark, tmp_path):
    medals_by_hall = {1: 600, 2: -9000, 3: 0}
    results = with_row_ids(
        (hall, 1, 1, parse_date("2026-03-01"), 10000, 0, 0, value)
        for hall, value in medals_by_hall.items()
    )
    data = write_tables(
        tmp_path, results=results, model_specs=[(MODEL, make_spec_body())]
    )
    implied_settings = collect_sorted_tuples(
        plans.payout_implied_setting(spark, data),
        "hall_id",
        "paid_pct",
        "setting_no",
        "published_pct",
    )
    assert implied_settings == [(1, 102.0, 3, 101.5), (2, 70.0, 1, 97.5)]
