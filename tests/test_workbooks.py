"""Tests for the contents of the exported workbook sheets."""

import pytest

from hallscope import plans
from hallscope.functions.dates import Period
from tests.helpers import (
    MODEL,
    parse_date,
    with_row_ids,
    read_sheet,
    make_spec_body,
    collect_sorted_tuples,
    write_tables,
)

UPDATED_LABEL = "UPDATED: 2026-03-24"


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    rows = [
        (1, 2, "02-02", 300),
        (1, 2, "02-09", 150),
        (1, 10, "02-09", -300),
        (1, 10, "01-09", 0),
        (2, 1, "02-19", 0),
    ]
    rows += [(1, unit, f"03-{day}", unit) for unit in (2, 10) for day in range(10, 18)]
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        halls=[(1, "一号店", 1), (2, "二号店", 1)],
        results=with_row_ids(
            (hall, 1, unit, parse_date(f"2026-{month_day}"), 1000, 5, 4, medals)
            for hall, unit, month_day, medals in rows
        ),
        area_maps=[
            ("一号店_area_map.json", '[{"area": "a, front", "start": 1, "end": 5}]')
        ],
        model_specs=[(MODEL, make_spec_body())],
    )


def test_daily_run_skips_disabled_steps(spark, awkward_data, tmp_path):
    disabled_steps = dict.fromkeys(
        ["harvest", "model_rate", "unit_rate", "day_rate", "history"], False
    )
    summary_df = plans.daily_run(
        spark,
        awkward_data,
        out_dir=tmp_path,
        drop_dir=tmp_path / "drop",
        **disabled_steps,
    )
    assert set(collect_sorted_tuples(summary_df, "sheet")) == {("ISLAND_RATE",)}
    assert {path.name for path in tmp_path.glob("workbooks/*/*")} == {"ISLAND_RATE.csv"}
    assert not list(tmp_path.glob("drop/*"))


def test_rate_grid_supports_custom_row_and_column_dimensions(spark, data, tmp_path):
    options = {
        "line": ["unit_last"],
        "column": "month",
        "day_of_month": 9,
        "newest_first": True,
        "sheet": "NINES",
    }
    grid_df = plans.rate_grid(spark, data, out_dir=tmp_path, **options)
    assert collect_sorted_tuples(
        grid_df,
        "unit_last_label",
        "month_label",
        "n_results",
        "medal_rate",
        "mean_medals",
    ) == [
        ("0", "2026-01", 1, 1.0, 0.0),
        ("0", "2026-02", 1, 0.9, -300.0),
        ("0", "total", 2, 0.95, -150.0),
        ("2", "2026-02", 1, 1.05, 150.0),
        ("2", "total", 1, 1.05, 150.0),
        ("total", "2026-01", 1, 1.0, 0.0),
        ("total", "2026-02", 2, 0.975, -75.0),
        ("total", "total", 3, 0.983, -50.0),
    ]
    assert read_sheet(tmp_path, "NINES")[1][::8] == [
        "unit_last",
        "total",
        "2026-02",
        "2026-01",
    ]

    plans.rate_grid(spark, data, out_dir=tmp_path, totals=False, **options)
    assert [
        [row[0], *row[7:9], *row[15:]] for row in read_sheet(tmp_path, "NINES")
    ] == [
        [UPDATED_LABEL, "TOTAL_RATE", "MEAN_MEDALS", "TOTAL_RATE", "MEAN_MEDALS"],
        ["unit_last", "2026-02", "2026-02", "2026-01", "2026-01"],
        ["0", "111.1", "-300.0", "111.1", "0.0"],
        ["2", "111.1", "150.0", "", ""],
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (plans.rate_grid, {"column": "unit_no"}),
        (plans.rate_grid, {"line": ["weekday"]}),
        (plans.rate_grid, {"line": ["medals"]}),
        (plans.rate_grid, {"line": ["day"], "sheet": "../outside"}),
    ],
)
def test_invalid_options_raise(spark, data, job, options):
    with pytest.raises(ValueError, match="not"):
        job(spark, data, **options)
