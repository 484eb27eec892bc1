"""Check that jobs minimize shuffles and keep partition sizes bounded as the data grows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hallscope import Tables, plans
from hallscope.operators.grids import aggregate_with_totals
from hallscope.operators.skew import repartition_by_hall
from hallscope.session import MAX_GROUP_ROWS
from tests.helpers import (
    assert_matches_definition,
    parse_date,
    with_row_ids,
    collect_sorted_tuples,
    write_tables,
)

HALLS = range(1, 41)
DAYS = [
    parse_date(text)
    for text in ("2026-01-01", "2026-01-31", "2026-02-19", "2026-02-20", "2026-03-09")
]
RESULTS = [
    (hall, 1, unit, date, 3000 + hall, 12, 9, 50 * unit)
    for hall in HALLS
    for unit in (1, 2)
    for date in DAYS
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange \w+partitioning.*", plan)


@pytest.fixture
def data(tmp_path) -> str:
    halls = [(hall, f"hall {hall}", 1) for hall in HALLS]
    worklist = [(1, "北県", "hall 1", 1, 1, 0)]
    return write_tables(
        tmp_path / "data",
        halls=halls,
        results=with_row_ids(RESULTS),
        hall_worklist=worklist,
    )


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        captured_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.mark.parametrize(("max_rows", "n_shuffles"), [(10, 1), (9, 2)])
def test_grid_reshuffles_only_when_hall_exceeds_max_group_rows(
    spark, setting, data, max_rows, n_shuffles
):
    setting(MAX_GROUP_ROWS, max_rows)
    results_df = Tables(spark, data)["results"]
    keys = ["hall_id", "unit_no", "play_date"]
    grid_df = aggregate_with_totals(
        repartition_by_hall(results_df), ["unit_no"], "play_date"
    )
    assert len(find_shuffles(get_executed_plan(grid_df))) == n_shuffles
    assert collect_sorted_tuples(grid_df) == collect_sorted_tuples(
        results_df.cube(*keys).sum("game", "medals").dropna(subset="hall_id")
    )


def test_daily_run_builds_rate_sheets_with_one_shuffle(spark, data, written):
    assert_matches_definition(plans.daily_run(spark, data), "daily_run", data)
    assert [len(find_shuffles(plan)) for plan in written if "hit_days" in plan] == [1]


def test_label_join_uses_shuffled_hash_join(spark, data, written):
    plans.setting_classifier(spark, data)
    assert set(re.findall(r"(\w+Join) \[hall_id", "\n".join(written))) == {
        "ShuffledHashJoin"
    }
